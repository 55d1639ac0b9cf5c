"""Token counts that follow edits without reading the whole text again.

The words of a document form leaves of a segment tree whose nodes hold how many characters and
tokens lie below them. An edit is found by characters, only the leaves it touches are encoded
again, and the sums above them are brought up to date.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm import tokens
from ledgerflow.llm.common import match_spans, ship_by_value
from ledgerflow.llm.tokens import Encoder

LEAF = 64  # words of a leaf
TREE = "struct<chars:array<int>,tokens:array<int>>"
EDITS = "array<struct<start:int,end:int,new:string>>"


@dataclass
class Tree:
    """Node i has children 2i and 2i + 1; the leaves are the second half of each list."""

    chars: list[int]
    tokens: list[int]

    @classmethod
    def over(cls, chars: list[int], counts: list[int]) -> Tree:
        size = 1 << max(0, len(chars) - 1).bit_length()
        sums = []
        for leaves in (chars, counts):
            level = np.zeros(size, dtype=np.int64)
            level[:len(leaves)] = leaves
            levels = [level]
            while len(level) > 1:
                level = level.reshape(-1, 2).sum(axis=1)
                levels.append(level)
            sums.append([0, *np.concatenate(levels[::-1]).tolist()])
        return cls(*sums)

    @property
    def leaves(self) -> int:
        return len(self.chars) // 2

    def leaf_at(self, position: int) -> tuple[int, int]:
        """The leaf that holds a character, and where the leaf starts."""
        node, start = 1, 0
        while node < self.leaves:
            node *= 2
            if position >= start + self.chars[node] and self.chars[node + 1]:
                start += self.chars[node]
                node += 1
        return node - self.leaves, start

    def put(self, leaf: int, chars: int, count: int) -> None:
        node = leaf + self.leaves
        more_chars, more = chars - self.chars[node], count - self.tokens[node]
        while node:
            self.chars[node] += more_chars
            self.tokens[node] += more
            node //= 2


def plant(text: str, encoder: Encoder) -> Tree:
    """The tree of a text. Every leaf but the first starts at white space that follows a word."""
    chars, counts = [], []
    for part in tokens.words(text):
        starts = range(0, len(part), LEAF)
        chars += np.add.reduceat(list(map(len, part)), starts).tolist()
        counts += np.add.reduceat([len(encoder[word]) // 4 for word in part], starts).tolist()
    return Tree.over(chars or [0], counts or [0])


def edit(text: str, tree: Tree, edits: list[tuple[int, int, str]], encoder: Encoder) -> tuple[str, int]:
    """Apply ``edits`` to a text and its tree; returns the new text and the characters encoded.

    Edits are (start, end, new text) in positions of the old text, in order and not overlapping.
    Whether a token starts at a leaf's first character depends on that character and the one
    before it alone, so a region ends only where an edit leaves both of them as they were.
    """
    regions: list[tuple[int, int, int, int, list]] = []  # first leaf, last leaf, start, end, edits
    for change in edits:
        first, start = tree.leaf_at(max(change[0] - 2, 0))
        last, end = tree.leaf_at(change[1])
        end += tree.chars[last + tree.leaves]
        changes = [change]
        if regions and first <= regions[-1][1]:
            first, _, start, _, before = regions.pop()
            changes = before + changes
        regions.append((first, last, start, end, changes))
    parts, done, encoded = [], 0, 0
    for first, last, start, end, changes in regions:
        parts.append(text[done:start])
        fresh, at = [], start
        for begin, stop, new in changes:
            fresh += [text[at:begin], new]
            at = stop
        parts.append("".join([*fresh, text[at:end]]))
        done = end
        tree.put(first, len(parts[-1]), len(encoder.encode(parts[-1])) // 4)
        for leaf in range(first + 1, last + 1):
            tree.put(leaf, 0, 0)
        encoded += len(parts[-1])
    return "".join(parts) + text[done:], encoded


def count_tokens(rows: DataFrame, vocabulary: bytes, text_col: str = "text") -> DataFrame:
    """``rows`` with a column ``tree``: the segment tree of each text, its sum at position 1.

    A null text counts as empty and has no tokens.
    """
    ship_by_value(tokens.__name__, __name__)

    @F.pandas_udf(TREE)
    def grow(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = Encoder(vocabulary)
        for batch in batches:
            yield pd.DataFrame([vars(plant(text, encoder)) for text in batch],
                               columns=["chars", "tokens"])

    return rows.withColumn("tree", grow(F.coalesce(text_col, F.lit(""))))


def apply_edits(rows: DataFrame, vocabulary: bytes, text_col: str = "text", tree_col: str = "tree",
                edits_col: str = "edits") -> DataFrame:
    """``rows`` with a column ``edited``: the new text, its tree, and the characters encoded.

    ``edits`` is an array of (start, end, new), in order and not overlapping, in characters of
    the old text. A null or empty array leaves text and tree as they are; a null new text deletes.
    """
    ship_by_value(tokens.__name__, __name__)

    @F.pandas_udf(f"struct<text:string,tree:{TREE},encoded:long>")
    def change(batches: Iterator[tuple[pd.Series, pd.DataFrame, pd.Series]]) -> Iterator[pd.DataFrame]:
        encoder = Encoder(vocabulary)
        for texts, trees, edits in batches:
            rows = []
            for text, chars, counts, changes in zip(texts, trees["chars"], trees["tokens"], edits,
                                                    strict=True):
                tree = Tree(list(chars), list(counts))
                changes = [(e["start"], e["end"], e["new"] or "") for e in changes]
                new, encoded = edit(text, tree, changes, encoder)
                rows.append((new, vars(tree), encoded))
            yield pd.DataFrame(rows, columns=["text", "tree", "encoded"])

    return rows.withColumn("edited", change(
        F.coalesce(text_col, F.lit("")), F.col(tree_col),
        F.coalesce(edits_col, F.array().cast(EDITS))))


def replacements(text: Column, pattern: str, new: str) -> Column:
    """Edits that put ``new`` in place of every match of a regular expression."""
    text = F.coalesce(text, F.lit(""))
    found = F.transform(match_spans(text, pattern), lambda m: F.struct(m["start"], m["end"], F.lit(new).alias("new")))
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(EDITS))
