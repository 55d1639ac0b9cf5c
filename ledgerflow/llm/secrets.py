"""Secrets in text: known patterns, and strings whose format looks like that of a credential.

Known patterns give the first findings. Their values are labelled examples from which one
automaton per kind is inferred (see ``automata``). Every other long string with letters and digits
is then scored by how likely each automaton finds its format.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import blake2b

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm import automata
from ledgerflow.llm.automata import Automaton
from ledgerflow.llm.common import id_and_text, ship_by_value

WORDS = ("passw", "secret", "token", "api")  # one of them is part of every assignment
ASSIGN = re.compile(r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile("AKIA[A-Z0-9]+")
HEX = re.compile("[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex")
CANDIDATE = re.compile("[A-Za-z0-9+/_.=-]{16,}")
READ = 64  # characters of a string that an automaton reads at most when it learns

CLASSES = str.maketrans(dict.fromkeys("abcdef", "h") | dict.fromkeys("ghijklmnopqrstuvwxyz", "z")
                        | dict.fromkeys("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "A"))
SYMBOLS = 9  # the three classes and + / _ . = -


def shape(string: str) -> str:
    """The format of a string: its letters by class, and each digit as the letter before it.

    ``h`` are the letters of hexadecimal numbers, ``z`` other small letters, ``A`` capitals.
    Digits before the first letter read like that letter; without letters they read as ``h``.
    """
    classes = string.translate(CLASSES)
    first = re.search("[hzA]", classes)
    read, last = [], first[0] if first else "h"
    for char in classes:
        if char in "hzA":
            last = char
        read.append(last if char.isdigit() else char)
    return "".join(read)


@dataclass
class SecretModel:
    formats: dict[str, Automaton] = field(default_factory=dict)
    least: dict[str, float] = field(default_factory=dict)  # likelihood that a finding needs

    def kind(self, string: str) -> tuple[str, float] | None:
        """The likeliest kind whose limit the string's format reaches, with its likelihood."""
        read = shape(string)
        scores = [(automaton.log_likelihood(read, SYMBOLS), kind)
                  for kind, automaton in self.formats.items()]
        fit = [(score, kind) for score, kind in scores if score >= self.least[kind]]
        return max(fit)[::-1] if fit else None


def known_secrets(text: str) -> list[tuple[int, int, str, str]]:
    """(start, end, kind, value) of the strings that the patterns find, by start, then kind."""
    found = []
    lower = text.lower()
    if any(word in lower for word in WORDS):
        found += [(*m.span(), "assign", m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(*m.span(), "access", m[0]) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(*m.span(), "hex", m[0]) for m in HEX.finditer(text)]
    return sorted(found, key=lambda f: (f[0], KINDS.index(f[2])))


def other_strings(text: str, known: list[tuple[int, int, str, str]]) -> Iterator[re.Match]:
    """Long strings with a letter and a digit that no known secret overlaps."""
    spans = iter([*known, (len(text) + 1, len(text) + 1, "", "")])
    span = next(spans)
    for match in CANDIDATE.finditer(text):
        while span[1] <= match.start():
            span = next(spans)
        if span[0] >= match.end() and re.search("[0-9]", match[0]) and re.search("[A-Za-z]", match[0]):
            yield match


def _place(value: str) -> tuple[str, str]:
    """Where a value stands in an order that has nothing to do with its format."""
    return blake2b(value.encode(), digest_size=8).hexdigest(), value


def fit_secrets(docs: DataFrame, max_examples: int = 1000, id_col: str = "doc_id",
                text_col: str = "text") -> SecretModel:
    """Infer the formats of the known secrets of all documents.

    Of each kind at most ``max_examples`` values are learned from, picked by a hash of the value.
    One value in twenty may fall below the limit that its kind then sets. Kinds without 20 values
    are left out.
    """
    ship_by_value(automata.__name__, __name__)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first: dict[str, set[str]] = {kind: set() for kind in KINDS}
        for batch in batches:
            for text in batch["text"]:
                for _, _, kind, value in known_secrets(text):
                    first[kind].add(value[:READ])
            for kind, values in first.items():
                if len(values) > max_examples:
                    first[kind] = set(sorted(values, key=_place)[:max_examples])
        yield pd.DataFrame([(kind, _place(value)[0], value) for kind, values in first.items() for value in values],
                           columns=["kind", "place", "value"])

    values = id_and_text(docs, id_col, text_col).select("text").mapInPandas(
        run, "kind string, place string, value string").distinct().checkpoint()
    model = SecretModel()
    for kind in KINDS:
        picked = (values.filter(F.col("kind") == kind).orderBy("place", "value")
                  .limit(max_examples).collect())
        shapes = [shape(row["value"]) for row in picked]
        if len(shapes) >= 20:
            format_ = Automaton(shapes)
            scores = sorted(format_.log_likelihood(s, SYMBOLS) for s in shapes)
            model.formats[kind], model.least[kind] = format_, scores[len(scores) // 20]
    return model


def find_secrets(docs: DataFrame, model: SecretModel, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Secrets per document: doc_id and ``findings``, an array of (kind, start, end, score).

    Positions count characters from 0. Findings are in order of start. Known patterns are of kind
    assign, access or hex and have score 0; ``like_`` before a kind marks strings found by
    format, whose score is the mean log-likelihood per character. Null and empty texts have no
    findings. One row is returned per input row.
    """
    ship_by_value(automata.__name__, __name__)

    @F.pandas_udf("array<struct<kind:string,start:int,end:int,score:double>>")
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            rows = []
            for text in batch:
                known = known_secrets(text)
                found = [{"kind": kind, "start": a, "end": b, "score": 0.0} for a, b, kind, _ in known]
                for match in other_strings(text, known):
                    if like := model.kind(match[0]):
                        found.append({"kind": f"like_{like[0]}", "start": match.start(),
                                      "end": match.end(), "score": like[1]})
                rows.append(sorted(found, key=lambda f: f["start"]))
            yield pd.Series(rows)

    return id_and_text(docs, id_col, text_col).select("doc_id", search("text").alias("findings"))
