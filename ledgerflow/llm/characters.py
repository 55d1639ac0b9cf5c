"""A character trigram model of a whole corpus, and Viterbi decoding of disguised words.

Disguised spellings swap letters for look-alikes (``1d10t``), repeat them (``idiiiot``) or put
marks and spaces between them (``i.d.i.o.t``). Each written character is read as one of several
letters or as nothing; the most probable path through these readings is the restored word.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.common import ship_by_value

SIZE = 28  # word edge, a to z, any other letter
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b",
              "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e"}
SWAP_COST = 1.0  # log-probability paid for reading a look-alike
SKIP_COST = 2.5  # and for reading a character as nothing, about that of one more letter
NUMBER_COST = 4.0  # log-probability paid for reading a token as a number
DIGIT_COST = math.log(10)  # and for each of its digits
JOIN_COST = 2.5  # and for reading two written words as one

GAP = re.compile(r"[\s.\-_*]+")
SPACED = re.compile(r"(?<!\S)[^\s.\-_*](?:[\s.\-_*]+[^\s.\-_*](?![^\s.\-_*,;:!?])){2,}(?=[.,;:!?]*(?!\S))")
PLAIN = re.compile(r"[\W_]*([^\W\d_]+)[\W_]*")
DECORATION = re.compile(r"^([^\w\s])\1+|([^\w\s])\2+$|^[\"'(\[{]+|[\"')\]},.;:?!]+$")
DOUBLED = re.compile(r"(.)\1")
NUMBER = re.compile(r"[\W_]*\d[\d\W_]*")


def letter_class(char: str) -> int:
    return ord(char) - 96 if "a" <= char <= "z" else SIZE - 1


def _count_trigrams(words: Counter) -> np.ndarray:
    """Trigram counts of the words, each between word edges, times how often the word occurs."""
    text = "".join(f"\0\0{w}\0" for w in words)
    codes = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32).astype(np.int64)
    codes = np.where(codes == 0, 0, np.where((codes >= 97) & (codes <= 122), codes - 96, SIZE - 1))
    times = np.repeat(np.fromiter(words.values(), dtype=np.float64, count=len(words)),
                      np.fromiter((len(w) + 3 for w in words), dtype=np.int64, count=len(words)))
    grams = (codes[:-2] * SIZE + codes[1:-1]) * SIZE + codes[2:]
    return np.bincount(grams, weights=times[2:], minlength=SIZE ** 3)


def count_characters(texts: DataFrame) -> np.ndarray:
    """Trigram counts over the plain words of every row's ``text``.

    Tasks send sums of at most 28 ** 3 trigrams, so the table stays this small at any scale.
    """
    ship_by_value(__name__)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(SIZE ** 3)
        for batch in batches:
            words: Counter = Counter()
            for text in batch["text"]:
                words.update(text.lower().split())
            plain = Counter({w: n for w, n in words.items() if w.isalpha()})
            if plain:
                total += _count_trigrams(plain)
        seen = np.nonzero(total)[0]
        yield pd.DataFrame({"gram": seen, "n": total[seen].astype(np.int64)})

    sums = texts.select("text").mapInPandas(run, "gram long, n long").groupBy("gram").agg(
        F.sum("n").alias("n"))
    counts = np.zeros(SIZE ** 3)
    for row in sums.collect():
        counts[row["gram"]] = row["n"]
    return counts.reshape(SIZE, SIZE, SIZE)


def log_probabilities(counts: np.ndarray) -> np.ndarray:
    """Log-probability of a letter after two others, smoothed by the shorter contexts."""
    single = counts.sum(axis=(0, 1)) + 1
    single = single / single.sum()
    pairs = counts.sum(axis=0) + 5 * single
    pairs = pairs / pairs.sum(axis=-1, keepdims=True)
    triples = counts + 5 * pairs
    return np.log(triples / triples.sum(axis=-1, keepdims=True))


NO_LETTER = SIZE  # class of characters that can't be read as letters


def _class_table() -> np.ndarray:
    """Letter class by code point; a digit counts as the first letter it can be, a space as an edge.

    Marks beside a gap are punctuation, whatever letter they look like.
    """
    table = np.array([letter_class(c) if c.isalpha() else NO_LETTER for c in map(chr, range(1 << 16))], dtype=np.uint8)
    for char in filter(str.isdigit, LOOKALIKES):
        table[ord(char)] = letter_class(LOOKALIKES[char][0])
    table[ord(" ")] = 0
    return table


CLASSES = _class_table()


def joined_gaps(model: np.ndarray) -> np.ndarray:
    """Whether reading the gap between two words as nothing is likelier than as a word edge.

    Under a trigram model these two paths through the lattice differ only around the gap: the result
    is indexed by the last two letters before it and the first two after it (0: the word is over).
    """
    edge = model[:, :, 0, None, None] + model[0, 0][None, None, :, None] + model[0][None, None]
    none = model[:, :, :, None] + model[None] - JOIN_COST
    likelier = np.zeros((SIZE + 1,) * 4, dtype=bool)
    likelier[:SIZE, :SIZE, :SIZE, :SIZE] = none > edge
    likelier[:, 0], likelier[:, :, 0] = False, False
    return likelier


class Restorer:
    """Restores disguised words under a character model."""

    def __init__(self, model: np.ndarray):
        self.model = model.tolist()
        self.joins = joined_gaps(model)

    def _readings(self, char: str, before: str, shorten: bool) -> list[tuple[str, float]]:
        if char.isalpha():
            found = [(char, 0.0)]
        else:
            found = [(c, -SWAP_COST) for c in LOOKALIKES.get(char, "")]
        if not found or shorten and (char == before or not char.isalpha()):
            found.append(("", -SKIP_COST))
        return found

    def decode(self, written: str, shorten: bool = True) -> tuple[str, float]:
        """The most probable reading of one written word (lower case), and its log-probability.

        If ``shorten`` is set, repeated characters can be read as one and look-alikes as nothing.
        """
        paths = {(0, 0): (0.0, None)}  # by the last two letters: log-probability and path
        before = ""
        for char in written:
            best: dict[tuple[int, int], tuple[float, tuple | None]] = {}
            if char == " ":  # within a word or between two
                best = dict(paths)
                for (a, b), (score, path) in paths.items():
                    if b and (gain := score + self.model[a][b][0]) > best.get((0, 0), (-math.inf,))[0]:
                        best[0, 0] = (gain, (path, " "))
            for letter, cost in self._readings(char, before, shorten) if char != " " else ():
                for (a, b), (score, path) in paths.items():
                    state, gain = (a, b), cost
                    if letter:
                        c = letter_class(letter)
                        state, gain = (b, c), cost + self.model[a][b][c]
                    if score + gain > best.get(state, (-math.inf,))[0]:
                        best[state] = (score + gain, (path, letter) if letter else path)
            paths, before = best, char if char != " " else before
        score, path = max(((score + self.model[a][b][0], path) for (a, b), (score, path) in paths.items()),
                          key=lambda found: found[0])
        letters = []
        while path:
            path, letter = path
            letters.append(letter)
        return "".join(reversed(letters)), score

    def _without_repeat(self, word: str, at: int) -> str:
        """Of a word whose letters repeat at ``at`` only, the likelier of the two readings.

        They differ in the letters up to two places after the repeat, so only these are compared.
        """
        classes = [0, 0, *map(letter_class, word), 0]
        a, b, x, y, z = (*classes[at:at + 4], classes[at + 4] if at + 4 < len(classes) else None)
        # Written a b x y z with b = x; the shorter reading leaves x out.
        model = self.model
        kept = model[a][b][x] + model[b][x][y]
        dropped = model[a][b][y] - SKIP_COST
        if z is not None:
            kept, dropped = kept + model[x][y][z], dropped + model[b][y][z]
        return word if kept >= dropped else word[:at] + word[at + 1:]

    def word(self, token: str, shorten: bool = True) -> str:
        """A token of text as a plain lower-case word; empty if it is a number or holds no letters.

        Look-alikes and repeated letters stay as written where that is the likelier reading.
        """
        if plain := PLAIN.fullmatch(token):
            repeat = shorten and DOUBLED.search(plain[1])
            if not repeat:
                return plain[1]
            if not DOUBLED.search(plain[1], repeat.start() + 1):
                return self._without_repeat(plain[1], repeat.start() + 1)
        core = plain[1] if plain else DECORATION.sub("", token)
        if sum(c.isalpha() or c in LOOKALIKES for c in core) < 2:
            return ""
        number = NUMBER.fullmatch(core)
        word, score = self.decode(core, shorten and not number)
        if number and score < -NUMBER_COST - DIGIT_COST * sum(map(str.isdigit, core)):
            return ""
        return word

    def words(self, token: str) -> set[str]:
        """The restored word and, as letters also double in plain words, the one with all its letters."""
        if token.isalpha() and not DOUBLED.search(token):
            return {token}
        found = {self.word(token)}
        if not PLAIN.fullmatch(token) or DOUBLED.search(token):
            found.add(self.word(token, shorten=False))
        return found - {""}

    def tokens(self, text: str) -> list[str]:
        """Lower-case tokens of a text, and the words that its spaced or split letters may form."""
        text = text.lower()
        found = text.split()
        codes = np.frombuffer(f"  {' '.join(found)}  ".encode("utf-32-le", "replace"), dtype=np.uint32)
        classes = CLASSES[np.minimum(codes, len(CLASSES) - 1)]
        gaps = np.flatnonzero(codes[2:-2] == 32) + 2
        joined, last = [], -2
        for i in np.flatnonzero(self.joins[classes[gaps - 2], classes[gaps - 1], classes[gaps + 1], classes[gaps + 2]]).tolist():
            joined.append((joined.pop() if last == i - 1 else found[i]) + found[i + 1])
            last = i
        for run in SPACED.findall(text):
            if any(map(str.isalpha, run)):
                joined += self.decode(GAP.sub(" ", run), shorten=False)[0].split()
        return found + joined
