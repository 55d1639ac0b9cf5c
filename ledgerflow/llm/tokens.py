"""Token ids of whole texts under a public byte-pair vocabulary.

Words repeat, so a text is cut where white space follows a word, and the ids of each word are
remembered together with the white space before it. The tokenizer itself always starts a new piece
there, which keeps the ids those of the whole text.
"""

from __future__ import annotations

import base64
import re
import struct
from collections.abc import Iterator
from pathlib import Path

import tiktoken

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
# The vocabulary's pattern counts the separators \x1c to \x1f as signs, not as white space.
BLANK, SIGN = r"[^\S\x1c-\x1f]", r"[\S\x1c-\x1f]"
WORD = re.compile(f"{BLANK}*+{SIGN}++|{BLANK}++")
WORD_START = re.compile(f"(?<={SIGN}){BLANK}")
SLICE = 1 << 20  # characters of a long text that are split into words at once
CACHE = 600_000  # words remembered


def read_vocabulary(path: str) -> bytes:
    """A vocabulary file of lines ``base64 rank``, read once where the job starts."""
    return Path(path).read_bytes()


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def words(text: str) -> Iterator[list[str]]:
    """The words of a text, each with the white space before it, in lists of bounded length."""
    begin = 0
    while begin < len(text):
        cut = WORD_START.search(text, begin + SLICE)
        end = cut.start() if cut else len(text)
        yield WORD.findall(text, begin, end)
        begin = end


class Encoder(dict):
    """Maps a word with the white space before it to its ids, as little-endian unsigned 32-bit numbers."""

    def __init__(self, vocabulary: bytes):
        super().__init__()
        ranks = {base64.b64decode(word): int(rank)
                 for word, rank in map(bytes.split, vocabulary.splitlines())}
        self.codec = tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=ranks,
                                       special_tokens={END_OF_TEXT: len(ranks)})

    def ids(self, text: str) -> bytes:
        """Ids of a text as a whole; the end-of-text mark is one id."""
        if END_OF_TEXT in text:
            return _packed(self.codec.encode(text, allowed_special="all"))
        return _packed(self.codec.encode_ordinary(text))

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHE:
            self.clear()
        found = self[word] = self.ids(word)
        return found

    def encode(self, text: str) -> bytes:
        return b"".join(b"".join(map(self.__getitem__, part)) for part in words(text))
