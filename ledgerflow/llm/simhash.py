"""Near-duplicate documents by SimHash fingerprints and a byte-position inverted index.

Fingerprints that differ in at most k bits differ in at most k of their 8 bytes, so they share
at least m = 8 - k bytes position by position. The index lists fingerprints under every choice of
m - 1 byte positions with their values. Two fingerprints that share m bytes meet in m lists or
more, so meetings are counted per pair; where they reach m, the exact bit distance decides.
A list's members differ in k + 1 bytes only: its length is bounded whatever the corpus size, as
equal fingerprints are merged first.
"""

from __future__ import annotations

from itertools import combinations, repeat
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.common import id_and_text, ship_by_value
from ledgerflow.llm.components import connected_components

SEED = 42
CHUNK = 1 << 16  # hashes unpacked into bits at once


def fingerprint(text: bytes, shingle_words: int) -> int:
    """64-bit SimHash of a UTF-8 text: each bit is the majority among its shingles' hashes.

    Latin capitals are lowered; words are separated by ASCII white space. A text with fewer
    words than a shingle is one shingle; a text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size)), strict=False))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), dtype="<u8")
    counts = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), CHUNK):
        part = hashes[i:i + CHUNK].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """(doc_id, fingerprint) per row; the fingerprint is a signed 64-bit number."""
    ship_by_value(__name__)

    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(text, shingle_words) for text in texts], dtype=np.int64)

    return id_and_text(docs, id_col, text_col).select(
        "doc_id", prints(F.col("text").cast("binary")).alias("fingerprint"))


def _position_masks(positions: int) -> list[int]:
    """For each choice of this many byte positions, the mask that keeps those bytes."""
    masks = []
    for kept in combinations(range(8), positions):
        mask = sum(0xFF << (8 * i) for i in kept)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    return masks


def close_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs (a, b), a < b, of different fingerprints with at most ``max_bits`` differing bits."""
    if not 0 < max_bits < 8:
        raise ValueError("max_bits must be from 1 to 7")
    shared = 8 - max_bits
    positions = max(1, shared - 1)
    masks = F.array(*[F.lit(m).cast("long") for m in _position_masks(positions)])
    postings = (prints.select("fingerprint").distinct()
                .select("fingerprint", F.posexplode(masks).alias("positions", "mask"))
                .select("positions", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("bytes"),
                        "fingerprint"))
    # Each fingerprint has up to 70 postings, which size estimates leave out: the join must not broadcast them.
    left, right = postings.alias("l"), postings.alias("r").hint("merge")
    meetings = left.join(right, (F.col("l.positions") == F.col("r.positions"))
                         & (F.col("l.bytes") == F.col("r.bytes"))
                         & (F.col("l.fingerprint") < F.col("r.fingerprint"))).groupBy(
        F.col("l.fingerprint").alias("a"), F.col("r.fingerprint").alias("b")).agg(F.count(F.lit(1)).alias("met"))
    reached = meetings.filter(F.col("met") >= comb(shared, positions))
    return reached.filter(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits).select("a", "b")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, fingerprint, and component_id of its near-duplicate group.

    Documents are linked when their fingerprints differ in at most ``max_bits`` bits; the
    component id is the smallest doc_id reachable over links, the document itself included.
    Null and empty texts share fingerprint 0 and are linked like any others. A row without an
    id never names a component; a component of such rows only has a null id. Repeated rows
    give repeated results, and an empty table gives none.
    """
    prints = fingerprints(docs, shingle_words, id_col, text_col).checkpoint()
    smallest = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id"))
    roots = connected_components(close_fingerprints(prints, max_bits))
    # All these tables grow with the documents, so none is broadcast.
    rooted = smallest.join(roots.hint("merge"), smallest["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "least_id", F.coalesce("root", "fingerprint").alias("root"))
    groups = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    classes = rooted.join(groups.hint("merge"), "root").select("fingerprint", "component_id")
    return prints.join(classes.hint("merge"), "fingerprint").select("doc_id", "fingerprint", "component_id")
