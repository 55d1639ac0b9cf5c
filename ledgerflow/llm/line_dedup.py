"""Removing repeated lines, word for word or with one word changed, across a corpus.

Two lines are alike when one word replaced, added or left out turns one into the other. Then
deleting the right word from each gives the same words, so lines meet under keys of their
deletion variants. Each key's earliest line is compared with the others under it; no key lists
its lines, however many share it.

A line has as many variants as words. Lines that have no partner are therefore left out first:
alike lines share all words before their middle or all words after it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.common import id_and_text, ship_by_value

SHORTEST = 5  # words; one changed word leaves less of a shorter line than four fifths
FACTOR = 0x9E3779B97F4A7C15  # odd, so that it can be divided by modulo 2 ** 64
INVERSE = pow(FACTOR, -1, 1 << 64)
STEP = 0xC2B2AE3D27D4EB4F  # keeps the keys of different positions apart
SLOTS = 1 << 27  # bits of the table that tells which lines to read again: 16 MB
PART = 1 << 15  # bits that Spark gathers in one row
SPREAD = 2654435761  # odd, so that a document's lines have different bits
PLACE = "decimal(38,0)"
LINES = 1 << 31  # more than a document has


def _hash(words: list[str], seed: int = 0) -> int:
    return xxhash.xxh64_intdigest(" ".join(words), seed) - (1 << 63)


def half_keys(words: list[str]) -> list[int]:
    """Keys of which two lines that are one edit apart share at least one.

    Lines of n words and of n or n + 1 words share their first n // 2 words or their last
    n - n // 2 words. A line can be the shorter one of a pair, or the longer.
    """
    lengths = (len(words), len(words) - 1)
    return [*{_hash(words[:n // 2], 1) for n in lengths},
            *{_hash(words[len(words) - (n - n // 2):], 2) for n in lengths}]


def variant_keys(words: list[str]) -> np.ndarray:
    """Keys of the line without each of its words, then of the line itself, by position.

    Lines under one key have the same words but for one at its position. The line itself meets
    longer lines there, whichever word they have more.
    """
    codes = np.array([xxhash.xxh64_intdigest(w) for w in words], dtype=np.uint64)
    powers = np.cumprod(np.full(len(words), FACTOR, dtype=np.uint64))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(codes * powers)])
    without = sums[:-1] + (sums[-1] - sums[1:]) * np.uint64(INVERSE)
    places = np.arange(len(words) + 1, dtype=np.uint64) * np.uint64(STEP)
    return np.concatenate([without + places[:-1], sums[-1] + places]).view(np.int64)


def one_edit_apart(a: str, b: str) -> bool:
    """Whether one word replaced, added or left out turns line ``a`` into ``b``."""
    a, b = sorted((a.split(), b.split()), key=len)
    same = 0
    while same < len(a) and a[same] == b[same]:
        same += 1
    return len(b) - len(a) <= 1 and b[same + 1:] == a[same + (len(a) == len(b)):]


def _read_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, line, digest, halves) of every line with words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, numbers, digests, halves = [], [], [], []
            for at, text in enumerate(batch["text"].to_pylist()):
                for number, line in enumerate(text.split("\n")):
                    if words := line.split():
                        row.append(at)
                        numbers.append(number)
                        digests.append(_hash(words))
                        halves.append(half_keys(words) if len(words) >= SHORTEST else [])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(row, pa.int64())), pa.array(numbers, pa.int32()),
                 pa.array(digests, pa.int64()), pa.array(halves, pa.list_(pa.int64()))],
                ["doc_id", "line", "digest", "halves"])

    return docs.mapInArrow(run, "doc_id long, line int, digest long, halves array<long>")


def _place(doc_id: Column, line: Column) -> Column:
    """A line's place in the corpus as one number, which sums and sorts faster than a pair."""
    return F.coalesce(doc_id, F.lit(-1 << 63)).cast(PLACE) * LINES + line


def _variants(lines: DataFrame) -> DataFrame:
    """(first, key) for each variant of (first, text) rows."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.iloc[at:at + 1000]
                yield pd.DataFrame({"first": part["first"],
                                    "keys": [variant_keys(text.split()) for text in part["text"]]})

    keys = lines.select("first", "text").mapInPandas(run, f"first {PLACE}, keys array<long>")
    return keys.select("first", F.explode("keys").alias("key"))


def _slot(doc_hash, line):
    """The bit of a line in a table of ``SLOTS`` bits; works on columns and on arrays alike."""
    return (doc_hash + line * SPREAD) % SLOTS


def _marked(places: DataFrame) -> np.ndarray:
    """A table of ``SLOTS`` bits, as bytes, with the bits of these lines set."""
    slot = _slot(F.pmod("doc_hash", F.lit(SLOTS)), F.col("line").cast("long")) + 1
    parts = places.groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    table = np.zeros((SLOTS // PART, PART // 8), dtype=np.uint8)
    for row in parts.toLocalIterator():
        table[row["part"] - 1] = np.frombuffer(row["bits"], dtype=np.uint8)
    return table.ravel()


def _texts_of(rows: DataFrame, places: DataFrame) -> DataFrame:
    """(first, text) of the lines at these places, read from their documents.

    The places are sent to all tasks as a table of bits, whose size never changes. Lines that share
    a bit with one of them come along. The fuller the table, the more such lines there are.
    """
    marked = rows.sparkSession.sparkContext.broadcast(_marked(places))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = marked.value
        for batch in batches:
            row, numbers, texts = [], [], []
            hashes = batch["doc_hash"].to_numpy() % SLOTS
            for at, text in enumerate(batch["text"].to_pylist()):
                lines = text.split("\n")
                slots = _slot(hashes[at], np.arange(len(lines), dtype=np.int64))
                for number in np.flatnonzero(table[slots >> 3] >> (slots & 7).astype(np.uint8) & 1).tolist():
                    if len(lines[number].split()) >= SHORTEST:
                        row.append(at)
                        numbers.append(number)
                        texts.append(lines[number])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(row, pa.int64())), pa.array(numbers, pa.int32()),
                 pa.array(texts, pa.string())], ["doc_id", "line", "text"])

    found = rows.withColumn("doc_hash", F.xxhash64("doc_id")).mapInArrow(run, "doc_id long, line int, text string")
    return found.select(_place(F.col("doc_id"), F.col("line")).alias("first"), "text")


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every line with words: doc_id, line (from 0), digest, and whether it is ``kept``.

    Lines come in order of doc_id, then line. A line goes when an earlier one has the same words,
    or, for lines of at least five words, all but one. White space does not count. Lines without
    words are not listed. Rows without an id come first. Rows repeated under one id are one
    document. Null and empty texts and empty tables have no lines.
    """
    ship_by_value(__name__)
    rows = id_and_text(docs, id_col, text_col)
    lines = _read_lines(rows).checkpoint().withColumn("place", _place(F.col("doc_id"), F.col("line")))
    distinct = lines.groupBy("digest").agg(F.min(F.struct("place", "doc_id", "line")).alias("at")).select(
        "digest", F.col("at.place").alias("first"), "at.doc_id", "at.line").checkpoint()
    halves = lines.select("digest", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.min("digest").alias("a"), F.max("digest").alias("b")).filter("a < b")
    partnered = halves.join(shared, "half", "left_semi").select("digest").distinct()
    candidates = distinct.join(partnered, "digest", "left_semi")
    places = candidates.select(F.xxhash64("doc_id").alias("doc_hash"), "line")

    # A line that comes along unasked either repeats an earlier one or has no partner. Neither
    # makes another line go.
    texts = _texts_of(rows, places).checkpoint()
    variants = _variants(texts).checkpoint()
    earliest = variants.groupBy("key").agg(F.min("first").alias("earlier"), F.max("first").alias("last"))
    pairs = (variants.join(earliest.filter("earlier < last"), "key").filter("earlier < first")
             .select("first", "earlier").distinct())

    @F.pandas_udf("boolean")
    def alike(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([one_edit_apart(x, y) for x, y in zip(a, b, strict=True)], dtype=bool)

    others = texts.select(F.col("first").alias("earlier"), F.col("text").alias("other"))
    near = (pairs.join(texts, "first").join(others, "earlier").filter(alike("text", "other"))
            .select("first").distinct())
    stay = distinct.join(near, "first", "left_anti").select("digest", "first")
    return lines.join(stay.withColumnRenamed("digest", "same"),
                      (F.col("digest") == F.col("same")) & (F.col("place") == F.col("first")), "left").select(
        "doc_id", "line", "digest", F.col("first").isNotNull().alias("kept"))


def line_report(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, its lines with words, how many stay, and the numbers of those that go."""
    ids = docs.select(F.col("doc_id").cast("long").alias("doc_id")).distinct()
    found = repeated_lines(docs).groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum(F.col("kept").cast("long")).alias("n_kept"),
        F.sort_array(F.collect_set(F.when(~F.col("kept"), F.col("line")))).alias("dropped_lines"))
    return ids.join(found.withColumnRenamed("doc_id", "found_id"),
                    F.col("doc_id").eqNullSafe(F.col("found_id")), "left").select(
        "doc_id", F.coalesce("n_lines", F.lit(0)).alias("n_lines"),
        F.coalesce("n_kept", F.lit(0)).alias("n_kept"),
        F.coalesce("dropped_lines", F.array().cast("array<int>")).alias("dropped_lines"))
