"""Compressing vectors to one byte per part, with codebooks learned over all vectors.

Each of the equal parts of a vector is replaced by the number of its nearest codebook entry. The
codebooks come from rounds of assigning all parts and averaging, in whole numbers throughout, so
results don't depend on how the rows are spread.

The distances of each part to a few fixed pivots are computed once and kept. In each round, the
pivots' distances to the entries give lower bounds by the triangle inequality: entries are tried
from the lowest bound on, and only while they can still be the nearest.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType, LongType, StringType, StructField, StructType

from ledgerflow.llm import vectors
from ledgerflow.llm.common import ship_by_value
from ledgerflow.llm.vectors import finite, longest, matrix, padded

STEPS = 4096  # whole numbers per unit
PIVOTS = 4  # per part position
EXACT = 1 << 53  # doubles hold every whole number up to here
LARGEST = (1 << 63) - 1
SLACK = 1e-5  # covers the rounding of stored distances, relative to them
SLICE = 4096  # vectors handled at once


def as_int(x: np.ndarray) -> np.ndarray:
    """Python's whole numbers, of any size."""
    return np.frompyfunc(int, 1, 1)(x)


def compact(x: np.ndarray) -> np.ndarray:
    """Whole numbers as doubles where squared distances between them stay exact, else as Python's."""
    exact = not x.size or 4 * x.shape[-1] * np.abs(x).max() ** 2 < EXACT
    return x.astype(np.float64) if exact else as_int(x)


def whole(x: np.ndarray) -> np.ndarray:
    return compact(np.floor(x * STEPS))


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distance of each row of ``a`` to that of ``b``."""
    if a.dtype != b.dtype:
        a, b = as_int(a), as_int(b)
    return ((a - b) ** 2).sum(axis=-1)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distance of each row of ``a`` to each row of ``b``."""
    return np.sqrt(squared(a[:, None], b[None]).astype(np.float64))


def choose_pivots(entries: np.ndarray, n: int) -> np.ndarray:
    """Up to ``n`` entries that lie far from each other."""
    between, chosen = distances(entries, entries), [0]
    while len(chosen) < min(n, len(entries)):
        far = between[chosen].sum(axis=0)
        far[chosen] = -1
        chosen.append(int(far.argmax()))
    return entries[chosen]


def nearest(parts: np.ndarray, entries: np.ndarray, to_pivots: np.ndarray, pivots: np.ndarray,
            ) -> tuple[np.ndarray, np.ndarray, int]:
    """(index, squared distance) of each part's nearest entry, the lower index on ties.

    Also returns how many distances were computed.
    """
    entry_pivots = distances(entries, pivots)
    gap, slack = np.zeros((2, len(parts), len(entries)))
    for near, far in zip(to_pivots.T, entry_pivots.T, strict=True):
        np.maximum(gap, np.abs(near[:, None] - far), out=gap)
        np.maximum(slack, near[:, None] + far, out=slack)
    gap -= SLACK * slack
    order = np.argsort(gap, axis=1, kind="stable")
    best = order[:, 0].copy()
    error = squared(parts, entries[best])
    left, tried = np.arange(len(parts)), len(parts)
    for entry in order.T[1:]:
        left = left[gap[left, entry[left]] <= np.sqrt(error[left].astype(np.float64))]
        if not len(left):
            break
        index = entry[left]
        found = squared(parts[left], entries[index])
        better = (found < error[left]) | (found == error[left]) & (index < best[left])
        best[left[better]], error[left[better]] = index[better], found[better]
        tried += len(left)
    return best, error, tried


def _with_pivot_distances(rows: DataFrame, pivots: list[np.ndarray], width: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE):
                part = batch.slice(start, SLICE)
                parts = np.split(matrix(part["vector"], width), len(pivots), axis=1)
                far = np.hstack([distances(whole(p), v) for p, v in zip(parts, pivots, strict=True)])
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(list(far.astype(np.float32)), pa.list_(pa.float32()))],
                    [*part.schema.names, "to_pivots"])

    return rows.mapInArrow(run, StructType([*rows.schema, StructField("to_pivots", ArrayType(FloatType()))]))


def _assigned(batches: Iterator[pa.RecordBatch], books: list[np.ndarray], pivots: list[np.ndarray], width: int):
    """(rows, per part position the parts with their nearest entries and squared distances)."""
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE):
            rows = batch.slice(start, SLICE)
            far = np.split(matrix(rows["to_pivots"], sum(map(len, pivots))), len(pivots), axis=1)
            parts = [whole(p) for p in np.split(matrix(rows["vector"], width), len(books), axis=1)]
            yield rows, [(p, *nearest(p, book, d, v)[:2])
                         for p, book, d, v in zip(parts, books, far, pivots, strict=True)]


def _next_books(rows: DataFrame, books: list[np.ndarray], pivots: list[np.ndarray], width: int) -> list[np.ndarray]:
    """One round: every entry becomes the mean of its parts, rounded down; unused ones stay."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[int, int], list] = {}
        for _, found in _assigned(batches, books, pivots, width):
            for position, (parts, best, _) in enumerate(found):
                for entry in np.unique(best):
                    members = parts[best == entry]
                    total = sums.setdefault((position, int(entry)), [0] * (1 + members.shape[1]))
                    for i, x in enumerate([len(members), *members.sum(axis=0)]):
                        total[i] += int(x)
        schema = pa.schema([("position", pa.int32()), ("entry", pa.int32()), ("at", pa.int32()),
                            ("total", pa.decimal128(38, 0))])
        yield pa.RecordBatch.from_pylist(
            [{"position": p, "entry": e, "at": i, "total": Decimal(x)}
             for (p, e), total in sums.items() for i, x in enumerate(total)], schema)

    totals = rows.select("vector", "to_pivots").mapInArrow(
        run, "position int, entry int, at int, total decimal(38,0)").groupBy("position", "entry", "at").agg(
        F.sum("total").alias("total")).collect()  # as many rows as the codebooks have numbers
    sums = {(r["position"], r["entry"], r["at"]): int(r["total"]) for r in totals}
    new = []
    for position, book in enumerate(books):
        values = [[sums[position, e, i + 1] // sums[position, e, 0] for i in range(book.shape[1])]
                  if (position, e, 0) in sums else [int(x) for x in book[e]] for e in range(len(book))]
        new.append(compact(np.array(values, dtype=object)))
    return new


def book_text(books: list[np.ndarray]) -> str:
    """All numbers of the codebooks by part, entry and position, joined by commas."""
    return ",".join(str(int(x)) for book in books for entry in book for x in entry)


def compress_vectors(rows: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, id_col: str = "vec_id",
                     vector_col: str = "embedding", label_col: str = "label") -> tuple[DataFrame, list[np.ndarray]]:
    """(one row per vector: vec_id, label, code and error; the codebooks, one array per part).

    Components are read as whole multiples of 1/4096, rounded down. ``code`` holds two hexadecimal
    digits per part, the number of its nearest entry; ``error`` is the sum of the parts' squared
    distances. The codebooks start from the vectors with the smallest ids.

    Vectors that are null, empty or hold null or non-finite components are left out. Shorter
    vectors are read as if zeros followed, also to reach a whole number per part. Repeated rows
    count as often as they occur, and rows without an id like any others. If fewer vectors than
    entries exist, the codebooks are that much smaller; an empty table gives no rows and empty
    codebooks. Errors beyond the range of long are given as the largest long. Components may
    be as large as sums of all of them times 4096 fit 38 digits.
    """
    if not 0 < entries <= 256:
        raise ValueError("entries must be from 1 to 256")
    ship_by_value(vectors.__name__, __name__)
    kept = rows.select(F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).alias("label"),
                       F.col(vector_col).alias("vector")).filter(finite(F.col("vector")))
    width = max(1, -(-longest(kept, "vector") // parts)) * parts
    kept = kept.withColumn("vector", padded(F.col("vector"), width))
    first = kept.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).collect()
    start = np.array([r["vector"] for r in first], dtype=np.float64).reshape(-1, width)
    books = [whole(p) for p in np.split(start, parts, axis=1)]
    pivots = [choose_pivots(b, PIVOTS) if len(b) else b for b in books]
    measured = _with_pivot_distances(kept, pivots, width).checkpoint()
    for _ in range(rounds if first else 0):
        books = _next_books(measured, books, pivots, width)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, found in _assigned(batches, books, pivots, width):
            codes = np.stack([best for _, best, _ in found], axis=1).astype(np.uint8)
            errors = sum(error.astype(object) for _, _, error in found)
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["label"], pa.array([c.tobytes().hex() for c in codes], pa.string()),
                 pa.array([min(int(e), LARGEST) for e in errors], pa.int64())], ["vec_id", "label", "code", "error"])

    schema = StructType([*measured.select("vec_id", "label").schema, StructField("code", StringType()),
                         StructField("error", LongType())])
    return measured.mapInArrow(run, schema), books


def codebook_digest(books: list[np.ndarray]) -> str:
    """SHA-256 of the codebooks as text."""
    return sha256(book_text(books).encode()).hexdigest()
