"""Packing documents into fixed-length token sequences.

Each document is cut into pieces no longer than a sequence. The pieces are dealt at random into
groups of a set size, and every group is packed on its own by first-fit decreasing: pieces in
order of length, each into the first open sequence with room for it. A tournament tree over the
room left finds that sequence in logarithmic time. Only piece lengths travel to the groups.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm import tokens
from ledgerflow.llm.common import id_and_text, ship_by_value
from ledgerflow.llm.tokens import Encoder

GROUP = 8192  # pieces packed together on average; more waste less and take longer
PIECE_COLUMNS = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
PIECES = ", ".join(f"{column} long" for column in PIECE_COLUMNS)


def first_fit(sizes: list[int], capacity: int) -> list[tuple[int, int]]:
    """(bin, offset) of each size, for sizes in descending order, none above ``capacity``."""
    leaves = 1 << max(0, len(sizes) - 1).bit_length()
    room = [capacity] * (2 * leaves)  # a node holds the largest room below it
    placed = []
    for size in sizes:
        node = 1
        while node < leaves:
            node *= 2
            if room[node] < size:
                node += 1
        placed.append((node - leaves, capacity - room[node]))
        room[node] -= size
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return placed


def cuts(length: int, capacity: int) -> list[int]:
    """Where the pieces of a document start: whole sequences first, then the rest.

    A rest above half a sequence is cut at the half. Pieces of at most one half fill sequences
    well even when a large share of all documents have the same length.
    """
    starts = list(range(0, length, capacity))
    if length - starts[-1] not in range(capacity // 2 + 1) and length % capacity:
        starts.append(starts[-1] + capacity // 2)
    return starts


def token_pieces(docs: DataFrame, vocabulary: bytes, capacity: int, separator: int,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pieces of every document: where they start, how long they are, and their ids' CRC-32."""
    ship_by_value(tokens.__name__, __name__)
    end = separator.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for batch in batches:
            rows = []
            for row, text in enumerate(batch["text"].to_pylist()):
                ids = memoryview(encoder.encode(text) + end)
                total = len(ids) // 4
                starts = cuts(total, capacity)
                rows += [(row, a, b - a, zlib.crc32(ids[4 * a:4 * b]), total)
                         for a, b in zip(starts, [*starts[1:], total], strict=True)]
            row, *numbers = map(pa.array, np.array(rows, dtype=np.int64).reshape(-1, 5).T)
            yield pa.RecordBatch.from_arrays([batch["doc_id"].take(row), *numbers], PIECE_COLUMNS)

    return id_and_text(docs, id_col, text_col).mapInArrow(run, PIECES)


def pack(docs: DataFrame, vocabulary: bytes, capacity: int = 1024, separator: int = 0,
         group: int = GROUP, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place every token of every document into sequences of at most ``capacity`` tokens.

    A document is the ids of its text followed by ``separator``. One row is returned per piece:
    doc_id, start and length within its document, ids_crc32 (of the ids as little-endian
    unsigned 32-bit numbers), doc_tokens, and its place: sequence_id and offset. Pieces of a
    sequence follow each other without gaps. A null or empty text is the separator alone;
    repeated rows and rows without an id are packed like any others; an empty table gives none.
    """
    if capacity < 2 or group < 1:
        raise ValueError("capacity must be at least 2 and group at least 1")
    # Written once: the random deal must not change when a lost task runs again.
    pieces = token_pieces(docs, vocabulary, capacity, separator, id_col, text_col).withColumn(
        "deal", F.rand(seed=1)).checkpoint()
    groups = pieces.count() // group + 1

    def run(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("length", "descending")])
        placed = np.array(first_fit(rows["length"].to_pylist(), capacity), dtype=np.int64)
        sequences = rows["pack"].to_numpy() * (1 << 32) + placed[:, 0]
        return (rows.select(PIECE_COLUMNS).append_column("sequence_id", pa.array(sequences))
                .append_column("offset", pa.array(placed[:, 1])))

    dealt = pieces.withColumn("pack", F.floor(F.col("deal") * groups)).drop("deal")
    return dealt.groupBy("pack").applyInArrow(run, f"{PIECES}, sequence_id long, offset long")
