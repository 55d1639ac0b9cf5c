"""Fill-in-the-middle training texts: a document with its middle moved to the end.

A text is cut into prefix, middle and suffix. Sentinels are put before the three segments, and
neighbouring segments change places by reversing each of them and then both together. The same
rotation, the other way round, gives the text back.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.common import ship_by_value

PREFIX, SUFFIX, MIDDLE = SENTINELS = b"<P>", b"<S>", b"<M>"
PLAIN, SUFFIX_FIRST, PREFIX_FIRST = "plain", "spm", "psm"
TRANSFORMED = 50  # percent of the documents
SPM = 80  # percent of those whose suffix comes first
SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
BATCH_BYTES = 1 << 24  # texts returned together, unless one is longer


def token_ends(text: bytes) -> np.ndarray:
    """Where the tokens of a UTF-8 text end: words with the white space before them.

    White space after the last word is a token of its own.
    """
    space = SPACE[np.frombuffer(text, dtype=np.uint8)]
    return np.flatnonzero(np.append(~space[:-1] & space[1:], True)) + 1 if text else np.zeros(0, dtype=np.int64)


def rotate(data: bytearray, start: int, between: int, end: int) -> None:
    """Exchange the neighbouring blocks ``start:between`` and ``between:end`` in place."""
    view = np.frombuffer(data, dtype=np.uint8)
    for a, b in ((start, between), (between, end), (start, end)):
        view[a:b] = view[a:b][::-1]


def transform(text: bytes, first: int, second: int, form: str) -> bytes:
    """The text with its middle, ``first:second`` in bytes, moved to the end."""
    data = bytearray(text)
    for at, sentinel in ((second, SUFFIX), (first, MIDDLE), (0, PREFIX)):
        data[at:at] = sentinel
    middle, suffix = first + len(PREFIX), second + len(PREFIX) + len(MIDDLE)
    # Now <P>prefix<M>middle<S>suffix.
    rotate(data, middle if form == PREFIX_FIRST else 0, suffix, len(data))
    return bytes(data)


def restore(output: bytes, form: str) -> bytes:
    """The text from which ``transform`` made ``output``."""
    if form == PLAIN:
        return output
    data = bytearray(output)
    start, between = (0, data.index(PREFIX)) if form == SUFFIX_FIRST else (data.index(SUFFIX), data.index(MIDDLE))
    rotate(data, start, between, len(data))
    for sentinel in SENTINELS:
        at = data.index(sentinel)
        del data[at:at + len(sentinel)]
    return bytes(data)


def characters(text: bytes) -> int:
    """Code points of a UTF-8 text."""
    return int(np.count_nonzero(np.frombuffer(text, dtype=np.uint8) & 0xC0 != 0x80))


def arranged(doc_id: int | None, text: bytes, seed: int) -> dict:
    """The output of one document; the cuts and the form follow from its id and the seed."""
    ends = token_ends(text)
    n = len(ends)
    digest = sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    row = {"doc_id": doc_id, "n": n, "form": PLAIN, "prefix_chars": None, "middle_chars": None, "output": text}
    if not text or h3 % 100 >= TRANSFORMED or any(s in text for s in SENTINELS):
        return row
    first, second = (int(ends[k - 1]) if k else 0 for k in sorted((h1 % (n + 1), h2 % (n + 1))))
    form = SUFFIX_FIRST if h4 % 100 < SPM else PREFIX_FIRST
    return row | {"form": form, "prefix_chars": characters(text[:first]),
                  "middle_chars": characters(text[first:second]), "output": transform(text, first, second, form)}


def _in_batches(rows: Iterator[dict], schema: pa.Schema, text_col: str) -> Iterator[pa.RecordBatch]:
    """Batches of bounded size, so that long texts don't gather in memory."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[text_col]) + 64
        if size >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def _each(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        columns = batch.columns
        for i in range(batch.num_rows):
            yield tuple(column[i].as_py() for column in columns)


def fill_in_middle(docs: DataFrame, seed: int = 42, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Training texts: doc_id, n tokens, form, prefix_chars, middle_chars and output.

    About half of the documents are transformed, most with the suffix first (``spm``), the others
    with the prefix first (``psm``). The rest is ``plain``: the text itself, with null lengths.
    Empty and null texts and texts that hold a sentinel are always plain. A document's cuts depend
    on its id and the seed only, so repeated rows give equal results; rows without an id share the
    cuts of an empty one. An empty table gives no rows.
    """
    ship_by_value(__name__)
    schema = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("form", pa.string()),
                        ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()), ("output", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _in_batches((arranged(i, text or b"", seed) for i, text in _each(batches)), schema, "output")

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    made = rows.mapInArrow(run, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output binary")
    return made.withColumn("output", F.col("output").cast("string"))


def with_restored(transformed: DataFrame) -> DataFrame:
    """Adds ``restored``, the original text, made from ``output`` and ``form`` alone."""
    ship_by_value(__name__)

    @F.pandas_udf("binary")
    def restored(output: pd.Series, form: pd.Series) -> pd.Series:
        return pd.Series([restore(o, f) for o, f in zip(output, form, strict=True)], dtype=object)

    return transformed.withColumn("restored", restored(F.col("output").cast("binary"), "form").cast("string"))
