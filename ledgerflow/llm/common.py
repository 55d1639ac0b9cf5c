"""Helpers shared by the corpus operators."""

from __future__ import annotations

import sys
from collections.abc import Callable

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the id and the text, a null text read as empty; other columns cannot clash."""
    return docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def row_key(doc_id: Column, text: Column) -> Column:
    """A document's id as text or, where it has none, the digest of its text."""
    return F.coalesce(doc_id.cast("string"), F.sha2(text, 256))


def fold(id_col: str, folds: int) -> Column:
    """A stable fold number of each row, from the checksum of its id as text."""
    return F.crc32(F.col(id_col).cast("string")) % folds


def ship_by_value(*module_names: str) -> None:
    """Send these modules' functions to Python workers whole, so workers need no install."""
    for name in (__name__, *module_names):
        cloudpickle.register_pickle_by_value(sys.modules[name])


def pick_rows(rows: DataFrame, n: int) -> DataFrame:
    """The rows of ``n`` ids chosen by a hash of ``doc_id``; the same ones on every run.

    Only ids are sorted and sent around; ``n`` bounds them.
    """
    ids = rows.select("doc_id").dropna().orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)
    return rows.join(F.broadcast(ids.distinct()), "doc_id", "left_semi")


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, in which ``value`` is computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def running_totals(numbers: Column) -> Column:
    """Each element of an integer array that is not empty, plus all elements before it.

    Appending to an array copies it. Sums therefore run within blocks as long as the square root
    of the array, and over the blocks' ends.
    """
    def add(done: Column, number: Column) -> Column:
        last = F.coalesce(F.get(done, F.size(done) - 1), F.lit(0))
        return F.concat(done, F.array(last + number)).cast("array<int>")

    def scan(block: Column) -> Column:
        return F.aggregate(block, F.array().cast("array<int>"), add)

    def shifted(blocks: Column, ends: Column) -> Column:
        return F.flatten(F.transform(blocks, lambda block, i: F.transform(
            block, lambda total: total + F.coalesce(F.get(ends, i - 1), F.lit(0)))))

    def total(values: Column) -> Column:
        length = F.ceil(F.sqrt(F.size(values))).cast("int")
        blocks = F.transform(F.sequence(F.lit(1), F.size(values), length),
                             lambda first: scan(F.slice(values, first, length)))
        return _with(blocks, lambda b: _with(scan(F.transform(b, lambda x: F.element_at(x, -1))),
                                             lambda ends: shifted(b, ends)))

    return _with(numbers, total)


def match_spans(text: Column, pattern: str) -> Column:
    """(start, end, match) of every match of a regular expression, in order; the end is exclusive.

    The lengths of the texts between matches and of the matches, taken in turn, give the positions.
    """
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))

    def spans(pairs: Column) -> Column:
        lengths = F.flatten(F.transform(pairs, lambda p: F.array(
            F.length(p["gap"]), F.coalesce(F.length(p["match"]), F.lit(0)))))
        matched = F.filter(pairs, lambda p: p["match"].isNotNull())
        return _with(running_totals(lengths), lambda ends: F.transform(matched, lambda p, i: F.struct(
            ends[2 * i].alias("start"), ends[2 * i + 1].alias("end"), p["match"].alias("match"))))

    return _with(pairs, spans)
