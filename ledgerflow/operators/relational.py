"""Relational building blocks over whole tables: period filters, lookups and first rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.expressions import contains_text, ts


def distinct_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per copy group of a table whose rows sharing a key are identical copies.

    ``columns`` must include the key. Projecting first keeps the scan pruned, and a plain
    DISTINCT stays a hash aggregate even over text columns.
    """
    return df.select(*columns).distinct()


def filter_period(df: DataFrame, col: str, start, end) -> DataFrame:
    """Rows whose ``col`` lies in the closed range [start, end]."""
    return df.filter(F.col(col).between(ts(start), ts(end)))


def filter_contained(df: DataFrame, lo: str, hi: str, start, end) -> DataFrame:
    """Rows whose interval [lo, hi] lies wholly inside [start, end]; an open end drops out."""
    return df.filter((F.col(lo) >= ts(start)) & (F.col(hi) <= ts(end)))


def lookup_summary(table: DataFrame, on: Sequence[str], value: str, label: str = "lookup") -> DataFrame:
    """One row per key of ``table`` with the number of distinct values of ``value`` and the value.

    NULL counts as a value. ``label`` is 'found' for exactly one distinct value and
    'ambiguous' for more; the value is kept only when found.
    """
    n = (F.count_distinct(F.col(value))
         + F.max(F.col(value).isNull().cast("int")))
    summary = table.groupBy(*on).agg(n.alias("_n"), F.min(value).alias("_v"))
    return summary.select(
        *on,
        F.when(F.col("_n") == 1, F.lit("found")).otherwise(F.lit("ambiguous")).alias(label),
        F.when(F.col("_n") == 1, F.col("_v")).alias(value),
    )


def lookup_exactly_one(probe: DataFrame, table: DataFrame, on: Sequence[str], value: str,
                       label: str = "lookup") -> DataFrame:
    """Attach ``value`` from ``table`` to each probe row, labelled found, missing or ambiguous.

    The table is first reduced to one row per key, so the join never multiplies probe rows;
    probe rows with a NULL key part are 'missing'.
    """
    summary = lookup_summary(table, on, value, label)
    out = probe.join(summary, list(on), "left")
    return out.withColumn(label, F.coalesce(F.col(label), F.lit("missing")))


def last_row(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """The row per key with the largest ``order_by`` values, compared one after the other.

    A grouped maximum is combined before the shuffle, so a key with very many rows is no burden.
    """
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    last = df.groupBy(*keys).agg(F.max(F.struct(*order_by, *rest)).alias("_last"))
    return last.select(*keys, "_last.*")
