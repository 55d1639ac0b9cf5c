"""Ordered prefixes without a single-partition window.

A window with no PARTITION BY, or one partitioned by a hot key, puts the whole ordered set
into one task. These operators split the order into chunks instead: they aggregate each
chunk, take the prefix over the small chunk table, and finish with a window inside each
chunk. Results do not depend on how the input is partitioned, so a retried task gives the
same numbers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest number of distinct keys that share one chunk in the global operators.
DEFAULT_CHUNK_WIDTH = 1 << 20
BLOCK_WIDTH = 1 << 20  # chunk numbers that share one block


def chunk_of(key: str, width: int = DEFAULT_CHUNK_WIDTH) -> Column:
    """Chunk number of an integer key: floor(key / width), exact for negative keys too."""
    return F.expr(f"cast((`{key}` - pmod(`{key}`, {width}L)) div {width}L as bigint)")


def _before_each_chunk(chunks: DataFrame, value: str, combine, both) -> DataFrame:
    """(_chunk, ``_before``): ``value`` combined over all earlier chunks.

    ``combine`` aggregates values, ``both`` joins two results of which either can be NULL.
    Widely spaced keys give about as many chunks as rows, so chunks are put into blocks and only
    the blocks' table is read by a single task.
    """
    blocked = chunks.withColumn("_block", chunk_of("_chunk", BLOCK_WIDTH))
    earlier = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocked.groupBy("_block").agg(combine(value).alias("_all")).select(
        "_block", combine("_all").over(earlier).alias("_earlier"))
    inside = Window.partitionBy("_block").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    return blocked.join(blocks, "_block").select(
        "_chunk", both(F.col("_earlier"), combine(value).over(inside)).alias("_before"))


def _add(a: Column, b: Column) -> Column:
    return F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))


def exclusive_prefix_sum(df: DataFrame, key: str, weight: str, out: str = "prefix",
                         width: int = DEFAULT_CHUNK_WIDTH) -> DataFrame:
    """Add ``out`` = sum of ``weight`` over all rows whose integer ``key`` is smaller.

    ``key`` must be unique in ``df``. Each chunk holds at most ``width`` keys, and the chunk
    table has one row per non-empty chunk.
    """
    chunked = df.withColumn("_chunk", chunk_of(key, width))
    totals = chunked.groupBy("_chunk").agg(F.sum(weight).alias("_chunk_sum"))
    offsets = _before_each_chunk(totals, "_chunk_sum", F.sum, _add).withColumnRenamed("_before", "_offset")
    inside = Window.partitionBy("_chunk").orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    return (chunked.join(offsets, "_chunk")
            .withColumn(out, (F.col("_offset")
                              + F.coalesce(F.sum(weight).over(inside), F.lit(0))).cast("bigint"))
            .drop("_chunk", "_offset"))


def number_rows(df: DataFrame, key: str, out: str = "row_no", start: Column | int = 1,
                width: int = DEFAULT_CHUNK_WIDTH) -> DataFrame:
    """Number rows ``start``, ``start``+1, ... in ascending order of the unique integer ``key``."""
    start = F.lit(start) if isinstance(start, int) else start
    numbered = exclusive_prefix_sum(df.withColumn("_one", F.lit(1)), key, "_one", "_prefix", width)
    return numbered.withColumn(out, (F.col("_prefix") + start).cast("bigint")).drop("_one", "_prefix")


def exclusive_prefix_max(df: DataFrame, key: str, value: str, out: str,
                         width: int = DEFAULT_CHUNK_WIDTH) -> DataFrame:
    """Add ``out`` = largest ``value`` over rows with a smaller unique integer ``key``."""
    chunked = df.withColumn("_chunk", chunk_of(key, width))
    maxima = chunked.groupBy("_chunk").agg(F.max(value).alias("_chunk_max"))
    offsets = _before_each_chunk(maxima, "_chunk_max", F.max, F.greatest).withColumnRenamed("_before", "_before_max")
    inside = Window.partitionBy("_chunk").orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    return (chunked.join(offsets, "_chunk")
            .withColumn(out, F.greatest(F.col("_before_max"), F.max(value).over(inside)))
            .drop("_chunk", "_before_max"))


NULL_DAY = -(1 << 31)


def day_chunk(ts: Column | str) -> Column:
    """Chunk number of a timestamp: its day as days since 1970-01-01, NULL times first.

    Valid dates lie far above the sentinel, so the chunk is never NULL and joins on it stay
    plain equi-joins that the following window can reuse.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.coalesce(F.unix_date(F.to_date(c)), F.lit(NULL_DAY))


def running_total(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], value: str,
                  chunk: Column, total_out: str = "running_total", line_out: str = "line_no",
                  groups: DataFrame | None = None) -> DataFrame:
    """Per-group line numbers and running sums of ``value`` in ``order_by`` order.

    ``chunk`` is a non-NULL integer that never decreases along ``order_by`` within a group,
    such as ``day_chunk`` of the ordering timestamp; it splits a large group into pieces
    processed in parallel. Once a NULL value is met, that running total and all later ones
    of the group are NULL. ``groups``, if given, has the keys to keep, each once; only the
    chunks' sums are joined with it, not the rows.
    """
    keys = list(keys)
    staged = df.withColumn("_c", chunk)
    parts = staged.groupBy(*keys, "_c").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum(value).alias("_sum"),
        F.count_if(F.col(value).isNull()).alias("_nulls"),
    )
    before = Window.partitionBy(*keys).orderBy("_c").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(
        *keys, "_c",
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_rows_before"),
        F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_sum_before"),
        F.coalesce(F.sum("_nulls").over(before), F.lit(0)).alias("_nulls_before"),
    )
    if groups is not None:
        offsets = offsets.join(groups, keys)
    inside = Window.partitionBy(*keys, "_c").orderBy(*order_by)
    upto = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # The window's sort also orders the rows for the join, so a task sorts them once.
    counted = staged.select(
        "*", F.row_number().over(inside).alias("_row"), F.sum(value).over(upto).alias("_sum_upto"),
        F.count_if(F.col(value).isNull()).over(upto).alias("_nulls_upto"))
    running = F.col("_sum_before") + F.coalesce("_sum_upto", F.lit(0))
    return (counted.join(offsets, keys + ["_c"])
            .withColumn(line_out, (F.col("_rows_before") + F.col("_row")).cast("int"))
            .withColumn(total_out, F.when(F.col("_nulls_before") + F.col("_nulls_upto") == 0, running))
            .drop("_c", "_rows_before", "_sum_before", "_nulls_before", "_row", "_sum_upto", "_nulls_upto"))
