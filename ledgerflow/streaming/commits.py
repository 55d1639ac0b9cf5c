"""Per-micro-batch commit folders: exactly-once output from ``foreachBatch``.

Batch ``n`` is written to ``<out>/batch=<n>/attempt=<id>``. An attempt counts only once
Spark's job commit has written its ``_SUCCESS`` marker; a batch that already has a
committed attempt is skipped when it is replayed after a restart, and attempts that died
half-way are never read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerflow.sources.sinks import list_dirs, path_exists


def _batches(spark: SparkSession, out_dir: str) -> list[tuple[int, str]]:
    """Committed batches as (batch id, folder of the committed attempt), in batch order."""
    found = []
    for name in list_dirs(spark, out_dir):
        if not name.startswith("batch="):
            continue
        batch_dir = f"{out_dir}/{name}"
        done = [a for a in list_dirs(spark, batch_dir)
                if a.startswith("attempt=") and path_exists(spark, f"{batch_dir}/{a}/_SUCCESS")]
        if done:
            found.append((int(name.split("=", 1)[1]), f"{batch_dir}/{min(done)}"))
    return sorted(found)


def committed_batches(spark: SparkSession, out_dir: str) -> list[tuple[int, str]]:
    """(batch id, folder) of every committed batch below ``out_dir``, in batch order."""
    return _batches(spark, out_dir)


def _batch_dir(out_dir: str, batch_id: int) -> str:
    return f"{out_dir}/batch={batch_id:012d}"


def committed_attempt(spark: SparkSession, out_dir: str, batch_id: int) -> str | None:
    """Folder of batch ``batch_id``'s committed attempt, looking at that batch only."""
    batch_dir = _batch_dir(out_dir, batch_id)
    done = [a for a in list_dirs(spark, batch_dir)
            if a.startswith("attempt=") and path_exists(spark, f"{batch_dir}/{a}/_SUCCESS")]
    return f"{batch_dir}/{min(done)}" if done else None


def commit_batch(df: DataFrame, out_dir: str, batch_id: int, schema: T.StructType) -> str:
    """Write ``df`` as batch ``batch_id`` unless that batch is already committed.

    Returns the folder holding the batch's committed rows either way.
    """
    spark = df.sparkSession
    done = committed_attempt(spark, out_dir, batch_id)
    if done is not None:
        return done
    path = f"{_batch_dir(out_dir, batch_id)}/attempt={uuid.uuid4().hex}"
    df.to(schema).write.mode("errorifexists").parquet(path)
    return path


def read_committed(spark: SparkSession, out_dir: str, schema: T.StructType,
                   with_batch: bool = False) -> DataFrame:
    """All committed batches as one scan, optionally with a ``batch_id`` column."""
    from pyspark.sql import functions as F
    paths = [p for _, p in _batches(spark, out_dir)]
    if not paths:
        empty = spark.createDataFrame([], schema)
        return empty.withColumn("batch_id", F.lit(None).cast("bigint")) if with_batch else empty
    df = spark.read.schema(schema).parquet(*paths)
    if with_batch:
        batch = F.regexp_extract(F.col("_metadata.file_path"), r"batch=([0-9]+)", 1).cast("bigint")
        df = df.withColumn("batch_id", batch)
    return df


def unseen(batch: DataFrame, out_dir: str, batch_id: int, schema: T.StructType, key: str = "seq") -> DataFrame:
    """One row per ``key`` of a micro-batch, without keys committed by earlier batches.

    The committed output itself tells what has been seen, so no state is kept for it. Only keys
    between the batch's smallest and largest are looked up; Parquet statistics skip the rest.
    The batch's own earlier attempts don't count, so a replayed batch gives the same rows.
    """
    from pyspark.sql import functions as F
    low, high = batch.agg(F.min(key), F.max(key)).first()
    earlier = read_committed(batch.sparkSession, out_dir, schema, with_batch=True).filter(
        (F.col("batch_id") < batch_id) & F.col(key).between(low, high)).select(key)
    return batch.dropDuplicates([key]).join(earlier, key, "left_anti")


def last_value(spark: SparkSession, out_dir: str, schema: T.StructType, col: str):
    """Largest ``col`` of the newest committed batch that has rows (values grow by batch)."""
    from pyspark.sql import functions as F
    for _, path in reversed(_batches(spark, out_dir)):
        m = spark.read.schema(schema).parquet(path).agg(F.max(col).alias("m")).first()["m"]
        if m is not None:
            return m
    return None
