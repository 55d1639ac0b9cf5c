"""Exact de-duplication against a persistent digest index.

The index is a Parquet table of text digests, bucketed and sorted by digest. A batch of
documents is reduced to one row per digest before anything is compared, so a text that makes
up a third of the batch costs one index row. New digests are found by a sort-merge anti-join
with the index and appended to it; later batches then treat them as known.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.common import id_and_text

BUCKETS = 64


class DigestIndex:
    """Digests already seen, each with the id of the document that was kept for it.

    ``path`` is a folder that all executors share. An index written earlier at that path is
    continued. Appending one batch twice adds nothing the second time.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = BUCKETS):
        self.spark, self.path, self.buckets = spark, path, buckets
        self.table = f"digest_index_{uuid.uuid4().hex}"
        try:
            spark.read.parquet(path)
        except AnalysisException:
            return
        spark.sql(f"CREATE TABLE {self.table} (text_sha256 STRING, keep_id BIGINT) USING parquet "
                  f"CLUSTERED BY (text_sha256) SORTED BY (text_sha256) INTO {buckets} BUCKETS "
                  f"LOCATION '{path}'")

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.table)

    def rows(self) -> DataFrame:
        """All indexed digests, read through the bucketed table."""
        return self.spark.table(self.table)

    def unseen(self, batch: DataFrame) -> DataFrame:
        """Rows of ``batch`` whose ``text_sha256`` the index does not hold."""
        if not self.exists():
            return batch
        return batch.join(self.rows().hint("merge"), "text_sha256", "left_anti")

    def append(self, fresh: DataFrame) -> None:
        """Add (text_sha256, keep_id) rows, one sorted file per bucket."""
        (fresh.select("text_sha256", "keep_id").repartition(self.buckets, "text_sha256")
         .write.mode("append").format("parquet").bucketBy(self.buckets, "text_sha256")
         .sortBy("text_sha256").option("path", self.path).saveAsTable(self.table))


def text_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, text_sha256) per row; the digest is of the text's UTF-8 bytes."""
    rows = id_and_text(docs, id_col, text_col)
    return rows.select("doc_id", F.sha2(F.encode("text", "UTF-8"), 256).alias("text_sha256"))


def exact_duplicates(docs: DataFrame, index: DigestIndex, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Mark which row of each group of equal texts stays, and add new texts to ``index``.

    Returns one row per input row: doc_id, keep_id, group_size (rows of this batch with the
    text), kept, text_sha256. Among equal texts of a batch the largest id stays; a text the
    index already held stays with its earlier document, so no row of the batch is kept.
    A null text counts as empty. A row without an id is kept only if no row with an id has its
    text. Rows repeated under one id are one document and share its flag. An empty batch
    gives no rows.
    """
    digests = text_digests(docs, id_col, text_col)
    groups = digests.groupBy("text_sha256").agg(F.max("doc_id").alias("batch_keep"),
                                                F.count(F.lit(1)).alias("group_size"))
    if index.exists():
        known = index.rows().withColumn("known", F.lit(True))
        groups = groups.join(known.hint("merge"), "text_sha256", "left")
    else:
        groups = groups.withColumns({"known": F.lit(False), "keep_id": F.lit(None).cast("long")})
    # Written once: appending to the index must not change what this batch was compared with.
    groups = groups.select(
        "text_sha256", "group_size", F.coalesce("known", F.lit(False)).alias("known"),
        F.when(F.col("known"), F.col("keep_id")).otherwise(F.col("batch_keep")).alias("keep_id"),
    ).checkpoint()
    index.append(index.unseen(groups.filter(~F.col("known"))))
    return digests.join(groups, "text_sha256").select(
        "doc_id", "keep_id", "group_size",
        (~F.col("known") & F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        "text_sha256")
