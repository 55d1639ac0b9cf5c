"""Preparing a corpus for training: five stages from raw documents to packed sequences.

Every stage but the last takes documents and returns those that stay, with all their columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import decontamination, exact_dedup, jobs, packing, simhash, toxicity
from ledgerflow.llm.common import documents, labels, row_key
from ledgerflow.session import ensure_checkpoint_dir, new_run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below one half for toxicity."""
    ensure_checkpoint_dir(spark)
    model = toxicity.fit_toxicity(docs, toxicity.training_labels(labels(spark, sf_dir)))
    return docs.filter(toxicity.toxicity(F.col("text"), model) < 0.5)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts, the one with the largest id."""
    ensure_checkpoint_dir(spark)
    index = exact_dedup.DigestIndex(spark, new_run_dir(spark, "digest_index"))
    kept = exact_dedup.exact_duplicates(docs, index).filter("kept").select(
        F.col("doc_id").alias("kept_id"), F.col("text_sha256").alias("digest")).distinct()
    digest = F.sha2(F.encode(F.coalesce("text", F.lit("")), "UTF-8"), 256)
    # Documents travel as one column, so that their own columns can have any names.
    rows = docs.select(digest.alias("digest"), F.struct("*").alias("document"))
    return rows.join(kept, "digest").filter(F.col("document.doc_id").eqNullSafe(F.col("kept_id"))).dropDuplicates(
        ["digest"]).select("document.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id.

    Documents without an id take part under a number made from their text, above usual ids.
    """
    ensure_checkpoint_dir(spark)
    number = F.coalesce("doc_id", F.xxhash64("text").bitwiseAND(F.lit((1 << 62) - 1)) + F.lit(1 << 62))
    kept = simhash.near_duplicates(docs.select(number.alias("doc_id"), "text"), shingle_words=3, max_bits=2).filter(
        "doc_id = component_id").select(F.col("doc_id").alias("kept_id"))
    # Most documents stay, so their ids are not broadcast.
    return docs.join(kept.hint("merge"), number == kept["kept_id"], "left_semi")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of benchmark items."""
    ensure_checkpoint_dir(spark)
    leaks = decontamination.find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    found = leaks.select(F.col("key").alias("leak_key")).distinct()
    return docs.join(found, row_key(docs["doc_id"], F.coalesce(docs["text"], F.lit(""))) == found["leak_key"], "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of all remaining tokens in sequences of 1024 tokens."""
    ensure_checkpoint_dir(spark)
    return packing.pack(docs, jobs.vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``; each stage's result is written and read."""
    ensure_checkpoint_dir(spark)
    folder, result = new_run_dir(spark, "corpus_pipeline"), documents(spark, sf_dir)
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, result, sf_dir).write.parquet(path)
        result = spark.read.parquet(path)
    return result
