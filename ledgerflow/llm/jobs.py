"""Corpus jobs: each reads its tables from ``data_dir`` and returns one DataFrame."""

from __future__ import annotations

import os
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import (decontamination, exact_dedup, fill_in_middle, language, line_dedup, packing, pii,
                            secrets, simhash, token_counts, toxicity, vector_codes, vector_links)
from ledgerflow.llm.common import documents, embeddings, fold, labels
from ledgerflow.llm.tokens import read_vocabulary
from ledgerflow.session import ensure_checkpoint_dir, new_run_dir

VOCABULARY = "byte_bpe_50k.tiktoken"  # in the tokenizer folder


def vocabulary(folder: str | None = None) -> bytes:
    """The byte-pair vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    return read_vocabulary(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts: the one with the largest id.

    The upper half of the ids is loaded into a new index first. The lower half, and rows without an
    id, then stay only if the index does not hold their text yet.
    """
    ensure_checkpoint_dir(spark)
    index = exact_dedup.DigestIndex(spark, new_run_dir(spark, "digest_index"))
    docs = documents(spark, data_dir).select("doc_id", "text")
    middle = docs.agg(F.percentile_approx("doc_id", 0.5)).first()[0]
    upper = F.coalesce(F.col("doc_id") >= F.lit(middle), F.lit(False))
    first = exact_dedup.exact_duplicates(docs.filter(upper), index)
    found = first.unionByName(exact_dedup.exact_duplicates(docs.filter(~upper), index))
    sizes = found.groupBy("text_sha256").agg(F.count(F.lit(1)).alias("group_size"))
    return found.drop("group_size").join(sizes, "text_sha256").select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data found in every document."""
    return pii.pii_report(documents(spark, data_dir))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents; fingerprints as 16 hexadecimal digits."""
    ensure_checkpoint_dir(spark)
    found = simhash.near_duplicates(documents(spark, data_dir), shingle_words=3, max_bits=2)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labelled documents is held out of learning."""
    ensure_checkpoint_dir(spark)
    docs = documents(spark, data_dir)
    model = toxicity.fit_toxicity(docs, toxicity.training_labels(labels(spark, data_dir)))
    scored = docs.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"),
                         toxicity.toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every token of every document lies in sequences of 1024 tokens."""
    ensure_checkpoint_dir(spark)
    return packing.pack(documents(spark, data_dir), vocabulary())


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain passages of benchmark items."""
    ensure_checkpoint_dir(spark)
    return decontamination.find_leaks(documents(spark, data_dir),
                                      spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def counts_after_masking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of every document before and after its long numbers are masked.

    Account, card and phone numbers become a placeholder. Only the places around them are
    encoded again: ``encoded_chars`` tells how much of each text that was.
    """
    words = vocabulary()
    counted = token_counts.count_tokens(documents(spark, data_dir).select("doc_id", "text"), words)
    edits = token_counts.replacements(F.col("text"), "[0-9]{5,}", "<number>")
    edited = token_counts.apply_edits(counted.withColumn("edits", edits), words)
    return edited.select(
        "doc_id", F.col("tree.tokens")[1].cast("long").alias("n_tokens"),
        F.size("edits").cast("long").alias("n_edits"),
        F.col("edited.tree.tokens")[1].cast("long").alias("n_tokens_masked"),
        F.col("edited.encoded").alias("encoded_chars"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, which lines repeat an earlier line of the corpus."""
    ensure_checkpoint_dir(spark)
    return line_dedup.line_report(documents(spark, data_dir))


def _of_kind(kind: str, finding: Column) -> Column:
    return finding["kind"] == kind


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts per kind of secret and a digest of the known patterns' spans, per document.

    ``base_sha256`` covers the known patterns; ``spans`` lists strings found by format too.
    """
    ensure_checkpoint_dir(spark)
    docs = documents(spark, data_dir)
    found = secrets.find_secrets(docs, secrets.fit_secrets(docs))
    known = F.filter("findings", lambda f: ~f["kind"].startswith("like_"))
    counts = [F.size(F.filter("findings", partial(_of_kind, kind))).cast("long").alias(f"n_{kind}")
              for kind in secrets.KINDS]
    return found.select("doc_id", *counts, F.sha2(pii.span_text(known), 256).alias("base_sha256"),
                        pii.span_text(F.col("findings")).alias("spans"), "findings")


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a third of the documents is held out of learning."""
    docs = documents(spark, data_dir)
    held_out = fold("doc_id", 3) == 1
    model = language.fit_language(docs.filter(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"),
                       language.language(F.col("text"), model).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate vectors within each label, at a cosine of 0.93 or more."""
    ensure_checkpoint_dir(spark)
    return vector_links.linked_vectors(embeddings(spark, data_dir), cosine=0.93)


def middle_last_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each document is arranged for fill-in-the-middle training.

    Texts are given as digests: of the training text, and of the original rebuilt from it.
    """
    made = fill_in_middle.with_restored(fill_in_middle.fill_in_middle(documents(spark, data_dir), seed=42))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256"))


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector as eight bytes, with its squared error and that of all vectors of its label."""
    ensure_checkpoint_dir(spark)
    coded, books = vector_codes.compress_vectors(embeddings(spark, data_dir))
    coded = coded.checkpoint()
    by_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.try_sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error",
        F.lit(vector_codes.codebook_digest(books)).alias("codebooks_sha256"))
