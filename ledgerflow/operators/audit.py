"""Audit logs built from change frames, with ids that continue an existing log.

The log table is created with its declared schema when absent. New rows are those whose
``seq`` is not logged yet, so re-running over the same feed appends nothing; their ids
follow the largest existing id in ``seq`` order without gaps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.functions.expressions import concat_text, format_timestamp, truncate_time
from ledgerflow.operators.changes import DELETE, INSERT, UPDATE
from ledgerflow.operators.ordering import DEFAULT_CHUNK_WIDTH, number_rows
from ledgerflow.sources.sinks import append_table, create_table_if_absent
from ledgerflow.sources.tables import LONG, MONEY, STR, TS

ORDER_AUDIT_FIELDS = ("ordered_at", "total", "discount", "freight", "address", "status")
_ORDER_TYPES = {"ordered_at": TS, "total": MONEY, "discount": MONEY, "freight": MONEY,
                "address": STR, "status": STR}

ORDER_AUDIT_SCHEMA = T.StructType(
    [T.StructField("log_id", LONG, True), T.StructField("seq", LONG, True),
     T.StructField("order_id", LONG, True), T.StructField("op", STR, True),
     T.StructField("logged_at", TS, True)]
    + [T.StructField(f"{f}_{side}", _ORDER_TYPES[f], True)
       for f in ORDER_AUDIT_FIELDS for side in ("before", "after")])

ADMINISTRATION_LOG_SCHEMA = T.StructType([
    T.StructField("log_id", LONG, True), T.StructField("seq", LONG, True),
    T.StructField("administration_id", LONG, True), T.StructField("op", STR, True),
    T.StructField("logged_at", TS, True), T.StructField("message", STR, True),
])


def order_audit_rows(changes: DataFrame) -> DataFrame:
    """One audit row per INSERT or UPDATE change (no-op updates too; deletes are not logged)."""
    cols = [F.col(f"{side}.{f}").alias(f"{f}_{side}")
            for f in ORDER_AUDIT_FIELDS for side in ("before", "after")]
    return (changes.filter(F.col("op").isin(INSERT, UPDATE))
            .select("seq", "order_id", "op", F.col("changed_at").alias("logged_at"), *cols))


def _fmt(c):
    return F.coalesce(c.cast("string"), F.lit(""))


def _fmt_time(c):
    return F.coalesce(format_timestamp(c), F.lit(""))


def administration_message(op, before, after):
    """Medication log text naming prescription, time, giver and dose of a change."""
    def values(img, suffix=""):
        return [F.lit(f" PRESCRICAO{suffix}: "), _fmt(img["prescription_id"]),
                F.lit(f" DATA/HORA{suffix}: "), _fmt_time(img["given_at"]),
                F.lit(f" APLICADO POR{suffix}: "), _fmt(img["given_by"]),
                F.lit(f" DOSE{suffix}: "), _fmt(img["dose_given"])]
    insert = concat_text(F.lit("INSERINDO NA TABELA APLICACAO:"), *values(after))
    update = concat_text(F.lit("ATUALIZANDO A TABELA APLICACAO:"),
                         *values(before, " ANTIGA"), *values(after, " NOVA"))
    delete = concat_text(F.lit("DELETANDO LINHA NA TABELA APLICACAO:"), *values(before))
    return (F.when(op == F.lit(INSERT), insert).when(op == F.lit(UPDATE), update)
            .when(op == F.lit(DELETE), delete)
            .otherwise(F.raise_error(F.concat(F.lit("unknown change operation: "), F.coalesce(op, F.lit("null"))))))


def administration_log_rows(changes: DataFrame) -> DataFrame:
    """One log row per change of any kind, keyed by the changed administration."""
    return changes.select(
        "seq", "administration_id", "op",
        truncate_time("changed_at", "second").alias("logged_at"),
        administration_message(F.col("op"), F.col("before"), F.col("after")).alias("message"),
    )


def append_log(spark: SparkSession, rows: DataFrame, log_path: str, schema: T.StructType,
               width: int = DEFAULT_CHUNK_WIDTH) -> DataFrame:
    """Append ``rows`` (one per distinct ``seq``) to the log at ``log_path``.

    Rows whose ``seq`` is already logged are skipped, so a re-run, or a run after a partly
    committed append, adds nothing twice. New ids start after the largest existing
    ``log_id`` and follow ``seq`` order. Returns the whole log after the append.
    """
    create_table_if_absent(spark, log_path, schema)
    existing = spark.read.schema(schema).parquet(log_path)
    # Only logged seqs inside the feed's range can collide. Logs are appended in seq order,
    # so this filter lets Parquet statistics skip most of a long log's row groups.
    lo, hi = rows.agg(F.min("seq"), F.max("seq")).first()
    if lo is None:
        return existing
    logged = existing.filter(F.col("seq").between(lo, hi)).select("seq")
    fresh = rows.join(logged, "seq", "left_anti")
    top = existing.agg(F.max("log_id").alias("m")).first()["m"] or 0
    numbered = number_rows(fresh, "seq", "log_id", start=int(top) + 1, width=width)
    append_table(numbered.select(*schema.fieldNames()), log_path, schema)
    return spark.read.schema(schema).parquet(log_path)
