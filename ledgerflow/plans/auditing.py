"""Audit logs, snapshot merges and set-based writes over the two change feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.expressions import CANCELLED, ts
from ledgerflow.operators.audit import (
    ADMINISTRATION_LOG_SCHEMA, ORDER_AUDIT_SCHEMA, administration_log_rows, append_log, order_audit_rows,
)
from ledgerflow.operators.changes import apply_changes, delete_rows, insert_rows, update_rows
from ledgerflow.operators.ordering import number_rows
from ledgerflow.session import new_run_dir
from ledgerflow.sources.sinks import write_table
from ledgerflow.sources.tables import SCHEMAS, read_table


def append_order_audit(spark: SparkSession, changes: DataFrame, log_path: str) -> DataFrame:
    """Log every distinct INSERT/UPDATE change not yet in the order audit table at ``log_path``."""
    rows = order_audit_rows(changes.distinct())
    return append_log(spark, rows, log_path, ORDER_AUDIT_SCHEMA)


def append_administration_log(spark: SparkSession, changes: DataFrame, log_path: str) -> DataFrame:
    """Log every distinct administration change not yet in the medication log at ``log_path``."""
    rows = administration_log_rows(changes.distinct())
    return append_log(spark, rows, log_path, ADMINISTRATION_LOG_SCHEMA)


def order_audit_log(spark: SparkSession, data_dir: str, log_path: str | None = None) -> DataFrame:
    """Order audit log from the order change feed, appended to ``log_path`` (a fresh one by default)."""
    log_path = log_path or new_run_dir(spark, "order_audit_log") + "/order_audit"
    return append_order_audit(spark, read_table(spark, data_dir, "order_changes"), log_path)


def administration_audit_log(spark: SparkSession, data_dir: str, log_path: str | None = None) -> DataFrame:
    """Medication log from the administration change feed, appended to ``log_path``."""
    log_path = log_path or new_run_dir(spark, "administration_audit_log") + "/administration_log"
    return append_administration_log(spark, read_table(spark, data_dir, "administration_changes"), log_path)


def merge_snapshot(spark: SparkSession, snapshot: DataFrame, changes: DataFrame, key: str,
                   schema, out_path: str) -> DataFrame:
    """Write ``snapshot`` with ``changes`` applied to a new location ``out_path`` and read it back."""
    merged = apply_changes(snapshot.distinct(), changes.distinct(), key)
    write_table(merged, out_path, schema)
    return spark.read.schema(schema).parquet(out_path)


def order_snapshot_merge(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Order snapshot with the change feed applied, written to a new location and read back."""
    out_path = out_path or new_run_dir(spark, "order_snapshot_merge") + "/sales_orders"
    return merge_snapshot(spark, read_table(spark, data_dir, "sales_orders"),
                          read_table(spark, data_dir, "order_changes"), "order_id",
                          SCHEMAS["sales_orders"], out_path)


def administration_snapshot_merge(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Administrations snapshot with the change feed applied, written to a new location."""
    out_path = out_path or new_run_dir(spark, "administration_snapshot_merge") + "/administrations"
    return merge_snapshot(spark, read_table(spark, data_dir, "administrations"),
                          read_table(spark, data_dir, "administration_changes"), "administration_id",
                          SCHEMAS["administrations"], out_path)


def order_update_changes(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         where: str = "order_id % 5 = 0", total: str = "1000.00") -> DataFrame:
    """Apply ``SET total = <total> WHERE <where>`` to the order snapshot.

    The updated snapshot is written to a new location; returns one UPDATE change per
    matched order with seq = 3 x order_id + 1 and changed_at = ordered_at + 1 hour.
    """
    out_dir = out_dir or new_run_dir(spark, "order_update_changes")
    orders = read_table(spark, data_dir, "sales_orders").distinct()
    snapshot, changes = update_rows(
        orders, "order_id", F.expr(where), {"total": F.lit(total).cast("decimal(11,2)")},
        seq=F.col("order_id") * 3 + 1, changed_at=F.col("ordered_at") + F.expr("INTERVAL 1 HOUR"))
    write_table(snapshot, f"{out_dir}/sales_orders", SCHEMAS["sales_orders"])
    write_table(changes, f"{out_dir}/changes", SCHEMAS["order_changes"])
    return spark.read.schema(SCHEMAS["order_changes"]).parquet(f"{out_dir}/changes")


def order_delete_changes(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         where: str = "order_id % 50 = 1") -> DataFrame:
    """Apply ``DELETE WHERE <where>``; returns one DELETE change per removed order."""
    out_dir = out_dir or new_run_dir(spark, "order_delete_changes")
    orders = read_table(spark, data_dir, "sales_orders").distinct()
    snapshot, changes = delete_rows(orders, "order_id", F.expr(where), seq=F.col("order_id") * 3 + 2,
                                    changed_at=F.col("ordered_at") + F.expr("INTERVAL 2 HOURS"))
    write_table(snapshot, f"{out_dir}/sales_orders", SCHEMAS["sales_orders"])
    write_table(changes, f"{out_dir}/changes", SCHEMAS["order_changes"])
    return spark.read.schema(SCHEMAS["order_changes"]).parquet(f"{out_dir}/changes")


def order_insert_changes(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         ordered_at: str = "2025-01-01 00:00:00") -> DataFrame:
    """Insert a new open order for every cancelled one; returns one INSERT change per new order.

    New ids continue after the largest one in the order of the cancelled orders' ids. The table
    with the new orders is written to a new location.
    """
    out_dir = out_dir or new_run_dir(spark, "order_insert_changes")
    orders = read_table(spark, data_dir, "sales_orders").distinct()
    top = orders.agg(F.max("order_id")).first()[0] or 0
    cancelled = orders.filter(F.rtrim("status") == CANCELLED)
    fresh = number_rows(cancelled, "order_id", "new_id", start=top + 1).withColumns(
        {"order_id": F.col("new_id"), "ordered_at": ts(ordered_at), "status": F.lit("ABERTO")})
    snapshot, changes = insert_rows(orders, fresh, "order_id", seq=F.col("order_id") * 3,
                                    changed_at=F.col("ordered_at"))
    write_table(snapshot, f"{out_dir}/sales_orders", SCHEMAS["sales_orders"])
    write_table(changes, f"{out_dir}/changes", SCHEMAS["order_changes"])
    return spark.read.schema(SCHEMAS["order_changes"]).parquet(f"{out_dir}/changes")
