"""Change frames: set-based writes that emit change rows, and merging changes into snapshots.

A change frame has one row per change: ``seq``, ``op`` (INSERT, UPDATE, DELETE),
``changed_at``, the row key, and ``before`` / ``after`` structs of the non-key columns.
Parquet tables are immutable, so every write returns a new snapshot next to its changes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INSERT, UPDATE, DELETE = "INSERT", "UPDATE", "DELETE"


def _image(columns: Sequence[str], overrides: dict[str, Column] | None = None) -> Column:
    overrides = overrides or {}
    return F.struct(*[overrides.get(c, F.col(c)).alias(c) for c in columns])


def _null_image(df: DataFrame, columns: Sequence[str]) -> Column:
    return F.lit(None).cast(df.select(_image(columns).alias("i")).schema["i"].dataType)


def insert_rows(table: DataFrame, rows: DataFrame, key: str, seq: Column,
                changed_at: Column) -> tuple[DataFrame, DataFrame]:
    """Append ``rows``; return the new snapshot and one INSERT change per row."""
    columns = [c for c in table.columns if c != key]
    rows = rows.select(*table.columns)
    changes = rows.select(seq.alias("seq"), F.lit(INSERT).alias("op"),
                          changed_at.alias("changed_at"), F.col(key),
                          _null_image(rows, columns).alias("before"), _image(columns).alias("after"))
    return table.unionByName(rows), changes


def update_rows(table: DataFrame, key: str, where: Column, assignments: dict[str, Column],
                seq: Column, changed_at: Column) -> tuple[DataFrame, DataFrame]:
    """Set ``assignments`` on rows where ``where`` is true (NULL matches nothing).

    Returns the new snapshot and one UPDATE change per matched row, including rows whose
    values do not change.
    """
    columns = [c for c in table.columns if c != key]
    hit = F.coalesce(where, F.lit(False))
    snapshot = table.select(*[
        F.when(hit, assignments[c]).otherwise(F.col(c)).alias(c) if c in assignments else F.col(c)
        for c in table.columns])
    changes = (table.filter(hit)
               .select(seq.alias("seq"), F.lit(UPDATE).alias("op"), changed_at.alias("changed_at"),
                       F.col(key), _image(columns).alias("before"),
                       _image(columns, assignments).alias("after")))
    return snapshot, changes


def delete_rows(table: DataFrame, key: str, where: Column, seq: Column,
                changed_at: Column) -> tuple[DataFrame, DataFrame]:
    """Remove rows where ``where`` is true; a NULL condition deletes nothing."""
    columns = [c for c in table.columns if c != key]
    hit = F.coalesce(where, F.lit(False))
    changes = (table.filter(hit)
               .select(seq.alias("seq"), F.lit(DELETE).alias("op"), changed_at.alias("changed_at"),
                       F.col(key), _image(columns).alias("before"),
                       _null_image(table, columns).alias("after")))
    return table.filter(~hit), changes


def latest_change(changes: DataFrame, key: str) -> DataFrame:
    """The change with the largest ``seq`` per key, as ``key, seq, op, after``.

    A grouped ``max`` over a struct led by ``seq`` runs as a partial aggregate before the
    shuffle, so a key with many changes costs one row per map task.
    """
    last = F.max(F.struct("seq", "op", "after")).alias("_last")
    return changes.groupBy(key).agg(last).select(key, "_last.seq", "_last.op", "_last.after")


def apply_changes(snapshot: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Merge a change frame into a snapshot: the largest ``seq`` per key decides.

    DELETE removes the row whether or not it existed; INSERT and UPDATE set the row to the
    after image, creating it when absent. Keys without changes keep their values.
    """
    latest = latest_change(changes, key)
    columns = [c for c in snapshot.columns if c != key]
    kept = snapshot.join(latest.select(key), key, "left_anti")
    upserts = (latest.filter(F.col("op") != F.lit(DELETE))
               .select(F.col(key), *[F.col("after")[c].alias(c) for c in columns]))
    return kept.unionByName(upserts)
