"""Streaming jobs over the change feeds and the bed-event stream.

All jobs take a landing folder of Parquet files (``source_dir``), an output folder and a
checkpoint folder. ``available_now=True`` processes what has landed in as many
micro-batches as ``max_files_per_trigger`` allows and stops; a later run with the same
checkpoint resumes after the last committed micro-batch. Repeated ``seq`` values are found in
the committed output, so streaming state doesn't grow with the feed.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from ledgerflow.functions.expressions import truncate_time
from ledgerflow.operators.audit import (
    ADMINISTRATION_LOG_SCHEMA, ORDER_AUDIT_SCHEMA, administration_log_rows, order_audit_rows,
)
from ledgerflow.operators.changes import DELETE
from ledgerflow.operators.ordering import number_rows
from ledgerflow.operators.rules import BED_OCCUPIED
from ledgerflow.plans.validation import VERDICT_COLUMNS, order_change_verdicts
from ledgerflow.sources.tables import LONG, SCHEMAS, TOTAL
from ledgerflow.streaming.commits import commit_batch, last_value, read_committed, unseen

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _source(spark: SparkSession, source_dir: str, schema: T.StructType, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source_dir)


def _use_rocksdb(spark: SparkSession) -> None:
    """Keep per-key streaming state in RocksDB unless configured.

    Changelog checkpointing makes each micro-batch upload only the state changes instead of
    a full snapshot of the state.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, ROCKSDB)
        changelog = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
        if spark.conf.get(changelog, None) is None:
            spark.conf.set(changelog, "true")


def _run(stream: DataFrame, checkpoint_dir: str, handler, available_now: bool = True,
         output_mode: str = "append"):
    writer = (stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint_dir)
              .foreachBatch(handler))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


VERDICT_SCHEMA = T.StructType(SCHEMAS["order_changes"].fields + [
    T.StructField("discount_code", T.IntegerType()), T.StructField("region_code", T.IntegerType()),
    T.StructField("accepted", T.BooleanType()),
])


def stream_validate(spark: SparkSession, source_dir: str, schema: T.StructType, judge, out_dir: str,
                    checkpoint_dir: str, verdict_schema: T.StructType, key: str = "seq",
                    max_files_per_trigger: int | None = None, available_now: bool = True) -> DataFrame:
    """Route arriving changes to ``accepted`` and ``rejected`` outputs.

    ``judge`` turns a micro-batch into rows with an ``accepted`` column (and any code columns);
    ``key`` values that an earlier micro-batch has judged are left out. The verdicts of a
    micro-batch are committed first, and both outputs are made from them, so no interruption can
    judge a change twice. Returns the verdicts committed so far.
    """
    changes = _source(spark, source_dir, schema, max_files_per_trigger)
    verdicts = f"{out_dir}/verdicts"

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = unseen(batch, verdicts, batch_id, verdict_schema, key)
        path = commit_batch(judge(fresh), verdicts, batch_id, verdict_schema)
        judged = batch.sparkSession.read.schema(verdict_schema).parquet(path)
        commit_batch(judged.filter("accepted"), f"{out_dir}/accepted", batch_id, verdict_schema)
        commit_batch(judged.filter("NOT accepted"), f"{out_dir}/rejected", batch_id, verdict_schema)

    _run(changes, checkpoint_dir, handle, available_now)
    return read_committed(spark, verdicts, verdict_schema)


def stream_order_validation(spark: SparkSession, source_dir: str, staff: DataFrame, customers: DataFrame,
                            out_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = None,
                            available_now: bool = True) -> DataFrame:
    """Judge arriving order changes by the discount-cap and seller-region rules.

    ``staff`` and ``customers`` are the committed state the rules read. The accepted and
    rejected sinks hold the whole change rows with their codes; the verdict of every change
    committed so far is returned.
    """
    def judge(batch: DataFrame) -> DataFrame:
        return order_change_verdicts(batch, staff, customers)

    judged = stream_validate(spark, source_dir, SCHEMAS["order_changes"], judge, out_dir, checkpoint_dir,
                             VERDICT_SCHEMA, "seq", max_files_per_trigger, available_now)
    return judged.select(*VERDICT_COLUMNS)


def _stream_log(spark: SparkSession, source_dir: str, feed: str, rows_of, schema: T.StructType,
                log_dir: str, checkpoint_dir: str, max_files: int | None, available_now: bool) -> DataFrame:
    changes = _source(spark, source_dir, SCHEMAS[feed], max_files)

    # The largest id so far is read from storage once per run, then carried from batch to
    # batch: each committed batch's own maximum is the next starting point.
    top: dict[str, int | None] = {"id": None}

    def handle(batch: DataFrame, batch_id: int) -> None:
        if top["id"] is None:
            top["id"] = int(last_value(spark, log_dir, schema, "log_id") or 0)
        fresh = unseen(rows_of(batch), log_dir, batch_id, schema)
        numbered = number_rows(fresh, "seq", "log_id", start=top["id"] + 1)
        path = commit_batch(numbered.select(*schema.fieldNames()), log_dir, batch_id, schema)
        written = spark.read.schema(schema).parquet(path).agg(F.max("log_id").alias("m")).first()["m"]
        if written is not None:
            top["id"] = max(top["id"], int(written))

    _run(changes, checkpoint_dir, handle, available_now)
    return read_committed(spark, log_dir, schema)


def stream_order_audit(spark: SparkSession, source_dir: str, log_dir: str, checkpoint_dir: str,
                       max_files_per_trigger: int | None = None, available_now: bool = True) -> DataFrame:
    """Keep the order audit log from the change stream; each seq is logged once."""
    return _stream_log(spark, source_dir, "order_changes", order_audit_rows, ORDER_AUDIT_SCHEMA,
                       log_dir, checkpoint_dir, max_files_per_trigger, available_now)


def stream_administration_audit(spark: SparkSession, source_dir: str, log_dir: str, checkpoint_dir: str,
                                max_files_per_trigger: int | None = None, available_now: bool = True) -> DataFrame:
    """Keep the medication log from the administration change stream; each seq is logged once."""
    return _stream_log(spark, source_dir, "administration_changes", administration_log_rows,
                       ADMINISTRATION_LOG_SCHEMA, log_dir, checkpoint_dir, max_files_per_trigger, available_now)


HOURLY_SCHEMA = T.StructType([
    T.StructField("hour", T.TimestampNTZType()), T.StructField("op", T.StringType()),
    T.StructField("changes", LONG), T.StructField("total_after", TOTAL),
])
COUNTED_SCHEMA = T.StructType([
    T.StructField("seq", LONG), T.StructField("hour", T.TimestampNTZType()), T.StructField("op", T.StringType()),
    T.StructField("total", TOTAL),
])


def stream_changes_per_hour(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                            max_files_per_trigger: int | None = None, available_now: bool = True) -> DataFrame:
    """Distinct order changes and summed after-totals per event-time hour and operation.

    Each micro-batch commits which changes it counts, then their sums per hour and operation. The
    result adds up the sums of all micro-batches, so a change of any lateness counts in its own hour.
    """
    changes = _source(spark, source_dir, SCHEMAS["order_changes"], max_files_per_trigger).select(
        "seq", truncate_time("changed_at", "hour").alias("hour"), "op", F.col("after.total").cast(TOTAL).alias("total"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        counted = f"{out_dir}/counted"
        path = commit_batch(unseen(batch, counted, batch_id, COUNTED_SCHEMA), counted, batch_id, COUNTED_SCHEMA)
        sums = batch.sparkSession.read.schema(COUNTED_SCHEMA).parquet(path).groupBy("hour", "op").agg(
            F.count("*").alias("changes"), F.sum("total").cast(TOTAL).alias("total_after"))
        commit_batch(sums, f"{out_dir}/sums", batch_id, HOURLY_SCHEMA)

    _run(changes, checkpoint_dir, handle, available_now)
    return read_committed(spark, f"{out_dir}/sums", HOURLY_SCHEMA).groupBy("hour", "op").agg(
        F.sum("changes").alias("changes"), F.sum("total_after").cast(TOTAL).alias("total_after"))


def _upsert_schema(feed: str, key: str) -> T.StructType:
    image = SCHEMAS[feed]["after"].dataType
    return T.StructType([T.StructField(key, LONG), T.StructField("seq", LONG),
                         T.StructField("op", T.StringType()), T.StructField("after", image)])


def stream_snapshot(spark: SparkSession, snapshot: DataFrame, source_dir: str, feed: str, key: str,
                    upsert_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = None,
                    available_now: bool = True, compact_every: int | None = 100) -> DataFrame:
    """Keep ``snapshot`` current from a change stream.

    Each micro-batch commits the newest change per key it carries (its upserts) below
    ``upsert_dir``/upserts. Every ``compact_every`` micro-batches the upserts committed so
    far are compacted into a new version below ``upsert_dir``/versions: the newest change per
    key, deletes included, so reading never combines more than one version and that many
    batches. The current snapshot is the starting snapshot without the changed keys, plus
    the non-DELETE after images of the largest seq per key; a change that arrives before a
    smaller seq still wins, and a replayed micro-batch changes nothing.
    """
    changes = _source(spark, source_dir, SCHEMAS[feed], max_files_per_trigger)
    schema = _upsert_schema(feed, key)

    def handle(batch: DataFrame, batch_id: int) -> None:
        last = batch.groupBy(key).agg(F.max(F.struct("seq", "op", "after")).alias("_l"))
        commit_batch(last.select(key, "_l.seq", "_l.op", "_l.after"), f"{upsert_dir}/upserts", batch_id, schema)
        if compact_every and (batch_id + 1) % compact_every == 0:
            commit_batch(latest_changes(spark, upsert_dir, feed, key, upto=batch_id),
                         f"{upsert_dir}/versions", batch_id, schema)

    _run(changes, checkpoint_dir, handle, available_now)
    return current_snapshot(spark, snapshot, upsert_dir, feed, key)


def latest_changes(spark: SparkSession, upsert_dir: str, feed: str, key: str,
                   upto: int | None = None) -> DataFrame:
    """The newest committed change per key (``key, seq, op, after``), deletes included.

    Starts from the newest compacted version and adds the upserts committed after it, up to
    batch ``upto`` when given.
    """
    from ledgerflow.streaming.commits import committed_batches
    schema = _upsert_schema(feed, key)
    versions = [v for v in committed_batches(spark, f"{upsert_dir}/versions") if upto is None or v[0] <= upto]
    parts = []
    version_id = -1
    if versions:
        version_id, path = versions[-1]
        parts.append(spark.read.schema(schema).parquet(path))
    ups = read_committed(spark, f"{upsert_dir}/upserts", schema, with_batch=True).filter(
        F.col("batch_id") > version_id)
    if upto is not None:
        ups = ups.filter(F.col("batch_id") <= upto)
    parts.append(ups.drop("batch_id"))
    allc = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return allc.groupBy(key).agg(F.max(F.struct("seq", "op", "after")).alias("_l")).select(
        key, "_l.seq", "_l.op", "_l.after")


def current_snapshot(spark: SparkSession, snapshot: DataFrame, upsert_dir: str, feed: str, key: str) -> DataFrame:
    """The starting snapshot with every committed change applied (largest seq per key wins)."""
    latest = latest_changes(spark, upsert_dir, feed, key)
    columns = [c for c in snapshot.columns if c != key]
    kept = snapshot.distinct().join(latest.select(key), key, "left_anti")
    upserts = latest.filter(F.col("op") != DELETE).select(key, *[F.col("after")[c].alias(c) for c in columns])
    return kept.unionByName(upserts)


# Bed occupancy: per-bed state machine over claims and releases.

BED_OUTPUT_SCHEMA = "admission_id bigint, accepted boolean, error_code int"
DAY = 86_400_000_000  # microseconds


def _replay(events: list[tuple[int, int, int]], occupant: int | None) -> tuple[dict[int, bool], int | None]:
    """(verdict of each claim, occupant at the end) of events (time, 0 release or 1 claim, stay)."""
    verdicts = {}
    for _, claim, stay in events:
        if claim:
            verdicts[stay] = occupant is None
            occupant = stay if occupant is None else occupant
        elif occupant == stay:
            occupant = None
    return verdicts, occupant


class BedOccupancy(StatefulProcessor):
    """The occupant of one bed at the end of each day that has events, and those days' events.

    New events are replayed from the start of their day, from the occupant that the day before left.
    The replay goes on to later days only while their first occupant differs from before, so an event
    that arrives late reads the days that it can affect and no others.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.days = handle.getMapState(
            "days", "day bigint", "times array<bigint>, claims array<int>, stays array<bigint>, occupant bigint")
        self.known = handle.getValueState("known", "days array<bigint>")  # in ascending order

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        arrived: dict[int, set] = {}
        for part in rows:
            for event in zip(part["t"].tolist(), part["kind"].tolist(), part["sid"].tolist(), strict=True):
                arrived.setdefault(event[0] // DAY, set()).add(event)
        known = list(self.known.get()[0]) if self.known.exists() else []
        days = sorted({*known, *arrived})
        at = days.index(min(arrived))
        occupant = self.days.getValue((days[at - 1],))[3] if at else None
        verdicts: dict[int, bool] = {}
        last = max(arrived)
        for day in days[at:]:
            stored = self.days.getValue((day,)) if self.days.containsKey((day,)) else ([], [], [], None)
            events = sorted({*zip(*stored[:3], strict=True), *arrived.get(day, ())})
            found, occupant = _replay(events, occupant)
            verdicts |= found
            if day in arrived or occupant != stored[3]:
                times, claims, stays = (list(x) for x in zip(*events, strict=True))
                self.days.updateValue((day,), (times, claims, stays, occupant))
            if day >= last and occupant == stored[3] and day in known:
                break
        if len(days) > len(known):
            self.known.update((days,))
        yield pd.DataFrame({
            "admission_id": pd.Series(list(verdicts), dtype="int64"),
            "accepted": pd.Series(list(verdicts.values()), dtype="bool"),
            "error_code": pd.array([None if ok else BED_OCCUPIED for ok in verdicts.values()], dtype="Int32")})

    def close(self) -> None:
        pass


def _ship_by_value() -> None:
    """Send this module's state function to Python workers by value.

    Workers then need only pandas and PySpark, not this package on their path.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _micros(c: str):
    """Microseconds since 1970-01-01 of a zone-free timestamp, independent of the session zone."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col(c))


VERDICT_BATCH_SCHEMA = T.StructType([
    T.StructField("admission_id", LONG), T.StructField("accepted", T.BooleanType()),
    T.StructField("error_code", T.IntegerType()),
])


def stream_bed_occupancy(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                         max_files_per_trigger: int | None = None, available_now: bool = True) -> DataFrame:
    """Track each bed's occupant from a stream of admissions turned into claims and releases.

    Returns the newest verdict of every stay with a bed across the committed micro-batches.
    """
    _use_rocksdb(spark)
    stays = (_source(spark, source_dir, SCHEMAS["admissions"], max_files_per_trigger)
             .filter(F.col("room_id").isNotNull() & F.col("bed_id").isNotNull()))
    micros = _micros
    events = stays.select(
        "room_id", "bed_id", F.col("admission_id").alias("sid"),
        F.explode(F.array(
            F.struct(micros("admitted_at").alias("t"), F.lit(1).alias("kind")),
            F.when(F.col("left_at").isNotNull(), F.struct(micros("left_at").alias("t"), F.lit(0).alias("kind"))),
        )).alias("e")).filter(F.col("e").isNotNull()).select("room_id", "bed_id", "sid", "e.t", "e.kind")
    _ship_by_value()
    verdicts = events.groupBy("room_id", "bed_id").transformWithStateInPandas(
        BedOccupancy(), BED_OUTPUT_SCHEMA, outputMode="update", timeMode="none")

    def handle(batch: DataFrame, batch_id: int) -> None:
        commit_batch(batch, out_dir, batch_id, VERDICT_BATCH_SCHEMA)

    _run(verdicts, checkpoint_dir, handle, available_now, output_mode="update")
    committed = read_committed(spark, out_dir, VERDICT_BATCH_SCHEMA, with_batch=True)
    newest = committed.groupBy("admission_id").agg(
        F.max_by(F.struct("accepted", "error_code"), "batch_id").alias("v"))
    return newest.select("admission_id", "v.accepted", "v.error_code")
