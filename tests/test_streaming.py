"""Streams equal their batch counterparts across micro-batches, copies and a restart."""

from __future__ import annotations

import os
import random
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F
from ledgerflow.plans.reference_sql import reference_sql
from ledgerflow.sources.tables import read_table
from ledgerflow.streaming import jobs

from conftest import assert_same_rows, duck, duck_rows, spark_rows

SQL = reference_sql()


def land(df, landing, parts, key):
    """Write ``df`` into ``landing`` as ``parts`` files of ascending ``key``; return the writers."""
    bounds = df.approxQuantile(key, [i / parts for i in range(1, parts)], 0.0)
    slices, lo = [], None
    for hi in bounds + [None]:
        cond = F.lit(True)
        if lo is not None:
            cond &= F.col(key) > lo
        if hi is not None:
            cond &= F.col(key) <= hi
        slices.append(df.filter(cond))
        lo = hi
    return [lambda s=s: s.coalesce(1).write.mode("append").parquet(landing) for s in slices]


def run_twice(writers, run):
    """Land half the files, run, land the rest plus a repeated first file, run again."""
    half = len(writers) // 2
    for w in writers[:half]:
        w()
    run()
    for w in writers[half:]:
        w()
    writers[0]()
    return run()


@pytest.fixture()
def base():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(params=["sf01", "odd"])
def data(request):
    return request.getfixturevalue(request.param)


def test_audit_stream_logs_each_seq_once(spark, data, base):
    sf01 = data
    feed = read_table(spark, sf01, "order_changes")
    writers = land(feed, f"{base}/in", 4, "seq")
    log = run_twice(writers, lambda: jobs.stream_order_audit(spark, f"{base}/in", f"{base}/log", f"{base}/cp", max_files_per_trigger=1))
    batch = duck_rows(duck(sf01), SQL["order_audit_log"].replace("row_number() OVER (ORDER BY seq)", "0"))
    got = spark_rows(log.withColumn("log_id", F.lit(0)))
    assert_same_rows(got, batch, "order audit stream")
    ids = log.orderBy("seq").select("log_id").collect()
    values = [r[0] for r in ids]
    assert len(set(values)) == len(values) and all(v > 0 for v in values)
    assert values == sorted(values)


def test_administration_audit_stream(spark, data, base):
    sf01 = data
    feed = read_table(spark, sf01, "administration_changes")
    writers = land(feed, f"{base}/in", 3, "seq")
    log = run_twice(writers, lambda: jobs.stream_administration_audit(
        spark, f"{base}/in", f"{base}/log", f"{base}/cp", max_files_per_trigger=1))
    batch = duck_rows(duck(sf01), SQL["administration_audit_log"].replace("row_number() OVER (ORDER BY seq)", "0"))
    assert_same_rows(spark_rows(log.withColumn("log_id", F.lit(0))), batch, "administration audit stream")


def test_hourly_counts_stream(spark, data, base):
    sf01 = data
    feed = read_table(spark, sf01, "order_changes")
    writers = land(feed, f"{base}/in", 4, "seq")
    out = run_twice(writers, lambda: jobs.stream_changes_per_hour(spark, f"{base}/in", f"{base}/out", f"{base}/cp", max_files_per_trigger=1))
    assert_same_rows(spark_rows(out), duck_rows(duck(sf01), SQL["order_changes_per_hour_stream"]), "hourly stream")


def test_snapshot_stream_in_any_arrival_order(spark, data, base):
    sf01 = data
    feed = read_table(spark, sf01, "order_changes")
    snapshot = read_table(spark, sf01, "sales_orders")
    # Newest changes land first, so larger seqs arrive before smaller ones.
    writers = list(reversed(land(feed, f"{base}/in", 4, "seq")))
    out = run_twice(writers, lambda: jobs.stream_snapshot(
        spark, snapshot, f"{base}/in", "order_changes", "order_id", f"{base}/ups", f"{base}/cp", max_files_per_trigger=1,
        compact_every=2))
    assert_same_rows(spark_rows(out), duck_rows(duck(sf01), SQL["order_snapshot_merge"]), "snapshot stream")


def test_snapshot_stream_versions(spark, sf01, base):
    feed = read_table(spark, sf01, "administration_changes")
    snapshot = read_table(spark, sf01, "administrations")
    writers = land(feed, f"{base}/in", 5, "seq")
    out = run_twice(writers, lambda: jobs.stream_snapshot(
        spark, snapshot, f"{base}/in", "administration_changes", "administration_id", f"{base}/ups",
        f"{base}/cp", max_files_per_trigger=1, compact_every=2))
    from ledgerflow.streaming.commits import committed_batches
    assert len(committed_batches(spark, f"{base}/ups/versions")) >= 2
    assert_same_rows(spark_rows(out), duck_rows(duck(sf01), SQL["administration_snapshot_merge"]), "versions")


class Days(dict):
    """Stands in for a map state and notes which days are read."""

    def __init__(self):
        super().__init__()
        self.read = set()

    def containsKey(self, key):
        return key in self

    def getValue(self, key):
        self.read.add(key[0])
        return self[key]

    def updateValue(self, key, value):
        self[key] = value


class Known:
    def __init__(self):
        self.value = None

    def exists(self):
        return self.value is not None

    def get(self):
        return self.value

    def update(self, value):
        self.value = value


def test_late_bed_events_replay_few_days():
    rng = random.Random(1)
    events = []  # made-up claims and releases of one bed over 60 days
    for stay in range(400):
        start = rng.randrange(60 * 24)
        events.append((start, 1, stay))
        if rng.random() < 0.9:
            events.append((start + rng.randint(-2, 50), 0, stay))
    hour = jobs.DAY // 24
    events = [(t * hour, kind, stay) for t, kind, stay in events]
    bed = jobs.BedOccupancy()
    bed.days, bed.known, found = Days(), Known(), {}

    def arrive(batch):
        bed.days.read.clear()
        frame = pd.DataFrame(batch, columns=["t", "kind", "sid"])
        for out in bed.handleInputRows(None, iter([frame]), None):
            found.update(zip(out["admission_id"], out["accepted"], strict=True))

    order = rng.sample(events, len(events))
    for i in range(0, len(order), 40):
        arrive(order[i:i + 40])
        assert found == jobs._replay(sorted(order[:i + 40]), None)[0]
    arrive([(59 * 24 * hour, 1, 1000)])
    assert min(bed.days.read) >= 58
    arrive(order[:5] + order[:5])  # copies change nothing
    late = {**found}
    arrive([(hour, 0, 2000)])  # a release by a stay that holds nothing
    assert found == late and max(bed.days.read) <= 2
