"""Properties: partitions of verdicts, bills equal their parts, re-runs are idempotent,
chunked prefixes equal plain windows, and results do not depend on partitioning."""

from __future__ import annotations

import tempfile

import pytest

from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerflow.operators.ordering import exclusive_prefix_sum, number_rows, running_total
from ledgerflow.plans import auditing, billing
from ledgerflow.sources.tables import read_table

from conftest import assert_same_rows, spark_rows


def fresh():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_bill_equals_its_parts(spark, sf01):
    h = billing.hospital_tables(spark, sf01)
    bills = billing.bill_rows(h)
    bad = bills.filter(F.col("total").isNotNull() & (
        F.col("total") != F.col("room_charge") + F.col("physician_charge")
        + F.col("medication_charge") + F.col("exam_charge")))
    assert bad.count() == 0
    assert bills.filter(F.col("error_code").isNotNull() & F.col("total").isNotNull()).count() == 0
    assert bills.count() == h["admissions"].count()


def test_last_running_total_is_the_exam_total(spark, sf01):
    h = billing.hospital_tables(spark, sf01)
    last = (billing.exam_statement_rows(h).groupBy("admission_id")
            .agg(F.max_by("running_total", "line_no").alias("last"), F.max("line_no").alias("n")))
    totals = billing.exam_charge_rows(h)
    j = last.join(totals, "admission_id")
    assert j.filter(~F.col("last").eqNullSafe(F.col("exam_charge"))).count() == 0
    assert j.filter(F.col("n") != F.col("exam_count")).count() == 0


def test_audit_log_rerun_appends_nothing_and_ids_continue(spark, sf01):
    log = fresh() + "/log"
    changes = read_table(spark, sf01, "order_changes")
    first_half = changes.filter(F.col("seq") < 11000)
    a = auditing.append_order_audit(spark, first_half, log).count()
    b = auditing.append_order_audit(spark, changes, log)
    again = auditing.append_order_audit(spark, changes, log)
    assert again.count() == b.count() > a
    ids = [r[0] for r in b.orderBy("seq").select("log_id").collect()]
    assert ids == list(range(1, len(ids) + 1))


def test_snapshot_merge_is_repeatable_and_writes_new_locations(spark, sf01):
    one = auditing.order_snapshot_merge(spark, sf01, fresh() + "/s")
    two = auditing.order_snapshot_merge(spark, sf01, fresh() + "/s")
    assert_same_rows(spark_rows(one), spark_rows(two), "merge")
    assert one.groupBy("order_id").count().filter("count > 1").count() == 0


def test_chunked_numbering_equals_row_number(spark):
    df = spark.range(-50, 400, 3).withColumnRenamed("id", "k")
    got = number_rows(df, "k", "n", start=10, width=7)
    want = df.withColumn("n", F.row_number().over(Window.orderBy("k")) + 9)
    assert_same_rows(spark_rows(got.select("k", "n")), spark_rows(want.select("k", "n")), "numbering")
    w = df.withColumn("w", (F.col("k") % 5).cast("bigint"))
    got = exclusive_prefix_sum(w, "k", "w", "p", width=11)
    want = w.withColumn("p", F.coalesce(F.sum("w").over(
        Window.orderBy("k").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    assert_same_rows(spark_rows(got.select("k", "p")), spark_rows(want.select("k", "p")), "prefix sum")


def test_chunked_running_total_equals_window(spark):
    df = (spark.range(0, 500).select(
        (F.col("id") % 7).alias("g"), F.col("id").alias("i"),
        F.when(F.col("id") % 97 == 0, None).otherwise(F.col("id") % 13).cast("decimal(11,2)").alias("v"),
        (F.col("id") / 10).cast("int").alias("c")))
    got = running_total(df, ["g"], [F.col("i")], "v", F.col("c"), "rt", "ln")
    w = Window.partitionBy("g").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    want = df.select("g", "i", F.row_number().over(Window.partitionBy("g").orderBy("i")).alias("ln"),
                     F.when(F.count_if(F.col("v").isNull()).over(w) == 0, F.sum("v").over(w)).alias("rt"))
    assert_same_rows(spark_rows(got.select("g", "i", "ln", "rt")), spark_rows(want), "running total")


def test_running_total_keeps_listed_groups(spark):
    """Unlisted groups and rows without a group drop out; equal rows and null values count."""
    df = spark.createDataFrame([(1, 1, 5), (1, 2, None), (1, 3, 2), (2, 1, 4), (2, 1, 4), (3, 1, 9), (None, 1, 7)],
                               "g bigint, i int, v int")
    groups = spark.createDataFrame([(1,), (2,), (4,), (None,)], "g bigint")
    got = running_total(df, ["g"], [F.col("i")], "v", F.col("i"), "rt", "ln", groups)
    want = [(1, 1, 5, 1, 5), (1, 2, None, 2, None), (1, 3, 2, 3, None), (2, 1, 4, 1, 4), (2, 1, 4, 2, 8)]
    assert_same_rows([tuple(r) for r in got.select("g", "i", "v", "ln", "rt").collect()], want, "listed groups")


def test_running_total_sorts_rows_once(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        df = spark.createDataFrame([(1, 2, 3, 4)], "g bigint, i int, v int, c int")
        plan = running_total(df, ["g"], [F.col("i")], "v", F.col("c"))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("Sort [") == 3, plan  # the rows, and the chunks' sums for their window and for the join


def test_single_stay_bill_equals_its_row_in_all_bills(spark, sf01):
    everyone = billing.bill_rows(billing.hospital_tables(spark, sf01))
    ids = [r[0] for r in everyone.filter("error_code IS NULL").orderBy("admission_id").limit(2).collect()]
    ids += [r[0] for r in everyone.filter("error_code IS NOT NULL").orderBy("admission_id").limit(1).collect()]
    for i in ids:
        one = billing.admission_bill(spark, sf01, fresh() + "/bill", admission_id=i)
        assert_same_rows(spark_rows(one), spark_rows(everyone.filter(F.col("admission_id") == i)), str(i))
        text = billing.render_admission_bill(spark, sf01, admission_id=i)
        numbers = sorted(r[0] for r in text.select("line_no").collect())
        assert numbers == list(range(1, len(numbers) + 1))


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "America/Santiago"])
def test_times_that_a_zone_skips_stay_as_they_are(spark, zone):
    import datetime as dt

    from ledgerflow.functions.expressions import format_timestamp, truncate_time
    from ledgerflow.operators.intervals import overlapping_stays
    # Clocks jump over 02:00 in New York and over midnight in Santiago on these days.
    times = [dt.datetime(2023, 3, 12, 2, 30, 15, 123456), dt.datetime(2023, 9, 3, 0, 10, 5)]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = spark.createDataFrame([(t,) for t in times], "t timestamp_ntz").select(
            truncate_time("t", "second"), truncate_time("t", "hour"), format_timestamp("t")).collect()
        assert [tuple(r) for r in rows] == [
            (t.replace(microsecond=0), t.replace(minute=0, second=0, microsecond=0), t.strftime("%d-%m-%Y %H:%M:%S"))
            for t in times]
        stays = spark.createDataFrame(
            [(1, 1, 1, times[1], None), (2, 1, 1, times[1] + dt.timedelta(days=1), None)],
            "admission_id long, room_id long, bed_id long, admitted_at timestamp_ntz, left_at timestamp_ntz")
        assert overlapping_stays(stays).count() == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_widely_spaced_keys_are_numbered_in_order(spark):
    keys = [(i * 3_600_000_000 - 10**12,) for i in range(3000)]
    rows = number_rows(spark.createDataFrame(keys, "k long"), "k", "n").collect()
    assert sorted((r.k, r.n) for r in rows) == [(k, i + 1) for i, (k,) in enumerate(keys)]


def test_amounts_too_large_for_their_column_are_reported(spark, tmp_path):
    from decimal import Decimal

    from ledgerflow.functions.expressions import format_money
    from ledgerflow.plans.quality import order_constraint_report
    row = "1L order_id, now() ordered_at, 'x' address, 'ABERTO' status, 1bd discount, 1bd freight"
    orders = spark.sql(f"SELECT CAST('90071992547.93' AS decimal(13,2)) total, {row}".replace("1L order_id", "1L AS order_id"))
    orders.write.parquet(str(tmp_path / "sales_orders.parquet"))
    assert [tuple(r) for r in order_constraint_report(spark, str(tmp_path)).collect()] == [(1, "total", "precision")]
    money = spark.createDataFrame([(Decimal("90071992547409.93"),)], "m decimal(18,2)").select(format_money("m"))
    assert money.first()[0] == "R$ 90.071.992.547.409,93"


def test_commission_keeps_all_digits_and_default_bounds(spark):
    from decimal import Decimal

    from ledgerflow.plans.sales import percentage
    share = spark.range(1).select(percentage("3.33335") * Decimal("900000.00") / 100).first()[0]
    assert share == Decimal("30000.15")


def test_sql_commission_refuses_bad_arguments(spark, sf01):
    from ledgerflow.plans.sql_functions import register_sql_functions
    register_sql_functions(spark, sf01)
    year = "TIMESTAMP_NTZ'2023-01-01', TIMESTAMP_NTZ'2023-12-31'"
    for args, code in ((f"{year}, 101", "-20025"), (f"{year}, -1", "-20025"),
                       ("TIMESTAMP_NTZ'2023-12-31', TIMESTAMP_NTZ'2023-01-01', 5", "-20030")):
        with pytest.raises(Exception, match=code):
            spark.sql(f"SELECT seller_net(employee_id, {args}) FROM lf_staff").collect()
    spark.sql("SELECT seller_net(1, NULL, NULL, 5)").collect()


def test_ranges_cover_each_day_once_and_meet_there(spark):
    from pyspark.sql import functions as F

    from ledgerflow.operators.intervals import covering_ranges, ranges_around
    spans = [(a, b) for a in range(-9, 9) for b in range(a, 12)]
    rows = spark.createDataFrame(spans, "a int, b int").select("a", "b", covering_ranges(F.col("a"), F.col("b"), 5).alias("r"))
    for row in rows.collect():
        days = [day for level, part in row.r for day in range(part << level, part + 1 << level)]
        assert sorted(days) == list(range(row.a, row.b + 1)) and len(row.r) <= 10
    around = spark.range(1).select(ranges_around(F.lit(-3), 2)).first()[0]
    assert [tuple(r) for r in around] == [(0, -3), (1, -2), (2, -1)]


def test_long_stays_overlap_and_are_counted(spark):
    import datetime as dt

    from ledgerflow.operators.intervals import occupancy_changes, overlapping_stays
    start = dt.datetime(2000, 1, 1, 12)
    # Made-up stays: one open for decades, one of 9 years, and two short ones that touch.
    stays = spark.createDataFrame([
        (1, 1, 1, start, None), (2, 1, 1, start + dt.timedelta(days=900), start + dt.timedelta(days=4200)),
        (3, 1, 1, start + dt.timedelta(days=9000), start + dt.timedelta(days=9001)),
        (4, 1, 1, start + dt.timedelta(days=9001), start + dt.timedelta(days=9001, hours=2))],
        "admission_id long, room_id long, bed_id long, admitted_at timestamp_ntz, left_at timestamp_ntz")
    pairs = {tuple(r)[:2] for r in overlapping_stays(stays).collect()}
    assert pairs == {(1, 2), (1, 3), (1, 4)}
    changes = occupancy_changes(stays, "2000-01-01", "2030-12-31").orderBy("day").collect()
    assert [(r.stays, r.beds) for r in changes] == [(1, 1), (1, 0), (-1, 0), (1, 0), (-1, 0), (-1, -1)]
