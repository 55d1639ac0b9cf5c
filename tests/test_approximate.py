"""Approximate distinct counts and quantiles stay within their stated error of the exact values."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerflow.plans import hospital, sales

from conftest import duck


def test_distinct_customers_within_five_percent(spark, sf01):
    got = {(r[0], r[1]): (r[2], r[3]) for r in sales.approx_distinct_customers_by_seller(spark, sf01).collect()}
    exact = duck(sf01).execute("""
        SELECT seller_id, year(ordered_at), count(DISTINCT customer_id), count(DISTINCT order_id)
        FROM sales_orders GROUP BY ALL""").fetchall()
    assert len(got) == len(exact)
    for seller, year, customers, orders in exact:
        est, n = got[(seller, year)]
        assert n == orders
        assert abs(est - customers) <= 0.05 * customers


def test_distinct_customers_of_sellers_of_any_size(spark, capsys):
    year = F.lit("2023-05-01 00:00:00").cast("timestamp_ntz").alias("ordered_at")
    few = spark.range(3000).select(F.col("id").alias("order_id"), (F.col("id") % 1500).alias("seller_id"),
                                   F.when(F.col("id") % 1500 > 0, F.col("id")).alias("customer_id"), year)
    many = spark.range(10_000, 70_000).select(F.col("id").alias("order_id"), F.lit(None).cast("long").alias("seller_id"),
                                              (F.col("id") % 40_000).alias("customer_id"), year)
    found = sales.distinct_customers_by_seller_year(few.union(many).union(few))
    got = {r.seller_id: (r.customers, r.orders) for r in found.collect()}
    assert abs(got[None][0] - 40_000) <= 2_000 and got.pop(None)[1] == 60_000
    assert got == {0: (0, 2)} | {i: (2, 2) for i in range(1, 1500)}
    found.explain()
    # Sketches that grow with their content are kept as objects; fixed-size ones take the same room for each seller.
    assert "ObjectHashAggregate" in capsys.readouterr().out


def test_distinct_patients_within_five_percent(spark, odd):
    got = {r[0]: r[1] for r in hospital.approx_distinct_patients_by_reason(spark, odd).collect()}
    exact = duck(odd).execute(
        "SELECT reason, count(DISTINCT patient_id) FROM admissions GROUP BY reason").fetchall()
    assert len(got) == len(exact)
    for reason, n in exact:
        assert abs(got[reason] - n) <= 0.05 * n


def test_stay_quantiles_within_one_percent_of_rank(spark, sf01):
    got = {r[0]: r for r in hospital.approx_stay_quantiles_by_reason(spark, sf01).collect()}
    rows = duck(sf01).execute("""
        SELECT reason, list_sort(list(CAST(trunc((epoch_us(discharged_at) - epoch_us(admitted_at))
                                               / 86400000000.0) AS BIGINT)))
        FROM (SELECT DISTINCT * FROM admissions) WHERE discharged_at IS NOT NULL GROUP BY reason""").fetchall()
    assert len(got) == len(rows)
    for reason, days in rows:
        n = len(days)
        r = got[reason]
        assert r["stays"] == n
        for q, value in ((0.5, r["p50_days"]), (0.9, r["p90_days"])):
            lo = next(i for i, d in enumerate(days) if d == value)
            hi = max(i for i, d in enumerate(days) if d == value)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1
