"""Randomised checks against brute force: bed replay, chunked numbering and running totals."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerflow.operators.ordering import exclusive_prefix_max, number_rows, running_total

from conftest import assert_same_rows, norm, spark_rows

T0 = dt.datetime(2024, 1, 1)
SLOW = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

stay = st.tuples(st.integers(0, 40), st.one_of(st.none(), st.integers(-5, 40)), st.integers(1, 3),
                 st.booleans())


@SLOW
@given(st.lists(st.integers(-10**6, 10**6), min_size=1, max_size=60, unique=True), st.integers(1, 50))
def test_numbering_and_prefix_max(spark, keys, width):
    df = spark.createDataFrame([(k, k * 7 % 13) for k in keys], "k long, v long")
    got = number_rows(df, "k", "n", start=1, width=width)
    want = sorted(keys)
    assert sorted((r.k, r.n) for r in got.collect()) == [(k, i + 1) for i, k in enumerate(want)]
    pm = {r.k: r.m for r in exclusive_prefix_max(df, "k", "v", "m", width=width).collect()}
    best = None
    for k in want:
        assert pm[k] == best
        v = k * 7 % 13
        best = v if best is None else max(best, v)


@SLOW
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 30), st.one_of(st.none(), st.integers(-50, 50))),
                min_size=1, max_size=60))
def test_running_total_matches_window(spark, data):
    df = spark.createDataFrame([(g, i, c, None if v is None else Decimal(v)) for i, (g, c, v) in enumerate(data)],
                               "g int, i long, c int, v decimal(11,2)")
    chunk = (F.col("i") / 5).cast("int")
    got = running_total(df, ["g"], [F.col("i")], "v", chunk, "rt", "ln")
    w = Window.partitionBy("g").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    want = df.select("g", "i", F.row_number().over(Window.partitionBy("g").orderBy("i")).alias("ln"),
                     F.when(F.count_if(F.col("v").isNull()).over(w) == 0, F.sum("v").over(w)).alias("rt"))
    assert_same_rows(spark_rows(got.select("g", "i", "ln", "rt")), spark_rows(want), "running total")
    assert norm(1) == norm(Decimal("1.00"))
