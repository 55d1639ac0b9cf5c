"""Expression traps: day counts, NULL text, LIKE escapes, status words, rounding, formats."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerflow.functions import expressions as X
from ledgerflow.operators.rules import PCT_OUT_OF_RANGE, PERIOD_REVERSED, RuleViolation
from ledgerflow.plans.sales import check_commission_args


def one(spark, col):
    return spark.range(1).select(col.alias("v")).first()["v"]


def test_whole_days_are_elapsed_24_hour_periods(spark):
    a, b = X.ts("2020-01-01 23:00:00"), X.ts("2020-01-03 01:00:00")
    assert one(spark, X.whole_days(a, b)) == 1
    assert one(spark, X.whole_days(b, a)) == -1
    assert one(spark, X.whole_days(X.ts("2020-01-01 00:00:00"), X.ts("2020-01-02 23:00:00"))) == 1
    assert one(spark, X.whole_days(X.ts("2020-01-01 00:00:00"), X.ts("2020-01-01 05:00:00"))) == 0


def test_concat_treats_null_as_empty(spark):
    assert one(spark, X.concat_text(F.lit("a"), F.lit(None).cast("string"), F.lit("b"))) == "ab"


def test_contains_text_keeps_wildcards_and_literal_backslash(spark):
    df = spark.createDataFrame([("Mercado X",), ("a\\b",), ("MERCADINHO",), (None,)], "name string")
    def got(t):
        return sorted(r[0] for r in df.filter(X.contains_text("name", t)).collect())
    assert got("mercado") == ["Mercado X"]
    assert got("merc_d") == ["MERCADINHO", "Mercado X"]
    assert got("\\") == ["a\\b"]
    assert got(None) == ["MERCADINHO", "Mercado X", "a\\b"]


def test_not_cancelled_trims_trailing_blanks_only(spark):
    df = spark.createDataFrame([("CANCELADO      ",), ("cancelado",), (" CANCELADO",), (None,), ("ENTREGUE",)],
                               "status string")
    kept = sorted(r[0] for r in df.filter(X.not_cancelled("status")).collect())
    assert kept == [" CANCELADO", "ENTREGUE", "cancelado"]


def test_rounding_is_half_away_from_zero(spark):
    assert one(spark, X.round_money(F.lit(Decimal("2.345")).cast("decimal(12,3)"))) == Decimal("2.35")
    assert one(spark, X.round_money(F.lit(Decimal("-2.345")).cast("decimal(12,3)"))) == Decimal("-2.35")


def test_multiply_before_divide(spark):
    cost, dose, dosage = (F.lit(Decimal(v)).cast("decimal(11,2)") for v in ("1.00", "1.50", "3.00"))
    assert one(spark, X.round_money(F.try_divide(cost * dose, dosage))) == Decimal("0.50")


def test_money_text(spark):
    assert one(spark, X.format_money(F.lit(Decimal("1234.5")))) == "R$ 1.234,50"


def test_default_period():
    now = dt.datetime(2024, 6, 1, 12, 0)
    assert X.default_period(None, "2024-01-01", now) == (now - dt.timedelta(days=30), now)
    assert X.default_period("2023-01-01", "2023-12-31", now) == (dt.datetime(2023, 1, 1), dt.datetime(2023, 12, 31))


def test_commission_argument_checks():
    with pytest.raises(RuleViolation) as e:
        check_commission_args(101, dt.datetime(2023, 1, 1), dt.datetime(2023, 2, 1))
    assert e.value.code == PCT_OUT_OF_RANGE
    with pytest.raises(RuleViolation) as e:
        check_commission_args(None, dt.datetime(2023, 1, 1), dt.datetime(2023, 2, 1))
    assert e.value.code == PCT_OUT_OF_RANGE
    with pytest.raises(RuleViolation) as e:
        check_commission_args(5, dt.datetime(2023, 2, 1), dt.datetime(2023, 1, 1))
    assert e.value.code == PERIOD_REVERSED
