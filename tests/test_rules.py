"""Hand-made cases for each rule: what passes, what is rejected, and with which code."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from ledgerflow.operators.rules import RuleViolation

T0 = dt.datetime(2024, 1, 1)


def image(customer, seller, total, discount):
    return (customer, seller, T0, Decimal(total) if total else None, Decimal(discount) if discount else None,
            Decimal("0"), "addr", "ABERTO")


def test_enforce_rules_policies(spark):
    from pyspark.sql import functions as F
    from ledgerflow.operators.rules import Rule, enforce_rules
    df = spark.createDataFrame([(1, "INSERT", 5), (2, "UPDATE", 50), (3, "INSERT", 50), (4, "DELETE", 99)],
                               "seq long, op string, v int")
    rules = [Rule("too_big", ("INSERT", "UPDATE"), F.when(F.col("v") > 10, F.lit(-1))),
             Rule("insert_only", ("INSERT",), F.when(F.col("v") > 40, F.lit(-2)))]
    ok, bad = enforce_rules(df, rules, "quarantine")
    assert sorted(r.seq for r in ok.collect()) == [1, 4]
    assert {r.seq: list(r.violations) for r in bad.collect()} == {2: ["too_big"], 3: ["too_big", "insert_only"]}
    with pytest.raises(RuleViolation) as e:
        enforce_rules(df, rules, "abort")
    assert e.value.code == -1 and "seq 2" in str(e.value)
    assert enforce_rules(df.filter("seq IN (1, 4)"), rules, "abort").count() == 2


def test_insert_update_delete_emit_changes(spark):
    from pyspark.sql import functions as F
    from ledgerflow.operators.changes import apply_changes, delete_rows, insert_rows, update_rows
    table = spark.createDataFrame([(1, "a", 10), (2, "b", None)], "id long, name string, n int")
    rows = spark.createDataFrame([(3, "c", 30)], "id long, name string, n int")
    snap, ins = insert_rows(table, rows, "id", F.lit(100), F.lit(None).cast("timestamp_ntz"))
    assert sorted(r.id for r in snap.collect()) == [1, 2, 3]
    assert [(r.op, r.before, r.after.name) for r in ins.collect()] == [("INSERT", None, "c")]
    snap2, upd = update_rows(snap, "id", F.col("n") >= 10, {"n": F.col("n") + 1}, F.col("id") + 200,
                             F.lit(None).cast("timestamp_ntz"))
    assert sorted((r.id, r.n) for r in snap2.collect()) == [(1, 11), (2, None), (3, 31)]
    assert sorted((r.seq, r.before.n, r.after.n) for r in upd.collect()) == [(201, 10, 11), (203, 30, 31)]
    snap3, dele = delete_rows(snap2, "id", F.col("n") > 20, F.col("id") + 300, F.lit(None).cast("timestamp_ntz"))
    assert sorted(r.id for r in snap3.collect()) == [1, 2]
    assert [(r.seq, r.after) for r in dele.collect()] == [(303, None)]
    # Replaying every change over the starting table gives the final snapshot.
    replayed = apply_changes(table, ins.unionByName(upd).unionByName(dele), "id")
    assert sorted(tuple(r) for r in replayed.collect()) == sorted(tuple(r) for r in snap3.collect())
