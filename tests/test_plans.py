"""Plan shape: batch jobs stay in the JVM, form no Cartesian products, and scans are pruned."""

from __future__ import annotations

import pytest

from ledgerflow.plans import billing, sales, sql_functions

JOBS = [billing.bill_rows, billing.medication_charge_rows, billing.exam_statement_rows,
        billing.unbillable_causes]
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_hospital_plans(spark, sf01, job):
    plan = plan_of(job(billing.hospital_tables(spark, sf01)))
    for op in FORBIDDEN:
        assert op not in plan


def test_period_filter_reaches_the_scan(spark, sf01):
    plan = plan_of(sales.manager_team_sales(spark, sf01))
    assert "PushedFilters: [IsNotNull(ordered_at), GreaterThanOrEqual(ordered_at" in plan
    assert "ReadSchema: struct<order_id:bigint,seller_id:bigint,ordered_at:timestamp_ntz,total:decimal(11,2)," \
           "status:string>" in plan


@pytest.mark.parametrize("job", [sql_functions.sql_manager_sales_function, sql_functions.sql_stay_days_function],
                         ids=lambda j: j.__name__)
def test_sql_function_plans_join_only_the_argument_domain(spark, sf01, job):
    """Decorrelating a SQL function joins its body once with the distinct period arguments.

    The only nested-loop join allowed is against that domain, an aggregate over the literal
    period bounds (one row here), never against table data.
    """
    plan = plan_of(job(spark, sf01))
    for op in ("CartesianProduct", "BatchEvalPython", "ArrowEvalPython"):
        assert op not in plan
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "BroadcastNestedLoopJoin" in line:
            build = "\n".join(lines[i + 1:i + 4])
            assert "IdentityBroadcastMode" in build and "HashAggregate(keys=[202" in build, build
