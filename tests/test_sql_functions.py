"""SQL-callable functions agree with the DataFrame jobs, per row, in FROM and laterally."""

from __future__ import annotations

import pytest

from ledgerflow.plans import hospital, sales, sql_functions

from conftest import assert_same_rows, spark_rows


def test_functions_agree_with_jobs(spark, sf01):
    sql_functions.register_sql_functions(spark, sf01)
    per_row = spark.sql("""SELECT s.manager_id, team_sales(s.manager_id, TIMESTAMP_NTZ'2023-01-01 00:00:00',
                                                    TIMESTAMP_NTZ'2023-12-31 00:00:00') AS total
                           FROM (SELECT DISTINCT manager_id FROM lf_staff WHERE manager_id IS NOT NULL) s""")
    job = sales.manager_team_sales(spark, sf01)
    assert_same_rows(spark_rows(per_row.filter("total IS NOT NULL")), spark_rows(job), "team_sales")
    table = spark.sql("SELECT * FROM reason_counts(TIMESTAMP_NTZ'2023-01-01 00:00:00', "
                      "TIMESTAMP_NTZ'2024-12-31 00:00:00')")
    assert_same_rows(spark_rows(table), spark_rows(hospital.admissions_by_reason(spark, sf01)), "reason_counts")


def test_table_function_laterally(spark, sf01):
    sql_functions.register_sql_functions(spark, sf01)
    lateral = spark.sql("""
        SELECT p.y, r.reason, r.admission_count
        FROM (SELECT 2023 AS y UNION ALL SELECT 2024) p,
             LATERAL reason_counts(make_timestamp_ntz(p.y, 1, 1, 0, 0, 0),
                                   make_timestamp_ntz(p.y, 12, 31, 0, 0, 0)) r""")
    for year in (2023, 2024):
        want = hospital.admissions_by_reason(spark, sf01, f"{year}-01-01 00:00:00", f"{year}-12-31 00:00:00")
        got = lateral.filter(f"y = {year}").drop("y")
        assert_same_rows(spark_rows(got), spark_rows(want), str(year))


def test_customer_orders_raises_unless_one_name(spark, sf01):
    sql_functions.register_sql_functions(spark, sf01)
    rows = sql_functions.sql_customer_orders_function(spark, sf01).collect()
    name, result = rows[0]["trade_name"], rows[0]["result"]
    got = spark.sql("SELECT customer_orders(:n, TIMESTAMP_NTZ'2023-01-01 00:00:00', "
                    "TIMESTAMP_NTZ'2023-12-31 00:00:00') AS r", args={"n": name}).first()["r"]
    assert list(got) == list(result)
    with pytest.raises(Exception, match="20400"):
        spark.sql("SELECT customer_orders('no such name at all', TIMESTAMP_NTZ'2023-01-01 00:00:00', "
                  "TIMESTAMP_NTZ'2023-12-31 00:00:00')").collect()
    with pytest.raises(Exception, match="several"):
        spark.sql("SELECT customer_orders('a', TIMESTAMP_NTZ'2023-01-01 00:00:00', "
                  "TIMESTAMP_NTZ'2023-12-31 00:00:00')").collect()


def test_name_search_with_wildcards_and_backslashes(spark):
    import datetime as dt
    from decimal import Decimal

    import duckdb
    import pandas as pd

    from ledgerflow.plans.reference_sql import reference_sql
    from ledgerflow.sources.tables import SCHEMAS

    # Made-up customer names that exercise LIKE wildcards, backslashes and names made of
    # wildcards only.
    names = ["Mercado A", "mercado a ", "A%B", "AxxB", "a_b", "AQB", "%", "__", "_", "x\\y", "X\\Y Ltda",
             "Zeta", "zeta", "ZETA", "Único", "único loja", "Long Name Company", "_" * 12]
    customers = [(i + 1, n, 1) for i, n in enumerate(names)] + [(100, None, 1)]
    t = dt.datetime(2023, 5, 1)
    orders = []
    for i, n in enumerate(names):
        if n in ("zeta", "_", "Mercado A", "_" * 12):
            continue  # names without orders must still be answered through other names
        orders.append((1000 + i, i + 1, 1, t, Decimal(10 + i), Decimal(0), Decimal(0), "addr", "ENTREGUE"))
    cdf = spark.createDataFrame(customers, SCHEMAS["customer_accounts"])
    odf = spark.createDataFrame(orders, SCHEMAS["sales_orders"])
    from ledgerflow.plans.sales import customer_orders_by_own_name
    got = {r[0]: [str(x) for x in r[1]] for r in
           customer_orders_by_own_name(odf, cdf, "2023-01-01 00:00:00", "2023-12-31 00:00:00").collect()}
    con = duckdb.connect()
    con.register("customer_accounts", pd.DataFrame(customers, columns=["customer_id", "trade_name", "region_id"]))
    con.register("sales_orders", pd.DataFrame(orders, columns=SCHEMAS["sales_orders"].fieldNames()))
    want = {r[0]: [str(x) for x in r[1]] for r in con.execute(reference_sql()["sql_customer_orders_function"]).fetchall()}
    assert got == want
    assert "%" not in got and "_" not in got  # they match several names
    assert got["_" * 12] == got["Long Name Company"]  # the only name with at least 12 characters
