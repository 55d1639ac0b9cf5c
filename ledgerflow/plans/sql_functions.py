"""SQL-callable forms of the sales and hospital figures: key first, then the period bounds.

``register_sql_functions`` registers session views of the de-duplicated tables and SQL
functions over them. Spark decorrelates a function's subquery into a join plus a grouped
aggregate, so calling it once per row of a large table stays one distributed plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators.rules import NO_ORDERS, PCT_OUT_OF_RANGE, PERIOD_REVERSED
from ledgerflow.plans.sales import YEAR_END, YEAR_START, customer_orders_by_own_name
from ledgerflow.plans.hospital import PERIOD_END, PERIOD_START
from ledgerflow.sources.tables import read_table

# Columns that the functions read. Copies of a row are equal in all of them, its key included.
VIEWS = {
    "lf_sales_orders": ("sales_orders", ["order_id", "customer_id", "seller_id", "ordered_at", "total", "status"]),
    "lf_staff": ("staff", None),
    "lf_customer_accounts": ("customer_accounts", None),
    "lf_admissions": ("admissions", ["admission_id", "patient_id", "reason", "status", "admitted_at", "discharged_at"]),
}

FUNCTIONS = [
    # team_sales(manager_id, start, end): non-cancelled sales of the manager's direct reports.
    """CREATE OR REPLACE TEMPORARY FUNCTION team_sales(
           manager BIGINT, start_at TIMESTAMP_NTZ, end_at TIMESTAMP_NTZ)
       RETURNS DECIMAL(18,2)
       RETURN (SELECT CAST(sum(o.total) AS DECIMAL(18,2))
               FROM lf_sales_orders o JOIN lf_staff s ON o.seller_id = s.employee_id
               WHERE s.manager_id = manager
                 AND o.ordered_at BETWEEN start_at AND end_at
                 AND rtrim(o.status) IS NOT NULL AND rtrim(o.status) <> 'CANCELADO')""",
    # stay_days(patient_id, start, end): whole days over stays wholly inside the period; 0 if none.
    """CREATE OR REPLACE TEMPORARY FUNCTION stay_days(
           patient BIGINT, start_at TIMESTAMP_NTZ, end_at TIMESTAMP_NTZ)
       RETURNS BIGINT
       RETURN (SELECT coalesce(sum(CAST(extract(DAY FROM a.discharged_at - a.admitted_at) AS BIGINT)), 0)
               FROM lf_admissions a
               WHERE a.patient_id = patient AND a.admitted_at >= start_at
                 AND a.discharged_at <= end_at)""",
    # reason_counts(start, end): stays per stored reason lying wholly inside the period.
    """CREATE OR REPLACE TEMPORARY FUNCTION reason_counts(start_at TIMESTAMP_NTZ, end_at TIMESTAMP_NTZ)
       RETURNS TABLE (reason STRING, admission_count BIGINT)
       RETURN SELECT a.reason, count(*) AS admission_count
              FROM lf_admissions a
              WHERE a.admitted_at >= start_at AND a.discharged_at <= end_at
              GROUP BY a.reason""",
    # customer_orders(name_part, start, end): [total, count] of the one trade name matching.
    f"""CREATE OR REPLACE TEMPORARY FUNCTION customer_orders(
           name_part STRING, start_at TIMESTAMP_NTZ, end_at TIMESTAMP_NTZ)
       RETURNS ARRAY<DECIMAL(18,2)>
       RETURN (SELECT CASE
                 WHEN count(*) = 0 THEN raise_error('{NO_ORDERS}: no orders found')
                 WHEN count(*) > 1 THEN raise_error('several trade names match')
                 ELSE array(CAST(max(t) AS DECIMAL(18,2)), CAST(max(n) AS DECIMAL(18,2))) END
               FROM (SELECT c.trade_name, sum(o.total) AS t, count(*) AS n
                     FROM lf_sales_orders o JOIN lf_customer_accounts c ON o.customer_id = c.customer_id
                     WHERE o.ordered_at BETWEEN start_at AND end_at
                       AND upper(c.trade_name) LIKE concat('%', replace(upper(name_part), '\\\\', '\\\\\\\\'), '%')
                     GROUP BY c.trade_name))""",
    # seller_net(seller_id, start, end, pct): sales less the commission; without a bound, the last 30 days.
    f"""CREATE OR REPLACE TEMPORARY FUNCTION seller_net(
           seller BIGINT, start_at TIMESTAMP_NTZ, end_at TIMESTAMP_NTZ, pct DECIMAL(15,12))
       RETURNS DECIMAL(18,2)
       RETURN CASE
         WHEN pct IS NULL OR pct < 0 OR pct > 100
           THEN CAST(raise_error('{PCT_OUT_OF_RANGE}: percentage outside 0..100') AS DECIMAL(18,2))
         WHEN end_at < start_at
           THEN CAST(raise_error('{PERIOD_REVERSED}: period end before its start') AS DECIMAL(18,2))
         ELSE CAST(round((SELECT sum(o.total)
                          FROM lf_sales_orders o JOIN lf_staff s ON o.seller_id = s.employee_id
                          WHERE o.seller_id = seller AND s.role_id = 2
                            AND o.ordered_at >= if(start_at IS NULL OR end_at IS NULL,
                                                   localtimestamp() - INTERVAL 30 DAYS, start_at)
                            AND o.ordered_at <= if(start_at IS NULL OR end_at IS NULL, localtimestamp(), end_at)
                            AND rtrim(o.status) <> 'CANCELADO') * (100 - pct) / 100, 2) AS DECIMAL(18,2)) END""",
    # active_reasons(reason_part): active stays per stored reason that contains the text.
    """CREATE OR REPLACE TEMPORARY FUNCTION active_reasons(part STRING)
       RETURNS TABLE (reason STRING, admission_count BIGINT)
       RETURN SELECT a.reason, count(*) AS admission_count
              FROM lf_admissions a
              WHERE a.status = 'ATIVA'
                AND upper(a.reason) LIKE concat('%', replace(upper(part), '\\\\', '\\\\\\\\'), '%')
              GROUP BY a.reason""",
]


def register_sql_functions(spark: SparkSession, data_dir: str) -> None:
    """Register the table views and the SQL functions for this session."""
    for view, (table, columns) in VIEWS.items():
        df = read_table(spark, data_dir, table)
        # Copies are identical rows, so a plain DISTINCT collapses them; it also keeps the
        # views simple enough for Spark to decorrelate the functions' subqueries laterally.
        (df.select(*columns).distinct() if columns else df).createOrReplaceTempView(view)
    for statement in FUNCTIONS:
        spark.sql(statement)


def sql_manager_sales_function(spark: SparkSession, data_dir: str, start=YEAR_START, end=YEAR_END) -> DataFrame:
    """team_sales(employee_id, start, end) for every staff row."""
    register_sql_functions(spark, data_dir)
    return spark.sql(f"""SELECT employee_id,
                                team_sales(employee_id, TIMESTAMP_NTZ'{start}', TIMESTAMP_NTZ'{end}') AS total
                         FROM lf_staff""")


def sql_stay_days_function(spark: SparkSession, data_dir: str, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    """stay_days(patient_id, start, end) for every distinct patient."""
    register_sql_functions(spark, data_dir)
    return spark.sql(f"""SELECT patient_id,
                                stay_days(patient_id, TIMESTAMP_NTZ'{start}', TIMESTAMP_NTZ'{end}') AS days
                         FROM (SELECT DISTINCT patient_id FROM lf_admissions WHERE patient_id IS NOT NULL)""")


def sql_reason_table_function(spark: SparkSession, data_dir: str, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    """The rows of reason_counts(start, end) used in FROM."""
    register_sql_functions(spark, data_dir)
    return spark.sql(f"SELECT * FROM reason_counts(TIMESTAMP_NTZ'{start}', TIMESTAMP_NTZ'{end}')")


def sql_customer_orders_function(spark: SparkSession, data_dir: str, start=YEAR_START, end=YEAR_END) -> DataFrame:
    """customer_orders(n, start, end) for each stored trade name n for which it returns.

    The function raises for names that match no or several names, so the table-wide result
    is computed by the equivalent set-based plan rather than one call per name.
    """
    register_sql_functions(spark, data_dir)
    return customer_orders_by_own_name(read_table(spark, data_dir, "sales_orders"),
                                       read_table(spark, data_dir, "customer_accounts"), start, end)


def sql_commission_function(spark: SparkSession, data_dir: str, start=YEAR_START, end=YEAR_END,
                            pct: str = "5") -> DataFrame:
    """seller_net(employee_id, start, end, pct) for every staff row."""
    register_sql_functions(spark, data_dir)
    return spark.sql(f"""SELECT employee_id, seller_net(employee_id, TIMESTAMP_NTZ'{start}', TIMESTAMP_NTZ'{end}',
                                                        {pct}) AS net_of_commission
                         FROM lf_staff""")


def sql_active_reasons_function(spark: SparkSession, data_dir: str,
                                texts=("fratura", "renal", "insuficiência")) -> DataFrame:
    """active_reasons applied laterally to search texts."""
    register_sql_functions(spark, data_dir)
    spark.createDataFrame([(t,) for t in texts], "reason_part string").createOrReplaceTempView("lf_reason_parts")
    return spark.sql("SELECT p.reason_part, r.* FROM lf_reason_parts p, LATERAL active_reasons(p.reason_part) r")
