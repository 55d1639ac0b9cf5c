"""Sales figures: customer orders, team sales, commission, salary ranks and regional reports.

Orders are de-duplicated on ``order_id`` after the row filters (copies are identical, so
filtering first shrinks the shuffle). Order-level inputs are aggregated per seller before
they meet the staff table, so the join sees one row per seller instead of one per order.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.functions.expressions import (
    as_total, contains_column, contains_text, default_period, month_start, not_cancelled,
    round_money,
)
from ledgerflow.operators.hierarchy import management_chain
from ledgerflow.operators.ordering import exclusive_prefix_sum
from ledgerflow.operators.relational import last_row, filter_period
from ledgerflow.operators.rules import PCT_OUT_OF_RANGE, PERIOD_REVERSED, RuleViolation
from ledgerflow.sources.tables import read_table

YEAR_START, YEAR_END = "2023-01-01 00:00:00", "2023-12-31 00:00:00"
SELLER_ROLE = 2
DISCOUNT_CAP = "0.2"


def _orders_in(orders: DataFrame, start, end, counting_only: bool) -> DataFrame:
    """Distinct orders placed in [start, end], optionally only those that are not cancelled."""
    o = filter_period(orders, "ordered_at", start, end)
    if counting_only:
        o = o.filter(not_cancelled("status"))
    return o.dropDuplicates(["order_id"])


def customer_orders(orders: DataFrame, customers: DataFrame, name_part: str | None,
                    start, end) -> DataFrame:
    """Total and count of orders in [start, end] per trade name containing ``name_part``.

    Case is ignored by upper-casing both sides; cancelled orders count; customers sharing
    a stored name form one row.
    """
    names = customers.filter(contains_text("trade_name", name_part)).select("customer_id", "trade_name")
    o = _orders_in(orders, start, end, counting_only=False)
    per_customer = o.groupBy("customer_id").agg(F.sum("total").alias("t"), F.count("*").alias("n"))
    return (per_customer.join(names, "customer_id")
            .groupBy("trade_name")
            .agg(as_total(F.sum("t")).alias("total"), F.sum("n").cast("bigint").alias("order_count")))


def team_sales(orders: DataFrame, staff: DataFrame, start, end) -> DataFrame:
    """Non-cancelled sales in [start, end] by the direct reports of each manager."""
    per_seller = (_orders_in(orders, start, end, counting_only=True)
                  .groupBy("seller_id").agg(F.sum("total").alias("t")))
    managers = staff.filter(F.col("manager_id").isNotNull()).select(
        F.col("employee_id").alias("seller_id"), "manager_id")
    return (per_seller.join(managers, "seller_id")
            .groupBy("manager_id").agg(as_total(F.sum("t")).alias("total")))


def check_commission_args(pct, start, end) -> None:
    """Argument checks made before any data is read."""
    if pct is None or pct < 0 or pct > 100:
        raise RuleViolation(PCT_OUT_OF_RANGE, f"percentage {pct} outside 0..100")
    if end < start:
        raise RuleViolation(PERIOD_REVERSED, f"period end {end} before start {start}")


def percentage(pct) -> Column:
    """The percentage as a decimal with all digits that were given, up to 12 after the point."""
    return F.lit(str(pct)).cast("decimal(15,12)")


def commission(orders: DataFrame, staff: DataFrame, pct, start=None, end=None,
               as_of=None, seller_id: int | None = None) -> DataFrame:
    """Sales, commission and sales net of commission per salesperson.

    A missing bound turns the period into the 30 days before ``as_of``. ``net_of_commission``
    is ``sales * (100 - pct) / 100``, what remains after paying the commission.
    """
    start, end = default_period(start, end, as_of)
    check_commission_args(pct, start, end)
    sellers = staff.filter(F.col("role_id") == SELLER_ROLE).select(F.col("employee_id").alias("seller_id"))
    if seller_id is not None:
        sellers = sellers.filter(F.col("seller_id") == seller_id)
    p = percentage(pct)
    per_seller = (_orders_in(orders, start, end, counting_only=True)
                  .groupBy("seller_id").agg(F.sum("total").alias("sales")))
    sales = per_seller.join(sellers, "seller_id")
    return sales.select(
        "seller_id", as_total("sales").alias("sales"),
        as_total(round_money(F.col("sales") * p / 100)).alias("commission"),
        as_total(round_money(F.col("sales") * (F.lit(100) - p) / 100)).alias("net_of_commission"),
    )


def commission_by_month(orders: DataFrame, staff: DataFrame, pct, start, end) -> DataFrame:
    """Sales, commission and net of commission per salesperson and calendar month.

    The same orders and sellers as ``commission``; each month's amounts are rounded on
    their own, so the months of a seller need not add up to its yearly rounding.
    """
    start, end = default_period(start, end, None)
    check_commission_args(pct, start, end)
    sellers = staff.filter(F.col("role_id") == SELLER_ROLE).select(F.col("employee_id").alias("seller_id"))
    p = percentage(pct)
    per = (_orders_in(orders, start, end, counting_only=True)
           .groupBy("seller_id", month_start("ordered_at").alias("month"))
           .agg(F.sum("total").alias("sales")))
    return per.join(sellers, "seller_id").select(
        "seller_id", "month", as_total("sales").alias("sales"),
        as_total(round_money(F.col("sales") * p / 100)).alias("commission"),
        as_total(round_money(F.col("sales") * (F.lit(100) - p) / 100)).alias("net_of_commission"))


def higher_paid(staff: DataFrame) -> DataFrame:
    """For each employee, how many staff rows with a role earn strictly more.

    Counts per distinct salary are turned into a descending exclusive prefix sum by the
    chunked prefix operator, then joined back, so no task ever holds the whole staff table.
    """
    paid = staff.filter(F.col("salary").isNotNull())
    per_salary = (paid.groupBy("salary")
                  .agg(F.count_if(F.col("role_id").isNotNull()).alias("w"))
                  .withColumn("k", -(F.col("salary") * 100).cast("bigint")))
    ranked = exclusive_prefix_sum(per_salary, "k", "w", "higher_paid").select("salary", "higher_paid")
    return (staff.select("employee_id", "salary").join(ranked, "salary", "left")
            .select("employee_id", F.coalesce("higher_paid", F.lit(0)).cast("bigint").alias("higher_paid")))


def top_teams(team_totals: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` managers with the largest team totals, ranked 1..k, ties to the smaller id.

    ``orderBy().limit()`` plans as a per-partition top-k followed by a merge of k rows per
    partition; the rank window then runs over at most ``k`` rows.
    """
    top = (team_totals.filter(F.col("total").isNotNull())
           .orderBy(F.col("total").desc(), F.col("manager_id").asc()).limit(k))
    w = Window.orderBy(F.col("total").desc(), F.col("manager_id").asc())
    return top.select(F.row_number().over(w).alias("rank"), "manager_id", "total")


def team_sales_every_level(orders: DataFrame, staff: DataFrame, start, end) -> DataFrame:
    """Non-cancelled sales in [start, end] by everyone below each manager, at any depth."""
    per_seller = (_orders_in(orders, start, end, counting_only=True)
                  .groupBy("seller_id").agg(F.sum("total").alias("t"), F.count("*").alias("n")))
    chain = management_chain(staff).select(F.col("employee_id").alias("seller_id"), "manager_id")
    return (per_seller.join(chain, "seller_id")
            .groupBy("manager_id")
            .agg(as_total(F.sum("t")).alias("total"), F.sum("n").cast("bigint").alias("orders"),
                 F.count_distinct("seller_id").alias("sellers")))


def sales_by_region_month(orders: DataFrame, staff: DataFrame) -> DataFrame:
    """Non-cancelled sales per seller region and calendar month."""
    o = (orders.filter(F.col("ordered_at").isNotNull() & not_cancelled("status"))
         .dropDuplicates(["order_id"]))
    per_seller = (o.groupBy("seller_id", month_start("ordered_at").alias("month"))
                  .agg(F.sum("total").alias("t"), F.count("*").alias("n")))
    regions = staff.select(F.col("employee_id").alias("seller_id"), "region_id")
    return (per_seller.join(regions, "seller_id", "left")
            .groupBy("region_id", "month")
            .agg(as_total(F.sum("t")).alias("sales"), F.sum("n").cast("bigint").alias("order_count")))


def region_mismatches(orders: DataFrame, staff: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders whose seller and customer regions are both known and differ, per region pair."""
    o = orders.dropDuplicates(["order_id"])
    pairs = o.groupBy("seller_id", "customer_id").agg(F.sum("total").alias("t"), F.count("*").alias("n"))
    sellers = staff.select(F.col("employee_id").alias("seller_id"), F.col("region_id").alias("seller_region"))
    custs = customers.select("customer_id", F.col("region_id").alias("customer_region"))
    return (pairs.join(sellers, "seller_id").join(custs, "customer_id")
            .filter(F.col("seller_region") != F.col("customer_region"))
            .groupBy("seller_region", "customer_region")
            .agg(F.sum("n").cast("bigint").alias("orders"), as_total(F.sum("t")).alias("total")))


def discount_breaches(orders: DataFrame, cap: str = DISCOUNT_CAP) -> DataFrame:
    """Per seller, orders whose discount exceeds ``cap`` times the total (equal passes)."""
    o = orders.dropDuplicates(["order_id"])
    limit = F.col("total") * F.lit(cap).cast("decimal(3,2)")
    breach = F.coalesce(F.col("discount") > limit, F.lit(False))
    return (o.groupBy("seller_id")
            .agg(F.count_if(breach).alias("breaches"), F.count("*").alias("orders"),
                 as_total(F.sum(F.when(breach, F.col("discount") - limit))).alias("excess"))
            .filter(F.col("breaches") > 0))


def distinct_customers_by_seller_year(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct customers (HyperLogLog) and exact orders per seller and year.

    ``rsd`` is the relative standard error. Sketches grow with the customers they have seen, so
    very many sellers with few customers each need little memory.
    """
    o = orders.dropDuplicates(["order_id"])
    log_size = min(21, max(4, math.ceil(2 * math.log2(1.04 / rsd))))
    return (o.groupBy("seller_id", F.year("ordered_at").alias("year"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", log_size)).alias("customers"),
                 F.count("*").alias("orders")))


def customer_orders_by_own_name(orders: DataFrame, customers: DataFrame, start, end) -> DataFrame:
    """For every distinct stored trade name n, the result of the customer-orders lookup h(n).

    h(n) groups qualifying orders by the stored names containing n (upper-cased, LIKE
    wildcards kept) and returns [total, count] only when exactly one name qualifies. The
    containment test is an equi-join on n's longest literal run against the substrings of
    the qualifying names of that length, then the exact LIKE; names without a literal run
    (only wildcards) are matched by length instead. No pair of names is formed unless the
    literal run occurs in the candidate.
    """
    o = _orders_in(orders, start, end, counting_only=False)
    per_name = (o.groupBy("customer_id").agg(F.sum("total").alias("t"), F.count("*").alias("n"))
                .join(customers.select("customer_id", "trade_name"), "customer_id")
                .filter(F.col("trade_name").isNotNull())
                .groupBy("trade_name").agg(F.sum("t").alias("t"), F.sum("n").alias("n"))
                .withColumn("u", F.upper("trade_name")))
    probes = (customers.filter(F.col("trade_name").isNotNull()).select("trade_name").distinct()
              .withColumn("pu", F.upper("trade_name"))
              .withColumn("runs", F.split(F.col("pu"), "[%_]"))
              .withColumn("key", F.aggregate(
                  "runs", F.lit(""),
                  lambda acc, r: F.when(F.length(r) > F.length(acc), r).otherwise(acc)))
              .withColumn("klen", F.length("key")))
    # Distinct literal-run lengths are bounded by the longest name, so they travel as a literal.
    lengths = sorted(r["klen"] for r in probes.filter(F.col("klen") > 0).select("klen").distinct().collect())
    wanted = F.array(*[F.lit(n) for n in lengths]) if lengths else F.array().cast("array<int>")
    grams = (per_name
             .withColumn("klen", F.explode(F.filter(wanted, lambda n: n <= F.length("u"))))
             .withColumn("i", F.explode(F.sequence(F.lit(1), F.length("u") - F.col("klen") + 1)))
             .withColumn("key", F.expr("substring(u, i, klen)"))
             .dropDuplicates(["trade_name", "klen", "key"]))
    p = probes.filter(F.col("klen") > 0).select(F.col("trade_name").alias("probe"), "pu", "key", "klen")
    keyed = (p.join(grams, ["key", "klen"])
             .filter(contains_column(F.col("trade_name"), F.col("probe")))
             .select("probe", "trade_name", "t", "n"))
    hits = keyed
    wild = probes.filter(F.col("klen") == 0).select(
        F.col("trade_name").alias("probe"),
        F.length(F.regexp_replace("pu", "%", "")).alias("min_len"))
    if not wild.isEmpty():
        # A pattern of wildcards only matches every name with at least as many characters as
        # it has '_'; it resolves to one name only when a single name is that long.
        by_len = {r["len"]: r["c"] for r in
                  per_name.groupBy(F.length("u").alias("len")).agg(F.count("*").alias("c")).collect()}
        longest = max(by_len) if by_len else 0
        singles = [m for m in range(longest + 1)
                   if sum(c for ln, c in by_len.items() if ln >= m) == 1]
        if singles:
            top = (per_name.filter(F.length("u") == longest)
                   .select("trade_name", "t", "n"))
            wild_hits = (wild.filter(F.col("min_len").isin(singles))
                         .join(top.withColumn("min_len", F.explode(F.array(*[F.lit(m) for m in singles]))),
                               "min_len")
                         .select("probe", "trade_name", "t", "n"))
            hits = hits.unionByName(wild_hits)
    one = (hits.groupBy("probe")
           .agg(F.count("*").alias("names"), F.first("t").alias("t"), F.first("n").alias("n"))
           .filter(F.col("names") == 1))
    return one.select(F.col("probe").alias("trade_name"),
                      F.array(as_total("t"), as_total(F.col("n"))).alias("result"))


# Jobs over the tables in ``data_dir``.

def customer_order_summary(spark: SparkSession, data_dir: str, name_part: str = "mercado",
                           start=YEAR_START, end=YEAR_END) -> DataFrame:
    """Orders in a period per customer trade name containing a text, case ignored."""
    return customer_orders(read_table(spark, data_dir, "sales_orders"),
                           read_table(spark, data_dir, "customer_accounts"), name_part, start, end)


def manager_team_sales(spark: SparkSession, data_dir: str, start=YEAR_START, end=YEAR_END,
                       manager_id: int | None = None) -> DataFrame:
    """Non-cancelled sales in a period by each manager's direct reports."""
    out = team_sales(read_table(spark, data_dir, "sales_orders"), read_table(spark, data_dir, "staff"),
                     start, end)
    return out if manager_id is None else out.filter(F.col("manager_id") == manager_id)


def seller_commission(spark: SparkSession, data_dir: str, pct=5, start=YEAR_START, end=YEAR_END,
                      as_of: dt.datetime | str | None = None, seller_id: int | None = None) -> DataFrame:
    """Commission and net sales per salesperson at ``pct`` percent.

    The arguments are checked before any table is opened.
    """
    start, end = default_period(start, end, as_of)
    check_commission_args(pct, start, end)
    return commission(read_table(spark, data_dir, "sales_orders"), read_table(spark, data_dir, "staff"),
                      pct, start, end, as_of, seller_id)


def seller_commission_by_month(spark: SparkSession, data_dir: str, pct=5, start=YEAR_START,
                               end=YEAR_END) -> DataFrame:
    """Commission and net sales per salesperson and month at ``pct`` percent."""
    start, end = default_period(start, end, None)
    check_commission_args(pct, start, end)
    return commission_by_month(read_table(spark, data_dir, "sales_orders"), read_table(spark, data_dir, "staff"),
                               pct, start, end)


def higher_paid_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per employee, the staff with a role who earn strictly more."""
    return higher_paid(read_table(spark, data_dir, "staff"))


def team_sales_ranking(spark: SparkSession, data_dir: str, start=YEAR_START, end=YEAR_END,
                       k: int = 10) -> DataFrame:
    """Top ``k`` managers by direct-team sales."""
    return top_teams(manager_team_sales(spark, data_dir, start, end), k)


def management_chain_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every employee's managers at all levels with the distance to each."""
    return management_chain(read_table(spark, data_dir, "staff"))


def team_sales_all_levels(spark: SparkSession, data_dir: str, start=YEAR_START, end=YEAR_END) -> DataFrame:
    """Non-cancelled sales by everyone below each manager."""
    return team_sales_every_level(read_table(spark, data_dir, "sales_orders"),
                                  read_table(spark, data_dir, "staff"), start, end)


def monthly_sales_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-cancelled sales per seller region and month."""
    return sales_by_region_month(read_table(spark, data_dir, "sales_orders"),
                                 read_table(spark, data_dir, "staff"))


def seller_region_mismatch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders served across regions, per (seller region, customer region)."""
    return region_mismatches(read_table(spark, data_dir, "sales_orders"),
                             read_table(spark, data_dir, "staff"),
                             read_table(spark, data_dir, "customer_accounts"))


def discount_cap_breaches_by_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders above the discount cap per seller."""
    return discount_breaches(read_table(spark, data_dir, "sales_orders"))


def approx_distinct_customers_by_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct customers per seller and year."""
    return distinct_customers_by_seller_year(read_table(spark, data_dir, "sales_orders"))


def latest_order_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's most recent order; among equal times the one with the largest id."""
    orders = read_table(spark, data_dir, "sales_orders").filter("customer_id IS NOT NULL AND ordered_at IS NOT NULL")
    return last_row(orders.select("customer_id", "ordered_at", "order_id", "seller_id", "total", "status"),
                    ["customer_id"], ["ordered_at", "order_id"]).select(
        "customer_id", "order_id", "ordered_at", "seller_id", "total", "status")
