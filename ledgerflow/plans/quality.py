"""Data-quality reports: declared constraints, orphans, repeated rows, conflicts and lateness."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.expressions import whole_seconds
from ledgerflow.operators.ordering import exclusive_prefix_max
from ledgerflow.operators.relational import distinct_rows
from ledgerflow.sources.tables import read_table, table_path


def constraint_violations(df: DataFrame, key: str, checks: Sequence[tuple[str, str, Column]]) -> DataFrame:
    """Rows (key, column_name, violation) for a primary key on ``key`` plus row-level ``checks``.

    ``checks`` are (column_name, violation, condition) triples; a row violates when the
    condition is TRUE. The key check groups on the key once; row checks are one pass.
    """
    dup = (df.groupBy(key).agg(F.count("*").alias("_n")).filter(F.col("_n") > 1)
           .select(F.col(key), F.lit(key).alias("column_name"), F.lit("primary_key").alias("violation")))
    flags = F.array_compact(F.array(*[
        F.when(F.coalesce(cond, F.lit(False)), F.struct(F.lit(col).alias("c"), F.lit(v).alias("v")))
        for col, v, cond in checks]))
    rows = (df.select(key, F.explode(flags).alias("f"))
            .select(key, F.col("f.c").alias("column_name"), F.col("f.v").alias("violation")))
    return dup.unionByName(rows).distinct()


def fits_decimal(c: str, precision: int, scale: int) -> Column:
    """NULL, or a value that converts to decimal(precision, scale) without overflow."""
    return F.col(c).isNull() | F.expr(f"try_cast(`{c}` AS decimal({precision},{scale}))").isNotNull()


def order_constraints(orders: DataFrame) -> DataFrame:
    """Violations of the order table's key, not-null, length and precision constraints."""
    checks = [
        ("order_id", "not_null", F.col("order_id").isNull()),
        ("ordered_at", "not_null", F.col("ordered_at").isNull()),
        ("address", "length", F.char_length("address") > 80),
        ("status", "length", F.char_length(F.rtrim("status")) > 15),
    ] + [(c, "precision", ~fits_decimal(c, 11, 2)) for c in ("total", "discount", "freight")]
    return constraint_violations(orders, "order_id", checks)


def admission_constraints(admissions: DataFrame) -> DataFrame:
    """Violations of the admissions table's key, not-null and length constraints."""
    checks = [(c, "not_null", F.col(c).isNull())
              for c in ("patient_id", "doctor_id", "room_id", "bed_id", "admitted_at")]
    checks.append(("reason", "length", F.char_length("reason") > 40))
    return constraint_violations(admissions, "admission_id", checks)


def orphan_count(name: str, referring: DataFrame, cols: Sequence[str], referenced: DataFrame,
                 ref_cols: Sequence[str]) -> DataFrame:
    """One row: referring rows whose non-NULL reference has no match, and all checked rows.

    Referring rows are counted per reference value before the join, so a value carried by a
    large share of the rows reaches the join as one row per map task.
    """
    keys = referenced.select(*[F.col(r).alias(c) for r, c in zip(ref_cols, cols)]).distinct() \
        .withColumn("_hit", F.lit(True))
    checked = (referring.filter(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]))
               .groupBy(*cols).agg(F.count("*").alias("_n")))
    j = checked.join(keys, list(cols), "left")
    return j.agg(F.coalesce(F.sum(F.when(F.col("_hit").isNull(), F.col("_n"))), F.lit(0)).cast("bigint")
                 .alias("orphan_rows"),
                 F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("checked_rows")
                 ).select(F.lit(name).alias("reference"), "*")


REFERENCES = [
    ("sales_orders.customer_id", "sales_orders", ["customer_id"], "customer_accounts", ["customer_id"]),
    ("sales_orders.seller_id", "sales_orders", ["seller_id"], "staff", ["employee_id"]),
    ("staff.manager_id", "staff", ["manager_id"], "staff", ["employee_id"]),
    ("admissions.doctor_id", "admissions", ["doctor_id"], "physicians", ["doctor_id"]),
    ("admissions.room_id+bed_id", "admissions", ["room_id", "bed_id"], "beds", ["room_id", "bed_id"]),
    ("physicians.specialty_id", "physicians", ["specialty_id"], "specialties", ["specialty_id"]),
    ("prescriptions.admission_id", "prescriptions", ["admission_id"], "admissions", ["admission_id"]),
    ("administrations.prescription_id", "administrations", ["prescription_id"], "prescriptions",
     ["prescription_id"]),
    ("exams.admission_id", "exams", ["admission_id"], "admissions", ["admission_id"]),
]


def referential_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orphan references for every link between the sales and hospital tables, copies included."""
    parts = [orphan_count(name, read_table(spark, data_dir, t), cols, read_table(spark, data_dir, rt), rcols)
             for name, t, cols, rt, rcols in REFERENCES]
    return reduce(DataFrame.unionByName, parts)


def repeat_summary(name: str, df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rows, extra copies, repeated keys and conflicting keys of one table.

    Rows are first grouped on all columns (NULLs equal), then the distinct variants are
    grouped on the key; both steps aggregate partially before their shuffle.
    """
    variants = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    per_key = variants.groupBy(*key).agg(F.sum("_copies").alias("_rows"), F.count("*").alias("_variants"))
    return per_key.agg(
        F.sum("_rows").cast("bigint").alias("total_rows"),
        (F.sum("_rows") - F.sum("_variants")).cast("bigint").alias("extra_copies"),
        F.count_if(F.col("_rows") > 1).alias("repeated_keys"),
        F.count_if(F.col("_variants") > 1).alias("conflicting_keys"),
    ).select(F.lit(name).alias("table_name"), *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                                for c in ("total_rows", "extra_copies", "repeated_keys",
                                                          "conflicting_keys")])


REPEAT_KEYS = [
    ("sales_orders", ["order_id"]), ("order_changes", ["seq"]), ("beds", ["room_id", "bed_id"]),
    ("admissions", ["admission_id"]), ("administrations", ["administration_id"]),
    ("administration_changes", ["seq"]),
]


def repeated_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, extra copies, repeated and conflicting keys of each table with copies."""
    parts = [repeat_summary(t, read_table(spark, data_dir, t), k) for t, k in REPEAT_KEYS]
    return reduce(DataFrame.unionByName, parts)


def status_conflicts(admissions: DataFrame) -> DataFrame:
    """Stays whose status text disagrees with their times, or whose times are out of order."""
    stays = distinct_rows(admissions, ["admission_id", "status", "admitted_at", "discharged_at", "left_at"])
    st = F.upper(F.trim("status"))
    problems = F.array_compact(F.array(
        F.when((st == "ATIVA") & F.col("discharged_at").isNotNull(), F.lit("active_but_discharged")),
        F.when(F.col("status").isNotNull() & (st != "ATIVA") & F.col("discharged_at").isNull(),
               F.lit("closed_but_open")),
        F.when(F.col("discharged_at") < F.col("admitted_at"), F.lit("discharge_before_entry")),
        F.when(F.col("left_at") < F.col("discharged_at"), F.lit("departure_before_discharge")),
        F.when(F.col("left_at").isNotNull() & F.col("discharged_at").isNull(),
               F.lit("departure_without_discharge")),
    ))
    return stays.select("admission_id", F.explode(problems).alias("problem"))


def late_changes(feed_name: str, changes: DataFrame) -> DataFrame:
    """Changes whose event time is earlier than that of some change with a smaller seq."""
    c = changes.select("seq", "changed_at").distinct()
    m = exclusive_prefix_max(c, "seq", "changed_at", "_before")
    return (m.filter(F.col("_before") > F.col("changed_at"))
            .select(F.lit(feed_name).alias("feed"), "seq", "changed_at",
                    whole_seconds(F.col("changed_at"), F.col("_before")).cast("bigint").alias("lateness_seconds")))


def change_history(changes: DataFrame) -> DataFrame:
    """Per order: changes of each kind, no-op updates, first and last change, last operation."""
    c = changes.distinct()
    return c.groupBy("order_id").agg(
        F.count_if(F.col("op") == "INSERT").alias("inserts"),
        F.count_if(F.col("op") == "UPDATE").alias("updates"),
        F.count_if(F.col("op") == "DELETE").alias("deletes"),
        F.count_if((F.col("op") == "UPDATE") & F.col("before").eqNullSafe(F.col("after"))).alias("noop_updates"),
        F.min("changed_at").alias("first_change"),
        F.max("changed_at").alias("last_change"),
        F.max_by("op", "seq").alias("last_op"),
    )


def price_spread(df: DataFrame, key: str, price: str, label: str) -> DataFrame:
    """Per ``key``: rows, distinct non-NULL prices, lowest and highest price and their gap."""
    return (df.groupBy(key)
            .agg(F.count("*").alias(label), F.count_distinct(price).alias("prices"),
                 F.min(price).alias("lowest"), F.max(price).alias("highest"))
            .withColumn("spread", (F.col("highest") - F.col("lowest")).cast("decimal(18,2)")))


def name_variants(staff: DataFrame) -> DataFrame:
    """Per role id: staff rows, distinct stored role names and how many remain after folding
    case and blanks, with the stored names sorted."""
    folded = F.upper(F.regexp_replace(F.trim("role_name"), "\\s+", " "))
    return (staff.filter(F.col("role_name").isNotNull())
            .groupBy("role_id")
            .agg(F.count("*").alias("staff"), F.count_distinct("role_name").alias("stored_names"),
                 F.count_distinct(folded).alias("folded_names"),
                 F.sort_array(F.collect_set("role_name")).alias("names")))


# Jobs over the tables in ``data_dir``.

def order_constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Constraint violations of the order table, read with the types it is stored in."""
    return order_constraints(spark.read.parquet(table_path(data_dir, "sales_orders")))


def admission_constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Constraint violations of the admissions table as stored."""
    return admission_constraints(read_table(spark, data_dir, "admissions"))


def admission_status_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stays whose status and times disagree."""
    return status_conflicts(read_table(spark, data_dir, "admissions"))


def late_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes of both feeds that arrived after a change with a later event time."""
    return late_changes("order_changes", read_table(spark, data_dir, "order_changes")).unionByName(
        late_changes("administration_changes", read_table(spark, data_dir, "administration_changes")))


def order_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change history per order from the order feed."""
    return change_history(read_table(spark, data_dir, "order_changes"))


def medication_price_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per medication: prescriptions, distinct dose prices and the gap between lowest and highest."""
    return price_spread(read_table(spark, data_dir, "prescriptions"), "medication_id", "dose_cost",
                        "prescriptions")


def exam_cost_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per exam type: exams, distinct recorded costs and the gap between lowest and highest."""
    return price_spread(read_table(spark, data_dir, "exams"), "exam_type_id", "exam_cost", "exams")


def role_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per role id: how many spellings of the role name are stored, before and after folding."""
    return name_variants(read_table(spark, data_dir, "staff"))
