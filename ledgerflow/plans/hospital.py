"""Hospital figures: stays by reason, lengths of stay, workloads, doses and bed census."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.functions.expressions import (
    as_total, contains_text, is_active_exact, month_start, whole_days,
)
from ledgerflow.operators.intervals import BED, occupancy_changes, overlapping_stays
from ledgerflow.operators.ordering import day_chunk, running_total
from ledgerflow.operators.relational import distinct_rows, filter_contained
from ledgerflow.sources.tables import read_table

PERIOD_START, PERIOD_END = "2023-01-01 00:00:00", "2024-12-31 00:00:00"
CENSUS_FIRST, CENSUS_LAST = "2020-01-01", "2024-12-31"


def active_by_reason(admissions: DataFrame, reason_part: str | None) -> DataFrame:
    """Stays with status exactly 'ATIVA' per stored reason containing ``reason_part``."""
    stays = distinct_rows(admissions.filter(is_active_exact("status") & contains_text("reason", reason_part)),
                          ["admission_id", "reason"])
    return stays.groupBy("reason").agg(F.count("*").alias("admission_count"))


def stays_within(admissions: DataFrame, start, end, columns=("admission_id", "reason")) -> DataFrame:
    """Distinct stays lying wholly inside [start, end] with ``columns``; open stays drop out."""
    inside = filter_contained(admissions, "admitted_at", "discharged_at", start, end)
    return distinct_rows(inside, list(columns))


def reason_counts(admissions: DataFrame, start, end) -> DataFrame:
    """Stays per stored reason lying wholly inside [start, end]."""
    return stays_within(admissions, start, end).groupBy("reason").agg(F.count("*").alias("admission_count"))


def stay_days(admissions: DataFrame, start, end) -> DataFrame:
    """Whole days in hospital per patient over stays wholly inside the period."""
    stays = stays_within(admissions.filter(F.col("patient_id").isNotNull()), start, end,
                         ("admission_id", "patient_id", "admitted_at", "discharged_at"))
    return (stays.groupBy("patient_id")
            .agg(F.sum(whole_days("admitted_at", "discharged_at")).cast("bigint").alias("days")))


def readmissions(admissions: DataFrame, hours: int = 720) -> DataFrame:
    """Discharges per reason, and those after which the patient was admitted again within ``hours``.

    A patient's admissions up to each discharge, and up to ``hours`` after it, are counted by one
    running count over time. Their difference tells whether a stay followed, so no stay meets
    another one, and a patient with very many stays is counted day by day in parallel.
    """
    stays = distinct_rows(admissions.filter(F.col("patient_id").isNotNull()),
                          ["admission_id", "patient_id", "reason", "admitted_at", "discharged_at"])
    until = F.col("discharged_at") + F.make_interval(hours=F.lit(hours))
    # A discharge dated before its own admission would find its own stay.
    own = ((F.col("admitted_at") > F.col("discharged_at")) & (F.col("admitted_at") <= until)).cast("int")

    def at(time, admitted: int, sign: int):
        return F.struct(time.alias("time"), F.lit(admitted).alias("admitted"), F.lit(sign).alias("sign"))

    points = stays.select("admission_id", "patient_id", "reason", own.alias("own"), F.explode(F.array(
        at(F.col("admitted_at"), 1, 0), at(F.col("discharged_at"), 0, -1), at(until, 0, 1))).alias("p")).select(
        "*", "p.*").drop("p").filter("time IS NOT NULL")
    counted = running_total(points, ["patient_id"], [F.col("time").asc(), F.col("admitted").desc()], "admitted",
                            day_chunk("time"), "admissions")
    discharges = counted.filter("sign <> 0").groupBy("admission_id", "reason", "own").agg(
        F.sum(F.col("sign") * F.col("admissions")).alias("later"))
    back = F.count_if(F.col("later") > F.col("own"))
    return discharges.groupBy("reason").agg(F.count("*").alias("discharges"), back.alias("readmitted"),
                                            (back / F.count("*")).alias("rate"))


def distinct_patients_by_reason(admissions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct patients per stored reason (copies cannot change a distinct count)."""
    return admissions.groupBy("reason").agg(F.approx_count_distinct("patient_id", rsd).alias("patients"))


def stay_quantiles_by_reason(admissions: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of whole-day stay lengths per reason."""
    stays = distinct_rows(admissions.filter(F.col("discharged_at").isNotNull()),
                          ["admission_id", "reason", "admitted_at", "discharged_at"])
    days = whole_days("admitted_at", "discharged_at")
    return (stays.groupBy("reason")
            .agg(F.count("*").alias("stays"),
                 F.percentile_approx(days, F.array(F.lit(0.5), F.lit(0.9)), accuracy).alias("q"))
            .select("reason", "stays", F.col("q")[0].cast("bigint").alias("p50_days"),
                    F.col("q")[1].cast("bigint").alias("p90_days")))


def stay_length_by_reason(admissions: DataFrame) -> DataFrame:
    """Closed stays, total and average whole days per stored reason."""
    stays = distinct_rows(admissions.filter(F.col("discharged_at").isNotNull()),
                          ["admission_id", "reason", "admitted_at", "discharged_at"])
    return (stays.groupBy("reason")
            .agg(F.count("*").alias("stays"),
                 F.sum(whole_days("admitted_at", "discharged_at")).cast("bigint").alias("total_days"))
            .withColumn("avg_days", F.col("total_days").cast("double") / F.col("stays")))


def admission_history(admissions: DataFrame) -> DataFrame:
    """Per patient: stays, first and last entry, open stays and the distinct names recorded."""
    stays = distinct_rows(admissions.filter(F.col("patient_id").isNotNull()),
                          ["admission_id", "patient_id", "patient_name", "admitted_at", "discharged_at"])
    return stays.groupBy("patient_id").agg(
        F.count("*").alias("stays"),
        F.min("admitted_at").alias("first_admitted"),
        F.max("admitted_at").alias("last_admitted"),
        F.count_if(F.col("discharged_at").isNull()).alias("open_stays"),
        F.sort_array(F.collect_set("patient_name")).alias("names"),
    )


def doctor_workload(admissions: DataFrame, physicians: DataFrame) -> DataFrame:
    """Stays started per responsible doctor and month, open stays, and whether the doctor is known."""
    stays = admissions.dropDuplicates(["admission_id"])
    per = (stays.groupBy("doctor_id", month_start("admitted_at").alias("month"))
           .agg(F.count("*").alias("stays"),
                F.count_if(F.col("discharged_at").isNull()).alias("open_stays")))
    known = physicians.select("doctor_id", F.lit(True).alias("_known")).dropDuplicates(["doctor_id"])
    return (per.join(known, "doctor_id", "left")
            .select("doctor_id", "month", "stays", "open_stays",
                    F.coalesce("_known", F.lit(False)).alias("known")))


def exam_volume(exams: DataFrame) -> DataFrame:
    """Exams, cost and abnormal findings per exam type and month."""
    finding = F.upper(F.trim("finding"))
    return (exams.groupBy("exam_type_id", month_start("examined_at").alias("month"))
            .agg(F.count("*").alias("exams"), as_total(F.sum("exam_cost")).alias("cost"),
                 F.count_if(finding.isNotNull() & (finding != F.lit("NORMAL"))).alias("abnormal")))


def doses_by_giver_day(administrations: DataFrame, prescriptions: DataFrame) -> DataFrame:
    """Doses per giver and calendar day with the distinct stays they served.

    Doses are first summed per (giver, day, prescription), which folds a prescription with
    very many doses into few rows before the join with prescriptions.
    """
    doses = distinct_rows(administrations, ["administration_id", "prescription_id", "given_at", "given_by",
                                            "dose_given"])
    per = (doses.groupBy("given_by", F.to_date("given_at").alias("day"), "prescription_id")
           .agg(F.count("*").alias("n"), F.sum("dose_given").alias("amount")))
    rx = prescriptions.select("prescription_id", "admission_id")
    per_stay = (per.join(rx, "prescription_id", "left")
                .groupBy("given_by", "day", "admission_id")
                .agg(F.sum("n").alias("n"), F.sum("amount").alias("amount")))
    return (per_stay.groupBy("given_by", "day")
            .agg(F.sum("n").cast("bigint").alias("doses"),
                 F.count("admission_id").alias("stays"),
                 as_total(F.sum("amount")).alias("amount")))


def bed_types(beds: DataFrame) -> DataFrame:
    """The smallest ``bed_type`` of each bed."""
    return beds.groupBy(*BED).agg(F.min("bed_type").alias("bed_type"))


def bed_census(admissions: DataFrame, beds: DataFrame, first_day: str = CENSUS_FIRST,
               last_day: str = CENSUS_LAST) -> DataFrame:
    """Beds occupied and stays present at each midnight, per bed type.

    Changes of occupancy are summed over time per bed type. A stay thus costs two rows however
    long it is, and only the result has a row per day.
    """
    stays = admissions.dropDuplicates(["admission_id"]).select("admission_id", *BED, "admitted_at", "left_at")
    changes = occupancy_changes(stays, first_day, last_day).join(bed_types(beds), BED, "left")
    per_day = changes.groupBy("bed_type", "day").agg(F.sum("beds").alias("beds"), F.sum("stays").alias("stays"))
    # One row per day at most for each type.
    days = Window.partitionBy("bed_type").orderBy("day")
    counts = per_day.select("bed_type", "day", F.lead("day").over(days).alias("next"),
                            F.sum("beds").over(days).alias("occupied_beds"), F.sum("stays").over(days).alias("stays"))
    return counts.filter("occupied_beds > 0").select(
        F.explode(F.sequence("day", F.date_sub("next", 1))).alias("day"), "bed_type", "occupied_beds", "stays")


def double_bookings(admissions: DataFrame) -> DataFrame:
    """Pairs of stays whose occupancy periods overlap on the same bed."""
    stays = (admissions.filter(F.col("room_id").isNotNull() & F.col("bed_id").isNotNull())
             .dropDuplicates(["admission_id"]).select("admission_id", *BED, "admitted_at", "left_at"))
    return overlapping_stays(stays)


# Jobs over the tables in ``data_dir``.

def active_admissions_by_reason(spark: SparkSession, data_dir: str, reason_part: str = "fratura") -> DataFrame:
    """Currently active stays per stored reason containing ``reason_part``, case ignored."""
    return active_by_reason(read_table(spark, data_dir, "admissions"), reason_part)


def patient_stay_days(spark: SparkSession, data_dir: str, start=PERIOD_START, end=PERIOD_END,
                      patient_id: int | None = None) -> DataFrame:
    """Whole days in hospital per patient over stays wholly inside a period."""
    out = stay_days(read_table(spark, data_dir, "admissions"), start, end)
    return out if patient_id is None else out.filter(F.col("patient_id") == patient_id)


def admissions_by_reason(spark: SparkSession, data_dir: str, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    """Stays per reason lying wholly inside a period."""
    return reason_counts(read_table(spark, data_dir, "admissions"), start, end)


def approx_distinct_patients_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct patients per stored reason."""
    return distinct_patients_by_reason(read_table(spark, data_dir, "admissions"))


def approx_stay_quantiles_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of stay length per stored reason."""
    return stay_quantiles_by_reason(read_table(spark, data_dir, "admissions"))


def length_of_stay_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed stays and average whole-day length per stored reason."""
    return stay_length_by_reason(read_table(spark, data_dir, "admissions"))


def patient_admission_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per patient: stays, first and last entry, open stays, distinct names recorded."""
    return admission_history(read_table(spark, data_dir, "admissions"))


def physician_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stays started per responsible doctor and month."""
    return doctor_workload(read_table(spark, data_dir, "admissions"), read_table(spark, data_dir, "physicians"))


def exam_volume_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exams and their cost per exam type and month."""
    return exam_volume(read_table(spark, data_dir, "exams"))


def doses_by_giver_and_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Doses per giver and calendar day with the distinct stays served."""
    return doses_by_giver_day(read_table(spark, data_dir, "administrations"),
                              read_table(spark, data_dir, "prescriptions"))


def daily_bed_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Beds occupied and stays present at each midnight of 2020-2024, per bed type."""
    return bed_census(read_table(spark, data_dir, "admissions"), read_table(spark, data_dir, "beds"))


def bed_double_booking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of stays whose occupancy of the same bed overlaps."""
    return double_bookings(read_table(spark, data_dir, "admissions"))


def readmissions_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discharges per reason and the share of patients who were back within 30 days."""
    return readmissions(read_table(spark, data_dir, "admissions"))
