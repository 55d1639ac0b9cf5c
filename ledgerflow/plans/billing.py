"""Statements and bills of every stay: header, room, physician, medication and exam charges.

Each part is aggregated to one row per stay first and only then joined on
``admission_id``, so medication lines never multiply exam lines. Per-line outputs get
their subtotals by joining the per-stay aggregate back, which adaptive execution splits
when one stay owns a large share of the lines; line numbers and running totals use the
chunked running-total operator for the same reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.expressions import format_timestamp, as_total, format_money, month_start, whole_days
from ledgerflow.operators.changes import DELETE, latest_change
from ledgerflow.operators.intervals import BED
from ledgerflow.operators.ordering import day_chunk, running_total
from ledgerflow.operators.relational import distinct_rows, lookup_exactly_one, lookup_summary
from ledgerflow.operators.rules import NOT_ENOUGH_DATA, ZERO_DIVISOR
from ledgerflow.session import new_run_dir
from ledgerflow.sources.sinks import write_table
from ledgerflow.sources.tables import read_table

STAFF_REGISTER = "EFETIVO"
HOSPITAL_TABLES = ("admissions", "physicians", "specialties", "beds", "prescriptions",
                   "administrations", "exams")


def hospital_tables(spark: SparkSession, data_dir: str, admission_id: int | None = None) -> dict[str, DataFrame]:
    """The hospital tables with copies collapsed, optionally narrowed to one stay.

    The single-stay filter reaches the Parquet scans of admissions, prescriptions and exams.
    """
    h = {n: read_table(spark, data_dir, n) for n in HOSPITAL_TABLES}
    if admission_id is not None:
        for n in ("admissions", "prescriptions", "exams"):
            h[n] = h[n].filter(F.col("admission_id") == admission_id)
    # Key-based de-duplication lets each consumer prune the columns it does not use; the raw
    # tables stay available for outputs that carry text columns (see ``distinct_rows``).
    h["admissions_rows"] = h["admissions"]
    h["administrations_rows"] = h["administrations"]
    h["admissions"] = h["admissions"].dropDuplicates(["admission_id"])
    h["administrations"] = h["administrations"].dropDuplicates(["administration_id"])
    return h


def header(h: dict[str, DataFrame]) -> DataFrame:
    """Patient, reason, responsible doctor, entry and departure of each stay with a known doctor."""
    doctors = h["physicians"].select("doctor_id", "doctor_name")
    return (h["admissions"].join(doctors, "doctor_id")
            .select("admission_id", "patient_name", "reason", "doctor_name", "admitted_at", "left_at"))


def bed_rates(beds: DataFrame) -> DataFrame:
    """Per bed: 'found' with its single daily rate, or 'ambiguous' (NULL is a rate value)."""
    return lookup_summary(beds, BED, "daily_rate")


def bed_rate_lookup_rows(h: dict[str, DataFrame]) -> DataFrame:
    """Each stay's bed daily rate, labelled 'found', 'missing' or 'ambiguous'."""
    stays = h["admissions"].select("admission_id", *BED)
    return lookup_exactly_one(stays, h["beds"], BED, "daily_rate").select("admission_id", "lookup", "daily_rate")


def room_charges(h: dict[str, DataFrame], scale: int = 2) -> DataFrame:
    """Whole days from entry to departure times the bed's single daily rate.

    An amount in [0, 1) after rounding is replaced by one daily rate; a negative amount stays.
    """
    rates = bed_rates(h["beds"]).filter(F.col("lookup") == "found").drop("lookup")
    stays = h["admissions"].filter(F.col("left_at").isNotNull()).select("admission_id", *BED,
                                                                        "admitted_at", "left_at")
    days = whole_days("admitted_at", "left_at")
    amount = F.round(days * F.col("daily_rate"), scale)
    charge = F.when((amount >= 0) & (amount < 1), F.col("daily_rate")).otherwise(amount)
    return (stays.join(rates, BED)
            .select("admission_id", days.alias("days"), "daily_rate", as_total(charge).alias("room_charge")))


def physician_charges(h: dict[str, DataFrame], scale: int = 2) -> DataFrame:
    """Whole days from entry to discharge times the service rate of the staff doctor's specialty."""
    staff = (h["physicians"].filter(F.col("register") == STAFF_REGISTER)
             .select("doctor_id", "specialty_id"))
    rates = h["specialties"].select("specialty_id", "service_rate")
    stays = h["admissions"].filter(F.col("discharged_at").isNotNull())
    days = whole_days("admitted_at", "discharged_at")
    return (stays.join(staff, "doctor_id").join(rates, "specialty_id")
            .select("admission_id", days.alias("days"), "service_rate",
                    as_total(F.round(days * F.col("service_rate"), scale)).alias("physician_charge")))


def medication_lines(h: dict[str, DataFrame], scale: int = 2, full: bool = False) -> DataFrame:
    """One priced line per administration of a known prescription.

    ``line_cost`` = dose_cost x dose_given / dosage, exact decimal arithmetic rounded half away
    from zero; NULL for a NULL factor or a zero dosage. ``full`` keeps the time and giver of
    each dose for itemised output. Lines that ``price_once`` has written are read instead.
    """
    if "medication_lines" in h:
        return h["medication_lines"]
    rx = h["prescriptions"].select("prescription_id", "admission_id", "medication_id",
                                   "medication_name", "dose_cost", "dosage")
    doses = (distinct_rows(h["administrations_rows"], ["administration_id", "prescription_id", "given_at",
                                                        "given_by", "dose_given"])
             if full else h["administrations"])
    lines = doses.join(rx, "prescription_id")
    cost = F.try_divide(F.col("dose_cost") * F.col("dose_given"), F.col("dosage"))
    return lines.withColumn("line_cost", as_total(F.round(cost, scale)))


def price_once(h: dict[str, DataFrame], path: str, scale: int = 2) -> dict[str, DataFrame]:
    """Write all priced medication lines to ``path``; what needs them later reads them from there."""
    write_table(medication_lines(h, scale, full=True), path)
    return {**h, "medication_lines": h["prescriptions"].sparkSession.read.parquet(path)}


def medication_usage(h: dict[str, DataFrame], scale: int = 2) -> DataFrame:
    """Doses, amount given and priced cost per medication and month.

    Each line is priced on its own and rounded before summing, but lines of one
    prescription, month and dose size cost the same. Doses are therefore counted per
    (prescription, month, dose) first, which folds a prescription with very many doses into
    a few rows before the join with prescriptions.
    """
    per = (h["administrations"]
           .groupBy("prescription_id", month_start("given_at").alias("month"), "dose_given")
           .agg(F.count("*").alias("n")))
    rx = h["prescriptions"].select("prescription_id", "medication_id", "dose_cost", "dosage")
    cost = as_total(F.round(F.try_divide(F.col("dose_cost") * F.col("dose_given"), F.col("dosage")), scale))
    priced = per.join(rx, "prescription_id").withColumn("line_cost", cost)
    return (priced.groupBy("medication_id", "month")
            .agg(F.sum("n").cast("bigint").alias("doses"),
                 as_total(F.sum(F.col("dose_given") * F.col("n"))).alias("amount"),
                 as_total(F.sum(F.col("line_cost") * F.col("n"))).alias("cost"),
                 F.sum(F.when(F.col("line_cost").isNull(), F.col("n")).otherwise(0)).cast("bigint")
                 .alias("unpriced")))


def cost_outliers(h: dict[str, DataFrame], factor: int = 3, scale: int = 2) -> DataFrame:
    """Priced medication lines costing more than ``factor`` times their medication's mean line.

    The mean is taken over the medication's priced lines; the test ``line_cost x lines >
    factor x total`` is exact decimal arithmetic. Per-medication totals are one small
    aggregate joined back to the lines.
    """
    lines = medication_lines(h, scale).filter(F.col("line_cost").isNotNull())
    per_med = lines.groupBy("medication_id").agg(F.count("*").alias("medication_lines"),
                                                 as_total(F.sum("line_cost")).alias("medication_total"))
    flagged = lines.join(per_med, "medication_id").filter(
        (F.col("medication_total") > 0)
        & (F.col("line_cost") * F.col("medication_lines") > F.col("medication_total") * factor))
    return flagged.select("administration_id", "admission_id", "medication_id", "line_cost",
                          "medication_lines", "medication_total")


def medication_subtotals(lines: DataFrame) -> DataFrame:
    """Per stay: medication line count, subtotal (NULL when a line is NULL) and zero-dosage lines."""
    return lines.groupBy("admission_id").agg(
        F.count("*").alias("medication_lines"),
        F.when(F.count_if(F.col("line_cost").isNull()) == 0, as_total(F.sum("line_cost"))).alias("subtotal"),
        F.count_if(F.col("dosage") == 0).alias("zero_dosage_lines"),
    )


def medication_charge_rows(h: dict[str, DataFrame], scale: int = 2) -> DataFrame:
    """Priced medication lines with the stay's subtotal repeated on each line."""
    lines = medication_lines(h, scale, full=True)
    subtotals = medication_subtotals(lines).select("admission_id", "subtotal")
    return lines.join(subtotals, "admission_id").select(
        "administration_id", "admission_id", "given_at", "given_by", "medication_name", "dose_given",
        "dose_cost", "dosage", "line_cost", "subtotal")


def charge_adjustments(h: dict[str, DataFrame], changes: DataFrame, scale: int = 2) -> DataFrame:
    """Stays whose medication charge changes once ``changes`` to the doses are taken in.

    Only changed doses are priced twice: their old lines are taken off a stay's sum and their new
    ones put on it, as are counts of lines without a price. Charges as delivered are summed for
    the stays that these lines belong to, not for all.
    """
    latest = latest_change(changes.distinct(), "administration_id")
    dose = ["prescription_id", "dose_given"]
    old = distinct_rows(h["administrations_rows"].join(latest, "administration_id", "left_semi"),
                        ["administration_id", *dose]).withColumn("sign", F.lit(-1))
    new = latest.filter(F.col("op") != DELETE).select(
        "administration_id", *[F.col("after")[c].alias(c) for c in dose], F.lit(1).alias("sign"))
    unpriced = F.col("line_cost").isNull().cast("int")
    moved = medication_lines({**h, "administrations": old.unionByName(new)}, scale).groupBy("admission_id").agg(
        F.sum(F.col("sign") * F.coalesce("line_cost", F.lit(0))).alias("more"),
        F.sum(F.col("sign") * unpriced).alias("more_unpriced")).filter("more <> 0 OR more_unpriced <> 0")
    touched = {**h, "prescriptions": h["prescriptions"].join(moved, "admission_id", "left_semi")}
    before = medication_lines(touched, scale).groupBy("admission_id").agg(
        F.sum(F.coalesce("line_cost", F.lit(0))).alias("cost"), F.sum(unpriced).alias("unpriced"))
    cost, nulls = F.coalesce("cost", F.lit(0)), F.coalesce("unpriced", F.lit(0))
    return moved.join(before, "admission_id", "left").select(
        "admission_id", F.when(nulls == 0, as_total(cost)).alias("charge_before"),
        F.when(nulls + F.col("more_unpriced") == 0, as_total(cost + F.col("more"))).alias("charge_after"),
    ).filter(~F.col("charge_before").eqNullSafe(F.col("charge_after"))).withColumn(
        "adjustment", as_total(F.col("charge_after") - F.col("charge_before")))


def lines_outside_stay(h: dict[str, DataFrame], scale: int = 2) -> DataFrame:
    """Doses and exams dated before the entry or after the departure of the stay they are charged to."""
    doses = medication_lines(h, scale, full=True).select(
        F.lit("dose").alias("kind"), F.col("administration_id").alias("line_id"), "admission_id",
        F.col("given_at").alias("happened_at"), F.col("line_cost").alias("amount"))
    exams = h["exams"].select(
        F.lit("exam").alias("kind"), F.col("exam_id").alias("line_id"), "admission_id",
        F.col("examined_at").alias("happened_at"), as_total("exam_cost").alias("amount"))
    stays = distinct_rows(h["admissions_rows"], ["admission_id", "admitted_at", "left_at"])
    problem = F.when(F.col("happened_at") < F.col("admitted_at"), F.lit("before_entry")).when(
        F.col("happened_at") > F.col("left_at"), F.lit("after_departure"))
    return doses.unionByName(exams).join(stays, "admission_id").withColumn("problem", problem).filter(
        "problem IS NOT NULL").select("kind", "line_id", "admission_id", "happened_at", "problem", "amount")


def exam_charge_rows(h: dict[str, DataFrame], scale: int = 2) -> DataFrame:
    """Exam count and cost subtotal per stay; the subtotal is NULL when any cost is NULL."""
    return h["exams"].groupBy("admission_id").agg(
        F.count("*").alias("exam_count"),
        F.when(F.count_if(F.col("exam_cost").isNull()) == 0,
               as_total(F.sum(F.round("exam_cost", scale)))).alias("exam_charge"))


def exam_statement_rows(h: dict[str, DataFrame]) -> DataFrame:
    """Exams of known stays in time order (NULL times first, then id) with running totals."""
    known = h["admissions"].select("admission_id")
    order = [F.col("examined_at").asc_nulls_first(), F.col("exam_id").asc()]
    out = running_total(h["exams"], ["admission_id"], order, "exam_cost", day_chunk("examined_at"), groups=known)
    return out.select("admission_id", "line_no", "exam_id", "examined_at", "exam_type", "finding",
                      "exam_cost", as_total("running_total").alias("running_total"))


def _with_flags(h: dict[str, DataFrame], scale: int) -> DataFrame:
    stays = h["admissions"].select("admission_id")
    room = room_charges(h, scale).select("admission_id", "room_charge", F.lit(True).alias("_room"))
    phys = physician_charges(h, scale).select("admission_id", "physician_charge", F.lit(True).alias("_phys"))
    meds = medication_subtotals(medication_lines(h, scale))
    exams = exam_charge_rows(h, scale)
    return (stays.join(room, "admission_id", "left")
            .join(phys, "admission_id", "left")
            .join(meds, "admission_id", "left")
            .join(exams, "admission_id", "left"))


def bill_rows(h: dict[str, DataFrame], scale: int = 2) -> DataFrame:
    """Room, physician, medication and exam charges and the total of every stay.

    No medication lines or no exams count as 0, while a NULL line makes its part NULL.
    A missing room or physician charge gives -20035 and otherwise a zero dosage -1476; the
    total is NULL whenever a part is NULL or an error is set.
    """
    b = _with_flags(h, scale)
    med = F.when(F.col("medication_lines").isNull(), F.lit(0)).otherwise(F.col("subtotal"))
    exm = F.when(F.col("exam_count").isNull(), F.lit(0)).otherwise(F.col("exam_charge"))
    error = (F.when(F.col("_room").isNull() | F.col("_phys").isNull(), F.lit(NOT_ENOUGH_DATA))
             .when(F.coalesce(F.col("zero_dosage_lines"), F.lit(0)) > 0, F.lit(ZERO_DIVISOR))
             .cast("int"))
    b = (b.withColumn("medication_charge", as_total(med))
         .withColumn("exam_charge", as_total(exm))
         .withColumn("error_code", error))
    total = F.col("room_charge") + F.col("physician_charge") + F.col("medication_charge") + F.col("exam_charge")
    return b.select("admission_id", "room_charge", "physician_charge", "medication_charge", "exam_charge",
                    as_total(F.when(F.col("error_code").isNull(), total)).alias("total"), "error_code")


def unbillable_causes(h: dict[str, DataFrame]) -> DataFrame:
    """Stays per cause that prevents a bill; a stay can have several causes."""
    stays = h["admissions"]
    rates = bed_rates(h["beds"]).select(*BED, "lookup")
    staff = (h["physicians"].filter(F.col("register") == STAFF_REGISTER)
             .select("doctor_id", "specialty_id", F.lit(True).alias("_staff")))
    specs = h["specialties"].select("specialty_id", F.lit(True).alias("_spec"))
    rx = h["prescriptions"].select("prescription_id", "admission_id", "dosage")
    given = h["administrations"].select("prescription_id").distinct()
    zero = (given.join(rx.filter(F.col("dosage") == 0), "prescription_id")
            .select("admission_id").distinct().withColumn("_zero", F.lit(True)))
    s = (stays.select("admission_id", "doctor_id", *BED, "discharged_at", "left_at")
         .join(rates, BED, "left")
         .join(staff, "doctor_id", "left")
         .join(specs, "specialty_id", "left")
         .join(zero, "admission_id", "left"))
    causes = F.array_compact(F.array(
        F.when(F.col("left_at").isNull(), F.lit("no_departure")),
        F.when(F.col("discharged_at").isNull(), F.lit("no_discharge")),
        F.when(F.col("lookup").isNull(), F.lit("bed_missing")),
        F.when(F.col("lookup") == "ambiguous", F.lit("bed_ambiguous")),
        F.when(F.col("_staff").isNull(), F.lit("not_staff_doctor")),
        F.when(F.col("_staff") & F.col("_spec").isNull(), F.lit("specialty_missing")),
        F.when(F.col("_zero"), F.lit("zero_dosage")),
    ))
    return (s.select(F.explode(causes).alias("cause")).groupBy("cause")
            .agg(F.count("*").alias("stays")))


def revenue_by_specialty_month(h: dict[str, DataFrame], b: DataFrame) -> DataFrame:
    """Complete bills summed per specialty of the responsible doctor and month of departure."""
    complete = b.filter(F.col("error_code").isNull() & F.col("total").isNotNull())
    doctors = h["physicians"].select("doctor_id", "specialty_id")
    stays = h["admissions"].select("admission_id", "doctor_id", "left_at")
    return (complete.join(stays, "admission_id").join(doctors, "doctor_id", "left")
            .groupBy("specialty_id", month_start("left_at").alias("month"))
            .agg(F.count("*").alias("bills"),
                 as_total(F.sum("room_charge")).alias("room"),
                 as_total(F.sum("physician_charge")).alias("physician"),
                 as_total(F.sum("medication_charge")).alias("medication"),
                 as_total(F.sum("exam_charge")).alias("exams"),
                 as_total(F.sum("total")).alias("total")))


def room_revenue(h: dict[str, DataFrame]) -> DataFrame:
    """Room charges per bed type (smallest type of the bed) and month of departure."""
    charges = room_charges(h).join(h["admissions"].select("admission_id", *BED, "left_at"), "admission_id")
    types = h["beds"].groupBy(*BED).agg(F.min("bed_type").alias("bed_type"))
    return (charges.join(types, BED, "left")
            .groupBy("bed_type", month_start("left_at").alias("month"))
            .agg(F.count("*").alias("stays"), as_total(F.sum("room_charge")).alias("revenue")))


# Printable text. Each section gets line numbers from per-stay counts, so no window spans a
# whole stay's text.

def _text(c):
    return F.coalesce(F.col(c).cast("string") if isinstance(c, str) else c.cast("string"), F.lit(""))


def _money(c):
    return F.coalesce(format_money(F.col(c)), F.lit(""))


def _when(c):
    return F.coalesce(format_timestamp(c, seconds=False), F.lit(""))


RULE = "-" * 78


def _header_lines(h: dict[str, DataFrame]) -> DataFrame:
    """Two header lines of every stay; an unknown doctor prints empty."""
    doctors = h["physicians"].select("doctor_id", "doctor_name")
    stays = distinct_rows(h["admissions_rows"], ["admission_id", "patient_name", "reason", "doctor_id",
                                                  "admitted_at", "left_at"])
    s = stays.join(doctors, "doctor_id", "left")
    first = F.concat(F.lit("Internacao: "), _text("admission_id"), F.lit("  Paciente: "), _text("patient_name"),
                     F.lit("  Motivo: "), _text("reason"))
    second = F.concat(F.lit("Medico responsavel: "), _text("doctor_name"), F.lit("  Entrada: "),
                      _when("admitted_at"), F.lit("  Saida: "), _when("left_at"))
    return s.select("admission_id", F.array(first, second).alias("lines"))


def _fixed(df: DataFrame, start: int, *lines) -> DataFrame:
    """Rows (admission_id, line_no, line) for fixed lines numbered from ``start``."""
    return df.select("admission_id", F.posexplode(F.array(*lines)).alias("i", "line")).select(
        "admission_id", (F.col("i") + start).cast("int").alias("line_no"), "line")


def exam_text_lines(h: dict[str, DataFrame]) -> DataFrame:
    """Exam statement text: two header lines, rule, column titles, one line per exam."""
    head = _header_lines(h)
    top = _fixed(head, 1, F.col("lines")[0], F.col("lines")[1], F.lit(RULE),
                 F.lit("Exame | Data/Hora | Tipo | Laudo | Custo | Total acumulado"))
    ex = exam_statement_rows(h)
    body = ex.select("admission_id", (F.col("line_no") + 4).cast("int").alias("line_no"),
                     F.concat_ws(" | ", _text("exam_id"), _when("examined_at"), _text("exam_type"),
                                 _text("finding"), _money("exam_cost"), _money("running_total")).alias("line"))
    return top.unionByName(body)


def bill_text_lines(h: dict[str, DataFrame], b: DataFrame, scale: int = 2) -> DataFrame:
    """Full bill text of every stay: header, room, physician, medication and exam sections, total.

    ``b`` holds the bills. Fixed lines come from one row per stay exploded once; medication
    and exam lines are numbered by the chunked running total and shifted by the stay's
    medication count, so no section is computed twice.
    """
    head = _header_lines(h)
    known = h["admissions"].select("admission_id")
    lines = medication_lines(h, scale, full=True)
    med = running_total(lines, ["admission_id"], [F.col("given_at").asc(), F.col("administration_id").asc()],
                        "line_cost", day_chunk("given_at"), total_out="_med_running", groups=known)
    ex = exam_statement_rows(h)
    m_n = lines.groupBy("admission_id").agg(F.count("*").alias("m"))
    e_n = h["exams"].groupBy("admission_id").agg(F.count("*").alias("e"))
    c = (b.join(m_n, "admission_id", "left").join(e_n, "admission_id", "left")
         .join(head, "admission_id", "left")
         .withColumn("m", F.coalesce("m", F.lit(0))).withColumn("e", F.coalesce("e", F.lit(0))))
    total_line = F.when(F.col("error_code").isNotNull(),
                        F.concat(F.lit("Conta nao pode ser fechada: erro "), _text("error_code"))).otherwise(
        F.concat(F.lit("TOTAL: "), _money("total")))
    m, e = F.col("m"), F.col("e")

    def at(n, text):
        return F.struct((n if isinstance(n, type(m)) else F.lit(n)).cast("int").alias("line_no"),
                        text.alias("line"))

    fixed = c.select("admission_id", F.explode(F.array(
        at(1, F.coalesce(F.col("lines")[0], F.lit(""))),
        at(2, F.coalesce(F.col("lines")[1], F.lit(""))),
        at(3, F.lit(RULE)),
        at(4, F.concat(F.lit("Diarias do quarto: "), _money("room_charge"))),
        at(5, F.concat(F.lit("Honorarios medicos: "), _money("physician_charge"))),
        at(6, F.lit("Medicamentos: Data/Hora | Aplicado por | Medicamento | Dose | Custo")),
        at(m + 7, F.concat(F.lit("Subtotal medicamentos: "), _money("medication_charge"))),
        at(m + 8, F.lit("Exames: Exame | Data/Hora | Tipo | Custo")),
        at(m + e + 9, F.concat(F.lit("Subtotal exames: "), _money("exam_charge"))),
        at(m + e + 10, total_line),
    )).alias("l")).select("admission_id", "l.line_no", "l.line")
    med_body = med.select("admission_id", (F.col("line_no") + 6).cast("int").alias("line_no"),
                          F.concat_ws(" | ", _when("given_at"), _text("given_by"), _text("medication_name"),
                                      _text("dose_given"), _money("line_cost")).alias("line"))
    ex_body = (ex.join(m_n, "admission_id", "left")
               .select("admission_id", (F.col("line_no") + F.coalesce("m", F.lit(0)) + 8).cast("int").alias("line_no"),
                       F.concat_ws(" | ", _text("exam_id"), _when("examined_at"), _text("exam_type"),
                                   _money("exam_cost")).alias("line")))
    return fixed.unionByName(med_body).unionByName(ex_body)


# Jobs over the tables in ``data_dir``.

def admission_header(spark: SparkSession, data_dir: str, admission_id: int | None = None) -> DataFrame:
    """Statement header of every stay (or one) whose doctor is a known physician."""
    return header(hospital_tables(spark, data_dir, admission_id))


def bed_rate_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stay's bed rate with the outcome of the lookup."""
    return bed_rate_lookup_rows(hospital_tables(spark, data_dir))


def room_charge(spark: SparkSession, data_dir: str, scale: int = 2) -> DataFrame:
    """Room charge of every departed stay with a single bed rate."""
    return room_charges(hospital_tables(spark, data_dir), scale)


def physician_charge(spark: SparkSession, data_dir: str, scale: int = 2) -> DataFrame:
    """Physician charge of every discharged stay of a staff doctor with a known specialty."""
    return physician_charges(hospital_tables(spark, data_dir), scale)


def medication_charges(spark: SparkSession, data_dir: str, scale: int = 2) -> DataFrame:
    """Priced medication lines of every stay with the stay's subtotal."""
    return medication_charge_rows(hospital_tables(spark, data_dir), scale)


def medication_usage_by_month(spark: SparkSession, data_dir: str, scale: int = 2) -> DataFrame:
    """Doses, amount given, priced cost and unpriced lines per medication and month."""
    return medication_usage(hospital_tables(spark, data_dir), scale)


def medication_cost_outliers(spark: SparkSession, data_dir: str, factor: int = 3) -> DataFrame:
    """Medication lines costing more than ``factor`` times the mean line of their medication."""
    return cost_outliers(hospital_tables(spark, data_dir), factor)


def medication_bill_adjustments(spark: SparkSession, data_dir: str, scale: int = 2) -> DataFrame:
    """Stays whose medication charge the administration feed changes, and by how much."""
    return charge_adjustments(hospital_tables(spark, data_dir), read_table(spark, data_dir, "administration_changes"),
                              scale)


def charges_outside_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Doses and exams dated outside the stay that they are charged to."""
    return lines_outside_stay(hospital_tables(spark, data_dir))


def exam_charges(spark: SparkSession, data_dir: str, scale: int = 2) -> DataFrame:
    """Exam count and cost subtotal per stay."""
    return exam_charge_rows(hospital_tables(spark, data_dir), scale)


def exam_statement(spark: SparkSession, data_dir: str, admission_id: int | None = None) -> DataFrame:
    """Itemised exam statement of every stay (or one) with running totals."""
    return exam_statement_rows(hospital_tables(spark, data_dir, admission_id))


def unbillable_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stays whose bill cannot be produced, counted per cause."""
    return unbillable_causes(hospital_tables(spark, data_dir))


def revenue_by_specialty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals of complete bills per specialty and month of departure."""
    h = hospital_tables(spark, data_dir)
    return revenue_by_specialty_month(h, bill_rows(h))


def room_revenue_by_bed_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Room charges per bed type and month of departure."""
    return room_revenue(hospital_tables(spark, data_dir))


def render_exam_statement(spark: SparkSession, data_dir: str, admission_id: int | None = None) -> DataFrame:
    """Printable exam statement text of every stay (or one)."""
    return exam_text_lines(hospital_tables(spark, data_dir, admission_id))


def render_admission_bill(spark: SparkSession, data_dir: str, admission_id: int | None = None,
                          scale: int = 2) -> DataFrame:
    """Printable full bill text of every stay (or one)."""
    lines = f"{new_run_dir(spark, 'render_admission_bill')}/medication_lines"
    h = price_once(hospital_tables(spark, data_dir, admission_id), lines, scale)
    return bill_text_lines(h, bill_rows(h, scale), scale)


def admission_bill(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                   admission_id: int | None = None, scale: int = 2) -> DataFrame:
    """Bills of every stay (or one), written with their printable text below ``out_dir``.

    The priced medication lines are written first, then the bills, and the text is rendered from
    both, so each is computed once. Every text row carries ``admission_id`` and
    ``line_no``, so the text is written without a sort. Returns the written bills.
    """
    out_dir = out_dir or new_run_dir(spark, "admission_bill")
    h = price_once(hospital_tables(spark, data_dir, admission_id), f"{out_dir}/medication_lines", scale)
    write_table(bill_rows(h, scale), f"{out_dir}/bills")
    written = spark.read.parquet(f"{out_dir}/bills")
    text = bill_text_lines(h, written, scale)
    text.write.mode("errorifexists").parquet(f"{out_dir}/bill_text")
    return written
