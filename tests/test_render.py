"""Printable statements: every stay gets its fixed lines plus one line per item, numbered 1..n."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from ledgerflow.plans import billing
from ledgerflow.sources.tables import read_table


def line_numbers(df):
    per = {}
    for r in df.select("admission_id", "line_no").collect():
        per.setdefault(r[0], []).append(r[1])
    return per


def test_exam_statement_text(spark, sf01):
    text = billing.render_exam_statement(spark, sf01)
    stays = {r[0] for r in read_table(spark, sf01, "admissions").select("admission_id").distinct().collect()}
    exams = Counter(r[0] for r in read_table(spark, sf01, "exams").filter(
        F.col("admission_id").isin(list(stays))).select("admission_id").collect())
    per = line_numbers(text)
    assert set(per) == stays
    for stay, numbers in per.items():
        assert sorted(numbers) == list(range(1, 5 + exams.get(stay, 0)))
    ids = {str(r[0]) for r in read_table(spark, sf01, "exams").select("exam_id").collect()}
    body = [r[0] for r in text.filter("line_no > 4").select("line").collect()]
    assert all(line.split(" | ")[0] in ids for line in body)


def test_bill_text(spark, sf01):
    text = billing.render_admission_bill(spark, sf01)
    h = billing.hospital_tables(spark, sf01)
    meds = Counter(r[0] for r in billing.medication_lines(h).select("admission_id").collect())
    exams = Counter(r[0] for r in h["exams"].select("admission_id").collect())
    stays = {r[0] for r in h["admissions"].select("admission_id").collect()}
    per = line_numbers(text)
    assert set(per) == stays
    for stay, numbers in per.items():
        assert sorted(numbers) == list(range(1, 11 + meds.get(stay, 0) + exams.get(stay, 0))), stay
    totals = text.filter(F.col("line").startswith("TOTAL: ") | F.col("line").startswith("Conta nao pode"))
    assert totals.count() == len(stays)
