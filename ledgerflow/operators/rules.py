"""Rule verdicts and the policies that act on them.

A rule adds an integer code column that is NULL when the row passes. A comparison with
NULL passes: a rule rejects only when its condition is TRUE.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Error codes reported by the rules and jobs; 100 marks a failed lookup, -1476 a zero divisor and
# -1 a key that exists already.
DOCTOR_NOT_FOUND = -20001
WRONG_CONTRACT = -20002
BED_OCCUPIED = -20005
PCT_OUT_OF_RANGE = -20025
PERIOD_REVERSED = -20030
NOT_ENOUGH_DATA = -20035
HIRED_IN_PAST = -20050
DISCOUNT_ABOVE_CAP = -20051
SELLER_OTHER_REGION = -20100
INVALID_MANAGER = -20103
NO_ORDERS = -20400
LOOKUP_FAILED = 100
ZERO_DIVISOR = -1476
KEY_EXISTS = -1


class RuleViolation(Exception):
    """Raised when an all-or-nothing batch holds a rejected row, or an argument is invalid."""

    def __init__(self, code: int, message: str):
        super().__init__(f"error {code}: {message}")
        self.code = code


def code_when(cond: Column, code: int) -> Column:
    """``code`` when ``cond`` is TRUE, else NULL (a NULL condition passes)."""
    return F.when(F.coalesce(cond, F.lit(False)), F.lit(code))


def accepted(codes: Sequence[str]) -> Column:
    """TRUE when every code column in ``codes`` is NULL."""
    out = F.lit(True)
    for c in codes:
        out = out & F.col(c).isNull()
    return out


def split_verdicts(df: DataFrame, flag: str = "accepted") -> tuple[DataFrame, DataFrame]:
    """Accepted and rejected rows; the two partition the input."""
    return df.filter(F.col(flag)), df.filter(~F.col(flag))


def first_rejection(df: DataFrame, order_col: str, codes: Sequence[str]) -> tuple | None:
    """The smallest ``order_col`` among rejected rows with its first non-NULL code, or None.

    A single aggregate: nothing but one row reaches the driver.
    """
    code = F.coalesce(*[F.col(c) for c in codes])
    row = (df.filter(code.isNotNull())
           .agg(F.min(F.struct(F.col(order_col).alias("k"), code.alias("code"))).alias("m"))
           .first())
    if row is None or row["m"] is None:
        return None
    return row["m"]["k"], row["m"]["code"]


def enforce_all_or_nothing(df: DataFrame, order_col: str, codes: Sequence[str]) -> DataFrame:
    """Fail the whole batch when any row is rejected; otherwise return it unchanged."""
    bad = first_rejection(df, order_col, codes)
    if bad is not None:
        raise RuleViolation(bad[1], f"batch rejected: {order_col} {bad[0]} fails with code {bad[1]}")
    return df


@dataclass(frozen=True)
class Rule:
    """A named rule: the operations it fires on and its code column (NULL when passing)."""

    name: str
    ops: tuple[str, ...]
    code: Column


def enforce_rules(changes: DataFrame, rules: Sequence[Rule], on_error: str = "quarantine",
                  order_col: str = "seq") -> DataFrame | tuple[DataFrame, DataFrame]:
    """Apply every rule registered for a row's operation.

    Adds one code column per rule (NULL when the rule does not fire or passes), a
    ``violations`` array of the failing rule names, and ``accepted``. With
    ``on_error='abort'`` the whole batch fails on its smallest rejected ``order_col`` and the
    judged rows are returned otherwise; with ``'quarantine'`` the accepted and rejected rows
    are returned as a pair; ``'mark'`` returns the judged rows.
    """
    judged = changes
    for r in rules:
        judged = judged.withColumn(r.name, F.when(F.col("op").isin(*r.ops), r.code).cast("int"))
    names = [r.name for r in rules]
    judged = (judged.withColumn("violations", F.array_compact(F.array(
        *[F.when(F.col(n).isNotNull(), F.lit(n)) for n in names])) if names else F.array().cast("array<string>"))
        .withColumn("accepted", accepted(names)))
    if on_error == "abort":
        return enforce_all_or_nothing(judged, order_col, names)
    if on_error == "quarantine":
        return split_verdicts(judged)
    if on_error == "mark":
        return judged
    raise ValueError(f"unknown policy {on_error!r}")
