"""Column expressions shared by the jobs; all run inside Spark's generated code."""

from ledgerflow.functions import expressions
from ledgerflow.functions.expressions import (
    as_total,
    concat_text,
    contains_text,
    default_period,
    format_money,
    format_timestamp,
    is_active_exact,
    is_active_upper,
    like_pattern,
    month_start,
    not_cancelled,
    parse_date,
    round_money,
    ts,
    whole_days,
)

__all__ = [
    "expressions", "as_total", "concat_text", "contains_text", "default_period",
    "format_money", "format_timestamp", "is_active_exact", "is_active_upper", "like_pattern",
    "month_start", "not_cancelled", "parse_date", "round_money", "ts", "whole_days",
]
