"""Scalar expressions: case folding, text, dates, money and day counts.

Each returns a ``Column`` built from built-in functions, so Catalyst can fold constants,
push predicates and keep the work in whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

TOTAL = T.DecimalType(18, 2)

# Status words stored in the order and admission tables.
CANCELLED = "CANCELADO"
ACTIVE = "ATIVA"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ts(value: str | dt.datetime | None) -> Column:
    """A zone-free timestamp literal."""
    if value is None:
        return F.lit(None).cast(T.TimestampNTZType())
    if isinstance(value, dt.datetime):
        value = value.isoformat(sep=" ")
    return F.lit(value).cast(T.TimestampNTZType())


def like_pattern(text: str) -> str:
    """``%text%`` for Spark's LIKE: ``%`` and ``_`` stay wildcards, backslashes are literal."""
    return "%" + text.replace("\\", "\\\\") + "%"


def contains_text(c: Column | str, text: str | None, ignore_case: bool = True) -> Column:
    """``c LIKE '%text%'``; a NULL search text matches every non-NULL value."""
    c = _col(c)
    if text is None:
        return c.isNotNull()
    if ignore_case:
        return F.upper(c).like(like_pattern(text.upper()))
    return c.like(like_pattern(text))


def contains_column(c: Column | str, text: Column | str) -> Column:
    """Upper-cased ``c`` contains upper-cased ``text`` as a LIKE pattern (wildcards kept)."""
    pattern = F.concat(F.lit("%"), F.replace(F.upper(_col(text)), F.lit("\\"), F.lit("\\\\")),
                       F.lit("%"))
    return F.like(F.upper(_col(c)), pattern)


def not_cancelled(status: Column | str, cancelled: str = CANCELLED) -> Column:
    """Status with trailing blanks removed is non-NULL and not the cancelled word (case-sensitive)."""
    s = F.rtrim(_col(status))
    return s.isNotNull() & (s != F.lit(cancelled))


def is_active_exact(status: Column | str, active: str = ACTIVE) -> Column:
    """Status equal to the active word exactly: no case folding, no trimming; NULL is not active."""
    return F.coalesce(_col(status) == F.lit(active), F.lit(False))


def is_active_upper(status: Column | str, active: str = ACTIVE) -> Column:
    """Upper-cased status equal to the active word (blanks kept); NULL is not active."""
    return F.coalesce(F.upper(_col(status)) == F.lit(active), F.lit(False))


def concat_text(*cols: Column | str) -> Column:
    """Concatenation in which NULL reads as empty text."""
    return F.concat_ws("", *[_col(c) for c in cols])


def format_timestamp(c: Column | str, seconds: bool = True) -> Column:
    """A zone-free timestamp as ``dd-MM-yyyy HH:mm:ss``, or without its seconds.

    ``date_format`` would read the time in the session's zone and move times that this zone skips.
    """
    time = F.substring(_col(c).cast("string"), 12, 8 if seconds else 5)
    return F.concat(F.date_format(F.to_date(_col(c)), "dd-MM-yyyy"), F.lit(" "), time)


def truncate_time(c: Column | str, unit: str) -> Column:
    """A zone-free timestamp cut to its whole ``hour`` or ``second``, whatever the session's zone."""
    c = _col(c)
    rest = F.make_dt_interval(F.lit(0), F.hour(c), *([F.minute(c), F.second(c)] if unit == "second" else []))
    return F.to_date(c).cast("timestamp_ntz") + rest


def parse_date(c: Column | str, pattern: str = "dd-MM-yyyy") -> Column:
    """Text in ``pattern`` as a date; null when there is no such day."""
    return F.try_to_date(_col(c), pattern)


def format_money(c: Column | str, symbol: str = "R$ ") -> Column:
    """Money as text with a currency prefix, thousands dots and a decimal comma."""
    text = F.format_number(_col(c), 2)
    return F.concat(F.lit(symbol), F.translate(text, ",.", ".,"))


def round_money(c: Column | str, scale: int = 2) -> Column:
    """Round half away from zero to ``scale`` places."""
    return F.round(_col(c), scale)


def as_total(c: Column | str) -> Column:
    """Cast to the decimal(18,2) used for sums of money."""
    return _col(c).cast(TOTAL)


def whole_days(start: Column | str, end: Column | str) -> Column:
    """Complete 24-hour periods from ``start`` to ``end``, truncated toward zero.

    The day field of the timestamp difference; calendar dates play no part, so 47 hours
    give 1 and an end before the start gives zero or a negative number.
    """
    return F.extract(F.lit("DAY"), _col(end) - _col(start)).cast("bigint")


def whole_seconds(start: Column | str, end: Column | str) -> Column:
    """Complete seconds from ``start`` to ``end``, truncated toward zero."""
    return F.timestamp_diff("SECOND", _col(start), _col(end))


def month_start(c: Column | str) -> Column:
    """First day of the calendar month of a timestamp, as a date."""
    return F.trunc(F.to_date(_col(c)), "month")


def default_period(start: str | dt.datetime | None, end: str | dt.datetime | None,
                   as_of: str | dt.datetime | None = None,
                   days: int = 30) -> tuple[dt.datetime, dt.datetime]:
    """Period bounds; when either bound is missing both become the ``days`` before ``as_of``."""
    def parse(v):
        if v is None or isinstance(v, dt.datetime):
            return v
        return dt.datetime.fromisoformat(str(v))
    start, end = parse(start), parse(end)
    if start is None or end is None:
        now = parse(as_of) or dt.datetime.now()
        return now - dt.timedelta(days=days), now
    return start, end
