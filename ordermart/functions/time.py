"""Time text parsing and calendar arithmetic on wall-clock timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Valid time text is 'YYYY-MM-DD HH:MM:SS' or 'YYYY-MM-DD' (midnight).
TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"

_DAY_MICROS = 86_400_000_000


def parse_time_text(col: Column) -> Column:
    """TIMESTAMP_NTZ for valid time text; NULL for anything else.

    The pattern rejects the looser forms a plain cast accepts (padding, 'T',
    one-digit months); the cast then rejects impossible dates such as
    30 February or month 00.
    """
    return F.when(col.rlike(TIME_TEXT), col.try_cast("timestamp_ntz"))


def is_invalid_time_text(col: Column) -> Column:
    """True when text is present but does not parse as a time."""
    return col.isNotNull() & parse_time_text(col).isNull()


def calendar_day_diff(end: Column, start: Column) -> Column:
    """Signed count of midnights between two times (calendar days)."""
    return F.datediff(F.to_date(end), F.to_date(start))


def elapsed_day_diff(end: Column, start: Column) -> Column:
    """Floor of elapsed time in 24-hour days; minus one hour gives -1."""
    diff = F.timestamp_diff("MICROSECOND", start, end)
    return F.floor(diff / F.lit(_DAY_MICROS)).cast("int")


def epoch_micros(ts: Column) -> Column:
    """Wall-clock microseconds since 1970-01-01 00:00, for ordering."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)


def date_key(d: Column) -> Column:
    """Surrogate key of a calendar date: its yyyymmdd number, stable across loads."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("long")


def late_flag(delivered: Column, estimated: Column) -> Column:
    """Delivered strictly after the estimate; NULL while undelivered."""
    return F.when(delivered.isNotNull(), delivered > estimated)


def calendar_parts(d: Column) -> dict[str, Column]:
    """Calendar attributes of a date; weekday and week number are ISO."""
    return {
        "year": F.year(d).cast("smallint"),
        "quarter": F.quarter(d).cast("smallint"),
        "month": F.month(d).cast("smallint"),
        "month_name": F.date_format(d, "MMMM"),
        "day": F.dayofmonth(d).cast("smallint"),
        "day_of_week": (F.weekday(d) + 1).cast("smallint"),
        "day_name": F.date_format(d, "EEEE"),
        "week_of_year": F.weekofyear(d).cast("smallint"),
        "is_weekend": F.weekday(d) >= 5,
    }
