"""Money and ratio helpers.

Money becomes DECIMAL(14,2) at ingest, so sums are exact and ties are real
ties.  Ratios divide doubles made from exact sums, which keeps them
independent of the order in which partial sums were combined.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schemas import MONEY


def exact_cast(col: Column, sql_type: str, what: str) -> Column:
    """``col`` as ``sql_type``; NULL and NaN give NULL.

    A value that can't be read as the type, or doesn't fit it, stops the job
    with a message that names ``what`` and the value, so no amount is lost
    from a sum unnoticed.
    """
    text, value = col.cast("string"), col.try_cast(sql_type)
    lost = col.isNotNull() & value.isNull() & (text != "NaN")
    message = F.concat(F.lit(f"{what} does not fit {sql_type}: "), text)
    return F.when(lost, F.raise_error(message).cast(sql_type)).otherwise(value)


def to_money(col: Column, what: str = "amount") -> Column:
    """Exact cents: a double written with two decimals keeps that value.

    Casting a double to DECIMAL rounds its shortest decimal form half up,
    so 345.67 stays 345.67 and 0.125 becomes 0.13.  An amount too large for
    the type stops the job.
    """
    return exact_cast(col, MONEY, what)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double; NULL when the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def percent(numerator: Column, denominator: Column, places: int = 2) -> Column:
    """100 x numerator / denominator rounded, 0 when the denominator is 0."""
    return F.coalesce(F.round(F.lit(100.0) * safe_ratio(numerator, denominator), places), F.lit(0.0))


def within_tolerance(actual: Column, expected: Column, tolerance: str = "0.01") -> Column:
    """|actual - expected| <= tolerance after rounding both to cents."""
    a = F.round(actual.cast("decimal(38,10)"), 2)
    e = F.round(expected.cast("decimal(38,10)"), 2)
    return F.abs(a - e) <= F.lit(tolerance).cast("decimal(10,2)")
