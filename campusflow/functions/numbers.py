"""Exact rounding helpers.

Means are rounded from the exact decimal sum and the count, never from a
double, because a rounded double can land on the wrong side of a tie.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EXACT = "decimal(24,6)"


def exact(value: Column) -> Column:
    """A score as an exact decimal, for summing."""
    return value.cast(EXACT)


def mean_half_up(total: Column, count: Column, scale: int = 2, precision: int = 5) -> Column:
    """round_half_up(total / count, scale) as decimal(precision, scale); NULL when count is 0."""
    # A sum of sums is wider; the division would then keep too few digits to round once.
    ratio = total.cast(EXACT) / F.when(count > 0, count).cast("decimal(20,0)")
    return F.round(ratio, scale).try_cast(f"decimal({precision},{scale})")


def half_up_int(value: Column) -> Column:
    """Round a double half up (away from zero) to an int."""
    return F.round(value, 0).try_cast("int")


def seconds_between(later: Column, earlier: Column) -> Column:
    """later - earlier in seconds, with microsecond precision."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of an instant, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def calendar_age(birth: Column, as_of: Column) -> Column:
    """Difference of calendar years; month and day are ignored."""
    return F.year(as_of) - F.year(birth)
