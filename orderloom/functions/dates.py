"""Column expressions for date parts and durations."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def day_of_week(day: Column | str) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return F.dayofweek(day) - 1


def is_weekend(day: Column | str) -> Column:
    """Return whether the date is a Saturday or Sunday."""
    return F.weekday(day) >= 5


def week_start(moment: Column) -> Column:
    """Truncate a date or timestamp to the Monday of its week."""
    return F.trunc(moment.cast("date"), "week")


def month_start(moment: Column) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(moment.cast("date"), "month")


def month_number(moment: Column) -> Column:
    """Return the month as a YYYYMM integer, such as 201812, or 0 for null. Used as a partition key."""
    day = moment.cast("date")
    return F.coalesce(F.year(day) * 100 + F.month(day), F.lit(0))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact signed seconds between two TIMESTAMP_NTZ values, unaffected by daylight saving time."""
    return (end - start).cast("decimal(18,6)")


def days_between(start: Column, end: Column) -> Column:
    """Return the signed fractional days between two TIMESTAMP_NTZ values."""
    return seconds_between(start, end).cast("double") / SECONDS_PER_DAY
