"""Wall-clock time arithmetic, independent of the session time zone.

Durations are stored as integer seconds and divided only for output, so sums are exact and
do not depend on partitioning.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
HOURS_PER_BUSINESS_DAY = 8

# Weekday labels used by the calendar, in report display order.
WEEKDAYS = (
    "Domingo",
    "Segunda-feira",
    "Terça-feira",
    "Quarta-feira",
    "Quinta-feira",
    "Sexta-feira",
    "Sábado",
)


def seconds_between(begin: Column, end: Column) -> Column:
    """Return whole seconds from ``begin`` to ``end``, negative if ``end`` is earlier."""
    return (end - begin).cast("long")


def second_of_day(moment: Column) -> Column:
    """Return whole seconds from midnight to ``moment``."""
    return seconds_between(start_of_day(moment.cast("date")), moment)


def to_hours(seconds: Column) -> Column:
    """Convert seconds to fractional hours."""
    return seconds / SECONDS_PER_HOUR


def to_seconds(hours: Column) -> Column:
    """Convert a report's fractional hours back to exact integer seconds."""
    return F.rint(hours * SECONDS_PER_HOUR).cast("long")


def round_hour(moment: Column) -> Column:
    """Return the nearest hour of the day. Minute 30 rounds up, and 23:30 or later wraps to 0."""
    return F.hour(moment + F.expr("INTERVAL 30 MINUTES"))


def start_of_day(day: Column) -> Column:
    """Return midnight on ``day`` as a timestamp without time zone."""
    return day.cast("timestamp_ntz")


def timestamp_at(day: Column, hour: Column, minute: Column) -> Column:
    """Return ``hour:minute`` on ``day`` as a timestamp without time zone."""
    return start_of_day(day) + F.make_dt_interval(hours=hour, mins=minute)


def start_of_hour(moment: Column) -> Column:
    """Truncate ``moment`` to the hour."""
    return timestamp_at(moment.cast("date"), F.hour(moment), F.lit(0))


def start_of_month(day: Column) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(day.cast("date"), "month")


def weekday_number(label: Column, weekdays: Sequence[str] = WEEKDAYS) -> Column:
    """Return the one-based position of ``label`` in ``weekdays``, or null if not found."""
    return F.nullif(F.array_position(F.lit(list(weekdays)), label), F.lit(0)).cast(
        "int"
    )


def capacity_hours(
    business_days: Column, hours_per_day: int = HOURS_PER_BUSINESS_DAY
) -> Column:
    """Return full-time working hours for the given number of business days."""
    return business_days * hours_per_day


def utilization(seconds: Column, capacity: Column) -> Column:
    """Return scheduled time as a fraction of ``capacity`` hours, or null if capacity is zero."""
    return F.try_divide(to_hours(seconds), capacity)


def mean_hours(seconds: Column, days: Column) -> Column:
    """Return mean hours per day, or null if ``days`` is zero."""
    return F.try_divide(to_hours(seconds), days)
