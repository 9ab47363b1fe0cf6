"""Joins between scheduled time and the business calendar.

The calendar has one row per date and does not grow with the activities, so it is broadcast.
"""

from datetime import date
from weakref import WeakSet

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.times import to_hours
from daybook.operators.activities import with_duration
from daybook.schemas import CALENDAR_COLUMNS

# About 1,000 years of dates.
MAX_CALENDAR_ROWS = 366_000

# Track DataFrames known to be within the limit so that a job counts its calendar only once.
_validated_calendars: WeakSet[DataFrame] = WeakSet()


def broadcast_calendar(calendar: DataFrame) -> DataFrame:
    """Validate the row count of a calendar from any source and mark it for broadcast.

    Oversized calendars are rejected because a shuffle join on date or month would be skewed.
    """
    return validate_source_calendar(calendar, F.broadcast(calendar))


def validate_source_calendar(calendar: DataFrame, derived: DataFrame) -> DataFrame:
    """Check the calendar's size and return ``derived``, which must only select or aggregate it."""
    if calendar not in _validated_calendars and calendar.count() > MAX_CALENDAR_ROWS:
        raise ValueError(
            f"a calendar has a row per date, and at most {MAX_CALENDAR_ROWS} of them"
        )
    _validated_calendars.update((calendar, derived))
    return derived


def filter_calendar_through(calendar: DataFrame, today: date) -> DataFrame:
    """Return the calendar rows up to and including ``today``."""
    filtered = calendar.filter(F.col("cal_date") <= today)
    return validate_source_calendar(calendar, filtered.select(*CALENDAR_COLUMNS))


def business_day_flag() -> Column:
    """Return the calendar's ``is_business_day`` flag, treating null as 0."""
    return F.coalesce("is_business_day", F.lit(0))


def with_calendar(df: DataFrame, calendar: DataFrame, how: str = "left") -> DataFrame:
    """Join the calendar on ``activity_date``; an ``inner`` join drops unmatched dates."""
    join_condition = F.col("activity_date") == F.col("cal_date")
    return df.join(
        broadcast_calendar(calendar).select(*CALENDAR_COLUMNS), join_condition, how
    )


def activities_with_calendar(activities: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return every activity with its calendar attributes, which are null for unmatched dates."""
    return with_calendar(with_duration(activities), calendar).select(
        "activity_id",
        "schedule_id",
        "activity_date",
        to_hours(F.col("seconds")).alias("hours"),
        *CALENDAR_COLUMNS[1:],
    )


def fill_gaps(
    totals: DataFrame, spine: DataFrame, key: str, *, to_end: bool
) -> DataFrame:
    """Fill in each schedule's missing dates from the date spine ``spine``.

    ``totals`` holds ``seconds`` per schedule and date ``key``; ``spine`` has one row per
    ``key``. The result has the spine's columns, and null ``seconds`` where the schedule has
    no total. It runs from the start of the spine to the schedule's last total, or to the end
    of the spine if ``to_end`` is set.

    Each total covers the date range since the previous one and is joined to the spine by
    month. The filled series is therefore never shuffled: it stays partitioned by
    schedule, ready for running sums and per-schedule aggregates.
    """
    window = Window.partitionBy("schedule_id").orderBy(key)
    min_date, max_date = (
        spine.agg(agg_func(key)).scalar() for agg_func in (F.min, F.max)
    )
    range_end = (
        F.when(F.lead(key).over(window).isNotNull(), F.col(key))
        if to_end
        else F.col(key)
    )
    date_ranges = totals.select(
        "schedule_id",
        "seconds",
        F.col(key).alias("active"),
        F.greatest(F.date_add(F.lag(key).over(window), 1), min_date).alias("first"),
        F.least(range_end, max_date).alias("last"),
    ).filter(F.col("first") <= F.col("last"))

    months = F.explode(F.sequence(_month_index("first"), _month_index("last")))
    return (
        date_ranges.withColumn("month_index", months)
        .join(
            broadcast_calendar(spine).withColumn("month_index", _month_index(key)),
            "month_index",
        )
        .filter(F.col(key).between(F.col("first"), F.col("last")))
        .select(
            "schedule_id",
            *spine.columns,
            F.when(F.col(key) == F.col("active"), F.col("seconds")).alias("seconds"),
        )
    )


def fill_days(
    daily: DataFrame, calendar: DataFrame, *, to_end: bool = True
) -> DataFrame:
    """Apply :func:`fill_gaps` to daily totals, using the calendar as the date spine."""
    totals = daily.withColumnRenamed("activity_date", "cal_date")
    return fill_gaps(totals, calendar, "cal_date", to_end=to_end)


def _month_index(date_col: str) -> Column:
    return F.year(date_col) * 12 + F.month(date_col)
