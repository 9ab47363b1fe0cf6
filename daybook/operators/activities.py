"""Derived activity columns and reports that do not require a calendar.

An activity is assigned to its start date. Its duration is its end time minus its start time,
even if negative. Overlapping and duplicate activities each count in full.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.times import round_hour, seconds_between, to_hours
from daybook.schemas import CONTENT_COLUMNS


def with_duration(activities: DataFrame) -> DataFrame:
    """Add ``activity_date`` and the exact duration in ``seconds``."""
    begin, end = F.col("begin_ts"), F.col("end_ts")
    return activities.withColumns(
        {"activity_date": begin.cast("date"), "seconds": seconds_between(begin, end)}
    )


def enrich_activities(activities: DataFrame, *kept: str) -> DataFrame:
    """Add rounded begin and end hours, date and duration, passing through any ``kept`` columns."""
    return with_duration(activities).select(
        "activity_id",
        *CONTENT_COLUMNS,
        round_hour(F.col("begin_ts")).alias("begin_hour"),
        round_hour(F.col("end_ts")).alias("end_hour"),
        "activity_date",
        to_hours(F.col("seconds")).alias("hours"),
        *kept,
    )


def daily_totals(activities: DataFrame) -> DataFrame:
    """Aggregate to one row per schedule and active day. Also supports streaming DataFrames.

    Most reports build on this. Partial aggregation handles skewed schedules, and the result has
    at most one row per schedule and day, so windows partitioned by schedule are safe. Hours
    are rounded before they are compared, so a start at 23:45 makes ``first_hour`` 0.
    """
    return (
        with_duration(activities)
        .groupBy("schedule_id", "activity_date")
        .agg(
            F.count("*").alias("activity_count"),
            F.sum("seconds").alias("seconds"),
            F.min(round_hour(F.col("begin_ts"))).alias("first_hour"),
            F.max(round_hour(F.col("end_ts"))).alias("last_hour"),
        )
    )


def hours_by_day(daily: DataFrame) -> DataFrame:
    """Return the daily totals with durations converted to hours."""
    return daily.select(
        "schedule_id",
        "activity_date",
        "activity_count",
        to_hours(F.col("seconds")).alias("hours"),
        "first_hour",
        "last_hour",
    )


def count_by_start_hour(activities: DataFrame) -> DataFrame:
    """Count activities per schedule and rounded start hour."""
    begin_hour = round_hour(F.col("begin_ts")).alias("begin_hour")
    return activities.groupBy("schedule_id", begin_hour).agg(
        F.count("*").alias("activity_count")
    )


def count_by_location(activities: DataFrame) -> DataFrame:
    """Count activities per schedule and non-null location, without normalizing the spelling."""
    return (
        activities.filter(F.col("location").isNotNull())
        .groupBy("schedule_id", "location")
        .agg(F.count("*").alias("activity_count"))
    )


def day_boundary_histogram(daily: DataFrame) -> DataFrame:
    """Count how many of each schedule's active days begin, and how many end, at each hour."""
    boundaries = daily.unpivot(
        "schedule_id", ["first_hour", "last_hour"], "side", "day_hour"
    )
    return boundaries.groupBy("schedule_id", "day_hour").agg(
        F.count_if(F.col("side") == "first_hour").alias("first_days"),
        F.count_if(F.col("side") == "last_hour").alias("last_days"),
    )
