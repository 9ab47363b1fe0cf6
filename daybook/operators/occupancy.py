"""Schedule occupancy metrics: overlaps, hour-of-week load and recurring activities.

Overlaps are computed with a sweep line over each day's start and end events, avoiding a
self-join. Events in the same minute are aggregated before sorting, so each day's sweep has
at most 1,440 rows regardless of the number of activities.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.times import (
    SECONDS_PER_HOUR,
    start_of_day,
    second_of_day,
    to_hours,
)
from daybook.operators.activities import with_duration
from daybook.operators.joins import lookup_join

_DAY_KEY = ("schedule_id", "activity_date")


def net_busy_hours(activities: DataFrame) -> DataFrame:
    """Return reported and net hours per schedule and day. Net hours count overlaps once."""
    daily_occupancy = (
        _sweep_intervals(_to_intervals(activities))
        .groupBy(*_DAY_KEY)
        .agg(
            F.sum("reported").alias("reported"),
            F.sum(F.least("running", F.lit(1)) * F.col("step")).alias("occupied"),
            F.sum(F.col("running") * F.col("step")).alias("booked"),
            F.max("running").alias("peak_parallel"),
        )
    )
    return daily_occupancy.select(
        *_DAY_KEY,
        to_hours(F.col("reported")).alias("hours"),
        to_hours(F.col("occupied")).alias("net_hours"),
        to_hours(F.col("booked") - F.col("occupied")).alias("double_counted_hours"),
        "peak_parallel",
    )


def overlapping_activities(activities: DataFrame) -> DataFrame:
    """Return double-booked activities with their overlap count and total overlap duration.

    The count is the number of other activities that start before this one ends, minus those
    that end by its start. The duration is all time booked in its interval, minus its own.
    """
    intervals = _to_intervals(activities).filter(F.col("seconds") > 0)
    cumulative_window = _sweep_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    booked_seconds = F.col("running") * F.col("step")
    sweep_point = F.struct(
        "moment",
        (F.sum("begins").over(cumulative_window) - F.col("begins")).alias(
            "begun_before"
        ),
        F.sum("ends").over(cumulative_window).alias("ended_by"),
        (F.sum(booked_seconds).over(cumulative_window) - booked_seconds).alias(
            "booked_before"
        ),
    )
    overlap_days = (
        _sweep_intervals(intervals)
        .withColumn("point", sweep_point)
        .groupBy(*_DAY_KEY)
        .agg(
            F.collect_list("point").alias("points"),
            F.sum("begins").alias("day_activities"),
            F.max("running").alias("peak"),
        )
        .filter(F.col("peak") > 1)
        .withColumn("moments", F.col("points.moment"))
    )
    begin_point, end_point = (
        F.element_at("points", F.array_position("moments", F.col(boundary)).cast("int"))
        for boundary in ("begin", "end")
    )
    overlap_seconds = (
        end_point["booked_before"] - begin_point["booked_before"] - F.col("seconds")
    )
    return (
        lookup_join(
            intervals,
            overlap_days,
            _DAY_KEY,
            load="day_activities",
            spread_by="activity_id",
        )
        .select(
            "activity_id",
            "schedule_id",
            (end_point["begun_before"] - begin_point["ended_by"] - 1).alias(
                "overlap_count"
            ),
            to_hours(overlap_seconds).alias("shared_hours"),
        )
        .filter(F.col("overlap_count") > 0)
    )


def hour_of_week_load(activities: DataFrame) -> DataFrame:
    """Split activities into hourly buckets and sum by schedule, weekday (1 is Sunday) and hour."""
    begin, end = F.col("begin"), F.col("end")
    buckets = F.sequence(
        F.floor(begin / SECONDS_PER_HOUR), F.floor((end - 1) / SECONDS_PER_HOUR)
    )
    hour_begin = F.col("hour") * SECONDS_PER_HOUR
    seconds_in_hour = F.least(end, hour_begin + SECONDS_PER_HOUR) - F.greatest(
        begin, hour_begin
    )
    return (
        _to_intervals(activities)
        .filter(F.col("seconds") > 0)
        .withColumn("hour", F.explode(buckets))
        .groupBy(
            "schedule_id",
            F.dayofweek("activity_date").alias("weekday_no"),
            F.col("hour").cast("int").alias("clock_hour"),
        )
        .agg(
            to_hours(F.sum(seconds_in_hour)).alias("hours"),
            F.count("*").alias("piece_count"),
        )
    )


def recurring_activities(activities: DataFrame, min_weeks: int = 3) -> DataFrame:
    """Find series with the same title, weekday and start time in consecutive weeks.

    Each slot's weeks are packed into 64-bit bitmaps. This deduplicates them and allows early
    filtering to the few slots that may have consecutive weeks.
    """
    epoch_day = F.unix_date(F.col("begin_ts").cast("date"))
    slot_key = ("schedule_id", "title", "weekday", "clock")
    bitmaps = (
        activities.dropna(subset="title")
        .withColumns(
            {"weekday": F.pmod(epoch_day, 7), "clock": second_of_day(F.col("begin_ts"))}
        )
        .withColumn("week", F.floor(epoch_day / 7))
        .groupBy(*slot_key, (F.col("week") - F.pmod("week", 64)).alias("first_week"))
        .agg(F.expr("bit_or(shiftleft(1L, int(pmod(week, 64))))").alias("bits"))
    )
    if min_weeks > 1:
        bitmaps = bitmaps.filter(
            "(bits & shiftleft(bits, 1)) != 0 OR (bits & 1) = 1 OR bits < 0"
        )

    week_rank = F.row_number().over(Window.partitionBy(*slot_key).orderBy("week"))
    date = F.date_from_unix_date((7 * F.col("week") + F.col("weekday")).cast("int"))
    begin = start_of_day(date) + F.make_dt_interval(secs="clock")
    return (
        bitmaps.withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(63))))
        .filter(F.getbit("bits", "bit") == 1)
        .withColumn("week", F.col("first_week") + F.col("bit"))
        .withColumn("series", F.col("week") - week_rank)
        .groupBy(*slot_key, "series")
        .agg(
            F.min(begin).alias("first_begin_ts"),
            F.max(begin).alias("last_begin_ts"),
            F.count("*").alias("weeks"),
        )
        .filter(F.col("weeks") >= min_weeks)
        .drop("weekday", "clock", "series")
    )


def _to_intervals(activities: DataFrame) -> DataFrame:
    """Add the duration, plus ``begin`` and ``end`` in seconds since midnight."""
    return (
        with_duration(activities)
        .withColumn("begin", second_of_day(F.col("begin_ts")))
        .withColumn("end", F.col("begin") + F.col("seconds"))
    )


def _sweep_intervals(intervals: DataFrame) -> DataFrame:
    """Return one row per schedule, day and event time.

    ``running`` is the number of activities in progress for the next ``step`` seconds.
    """
    increment = (F.col("seconds") > 0).cast("long")
    zero = F.lit(0).cast("long")
    events = F.stack(
        F.lit(2), "begin", increment, zero, "seconds", "end", zero, increment, zero
    )
    cumulative_window = _sweep_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        intervals.select(
            *_DAY_KEY, events.alias("moment", "begins", "ends", "reported")
        )
        .groupBy(*_DAY_KEY, "moment")
        .agg(*(F.sum(name).alias(name) for name in ("begins", "ends", "reported")))
        .withColumns(
            {
                "running": F.sum(F.col("begins") - F.col("ends")).over(
                    cumulative_window
                ),
                "step": F.coalesce(
                    F.lead("moment").over(_sweep_window()) - F.col("moment"), F.lit(0)
                ),
            }
        )
    )


def _sweep_window():
    return Window.partitionBy(*_DAY_KEY).orderBy("moment")
