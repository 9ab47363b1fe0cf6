"""Streaming jobs that update activity metrics incrementally."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook import schemas
from daybook.functions.times import seconds_between, to_hours
from daybook.operators.activities import daily_totals, hours_by_day, with_duration
from daybook.operators.crawl import date_spine
from daybook.operators.headline import (
    RUNNING_SUMS,
    figures_at_last_activity,
    running_sums,
)
from daybook.operators.timeline import RECENT_DAYS
from daybook.sources.scratch import stage
from daybook.sources.stored_table import month_partition_expr
from daybook.streaming.job import StreamJob

MAX_GAP_SECONDS = 15 * 60


class DailyHours(StreamJob):
    """Track daily hours and first and last hour per schedule, upserting only affected days."""

    input_schema = schemas.ACTIVITIES
    output_mode = "update"

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.days = self.table(
            "days",
            "schedule_id BIGINT, activity_date DATE, activity_count BIGINT, seconds BIGINT, "
            "first_hour INT, last_hour INT",
            key=["schedule_id", "activity_date"],
            part=month_partition_expr("activity_date"),
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return daily_totals(stream)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.days.merge(batch_df, batch=batch_id)

    def result(self) -> DataFrame:
        return hours_by_day(self.days.read())


class HeadlineFigures(DailyHours):
    """Maintain each schedule's summary metrics as of its latest activity.

    Each micro-batch applies its daily deltas to running sums. The sums are fully recomputed
    only when the calendar changes.
    """

    def __init__(self, spark: SparkSession, path: str, calendar: DataFrame):
        super().__init__(spark, path)
        self.calendar = calendar
        self.figures = self.table(
            "figures",
            "schedule_id BIGINT, last_date DATE, mean_hours DOUBLE, mean_hours_30 DOUBLE, "
            "idle_days BIGINT, utilization DOUBLE, "
            + ", ".join(f"{name} BIGINT" for name in RUNNING_SUMS),
            key=["schedule_id"],
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        super().store(batch_df, batch_id)
        if self.figures.has_batch(batch_id):
            return
        checksum = self.calendar.agg(
            F.bit_xor(F.xxhash64("cal_date", "is_business_day"))
        ).first()
        metadata = {"calendar": checksum[0]}
        previous_metrics = self.figures.read()
        if self.figures.note() == metadata:
            replaced = self.days.read(near=batch_df, before=batch_id).join(
                batch_df, self.days.key, "semi"
            )
            deltas = _with_sign(batch_df, 1).unionByName(_with_sign(replaced, -1))
            previous_metrics = previous_metrics.join(batch_df, "schedule_id", "semi")
        else:
            deltas = _with_sign(self.days.read(), 1)
            previous_metrics = previous_metrics.limit(0)
        sums = stage(running_sums(deltas, self.calendar, previous_metrics)).rows
        recent_dates = date_spine(
            F.date_sub("last_date", RECENT_DAYS - 1), F.col("last_date")
        )
        daily_df = self.days.read(near=sums.select(recent_dates.alias("activity_date")))
        self.figures.merge(
            figures_at_last_activity(sums, daily_df, self.calendar),
            None,
            batch_id,
            metadata,
        )

    def result(self) -> DataFrame:
        return self.figures.read().drop(*RUNNING_SUMS)


class WorkBlocks(StreamJob):
    """Sessionize activities into work blocks with gaps of at most 15 minutes.

    Spark finalizes session windows once the watermark passes. This job uses the stored blocks
    as state instead, so an activity that arrives months late can still merge two blocks.
    """

    input_schema = schemas.ACTIVITIES

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.blocks = self.table(
            "blocks",
            "schedule_id BIGINT, block_begin TIMESTAMP_NTZ, block_end TIMESTAMP_NTZ, "
            "activity_count BIGINT, seconds BIGINT",
            key=["schedule_id", "block_begin"],
            part=month_partition_expr("block_begin"),
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return (
            with_duration(stream)
            .filter(F.col("seconds") > 0)
            .select(
                "schedule_id",
                F.col("begin_ts").alias("block_begin"),
                F.col("end_ts").alias("block_end"),
                F.lit(1).alias("activity_count"),
                "seconds",
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.blocks.has_batch(batch_id):
            return
        new_blocks = _sessionize_by_day(batch_df).withColumn("is_new", F.lit(True))
        # Look back by the longest stored block's duration, since an overlap can start that early.
        lookback_days = self.blocks.note().get("longest_days", 0)
        day = F.col("block_begin").cast("date")
        date_range = date_spine(
            F.date_sub("day", lookback_days + 1), F.date_add("day", 1)
        )
        scan_dates = (
            batch_df.select(day.alias("day"))
            .distinct()
            .select(date_range.alias("block_begin"))
        )
        stored_blocks = _overlapping_or_adjacent_blocks(
            self.blocks.read(scan_dates), batch_df
        ).withColumn("is_new", F.lit(False))
        has_new = F.bool_or("is_new").over(
            Window.partitionBy("schedule_id", "chain_begin")
        )
        sessionized = _assign_sessions(
            new_blocks.unionByName(stored_blocks), "schedule_id"
        ).withColumn("has_new", has_new)
        max_days = F.max(
            F.datediff(
                F.col("block_end").cast("date"), F.col("chain_begin").cast("date")
            )
        )
        changed = stage(sessionized.filter("has_new"), days=max_days)
        metadata = {"longest_days": max(lookback_days, changed.measures["days"] or 0)}
        is_superseded = ~F.col("is_new") & (
            F.col("block_begin") != F.col("chain_begin")
        )
        merged_blocks = _aggregate_sessions(changed.rows, "schedule_id")
        self.blocks.merge(
            merged_blocks, changed.rows.filter(is_superseded), batch_id, metadata
        )

    def result(self) -> DataFrame:
        return (
            self.blocks.read()
            .withColumn("hours", to_hours(F.col("seconds")))
            .drop("seconds")
        )


def _with_sign(daily_df: DataFrame, sign: int) -> DataFrame:
    return daily_df.select(
        "schedule_id", "activity_date", "seconds", F.lit(sign).alias("sign")
    )


def _overlapping_or_adjacent_blocks(
    stored_blocks: DataFrame, batch_df: DataFrame
) -> DataFrame:
    """Return stored blocks within the session gap of each schedule's time range in the batch."""
    time_ranges = batch_df.groupBy(F.col("schedule_id").alias("schedule")).agg(
        F.min("block_begin").alias("first"), F.max("block_end").alias("last")
    )
    join_conditions = [
        F.col("schedule_id") == F.col("schedule"),
        seconds_between(F.col("block_end"), F.col("first")) <= MAX_GAP_SECONDS,
        seconds_between(F.col("last"), F.col("block_begin")) <= MAX_GAP_SECONDS,
    ]
    return stored_blocks.join(time_ranges, join_conditions, "left_semi")


def _sessionize_by_day(intervals: DataFrame) -> DataFrame:
    """Pre-aggregate intervals by start minute, then merge them into under 100 blocks per day.

    This bounds the per-schedule window, which only has to merge blocks across day boundaries.
    """
    day_keys = ("schedule_id", "day")
    per_minute = _aggregate_sessions(
        intervals.withColumn("chain_begin", F.col("block_begin")), "schedule_id"
    )
    with_day = per_minute.withColumn("day", F.col("block_begin").cast("date"))
    return _aggregate_sessions(_assign_sessions(with_day, *day_keys), *day_keys).drop(
        "day"
    )


def _assign_sessions(intervals: DataFrame, *partition_cols: str) -> DataFrame:
    """Add ``chain_begin``, the start time of the session that each interval belongs to."""
    window = Window.partitionBy(*partition_cols).orderBy("block_begin")
    prev_max_end = F.max("block_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = (
        seconds_between(prev_max_end, F.col("block_begin")) <= MAX_GAP_SECONDS
    )
    session_start = F.when(is_same_session, None).otherwise(F.col("block_begin"))
    return intervals.withColumn("chain_begin", session_start).withColumn(
        "chain_begin", F.max("chain_begin").over(window)
    )


def _aggregate_sessions(sessionized: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate each session's intervals into a single block."""
    return sessionized.groupBy(
        *group_cols, F.col("chain_begin").alias("block_begin")
    ).agg(
        F.max("block_end").alias("block_end"),
        F.sum("activity_count").alias("activity_count"),
        F.sum("seconds").alias("seconds"),
    )
