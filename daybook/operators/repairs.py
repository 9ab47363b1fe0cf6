"""Repairs for issues that distort reports: spelling variants, duplicates and negative durations."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.times import start_of_day, seconds_between, to_hours
from daybook.operators.joins import Lookup
from daybook.operators.quality import location_variants
from daybook.schemas import CONTENT_COLUMNS
from daybook.sources.scratch import stage


class RepairResult(NamedTuple):
    """Repaired activity segments (``pieces``) and a change ``log`` with one row per repair."""

    pieces: DataFrame
    log: DataFrame


def repair_activities(activities: DataFrame) -> RepairResult:
    """Apply three repairs in order, logging the ``old_value`` and ``new_value`` of each.

    1. ``respelled``: normalize each location to its most frequent spelling.
    2. ``merged``: deduplicate by content, keeping the smallest id and the row count as ``copies``.
    3. ``split``: split activities that end before they begin at midnight, into ``piece`` 0 and 1.
       An activity that ends at 00:00 has no second segment.

    Everything else is unchanged, including overlapping and zero-duration activities.
    """
    normalized = _with_canonical_locations(activities)
    deduplicated = stage(
        normalized.groupBy(*CONTENT_COLUMNS).agg(
            F.min("activity_id").alias("activity_id"), F.count("*").alias("copies")
        )
    ).rows
    duplicates = deduplicated.filter(F.col("copies") > 1).withColumnRenamed(
        "activity_id", "kept_id"
    )
    merged = Lookup(duplicates, CONTENT_COLUMNS, "copies").join(
        normalized, "activity_id"
    )
    begin, end = F.col("begin_ts"), F.col("end_ts")
    corrected_end = F.when(
        end < begin, end + F.make_dt_interval(days=F.lit(1))
    ).otherwise(end)
    log = (
        _change_log(normalized, "respelled", F.col("published"), F.col("location"))
        .union(_change_log(merged, "merged", F.col("activity_id"), F.col("kept_id")))
        .union(_change_log(deduplicated, "split", end, corrected_end))
    )
    return RepairResult(
        _split_at_midnight(deduplicated.withColumn("end_ts", corrected_end)), log
    )


def repair_report(activities: DataFrame, segments: DataFrame) -> DataFrame:
    """Return activity counts and hours per schedule, before and after the repairs."""

    def compute_totals(df: DataFrame, predicate: Column, suffix: str) -> DataFrame:
        seconds = F.sum(seconds_between(F.col("begin_ts"), F.col("end_ts")))
        return df.groupBy("schedule_id").agg(
            F.count_if(predicate).alias(f"activities_{suffix}"),
            to_hours(seconds).alias(f"hours_{suffix}"),
        )

    totals_after = compute_totals(segments, F.col("piece") == 0, "after")
    return compute_totals(activities, F.lit(True), "before").join(
        totals_after, "schedule_id"
    )


def _with_canonical_locations(activities: DataFrame) -> DataFrame:
    """Normalize ``location``, preserving the original spelling in ``published``."""
    variants = location_variants(activities).drop("place_key", "place_count")
    # Count all locations: a hot key with a single spelling does not appear in the variants.
    key_counts = activities.groupBy("location").agg(F.count("*").alias("load"))
    lookup = Lookup(variants, ["location"], "activity_count")
    return lookup.join(activities, "activity_id", "left", key_counts).withColumns(
        {
            "published": F.col("location"),
            "location": F.coalesce("preferred_location", "location"),
        }
    )


def _split_at_midnight(activities: DataFrame) -> DataFrame:
    begin, end = F.col("begin_ts"), F.col("end_ts")
    next_midnight = start_of_day(F.date_add(begin.cast("date"), 1))
    is_first = F.col("piece") == 0
    segment_index = F.explode(F.sequence(F.lit(0), (end > next_midnight).cast("int")))
    segment_bounds = {
        "begin_ts": F.when(is_first, begin).otherwise(next_midnight),
        "end_ts": F.when(is_first, F.least(end, next_midnight)).otherwise(end),
    }
    hours = to_hours(seconds_between(begin, end)).alias("hours")
    segments = activities.withColumn("piece", segment_index).withColumns(segment_bounds)
    return segments.select("activity_id", "piece", *CONTENT_COLUMNS, hours, "copies")


def _change_log(
    df: DataFrame, kind: str, old_value: Column, new_value: Column
) -> DataFrame:
    return df.filter(old_value != new_value).select(
        "activity_id",
        "schedule_id",
        F.lit(kind).alias("kind"),
        old_value.cast("string").alias("old_value"),
        new_value.cast("string").alias("new_value"),
    )
