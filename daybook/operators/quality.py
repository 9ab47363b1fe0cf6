"""Data quality checks for stored activities and the reports derived from them."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.times import round_hour, to_seconds
from daybook.functions.words import spelling_key
from daybook.operators.activities import with_duration
from daybook.operators.calendar import with_calendar
from daybook.operators.joins import lookup_join
from daybook.schemas import CONTENT_COLUMNS
from daybook.sources.scratch import stage

# Totals that should match, as {check name: {total name: (report, column to sum)}}.
RECONCILED_TOTALS = {
    "counts_agree": {
        "count_by_hour": ("count_by_start_hour", "activity_count"),
        "count_by_place": ("count_by_location", "activity_count"),
    },
    "minutes_agree": {
        "minutes_total": ("enriched_activities", "hours"),
        "minutes_by_month": ("hours_by_month", "hours"),
        "minutes_by_weekday": ("hours_by_weekday", "hours"),
        "minutes_to_date": ("cumulative_hours", "hours"),
    },
    "business_days_agree": {
        "business_days_by_month": ("capacity_by_month", "business_days"),
        "business_days_by_weekday": ("capacity_by_weekday", "business_days"),
    },
}


def activity_audit(
    activities: DataFrame, calendar: DataFrame, late_after_days: int = 30
) -> DataFrame:
    """Count activities per schedule for each data quality issue that affects the reports."""
    begin, end = F.col("begin_ts"), F.col("end_ts")
    load_delay_days = F.datediff(F.col("loaded_at").cast("date"), begin.cast("date"))
    deduplicated = activities.groupBy(*CONTENT_COLUMNS).agg(
        F.count("*").alias("copies"),
        F.count_if(load_delay_days > late_after_days).alias("late"),
    )
    issues = {
        "negative_length": end < begin,
        "zero_length": end == begin,
        "wrapped_start": round_hour(begin) < F.hour(begin),
        "no_title": F.coalesce("title", F.lit("")) == "",
        "no_location": F.coalesce("location", F.lit("")) == "",
        "outside_calendar": F.col("cal_date").isNull(),
    }
    copies = F.col("copies")
    return (
        with_calendar(with_duration(deduplicated), calendar)
        .groupBy("schedule_id")
        .agg(
            F.sum(copies).alias("activity_count"),
            *(
                F.sum(copies * flag.cast("int")).alias(name)
                for name, flag in issues.items()
            ),
            F.sum(copies - 1).alias("repeats"),
            F.sum("late").alias("loaded_late"),
        )
    )


def reconcile_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Compute report totals per schedule and flag whether they match.

    Null locations, calendar gaps and differing report cutoff dates can all cause mismatches.
    These are flagged in the result rather than raised as errors.
    """
    sources = {
        name: src for group in RECONCILED_TOTALS.values() for name, src in group.items()
    }
    amount_dfs, total_exprs = [], []
    for name, (report, column) in sources.items():
        in_hours = column == "hours"
        amount = to_seconds(F.col(column)) if in_hours else F.col(column)
        total = F.rint(F.sum(name) / 60).cast("long") if in_hours else F.sum(name)
        amount_dfs.append(reports[report].select("schedule_id", amount.alias(name)))
        total_exprs.append(F.coalesce(total, F.lit(0)).alias(name))
    checks = {
        check_name: F.least(*group) == F.greatest(*group)
        for check_name, group in RECONCILED_TOTALS.items()
    }
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), amount_dfs
    )
    return combined.groupBy("schedule_id").agg(*total_exprs).withColumns(checks)


def location_variants(activities: DataFrame) -> DataFrame:
    """Find locations with multiple spellings and map each variant to the most frequent one."""
    spellings = stage(
        activities.filter(F.col("location").isNotNull())
        .groupBy("location")
        .agg(F.count("*").alias("activity_count"))
        .withColumn("place_key", spelling_key(F.col("location")))
    ).rows.filter(F.col("place_key") != "")
    places = (
        spellings.groupBy("place_key")
        .agg(
            most_frequent("location", "activity_count").alias("preferred_location"),
            F.sum("activity_count").alias("place_count"),
            F.count("*").alias("spellings"),
        )
        .filter(F.col("spellings") > 1)
    )
    variants = lookup_join(
        spellings, places, ["place_key"], load="spellings", spread_by="location"
    )
    return variants.select(
        "location", "place_key", "preferred_location", "activity_count", "place_count"
    )


def most_frequent(value_col: str, count_col: str) -> Column:
    """Aggregate to the value with the highest count, breaking ties by ascending code point."""
    return F.min(F.struct(-F.col(count_col), value_col))[value_col]
