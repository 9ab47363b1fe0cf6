"""Comparisons across schedules and the agencies that they belong to."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.times import mean_hours, start_of_month, to_hours, utilization
from daybook.operators.calendar import broadcast_calendar
from daybook.operators.capacity import month_capacity, monthly_totals
from daybook.operators.joins import lookup_join

UNKNOWN_AGENCY = "(unknown)"
ALL = "(all)"


def with_agency(df: DataFrame, schedules: DataFrame) -> DataFrame:
    """Add each schedule's agency, or null if unknown. Aggregate ``df`` first to avoid skew."""
    return df.join(schedules.select("schedule_id", "agency"), "schedule_id", "left")


def agency_rollup(daily: DataFrame, schedules: DataFrame) -> DataFrame:
    """Aggregate scheduled time by agency and month, with subtotals for each and a grand total."""
    month = start_of_month(F.col("activity_date")).alias("month")
    monthly = daily.groupBy("schedule_id", month).agg(
        F.count("*").alias("active_days"),
        F.sum("activity_count").alias("activity_count"),
        F.sum("seconds").alias("seconds"),
    )
    grain = F.get(
        F.lit(["agency_month", "agency", "month", "all"]), F.grouping_id().cast("int")
    )
    totals = (
        with_agency(monthly, schedules)
        .fillna({"agency": UNKNOWN_AGENCY})
        .cube("agency", "month")
        .agg(
            grain.alias("grain"),
            F.count_distinct("schedule_id").alias("schedule_count"),
            *(
                F.sum(name).alias(name)
                for name in ("active_days", "activity_count", "seconds")
            ),
        )
    )
    return totals.select(
        "grain",
        F.coalesce("agency", F.lit(ALL)).alias("agency"),
        F.coalesce(F.date_format("month", "yyyy-MM"), F.lit(ALL)).alias("year_month"),
        "schedule_count",
        "active_days",
        "activity_count",
        to_hours(F.col("seconds")).alias("hours"),
        mean_hours(F.col("seconds"), F.col("active_days")).alias("mean_day_hours"),
    )


def utilization_ranking(
    durations: DataFrame, calendar: DataFrame, schedules: DataFrame
) -> DataFrame:
    """Rank each month's schedules by scheduled time, overall and within their agency.

    Ties share a rank. To avoid sorting a month's schedules in a single task, ranks are computed
    as running counts over the distinct monthly totals and then joined back. Totals are whole
    minutes, so their cardinality is low.
    """
    monthly = with_agency(monthly_totals(durations, calendar), schedules)
    join_keys = ["month_start", "agency", "seconds"]
    agency_ranks = (
        monthly.groupBy(*join_keys)
        .agg(F.count("*").alias("tied"))
        .withColumn("agency_rank", _rank_by_seconds("month_start", "agency"))
    )
    overall_ranks = (
        agency_ranks.groupBy("month_start", "seconds")
        .agg(F.sum("tied").alias("tied"))
        .select(
            "month_start",
            "seconds",
            _rank_by_seconds("month_start").alias("overall_rank"),
        )
    )
    ranks = agency_ranks.join(overall_ranks, ["month_start", "seconds"]).join(
        broadcast_calendar(month_capacity(calendar)), "month_start"
    )
    return lookup_join(
        monthly, ranks, join_keys, load="tied", spread_by="schedule_id"
    ).select(
        "month_start",
        "schedule_id",
        "agency",
        to_hours(F.col("seconds")).alias("hours"),
        utilization(F.col("seconds"), F.col("capacity_hours")).alias("utilization"),
        "overall_rank",
        "agency_rank",
    )


def day_length_quantiles(daily: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Estimate monthly quantiles of hours per active day, with rank error ``1 / accuracy``."""
    quantiles = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
    approx_quantiles = F.percentile_approx(
        "seconds", list(quantiles.values()), accuracy
    )
    return (
        daily.groupBy(start_of_month(F.col("activity_date")).alias("month_start"))
        .agg(F.count("*").alias("active_days"), approx_quantiles.alias("seconds"))
        .select(
            "month_start",
            "active_days",
            *(
                to_hours(F.get("seconds", i)).alias(name)
                for i, name in enumerate(quantiles)
            ),
        )
    )


def _rank_by_seconds(*partition_cols: str) -> Column:
    preceding_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(F.desc("seconds"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum("tied").over(preceding_window), F.lit(0)) + 1
