"""Compute reports and publish them as CSV."""

from collections.abc import Collection, Mapping, Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.concurrency import run_concurrently
from daybook.functions.times import WEEKDAYS, to_hours, to_seconds
from daybook.operators import capacity, timeline
from daybook.operators.activities import (
    count_by_location,
    count_by_start_hour,
    daily_totals,
    day_boundary_histogram,
    enrich_activities,
)
from daybook.session import eager_shuffle_cleanup
from daybook.sources.csv_reports import LARGE_REPORTS, read_report, write_report
from daybook.sources.editions import Editions
from daybook.sources.scratch import scratch_scope, stage
from daybook.titles.projection import similarity_map

# The column whose sum serves as each report's control total.
CONTROL_COLUMNS = {
    "enriched_activities": "hours",
    "similarity_map": "hours",
    "hours_by_month": "hours",
    "hours_by_weekday": "hours",
    "calendar_days": "hours",
    "cumulative_hours": "hours",
    "capacity_by_month": "capacity_hours",
    "capacity_by_weekday": "capacity_hours",
    "count_by_start_hour": "activity_count",
    "count_by_location": "activity_count",
    "day_boundary_histogram": "first_days",
}


def time_reports(
    activities: DataFrame,
    calendar: DataFrame,
    today: date,
    weekdays: Sequence[str] = WEEKDAYS,
) -> dict[str, DataFrame]:
    """Build all reports except the similarity map.

    Seven reports share one table of daily totals. It is range-partitioned by schedule, so
    they can be computed and sorted by key without another shuffle.
    """
    daily = stage(daily_totals(activities)).rows.repartitionByRange(
        F.asc_nulls_last("schedule_id")
    )
    return {
        "enriched_activities": enrich_activities(activities),
        "count_by_start_hour": count_by_start_hour(activities),
        "count_by_location": count_by_location(activities),
        "hours_by_month": capacity.hours_by_month(daily, calendar),
        "hours_by_weekday": capacity.hours_by_weekday(daily, calendar, weekdays),
        "capacity_by_month": capacity.capacity_by_month(daily, calendar),
        "capacity_by_weekday": capacity.capacity_by_weekday(
            daily, calendar, weekdays=weekdays
        ),
        "calendar_days": timeline.calendar_days(daily, calendar, today),
        "cumulative_hours": timeline.cumulative_hours(daily, calendar, today),
        "day_boundary_histogram": day_boundary_histogram(daily),
    }


def export_reports(reports: Mapping[str, DataFrame], editions: Editions) -> str:
    """Replace the current edition with the given reports and return the new edition's path."""
    with editions.publishing() as folder:
        _write_reports_concurrently(editions.folder.spark, reports, folder)
    return editions.current()


def build_reports(
    activities: DataFrame,
    calendar: DataFrame,
    stop_words: Collection[str],
    editions: Editions,
    today: date,
    weekdays: Sequence[str] = WEEKDAYS,
    compress: bool = True,
) -> str:
    """Replace the current edition with all eleven reports and return the new edition's path.

    Uncompressed, the four large reports are many times the size of the stored tables, so they are
    gzipped unless ``compress`` is false. Small reports are written while the similarity map is
    being fitted; the remaining large ones are deferred until its intermediate tables are freed.
    """
    spark = activities.sparkSession

    def write_similarity_map(folder: str) -> None:
        with scratch_scope():
            write_report(
                similarity_map(activities, stop_words),
                folder,
                "similarity_map",
                compress,
            )

    def write_small_reports(folder: str) -> dict[str, DataFrame]:
        reports = time_reports(activities, calendar, today, weekdays)
        large_reports = {
            name: reports.pop(name) for name in LARGE_REPORTS if name in reports
        }
        _write_reports_concurrently(spark, reports, folder)
        return large_reports

    with eager_shuffle_cleanup(spark), scratch_scope(), editions.publishing() as folder:
        _, deferred = run_concurrently(
            spark,
            partial(write_similarity_map, folder),
            partial(write_small_reports, folder),
        )
        _write_reports_concurrently(spark, deferred, folder, compress)
    return editions.current()


def _write_reports_concurrently(
    spark: SparkSession,
    reports: Mapping[str, DataFrame],
    folder: str,
    compress: bool = False,
) -> None:
    writes = (
        partial(write_report, df, folder, name, compress)
        for name, df in reports.items()
    )
    run_concurrently(spark, *writes)


def control_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Read each saved report and return its row count and control total per schedule."""
    totals = []
    for name, column in CONTROL_COLUMNS.items():
        amount = F.col(column)
        total = (
            to_hours(F.sum(to_seconds(amount))) if column == "hours" else F.sum(amount)
        )
        totals.append(
            read_report(spark, folder, name)
            .groupBy(F.lit(name).alias("report"), "schedule_id")
            .agg(
                F.count("*").alias("row_count"),
                F.round(F.coalesce(total, F.lit(0.0)), 4).alias("total"),
            )
        )
    return reduce(DataFrame.unionByName, totals)
