"""Time usage queries: reports, dashboard metrics, occupancy and data quality checks."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from daybook.operators import activities, agencies, calendar, occupancy
from daybook.operators import quality
from daybook.plans import cleaning, reports
from daybook.queries import TODAY
from daybook.sources.csv_reports import read_report
from daybook.sources.scratch import create_scratch_folder
from daybook.sources.tables import read_stop_words, read_table


def enriched_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return activities with their date, duration in hours and rounded start and end hours."""
    return activities.enrich_activities(_read_activities(spark, data_dir))


def activities_with_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each activity to the calendar attributes for its date."""
    return calendar.activities_with_calendar(
        _read_activities(spark, data_dir), _read_calendar(spark, data_dir)
    )


def count_by_start_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count activities by schedule and rounded start hour."""
    return activities.count_by_start_hour(_read_activities(spark, data_dir))


def count_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count activities by schedule and location, without normalizing spellings."""
    return activities.count_by_location(_read_activities(spark, data_dir))


def day_boundary_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of the start and end hours of each schedule's active days."""
    return activities.day_boundary_histogram(_compute_daily_totals(spark, data_dir))


def hours_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return activity count, total hours and first and last hour per schedule and active day."""
    return activities.hours_by_day(_compute_daily_totals(spark, data_dir))


def agency_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate time by agency and month, with subtotals and a grand total."""
    return agencies.agency_rollup(
        _compute_daily_totals(spark, data_dir), read_table(spark, data_dir, "schedules")
    )


def utilization_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank schedules by capacity utilization within each month."""
    schedules = read_table(spark, data_dir, "schedules")
    return agencies.utilization_ranking(
        _read_activities_with_duration(spark, data_dir),
        _read_calendar(spark, data_dir),
        schedules,
    )


def approx_day_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of active day length per month, across all schedules."""
    return agencies.day_length_quantiles(_compute_daily_totals(spark, data_dir))


def net_busy_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily reported and net hours. Net hours count overlaps once."""
    return occupancy.net_busy_hours(_read_activities(spark, data_dir))


def overlapping_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return double-booked activities with their overlap count and duration."""
    return occupancy.overlapping_activities(_read_activities(spark, data_dir))


def hour_of_week_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hours by schedule, weekday and hour of day, for a heat map."""
    return occupancy.hour_of_week_load(_read_activities(spark, data_dir))


def recurring_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find activities that recur weekly."""
    return occupancy.recurring_activities(_read_activities(spark, data_dir))


def location_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find locations that appear under multiple spellings in the location report."""
    return quality.location_variants(_read_activities(spark, data_dir))


def activity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality issues in each schedule's stored activities."""
    return quality.activity_audit(
        _read_activities(spark, data_dir), _read_calendar(spark, data_dir)
    )


def reconcile_reports(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Compare totals across reports and flag whether they match."""
    return quality.reconcile_reports(_build_time_reports(spark, data_dir, today))


def _read_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "activities")


def _read_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "work_calendar")


def _read_activities_with_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    return activities.with_duration(_read_activities(spark, data_dir))


def _compute_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return activities.daily_totals(_read_activities(spark, data_dir))


def _build_time_reports(
    spark: SparkSession, data_dir: str, today: date
) -> dict[str, DataFrame]:
    return reports.time_reports(
        _read_activities(spark, data_dir), _read_calendar(spark, data_dir), today
    )
