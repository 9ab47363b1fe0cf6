"""Streaming queries, each replaying a full input table as several micro-batches."""

from pyspark.sql import DataFrame, SparkSession

from daybook.sources.scratch import create_scratch_folder
from daybook.sources.tables import read_table
from daybook.streaming.activities import DailyHours, HeadlineFigures, WorkBlocks
from daybook.streaming.crawl import FetchHealth, PageIngest, RecordAppend


def stream_daily_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all activities and return each schedule's daily hours and first and last hour."""
    return DailyHours(spark, _create_job_folder(spark)).replay(
        read_table(spark, data_dir, "activities")
    )


def stream_headline_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each schedule's headline metrics as of its latest activity."""
    job = HeadlineFigures(
        spark, _create_job_folder(spark), read_table(spark, data_dir, "work_calendar")
    )
    return job.replay(read_table(spark, data_dir, "activities"))


def stream_work_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all activities and return the blocks of continuous work."""
    return WorkBlocks(spark, _create_job_folder(spark)).replay(
        read_table(spark, data_dir, "activities")
    )


def stream_page_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the activities from each day's latest usable page."""
    fetches = read_table(spark, data_dir, "page_fetches", spread=True)
    return PageIngest(spark, _create_job_folder(spark)).replay(fetches)


def stream_record_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each valid raw record as an activity, exactly once."""
    records = read_table(spark, data_dir, "scraped_records")
    return RecordAppend(spark, _create_job_folder(spark)).replay(records)


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests and failures per agency and hour."""
    job = FetchHealth(
        spark, _create_job_folder(spark), read_table(spark, data_dir, "schedules")
    )
    return job.replay(read_table(spark, data_dir, "page_fetches"))


def _create_job_folder(spark: SparkSession) -> str:
    return create_scratch_folder(spark, "stream").path
