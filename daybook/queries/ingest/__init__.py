"""Queries for ingesting pages, raw records, legacy stores and calendar files into stored tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook import schemas
from daybook.functions.markup import RecordSpec
from daybook.functions.times import WEEKDAYS, start_of_day, weekday_number
from daybook.operators import crawl
from daybook.operators.calendar import with_calendar
from daybook.plans import (
    day_refresh,
    history_update,
    legacy_import,
    onboarding,
)
from daybook.queries import TODAY
from daybook.sources.scratch import create_scratch_folder, stage
from daybook.sources.tables import read_stop_words, read_table

# The CSS classes of an appointment's title and topic, and of a notice's text and author.
TOPICS_AND_NOTICES = {
    "item-compromisso": ("compromisso-titulo", "compromisso-pauta"),
    "item-aviso": ("aviso-texto", "aviso-autor"),
}
WEEKDAYS_MONDAY_FIRST = (*WEEKDAYS[1:], WEEKDAYS[0])

# Date of the first run for jobs that are simulated over two runs.
FIRST_RUN_DATE = date(2020, 3, 11)

_ACTIVITY_COLUMNS = ("activity_id", *schemas.CONTENT_COLUMNS)


def high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each schedule's ingestion high-water mark and the id to resume from."""
    return crawl.high_water_mark(read_table(spark, data_dir, "activities"))


def page_requests(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Return one URL for each schedule and day that still needs to be loaded."""
    schedules = read_table(spark, data_dir, "schedules")
    crawl_starts = crawl.get_crawl_starts(
        schedules, read_table(spark, data_dir, "activities")
    )
    return crawl.build_page_requests(crawl_starts, today)


def page_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return when each page was edited and how many appointments were added and removed."""
    return crawl.page_revisions(_read_fetches(spark, data_dir, spread=True))


def crawl_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return date ranges with no successful fetch."""
    return crawl.crawl_gaps(_read_fetches(spark, data_dir))


def _read_fetches(
    spark: SparkSession, data_dir: str, spread: bool = False
) -> DataFrame:
    return read_table(spark, data_dir, "page_fetches", spread)
