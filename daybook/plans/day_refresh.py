"""Merge source edits to previously loaded days, which the daily ingest does not revisit."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.concurrency import run_concurrently
from daybook.operators.changes import find_unmatched_activities
from daybook.operators.crawl import get_latest_fetches
from daybook.operators.joins import lookup_join
from daybook.operators.records import (
    APPOINTMENTS,
    AppointmentSpec,
    readable_fetches,
    with_page_activities,
)
from daybook.plans.ingest import PAGE_ORDER, new_activities
from daybook.schemas import CONTENT_COLUMNS, PAGE_KEY
from daybook.sources.scratch import stage
from daybook.sources.warehouse import Warehouse

_log = logging.getLogger(__name__)

_ACTIVITY_COLUMNS = ("activity_id", *CONTENT_COLUMNS)


def refresh_changed_days(
    fetches: DataFrame,
    target: Warehouse,
    today: date,
    spec: AppointmentSpec = APPOINTMENTS,
) -> DataFrame:
    """Sync stored days with their latest readable page and return the changes.

    Activities that are still published keep their ids. Pages with an invalid time are skipped
    and recorded in ``target.skipped_days``. Deletes and inserts are committed in a single
    batch, so an interrupted run never leaves a day partially updated.
    """
    batch_number = target.activities.next_batch()
    high_water_marks = target.activities.summary()
    stored = target.activities.read(
        near=fetches.select(F.col("page_date").alias("begin_ts"))
    )
    dated = stored.withColumn("page_date", F.col("begin_ts").cast("date"))
    pages = stage(
        with_page_activities(
            _latest_fetches_in_stored_range(fetches, dated, high_water_marks), spec
        )
    ).rows

    valid_pages = pages.filter(~F.col("bad_clock"))
    days = valid_pages.select(*PAGE_KEY, "stored_count").dropna()
    existing = lookup_join(
        dated, days, PAGE_KEY, load="stored_count", spread_by="activity_id"
    )
    to_delete, to_insert = find_unmatched_activities(
        stage(existing.select(*_ACTIVITY_COLUMNS)).rows,
        valid_pages.select(*PAGE_KEY, F.inline("activities")),
    )
    skipped, deleted, inserted = run_concurrently(
        fetches.sparkSession,
        lambda: target.skipped_days.merge(pages.filter("bad_clock")),
        lambda: stage(to_delete).rows,
        lambda: new_activities(to_insert, PAGE_ORDER, high_water_marks, today),
    )
    merged = target.activities.merge(inserted, deleted, batch_number)
    _log.info("merged %d changes; skipped %d days", merged.row_count, skipped.row_count)
    return deleted.withColumn("change_kind", F.lit("deleted")).unionByName(
        inserted.select(*_ACTIVITY_COLUMNS, F.lit("inserted").alias("change_kind"))
    )


def _latest_fetches_in_stored_range(
    fetches: DataFrame, activities: DataFrame, high_water_marks: DataFrame
) -> DataFrame:
    """Return the latest readable fetch of each page, up to its schedule's high-water mark."""
    day_counts = activities.groupBy(*PAGE_KEY).agg(F.count("*").alias("stored_count"))
    return (
        get_latest_fetches(readable_fetches(fetches))
        .join(day_counts, list(PAGE_KEY), "left")
        .join(high_water_marks, "schedule_id")
        .filter(F.col("page_date") <= F.col("begin_ts").cast("date"))
        .select(*PAGE_KEY, "fetch_id", "stored_count", "html")
    )
