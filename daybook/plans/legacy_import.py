"""Import dumps of legacy single-schedule stores into the shared activity table."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.concurrency import run_concurrently
from daybook.functions.parsing import parse_timestamp
from daybook.operators.joins import lookup_join, null_safe_join
from daybook.plans.ingest import new_activities
from daybook.schemas import CONTENT_COLUMNS
from daybook.sources.scratch import stage
from daybook.sources.warehouse import Warehouse

_log = logging.getLogger(__name__)

_MEETING_COLUMNS = (
    "schedule_id",
    "meeting_id",
    "begin_ts",
    "end_ts",
    "title",
    "location",
)


def import_legacy_store(
    meetings: DataFrame, target: Warehouse, today: date
) -> DataFrame:
    """Insert meetings that are not yet stored and return the outcome of each distinct row.

    Legacy ids are unreliable: every store starts at 1 and some contain duplicates. A meeting
    is ``known`` if an activity has the same content, ``rejected`` if a timestamp cannot be
    parsed, and otherwise ``inserted``. This makes the import idempotent.
    """
    batch_number = target.activities.next_batch()
    high_water_marks = target.activities.summary()
    parsed = meetings.withColumns(
        {
            "begin_ts": parse_timestamp(F.col("begin_hour")),
            "end_ts": parse_timestamp(F.col("end_hour")),
            "title": F.col("meeting_title"),
            "location": F.col("meeting_location"),
        }
    )
    outcome = (
        F.when(F.col("begin_ts").isNull() | F.col("end_ts").isNull(), "rejected")
        .when(F.col("activity_id").isNotNull(), "known")
        .otherwise("inserted")
    )
    stored = target.activities.read(near=parsed)
    classified = stage(
        _with_stored_id(parsed.distinct(), stored).withColumn("outcome", outcome)
    ).rows

    is_new = F.col("outcome") == "inserted"
    sort_cols = [*_MEETING_COLUMNS, "begin_hour", "end_hour"]
    inserted = new_activities(
        classified.filter(is_new).select(*sort_cols, "outcome"),
        sort_cols,
        high_water_marks,
        today,
    )
    rejected, appended = run_concurrently(
        meetings.sparkSession,
        lambda: target.rejected_meetings.merge(
            classified.filter(F.col("outcome") == "rejected")
        ),
        lambda: target.activities.append(inserted, batch_number),
    )
    _log.info(
        "inserted %d meetings; rejected %d", appended.row_count, rejected.row_count
    )
    output_cols = [*_MEETING_COLUMNS, "outcome", "activity_id"]
    return (
        classified.filter(~is_new)
        .select(*output_cols)
        .unionByName(inserted.select(*output_cols))
    )


def _with_stored_id(meetings: DataFrame, stored: DataFrame) -> DataFrame:
    """Add the smallest id of a stored activity with the same content, or null if none exists.

    Both sides are deduplicated on the content columns before joining to avoid row fan-out.
    """
    meeting_counts = meetings.groupBy(*CONTENT_COLUMNS).agg(
        F.count("*").alias("offers")
    )
    min_ids = stored.groupBy(*CONTENT_COLUMNS).agg(
        F.min("activity_id").alias("activity_id")
    )
    matched = null_safe_join(min_ids, meeting_counts, CONTENT_COLUMNS, "inner")
    return lookup_join(
        meetings,
        matched,
        CONTENT_COLUMNS,
        load="offers",
        spread_by="meeting_id",
        how="left",
    )
