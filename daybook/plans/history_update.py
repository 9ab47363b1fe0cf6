"""Incrementally update the appointment history (SCD Type 2) from fetched pages.

Each fetch is parsed once and stored as a page version. Every history batch records how many
version batches have been processed, so the next run resumes an interrupted update.
"""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.operators.history import build_validity_periods
from daybook.operators.joins import Lookup
from daybook.operators.records import (
    APPOINTMENTS,
    AppointmentSpec,
    readable_fetches,
    with_page_activities,
)
from daybook.schemas import PAGE_KEY
from daybook.sources.scratch import scratch_scope, stage
from daybook.sources.stored_table import StoredTable
from daybook.sources.warehouse import Warehouse

_log = logging.getLogger(__name__)


class HistoryUpdateResult(NamedTuple):
    """Counts of validity periods opened and closed by an update. A row may count in both."""

    opened: int
    closed: int


def update_history(
    fetches: DataFrame, target: Warehouse, spec: AppointmentSpec = APPOINTMENTS
) -> HistoryUpdateResult:
    """Insert new appointments into ``target.appointment_history`` and close the removed ones.

    Only pages with a new fetch are processed. Out-of-order and duplicate fetches are supported.
    Fetches that failed, are empty or contain an invalid time do not affect the history.
    """
    versions = target.page_versions
    history = target.appointment_history
    batch_number = history.next_batch()
    processed_batches = history.note().get("version_batches", 0)
    latest_batch = _store_new_versions(fetches, versions, spec)
    new_versions = versions.read_batch(
        *range(processed_batches, latest_batch + 1)
    ).filter(~F.col("bad_clock"))

    with scratch_scope():
        pages = Lookup(new_versions.groupBy(*PAGE_KEY).count(), PAGE_KEY, "count")
        valid_versions = versions.read(near=pages.rows).filter(~F.col("bad_clock"))
        stored = history.read(
            near=pages.rows.select(F.col("page_date").alias("begin_ts"))
        )
        result = _merge_validity_periods(
            _filter_by_pages(
                stored.withColumn("page_date", F.col("begin_ts").cast("date")), pages
            ),
            build_validity_periods(_filter_by_pages(valid_versions, pages)),
            history,
            batch_number,
            note={"version_batches": latest_batch + 1},
        )
    _log.info("opened %d appointments and closed %d", *result)
    return result


def _store_new_versions(
    fetches: DataFrame, versions: StoredTable, spec: AppointmentSpec
) -> int:
    batch_number = versions.next_batch()
    stored_ids = versions.read(near=fetches).select("fetch_id")
    new_fetches = readable_fetches(fetches).join(stored_ids, "fetch_id", "left_anti")
    pages = new_fetches.select(*PAGE_KEY, "fetched_at", "fetch_id", "html")
    return versions.append(
        with_page_activities(pages, spec).distinct(), batch_number
    ).number


def _filter_by_pages(df: DataFrame, pages: Lookup) -> DataFrame:
    key_counts = df.groupBy(*PAGE_KEY).agg(F.count("*").alias("load"))
    return pages.join(df, spread_by="fetch_id", how="semi", loads=key_counts)


def _merge_validity_periods(
    stored: DataFrame,
    recomputed: DataFrame,
    history: StoredTable,
    batch_number: int,
    note: dict,
) -> HistoryUpdateResult:
    """Upsert new and changed validity periods and delete obsolete ones.

    A row becomes obsolete when a late-arriving fetch shows that its period started earlier.
    """
    previous = stored.select(
        *history.key,
        "begin_ts",
        F.col("valid_to").alias("old_to"),
        F.lit(True).alias("was_stored")
    )
    is_inserted = F.col("was_stored").isNull()
    is_deleted = F.col("valid_from").isNull()
    changes = stage(
        recomputed.join(previous, [*history.key, "begin_ts"], "full").filter(
            is_inserted | is_deleted | ~F.col("valid_to").eqNullSafe(F.col("old_to"))
        ),
        opened=F.count_if(is_inserted),
        closed=F.count_if(F.col("valid_to").isNotNull() & F.col("old_to").isNull()),
    )
    history.merge(
        changes.rows.filter(~is_deleted),
        changes.rows.filter(is_deleted),
        batch_number,
        note,
    )
    return HistoryUpdateResult(**changes.measures)
