"""Appointment history (SCD Type 2): when each was added to and removed from its page."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.operators.crawl import FETCH_ORDER
from daybook.operators.numbering import number_rows
from daybook.schemas import CONTENT_COLUMNS, PAGE_KEY


def build_validity_periods(versions: DataFrame) -> DataFrame:
    """Build one row per appointment and run of consecutive fetches that contain it.

    ``versions`` has one row per fetch, with its ``activities``. Duplicates on a page are tracked
    by occurrence number, and reordering is not a change. ``fetch_id``, ``pos`` and ``valid_from``
    come from the run's first fetch. ``valid_to`` is the time of the first fetch after the run, or
    null. The window processes only changes, regardless of how often a page was polled.
    """
    window = Window.partitionBy(*CONTENT_COLUMNS, "copy").orderBy(*FETCH_ORDER)
    return (
        _diff_versions(versions)
        .withColumn("valid_to", F.lead("fetched_at").over(window))
        .filter(F.col("pos").isNotNull())
        .withColumnRenamed("fetched_at", "valid_from")
        .select("fetch_id", "pos", *CONTENT_COLUMNS, "valid_from", "valid_to")
    )


def get_snapshot_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return the appointments that were on the pages at the wall-clock time ``as_of``."""
    as_of_ts = F.lit(as_of.isoformat()).cast("timestamp_ntz")
    not_expired = F.col("valid_to").isNull() | (F.col("valid_to") > as_of_ts)
    return history.filter((F.col("valid_from") <= as_of_ts) & not_expired)


def _diff_versions(versions: DataFrame) -> DataFrame:
    """Return each appointment ``copy`` a fetch adds (at ``pos``) or removes (null ``pos``)."""
    numbered = number_rows(versions, [*PAGE_KEY, *FETCH_ORDER], "version")
    previous_versions = numbered.select(
        *PAGE_KEY,
        (F.col("version") + 1).alias("version"),
        F.col("activities").alias("previous")
    )
    combined = F.coalesce(F.concat("activities", "previous"), "activities")
    is_current = F.col("index") < F.col("listed")
    new_count = F.size("places")
    old_count = F.col("before")
    unmatched_indices = F.sequence(
        F.least(new_count, old_count), F.greatest(new_count, old_count) - 1
    )
    return (
        numbered.join(previous_versions, [*PAGE_KEY, "version"], "left")
        .filter(~F.col("activities").eqNullSafe(F.col("previous")))
        .withColumn("listed", F.size("activities"))
        .select(
            "schedule_id",
            *FETCH_ORDER,
            "listed",
            F.posexplode(combined).alias("index", "item")
        )
        .select("*", "item.*")
        .groupBy(*FETCH_ORDER, *CONTENT_COLUMNS)
        .agg(
            F.sort_array(F.collect_list(F.when(is_current, F.col("pos")))).alias(
                "places"
            ),
            F.count_if(~is_current).cast("int").alias("before"),
        )
        .filter(new_count != old_count)
        .withColumn("copy", F.explode(unmatched_indices))
        .withColumn("pos", F.get("places", "copy"))
    )
