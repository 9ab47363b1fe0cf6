"""Change detection between stored activities and newer versions of their pages."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.operators.joins import Lookup
from daybook.schemas import CONTENT_COLUMNS


def find_unmatched_activities(
    stored: DataFrame, published: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the unmatched stored activities and the unmatched published activities.

    Duplicates are matched one to one: the lowest ``activity_id`` with the lowest ``pos``.
    Both sides are first aggregated to counts, so only content keys whose counts differ are
    compared row by row.
    """
    combined = stored.select(
        *CONTENT_COLUMNS, F.lit(True).alias("is_stored")
    ).unionByName(published.select(*CONTENT_COLUMNS, F.lit(False).alias("is_stored")))
    counts = combined.groupBy(*CONTENT_COLUMNS).agg(
        F.count_if("is_stored").alias("stored_copies"),
        F.count_if(~F.col("is_stored")).alias("published_copies"),
    )
    count_diff = F.col("stored_copies") - F.col("published_copies")
    mismatches = Lookup(
        counts.filter(count_diff != 0), CONTENT_COLUMNS, load="stored_copies"
    )

    # Published duplicates come from a single page, which bounds the window partition size.
    window = Window.partitionBy(*CONTENT_COLUMNS).orderBy("pos")
    inserts = (
        mismatches.join(published, spread_by="pos")
        .withColumn("copy", F.row_number().over(window))
        .filter(F.col("copy") > F.col("stored_copies"))
    )
    delete_candidates = mismatches.join(stored, spread_by="activity_id").filter(
        count_diff > 0
    )
    return _find_excess_duplicates(delete_candidates).select(
        *stored.columns
    ), inserts.select(*published.columns)


def _find_excess_duplicates(candidates: DataFrame) -> DataFrame:
    """Return all rows except those with the ``published_copies`` lowest ids per content key.

    The number of stored duplicates is unbounded, so they are ranked in two phases. They are
    first salted into about ``sqrt(stored_copies)`` buckets. A row over the limit in its bucket
    is also over it globally, so only the remaining rows need to be ranked in a single task.
    """

    def flag_excess(df: DataFrame, *partition_cols: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy("activity_id")
        )
        return df.withColumn("beyond", row_number > F.col("published_copies"))

    salt = F.pmod(F.xxhash64("activity_id"), F.floor(F.sqrt("stored_copies")))
    flagged_by_bucket = flag_excess(
        candidates.withColumn("lane", salt), *CONTENT_COLUMNS, "lane"
    )
    flagged_globally = flag_excess(
        flagged_by_bucket.filter(~F.col("beyond")), *CONTENT_COLUMNS
    )
    return flagged_by_bucket.unionByName(flagged_globally).filter("beyond")
