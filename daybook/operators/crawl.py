"""Crawl planning and fetch log analysis."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.operators.numbering import number_rows
from daybook.operators.records import (
    APPOINTMENTS,
    AppointmentSpec,
    appointment_texts,
    complete_appointments,
    readable_fetches,
)
from daybook.schemas import PAGE_KEY
from daybook.sources.scratch import stage

DEFAULT_FIRST_DATE = date(2019, 1, 1)

# Sort key that orders a page's fetches from oldest to newest.
FETCH_ORDER = ("fetched_at", "fetch_id")


def date_spine(start: Column, end: Column) -> Column:
    """Generate one row per day from ``start`` to ``end`` inclusive, or none if ``start > end``."""
    return F.explode(F.when(start <= end, F.sequence(start, end)))


def high_water_mark(activities: DataFrame) -> DataFrame:
    """Return each schedule's last stored date, resume date and max id, plus the table's max id."""
    last_date = F.max("begin_ts").cast("date")
    return (
        activities.groupBy("schedule_id")
        .agg(
            last_date.alias("last_date"),
            F.date_add(last_date, 1).alias("resume_date"),
            F.max("activity_id").alias("max_activity_id"),
        )
        .withColumn("table_max_id", activities.agg(F.max("activity_id")).scalar())
    )


def get_max_activity_id(activities: DataFrame) -> int:
    """Return the largest activity id, which new ids continue from, or 0 for an empty table."""
    return activities.agg(F.coalesce(F.max("activity_id"), F.lit(0))).first()[0]


def get_crawl_starts(schedules: DataFrame, activities: DataFrame) -> DataFrame:
    """Return each schedule's next crawl start date and load kind (backfill or incremental)."""
    resume_dates = high_water_mark(activities).select("schedule_id", "resume_date")
    load_kind = F.when(F.col("resume_date").isNull(), "backfill").otherwise("increment")
    return schedules.join(resume_dates, "schedule_id", "left").select(
        "schedule_id",
        "base_url",
        F.coalesce("resume_date", "first_date", F.lit(DEFAULT_FIRST_DATE)).alias(
            "start_date"
        ),
        load_kind.alias("load_kind"),
    )


def build_page_requests(starts: DataFrame, today: date) -> DataFrame:
    """Build one URL per schedule and day, from :func:`get_crawl_starts` through ``today``."""
    # Repartition first: each schedule explodes into hundreds of rows, which Spark cannot estimate.
    repartitioned = starts.repartition(
        starts.sparkSession.sparkContext.defaultParallelism, "schedule_id"
    )
    return repartitioned.withColumn(
        "page_date", date_spine(F.col("start_date"), F.lit(today))
    ).select(
        *PAGE_KEY,
        F.concat("base_url", F.col("page_date").cast("string")).alias("url"),
        "load_kind",
    )


def with_fetch_outcome(responses: DataFrame) -> DataFrame:
    """Add an ``outcome`` column classifying each response as ``page``, ``empty`` or ``failed``."""
    outcome = (
        F.when((F.col("status") == 200) & F.col("html").isNotNull(), "page")
        .when(_is_definitive_response(), "empty")
        .otherwise("failed")
    )
    return responses.withColumn("outcome", outcome)


def get_latest_fetches(fetches: DataFrame) -> DataFrame:
    """Return the latest fetch of each page. Each task shuffles only its latest row per page."""
    newest_first = Window.partitionBy(*PAGE_KEY).orderBy(*map(F.desc, FETCH_ORDER))
    return (
        fetches.withColumn("recency", F.row_number().over(newest_first))
        .filter(F.col("recency") == 1)
        .drop("recency")
    )


def crawl_gaps(fetches: DataFrame) -> DataFrame:
    """Find date ranges within each schedule's crawled period that have no successful fetch.

    Only fetched dates are scanned. Each row represents its own date and any unfetched dates just
    before it. A running count of covered dates identifies each gap (gaps and islands).
    """
    daily_coverage = (
        fetches.select(
            "fetch_id", *PAGE_KEY, _is_definitive_response().alias("covered")
        )
        .distinct()
        .groupBy(*PAGE_KEY)
        .agg(F.bool_or("covered").alias("covered"), F.count("*").alias("fetches"))
    )
    window = Window.partitionBy("schedule_id").orderBy("page_date")
    page_date = F.col("page_date")
    is_covered = F.col("covered")
    date_ranges = daily_coverage.select(
        "schedule_id",
        "page_date",
        F.count_if(is_covered)
        .over(window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("run"),
        F.coalesce(F.date_add(F.lag(page_date).over(window), 1), page_date).alias(
            "first_day"
        ),
        F.when(is_covered, F.date_sub(page_date, 1))
        .otherwise(page_date)
        .alias("last_day"),
        F.when(is_covered, 0).otherwise(F.col("fetches")).alias("failed"),
    )
    return (
        date_ranges.filter(F.col("first_day") <= F.col("last_day"))
        .groupBy("schedule_id", "run")
        .agg(
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
            F.sum(F.datediff("last_day", "first_day") + 1).alias("gap_days"),
            F.sum(F.datediff("page_date", "first_day")).alias("never_fetched_days"),
            F.sum("failed").alias("failed_fetches"),
        )
        .drop("run")
    )


def page_revisions(
    fetches: DataFrame, spec: AppointmentSpec = APPOINTMENTS
) -> DataFrame:
    """Return fetches that differ from the previous one, with appointments added and removed.

    Fetches per page are unbounded, so the previous fetch is found by numbering the whole log
    rather than with a window partitioned by page. Order and markup changes are ignored.
    """
    content = F.transform(
        complete_appointments(F.col("html"), spec),
        lambda record: F.struct(*appointment_texts(record["fields"], spec)),
    )
    order_by = [*PAGE_KEY, *FETCH_ORDER]
    versions = readable_fetches(fetches).select(
        *order_by, F.sort_array(content).alias("content")
    )
    numbered = number_rows(stage(versions.distinct()).rows, order_by, "version")
    previous_versions = numbered.select(
        *PAGE_KEY,
        (F.col("version") + 1).alias("version"),
        F.col("fetch_id").alias("previous_fetch_id"),
        F.col("content").alias("previous_content"),
    )
    revision_cols = ["fetch_id", "previous_fetch_id", *PAGE_KEY, "fetched_at"]
    is_current = F.col("index") < F.size("content")
    count_diff = F.col("surplus")
    return (
        numbered.join(previous_versions, [*PAGE_KEY, "version"])
        .filter(F.col("content") != F.col("previous_content"))
        .select(
            "*",
            F.posexplode(F.concat("content", "previous_content")).alias(
                "index", "record"
            ),
        )
        .groupBy(*revision_cols, "record")
        .agg(F.sum(F.when(is_current, 1).otherwise(-1)).alias("surplus"))
        .groupBy(*revision_cols)
        .agg(
            F.sum(F.greatest(count_diff, F.lit(0))).alias("added"),
            F.sum(F.greatest(-count_diff, F.lit(0))).alias("removed"),
        )
    )


def _is_definitive_response() -> Column:
    """Return whether the HTTP status is definitive: 200 (found) or 404 (not found)."""
    return F.coalesce(F.col("status").isin(200, 404), F.lit(False))
