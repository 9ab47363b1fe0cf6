"""Streaming jobs that ingest crawled pages and raw records and monitor crawler health."""

from collections.abc import Iterator
from types import MappingProxyType

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook import schemas
from daybook.concurrency import run_concurrently
from daybook.functions.times import start_of_hour
from daybook.operators.agencies import UNKNOWN_AGENCY, with_agency
from daybook.operators.crawl import FETCH_ORDER, get_latest_fetches
from daybook.operators.records import (
    APPOINTMENTS,
    AppointmentSpec,
    judge_records,
    readable_fetches,
    with_page_activities,
)
from daybook.schemas import PAGE_ACTIVITIES, PAGE_KEY, PAGE_VERSION
from daybook.sources.stored_table import month_partition_expr
from daybook.streaming.job import StreamJob


class PageIngest(StreamJob):
    """Upsert each day's activities from its latest valid fetch.

    Each day is stored as one row, so it is replaced in full and keeps its fetch version even when
    empty. Pages with invalid times are quarantined in ``bad_pages`` and overwrite nothing.
    """

    input_schema = schemas.PAGE_FETCHES
    # Keep Arrow batches small: a Python worker holds a batch's pages and all their records at once.
    settings = MappingProxyType(
        {"spark.sql.execution.arrow.maxBytesPerBatch": str(1024 * 1024)}
    )

    def __init__(
        self, spark: SparkSession, path: str, spec: AppointmentSpec = APPOINTMENTS
    ):
        super().__init__(spark, path)
        self.spec = spec
        self.days = self.table(
            "days",
            f"{PAGE_VERSION}, {PAGE_ACTIVITIES}",
            PAGE_KEY,
            month_partition_expr("page_date"),
        )
        self.bad_pages = self.table(
            "bad_pages", f"{PAGE_VERSION}, url STRING, html STRING", ["fetch_id"]
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        fetches = readable_fetches(stream).withColumn("body", F.col("html"))
        pages = with_page_activities(fetches, self.spec)
        return pages.withColumn("html", F.when(F.col("bad_clock"), F.col("body"))).drop(
            "body"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        version = F.struct(*FETCH_ORDER)
        stored_versions = self.days.read(near=batch_df).select(
            *PAGE_KEY, version.alias("stored")
        )
        updates_df = (
            get_latest_fetches(batch_df.filter(~F.col("bad_clock")))
            .join(stored_versions, list(PAGE_KEY), "left")
            .filter(F.col("stored").isNull() | (version > F.col("stored")))
        )
        invalid_df = batch_df.filter("bad_clock").dropDuplicates(["fetch_id"])
        run_concurrently(
            self.spark,
            lambda: self.days.merge(updates_df, batch=batch_id),
            lambda: self.bad_pages.merge(invalid_df, batch=batch_id),
        )

    def result(self) -> DataFrame:
        activities = self.days.read().select(
            *PAGE_KEY, "fetch_id", F.inline("activities")
        )
        return activities.select(
            *PAGE_KEY, "pos", "fetch_id", *schemas.CONTENT_COLUMNS[1:]
        )


class RecordAppend(StreamJob):
    """Deduplicate and append valid records. Those with invalid times go to ``bad_records``."""

    input_schema = schemas.SCRAPED_RECORDS

    def __init__(
        self, spark: SparkSession, path: str, spec: AppointmentSpec = APPOINTMENTS
    ):
        super().__init__(spark, path)
        self.spec = spec
        self.activities = self.table(
            "activities", f"record_id BIGINT, {schemas.ACTIVITY_VALUES}"
        )
        self.bad_records = self.table("bad_records", schemas.SCRAPED_RECORDS)

    def transform(self, stream: DataFrame) -> DataFrame:
        validated_df = judge_records(stream, self.spec).filter(
            F.col("verdict") != "incomplete"
        )
        fields_if_invalid = F.when(F.col("verdict") != "ok", F.col("fields"))
        return _deduplicate_stream(
            validated_df.withColumn("fields", fields_if_invalid), "record_id"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        is_valid = F.col("verdict") == "ok"
        run_concurrently(
            self.spark,
            lambda: self.activities.append(batch_df.filter(is_valid), batch_id),
            lambda: self.bad_records.append(batch_df.filter(~is_valid), batch_id),
        )

    def result(self) -> DataFrame:
        return self.activities.read()


class FetchHealth(StreamJob):
    """Count requests and failures per agency and hour, deduplicated by ``fetch_id``."""

    input_schema = schemas.PAGE_FETCHES

    def __init__(self, spark: SparkSession, path: str, schedules: DataFrame):
        super().__init__(spark, path)
        self.schedules = schedules
        self.hours = self.table(
            "hours",
            "agency STRING, hour_start TIMESTAMP_NTZ, fetch_count BIGINT, ok_count BIGINT, "
            "not_found_count BIGINT",
            key=["agency", "hour_start"],
            part=month_partition_expr("hour_start"),
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        hour_start = start_of_hour(F.col("fetched_at")).alias("hour_start")
        fetches = stream.select("fetch_id", "schedule_id", hour_start, "status")
        return _deduplicate_stream(fetches, "fetch_id")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        count_exprs = {
            "fetch_count": F.count("*"),
            "ok_count": F.count_if(F.col("status") == 200),
            "not_found_count": F.count_if(F.col("status") == 404),
        }
        per_schedule = batch_df.groupBy("schedule_id", "hour_start").agg(
            *(expr.alias(name) for name, expr in count_exprs.items())
        )
        per_agency = with_agency(per_schedule, self.schedules).fillna(
            {"agency": UNKNOWN_AGENCY}
        )
        self.hours.accumulate(per_agency, dict.fromkeys(count_exprs, F.sum), batch_id)

    def result(self) -> DataFrame:
        failed_count = (
            F.col("fetch_count") - F.col("ok_count") - F.col("not_found_count")
        )
        return self.hours.read().withColumns(
            {
                "failed_count": failed_count,
                "failure_rate": failed_count / F.col("fetch_count"),
            }
        )


def _deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by ``key``, regardless of how late a duplicate arrives.

    Spark shuffles every duplicate to its key's state partition, so each Arrow batch is
    deduplicated locally first to limit skew from hot keys.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique_all(batch[key].to_numpy()).indices)

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates([key])
