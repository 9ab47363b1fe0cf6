"""Publish a cleaned copy of the activities along with a repair log."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from daybook.concurrency import run_concurrently
from daybook.operators.repairs import repair_activities, repair_report
from daybook.sources.editions import Editions
from daybook.sources.scratch import scratch_scope


class CleaningResult(NamedTuple):
    """The tables of one edition, each stored in a Parquet directory named after its field."""

    activities: DataFrame
    repairs: DataFrame
    report: DataFrame


def clean_activities(activities: DataFrame, target: Editions) -> CleaningResult:
    """Atomically replace the cleaned table, repair log and report; return the published tables.

    The input is not modified. An interrupted run leaves the previous edition in place, and
    a rerun publishes the same rows.
    """
    spark = activities.sparkSession

    def read_published(name: str, source_df: DataFrame) -> DataFrame:
        return spark.read.schema(source_df.schema).parquet(f"{target.current()}/{name}")

    with scratch_scope(), target.publishing() as staging_dir:
        segments, log = repair_activities(activities)
        tables = CleaningResult(
            segments, log, repair_report(activities, segments)
        )._asdict()
        writes = (
            partial(df.write.parquet, f"{staging_dir}/{name}")
            for name, df in tables.items()
        )
        run_concurrently(spark, *writes)
    return CleaningResult(*(read_published(name, df) for name, df in tables.items()))
