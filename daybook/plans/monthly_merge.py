"""Update monthly hours incrementally with each load, avoiding a full recompute."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.times import to_hours
from daybook.operators.activities import with_duration
from daybook.operators.calendar import with_calendar
from daybook.sources.scratch import stage
from daybook.sources.warehouse import Warehouse


def merge_load(
    activities: DataFrame, load_number: int, calendar: DataFrame, target: Warehouse
) -> int:
    """Merge one load into the monthly totals and return the number of rows written.

    Only the load and the affected report months are read. Late-arriving activities count toward
    the month they occurred in. Load numbers must increase; redelivered loads are ignored.
    """
    report = target.monthly_hours
    if report.has_batch(load_number):
        return 0
    if load_number < report.next_batch():
        raise ValueError(f"load {load_number} comes after a load with a higher number")

    increment = stage(
        with_calendar(with_duration(activities), calendar, "inner")
        .groupBy(*report.key)
        .agg(
            F.sum("seconds").alias("seconds"),
            F.count("*").alias("activity_count"),
            F.lit(1).alias("batch_count"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )
    agg_funcs = {"seconds": F.sum, "activity_count": F.sum, "batch_count": F.sum}
    merged = report.accumulate(
        increment.rows, {**agg_funcs, "last_loaded_at": F.max}, load_number
    )
    increment.discard()
    return merged.row_count


def monthly_report(target: Warehouse) -> DataFrame:
    """Read the stored monthly report, converting seconds to hours."""
    report = target.monthly_hours.read()
    return report.withColumn("seconds", to_hours(F.col("seconds"))).withColumnRenamed(
        "seconds", "hours"
    )
