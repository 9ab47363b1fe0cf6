"""Global row numbering without moving all rows to a single partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.sources.scratch import stage


def number_rows(
    df: DataFrame, order_by: Sequence[str], output_col: str, after: int = 0
) -> DataFrame:
    """Add ``output_col`` with consecutive row numbers starting at ``after + 1``.

    ``order_by`` must uniquely identify each row. Rows are range-partitioned on the full sort key,
    so even a single skewed day is split. Each partition is numbered locally and materialized so
    that recomputation cannot change the numbers; only one summary row per partition is collected.
    """
    partitioned = stage(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    ).rows
    partition_stats = (
        partitioned.groupBy("_range").agg(F.min("_serial"), F.count("*")).collect()
    )

    offsets = {}
    for partition_id, min_serial, row_count in sorted(partition_stats):
        offsets[partition_id] = after + 1 - min_serial
        after += row_count
    offset_array = F.lit(
        [offsets.get(index, 0) for index in range(max(offsets, default=0) + 1)]
    )
    row_number = F.col("_serial") + F.get(offset_array, "_range")
    return partitioned.select(row_number.alias(output_col), *df.columns)
