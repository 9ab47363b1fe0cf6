"""Split a corpus into training shards stratified by source.

Each source is ordered by a seeded hash, and its n rows get the fractional ranks
``(0 + phase) / n`` to ``(n - 1 + phase) / n``. Sorting all rows by that rank interleaves the
sources proportionally, so any contiguous range preserves the source mix; shards are equal ranges.
The phase is randomised per source; otherwise all tiny sources would land in the middle shard.

Both rankings use range partitioning on narrow keys, so they tolerate skewed sources. The remaining
columns are shuffled once, to join them to their shard assignments.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.llm.columns import unique_column_name, with_struct_fields
from daybook.operators import joins
from daybook.operators.numbering import number_rows
from daybook.sources.scratch import stage


def assign_shards(
    df: DataFrame,
    n_shards: int,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot`` within that shard, both zero-based and contiguous.

    Shard row counts differ by at most one. Null sources and ids are treated as ordinary values.
    Duplicate rows and texts each get their own slot. The result is deterministic for a given input
    and seed, regardless of partitioning. ``df`` is read twice, and the job fails if it changes
    between reads. Shards are balanced by row count, regardless of text length, and empty input
    returns no rows.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    hash_col = unique_column_name(df, "digest")
    pos_col = unique_column_name(df, "place")
    keyed = df.withColumn(hash_col, _row_digest())
    keys = stage(
        keyed.select(
            F.col(hash_col).alias("digest"),
            F.col(source_col).alias("source"),
            F.xxhash64(F.lit(seed), id_col).alias("draw"),
            F.monotonically_increasing_id().alias("serial"),
        )
    )
    join_key = F.col("digest").alias(hash_col)
    assignments = _interleave(keys.rows, seed).select(
        join_key, _assign_shard_and_slot(keys.count, n_shards).alias(pos_col)
    )
    key_counts = keys.rows.groupBy(join_key).agg(F.count("*").alias("load"))
    hot_keys = stage(key_counts.filter(F.col("load") > joins.ROWS_PER_LANE))
    keys.discard()

    # Identical rows are interchangeable, so deduplicate and join one copy to all their slots.
    row_number = F.row_number().over(Window.partitionBy(hash_col).orderBy(hash_col))
    deduplicated = (
        keyed.withColumn(pos_col, row_number).filter(F.col(pos_col) == 1).drop(pos_col)
    )
    payloads = deduplicated.select(
        hash_col, F.struct("*").dropFields(hash_col).alias("row")
    )
    if hot_keys.count:
        joined = joins.salted_join(
            assignments,
            payloads,
            [hash_col],
            loads=hot_keys.rows,
            spread_by=pos_col,
            how="left",
        )
    else:
        joined = assignments.join(payloads, hash_col, "left")
    changed_error = F.raise_error("the rows changed while they were being sharded")
    validated = (
        F.when(F.isnull("row"), changed_error).otherwise(F.col(pos_col)).alias(pos_col)
    )
    return with_struct_fields(joined.select("row.*", validated), F.col(pos_col)).drop(
        pos_col
    )


def write_shards(df: DataFrame, path: str) -> None:
    """Write one ``shard=<n>`` Parquet partition per shard, sorted by slot in file name order.

    Multiple tasks can write to a shard. ``path`` must not exist yet.
    """
    ordered = df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _row_digest() -> Column:
    """Compute a row hash over all columns, regardless of type."""
    microsecond_formats = {
        "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    }
    return F.unhex(
        F.sha2(F.to_json(F.struct("*"), microsecond_formats), 256).substr(1, 32)
    )


def _interleave(keys: DataFrame, seed: int) -> DataFrame:
    """Return each row's ``digest`` and global ``position`` when ordered by fractional rank."""
    shuffled = number_rows(keys, ["source", "draw", "digest", "serial"], "number")
    source_stats = shuffled.groupBy("source").agg(
        F.min("number").alias("first"), F.count("*").alias("n")
    )
    phase = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(2**20)) / 2**20
    fraction = (F.col("number") - F.col("first") + phase) / F.col("n")
    ranked = joins.Lookup(source_stats, ["source"], "n").join(
        shuffled, spread_by="number"
    )
    ranked = ranked.select("digest", "number", fraction.alias("fraction"))
    return number_rows(ranked, ["fraction", "number"], "position", after=-1)


def _assign_shard_and_slot(n_rows: int, n_shards: int) -> Column:
    """Map ``position`` to a ``shard`` and ``slot``; remainder rows go to the first shards."""
    base_size, remainder = divmod(n_rows, n_shards)
    in_larger_shard = F.col("position") < remainder * (base_size + 1)
    position = F.when(in_larger_shard, F.col("position")).otherwise(
        F.col("position") - remainder
    )
    shard_size = F.when(in_larger_shard, base_size + 1).otherwise(max(base_size, 1))
    shard = F.call_function("div", position, shard_size).cast("int")
    return F.struct(shard.alias("shard"), (position % shard_size).alias("slot"))
