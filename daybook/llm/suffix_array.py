"""Distributed suffix array construction and repeat detection across multiple sequences.

The input has one row per ``symbol``. ``position`` is its global offset across the ordered
sequences, and its sequence spans ``[start, stop)``. Suffixes never cross a sequence boundary.

1. Prefix doubling (Manber and Myers, SODA 1990) sorts the suffixes by their first 1, 2, 4, ...
   symbols. A suffix's ``rank`` is the number of suffixes known to be smaller, so fully sorted
   sequences keep valid ranks and can be excluded from later passes.
2. The pass that separates two adjacent suffixes bounds their longest common prefix (LCP) within
   a factor of two. One comparison per run of pairs with the same offset gives the exact value.
3. Nested LCP intervals correspond to repeats. A suffix's longest previous match is the depth of
   the innermost interval in which it is not the earliest member.

Every sort includes the position in its range partitioning key, so frequent symbols cause no
skew. The largest group that a task processes is a single sequence.
"""

from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from daybook.sources.scratch import Staged, stage

# Initial block size for LCP interval traversal, and the fan-in of each later merge pass.
BLOCK_SUFFIXES = 2_048
BLOCKS_PER_MERGE = 512

_SUFFIX_COLUMNS = ("position", "start", "stop", "rank", "shared")
_RANGE_END_COLUMNS = ("range", "rank", "key", "in_group", "in_tie")


def suffix_array(symbols: DataFrame) -> DataFrame:
    """Return each suffix's ``position``, zero-based ``rank`` and ``lcp`` with the previous rank.

    A suffix sorts before any longer suffix that starts with it. Equal suffixes sort by position.
    """
    suffixes = _sort_suffixes(symbols)
    resolved_df = suffixes.join(
        _compute_unresolved_lcp(suffixes, symbols), "position", "left"
    )
    return resolved_df.select(
        "position", "rank", F.coalesce("lcp", "shared").alias("lcp")
    )


def find_longest_previous_matches(suffixes: DataFrame) -> DataFrame:
    """Return each ``position`` in a :func:`suffix_array` that starts a repeat of earlier symbols.

    ``matched`` is the length of the longest such match. The two occurrences may overlap.
    """
    pending_df = suffixes.withColumn("matched", F.lit(0).cast("long"))
    schema = "position BIGINT, rank BIGINT, lcp BIGINT, matched BIGINT, is_open BOOLEAN"
    block_size, resolved_dfs = BLOCK_SUFFIXES, []
    while True:
        blocks = pending_df.groupBy(
            F.call_function("div", F.col("rank"), F.lit(block_size))
        )
        staged = stage(
            blocks.applyInArrow(_traverse_lcp_intervals, schema),
            last_rank=F.max("rank"),
        )
        if (staged.measures["last_rank"] or 0) < block_size:
            break
        resolved_dfs.append(staged.rows.where(~F.col("is_open")))
        pending_df = staged.rows.where("is_open").drop("is_open")
        block_size *= BLOCKS_PER_MERGE
    return (
        _union(staged.rows, resolved_dfs)
        .where(F.col("matched") > 0)
        .select("position", "matched")
    )


def _union(df: DataFrame, other_dfs: list[DataFrame]) -> DataFrame:
    for other_df in other_dfs:
        df = df.unionByName(other_df)
    return df


def _sort_suffixes(symbols: DataFrame) -> DataFrame:
    """Compute final ranks and ``shared``, a lower bound on the LCP that exceeds half of it."""
    zero = F.lit(0).cast("long")
    length = F.col("stop") - F.col("start")
    unsorted_df = symbols.withColumns({"rank": zero, "shared": zero})
    active_df, staged = _split_groups(unsorted_df, F.col("symbol"), zero)
    max_length = staged.measures["longest"] or 0
    staged_tables = [staged]
    sorted_dfs = []

    depth = 1
    sequence_window = Window.partitionBy("start").orderBy("position")
    while depth < max_length:
        sorted_dfs.append(active_df.where(length < depth))
        lead_rank = F.lead("rank", depth, -1).over(sequence_window)
        active_df, staged = _split_groups(
            active_df.where(length >= depth), lead_rank, zero + depth
        )
        staged_tables.append(staged)
        depth *= 2

    suffix_length = F.col("stop") - F.col("position")
    suffixes, _ = _split_groups(
        _union(active_df, sorted_dfs), F.col("position"), suffix_length
    )
    for staged in staged_tables:
        staged.discard()
    return suffixes


def _split_groups(
    suffixes: DataFrame, key: Column, lcp_bound: Column
) -> tuple[DataFrame, Staged]:
    """Break rank ties by ``key``, setting ``shared`` to ``lcp_bound`` where the rank increases.

    Rows are numbered locally within each range partition. Only each partition's last row is
    collected, to compute offsets for groups that continue into the next partition.
    """
    sort_cols = ("rank", "key", "position")
    sorted_df = (
        suffixes.select(*_SUFFIX_COLUMNS, key.alias("key"))
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn("range", F.spark_partition_id())
    )
    schema = (
        f"{sorted_df.schema.toDDL()}, in_group BIGINT, in_tie BIGINT, is_last BOOLEAN"
    )
    staged = stage(
        sorted_df.mapInArrow(_number_rows_within_groups, schema),
        ends=F.collect_list(F.when(F.col("is_last"), F.struct(*_RANGE_END_COLUMNS))),
        longest=F.max(F.col("stop") - F.col("start")),
    )
    end_rows = staged.measures["ends"]
    end_schema = staged.rows.select(*_RANGE_END_COLUMNS).schema
    offsets = pa.Table.from_pylist(
        _compute_range_offsets(end_rows), to_arrow_schema(end_schema)
    )
    offsets = suffixes.sparkSession.createDataFrame(offsets, end_schema)

    same_group = F.col("rank") == F.col("before.rank")
    same_tie = same_group & (F.col("key") == F.col("before.key"))
    group_row_num = F.col("in_group") + F.when(
        same_group, F.col("before.in_group")
    ).otherwise(0)
    tie_row_num = F.col("in_tie") + F.when(same_tie, F.col("before.in_tie")).otherwise(
        0
    )
    updates = {
        "rank": F.col("rank") + group_row_num - tie_row_num,
        "shared": F.when(group_row_num > tie_row_num, lcp_bound).otherwise(
            F.col("shared")
        ),
    }
    lookup_df = F.broadcast(offsets.select("range", F.struct("*").alias("before")))
    return (
        staged.rows.join(lookup_df, "range", "left")
        .withColumns(updates)
        .select(*_SUFFIX_COLUMNS),
        staged,
    )


def _number_rows_within_groups(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Add one-based row numbers to sorted rows, per ``rank`` and per ``(rank, key)``."""

    def detect_changes(name: str) -> np.ndarray:
        values = pa.concat_arrays(
            [(batch if last_row is None else last_row)[name][:1], batch[name]]
        )
        return pc.not_equal(values[1:], values[:-1]).to_numpy(zero_copy_only=False)

    def number_rows(is_start: np.ndarray, name: str) -> pa.Array:
        index = np.arange(len(batch))
        offset = 0 if last_row is None else last_row[name][0].as_py()
        return pa.array(
            index + 1 - np.maximum.accumulate(np.where(is_start, index, -offset))
        )

    last_row = None
    for batch, next_batch in pairwise(chain(filter(len, batches), [None])):
        is_new_group = detect_changes("rank")
        is_last = np.zeros(len(batch), bool)
        is_last[-1] = next_batch is None
        numbered_batch = (
            batch.append_column("in_group", number_rows(is_new_group, "in_group"))
            .append_column(
                "in_tie", number_rows(is_new_group | detect_changes("key"), "in_tie")
            )
            .append_column("is_last", pa.array(is_last))
        )
        last_row = numbered_batch.slice(len(numbered_batch) - 1)
        yield numbered_batch


def _compute_range_offsets(end_rows: list[Row]) -> list[dict]:
    """Return the preceding row, with global row numbers, for each partition after the first."""
    offsets = []
    for end_row, next_end_row in pairwise(sorted(end_rows)):
        row = end_row.asDict() | {"range": next_end_row["range"]}
        if offsets and offsets[-1]["rank"] == row["rank"]:
            row["in_group"] += offsets[-1]["in_group"]
            if offsets[-1]["key"] == row["key"]:
                row["in_tie"] += offsets[-1]["in_tie"]
        offsets.append(row)
    return offsets


def _compute_unresolved_lcp(suffixes: DataFrame, symbols: DataFrame) -> DataFrame:
    """Compute the exact ``lcp`` for each ``position`` where sorting gave only a bound.

    Consecutive positions whose suffix array predecessors are also consecutive share a mismatch
    position, so it is searched for once per run. This takes O(n log n) symbol comparisons in the
    worst case (Kärkkäinen, Manzini and Puglisi, CPM 2009).
    """
    position = F.col("position")
    lcp_bound = F.col("shared")
    shift = F.col("shift")
    predecessors = suffixes.selectExpr(
        "rank + 1 AS rank", "position AS other", "stop AS other_stop"
    )
    shift_window = Window.partitionBy("start", "shift").orderBy("position")
    mismatch_bound = F.least(
        position + 2 * lcp_bound - 1, "stop", F.col("other_stop") - shift
    )
    runs = (
        suffixes.where((lcp_bound > 1) & (position + lcp_bound < F.col("stop")))
        .join(predecessors, "rank")
        .withColumn("shift", F.col("other") - position)
        .withColumn("run", position - F.row_number().over(shift_window))
        .groupBy("start", "shift", "run")
        .agg(
            F.min(position).alias("first"),
            F.max(position).alias("last"),
            F.max(position + lcp_bound).alias("low"),
            F.min(mismatch_bound).alias("high"),
        )
    )
    left_symbols = symbols.select(position.alias("at"), "symbol")
    right_symbols = symbols.select(
        position.alias("other_at"), F.col("symbol").alias("other_symbol")
    )
    return (
        runs.withColumn("at", F.explode(F.sequence("low", "high")))
        .join(left_symbols, "at", "left")
        .withColumn("other_at", F.col("at") + shift)
        .join(right_symbols, "other_at", "left")
        .where(
            (F.col("at") == F.col("high")) | (F.col("symbol") != F.col("other_symbol"))
        )
        .groupBy("first", "last")
        .agg(F.min("at").alias("mismatch"))
        .withColumn("position", F.explode(F.sequence("first", "last")))
        .select("position", (F.col("mismatch") - position).alias("lcp"))
    )


def _traverse_lcp_intervals(block: pa.Table) -> pa.Table:
    """Traverse one block's LCP intervals bottom-up to compute match lengths.

    When two child intervals merge, their earliest suffixes are compared and the later one is
    assigned a match. The earliest suffixes of intervals touching a block boundary remain open,
    with LCPs recomputed relative to each other. There is at most one per depth and boundary.
    """
    block = block.sort_by("rank")
    positions = block["position"].to_pylist()
    match_lengths = block["matched"].to_pylist()
    lcps = block["lcp"].to_numpy().copy()
    stack = []
    for earliest, next_depth in enumerate([*lcps[1:].tolist(), 0]):
        while stack and stack[-1][0] >= next_depth:
            depth, later = stack.pop()
            if positions[later] < positions[earliest]:
                earliest, later = later, earliest
            match_lengths[later] = max(match_lengths[later], depth)
        stack.append((next_depth, earliest))

    left_edge_lcp = np.minimum.accumulate(lcps)
    right_edge_lcp = np.minimum.accumulate(
        np.append(lcps[1:], np.iinfo(np.int64).max)[::-1]
    )[::-1]
    is_open = np.maximum(left_edge_lcp, right_edge_lcp) > match_lengths
    lcps[is_open] = np.minimum.reduceat(
        lcps, np.append(0, np.flatnonzero(is_open)[:-1] + 1)
    )
    columns = [block["position"], block["rank"], lcps, match_lengths, is_open]
    return pa.table(columns, ["position", "rank", "lcp", "matched", "is_open"])
