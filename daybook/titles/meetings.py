"""Prefix-filtered similarity join of profiles on their rare terms.

An index entry holds a ``profile``, a ``term_id``, the profile's ``weight`` for that term and its
suffix norm ``left``: the norm of the vector from that term onward. A pair can only reach the
similarity threshold if one of its entries is *long*, meaning that its suffix norm is at least the
square root of the threshold. Short entries are therefore compared only with long ones.

Candidate pairs far outnumber similar pairs and grow faster than the corpus. The self-join therefore
inlines vectors in the entries, so that dissimilar pairs are dropped before the next shuffle.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.operators import joins
from daybook.session import task_count
from daybook.sources.scratch import Staged, stage

ENTRY_COLUMNS = ("term_id", "profile", "weight", "left")
_JOIN_KEY = ["term_id", "is_long"]

# Approximate number of threshold comparisons that cost as much as shuffling one row.
_COMPARISONS_PER_ROW = 100
# Approximate total number of terms in the vectors along one side of a tile of pairs.
_TERMS_PER_TILE_SIDE = 500_000
# Vectors with at most MAX_INLINE_TERMS terms are inlined. Each term's entries are split into slices
# of about ENTRIES_PER_SLICE, which are compared pairwise. Neither setting affects the results.
MAX_INLINE_TERMS = 64
ENTRIES_PER_SLICE = 2_000
_ENTRIES_PER_TASK = (5_000, 100_000)
_ROWS_PER_BATCH = 20_000

_VECTOR_COLUMNS = ("profile", "shared_ids", "shared_raw", "length")
_ENTRY_SCHEMA = "term_id BIGINT, profile BIGINT, weight DOUBLE, left DOUBLE, remaining INT, previous BIGINT"
_INLINE_VECTOR_SCHEMA = (
    "shared_ids ARRAY<BIGINT>, shared_raw ARRAY<DOUBLE>, length DOUBLE"
)
_PAIR_SCHEMA = "a BIGINT, b BIGINT, cosine DOUBLE"


def prefix_entries(
    profiles: DataFrame, threshold: float, with_vectors: bool = False
) -> DataFrame:
    """Return the index entries whose suffix norm is at least ``threshold``.

    ``remaining`` counts the terms in the suffix. ``previous`` is the preceding term's ID, or the
    profile ID for the first term. ``with_vectors`` adds the columns of :func:`inline_vectors`.
    """
    max_inline_terms = MAX_INLINE_TERMS

    def build_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ids, weights = _flatten_vectors(batch)
            profile_ids = np.repeat(batch["profile"].to_numpy(), sizes)
            positions = np.arange(len(ids))
            ends = np.repeat(sizes.cumsum(), sizes)
            cum_squares = np.append(0, (weights**2).cumsum())
            suffix_norms = np.sqrt(cum_squares[ends] - cum_squares[positions])
            remaining = (ends - positions).astype(np.int32)
            previous = np.where(
                remaining == np.repeat(sizes, sizes), profile_ids, np.roll(ids, 1)
            )
            columns = ids, profile_ids, weights, suffix_norms, remaining, previous
            names = [*ENTRY_COLUMNS, "remaining", "previous"]
            entries = pa.record_batch(
                [column[suffix_norms >= threshold] for column in columns], names
            )
            rows = np.repeat(np.arange(len(sizes)), sizes)[suffix_norms >= threshold]
            for start in range(0, len(rows), _ROWS_PER_BATCH):
                chunk, chunk_rows = (
                    data[start : start + _ROWS_PER_BATCH] for data in (entries, rows)
                )
                inline_indices = pa.array(
                    chunk_rows, mask=sizes[chunk_rows] > max_inline_terms
                )
                for name in _VECTOR_COLUMNS[1:] if with_vectors else ():
                    chunk = chunk.append_column(name, batch[name].take(inline_indices))
                yield chunk

    schema = (
        f"{_ENTRY_SCHEMA}, {_INLINE_VECTOR_SCHEMA}" if with_vectors else _ENTRY_SCHEMA
    )
    return profiles.select(*_VECTOR_COLUMNS).mapInArrow(build_entries, schema)


def inline_vectors(profiles: DataFrame) -> DataFrame:
    """Return each ``profile`` with its vector columns, null if it has too many terms to inline."""
    can_inline = F.size("shared_ids") <= MAX_INLINE_TERMS
    return profiles.select(
        "profile", *(F.when(can_inline, F.col(n)).alias(n) for n in _VECTOR_COLUMNS[1:])
    )


def slice_count(entry_count: Column) -> Column:
    """Return the number of ``slices`` for a term with ``entry_count`` entries."""
    return F.ceil(entry_count / ENTRIES_PER_SLICE)


def find_similar_pairs(
    entries: DataFrame, threshold: float, total_slices: int
) -> DataFrame:
    """Find pairs ``(a, b)`` that share an indexed term and whose ``cosine`` reaches ``threshold``.

    ``entries`` must include the :func:`inline_vectors` columns and the term's ``slices``, which sum
    to ``total_slices`` over all entries. Candidates missing an inline vector get a null cosine.
    """
    slices = F.col("slices")
    other_slice = F.col("other")
    own_slice = F.pmod(F.xxhash64("profile"), slices)
    tiled = entries.withColumn(
        "other", F.explode(F.sequence(F.lit(0), slices - 1))
    ).select(
        *ENTRY_COLUMNS,
        *_VECTOR_COLUMNS[1:],
        (
            F.least(own_slice, other_slice) * slices
            + F.greatest(own_slice, other_slice)
        ).alias("tile"),
        F.signum(own_slice - other_slice).cast("int").alias("side"),
    )
    num_tasks = task_count(entries.sparkSession, total_slices, *_ENTRIES_PER_TASK)
    pairs = tiled.repartition(num_tasks, "term_id", "tile").mapInArrow(
        partial(_compare, threshold), _PAIR_SCHEMA
    )
    return deduplicate_pairs(pairs)


def deduplicate_pairs(pairs: DataFrame) -> DataFrame:
    """Return one row per pair ``(a, b)``, keeping the maximum ``cosine``."""
    return pairs.groupBy("a", "b").agg(F.max("cosine").alias("cosine"))


def _compare(
    threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if not (non_empty_batches := [batch for batch in batches if batch.num_rows]):
        return
    sort_keys = [
        ("term_id", "ascending"),
        ("tile", "ascending"),
        ("left", "descending"),
    ]
    entries = pa.Table.from_batches(non_empty_batches).sort_by(sort_keys)
    vectors = _SparseVectors(entries)
    profiles = entries["profile"].to_numpy()
    for x, y in _iter_candidate_pairs(entries, threshold):
        cosines = vectors.dots(x, y)
        missing_vector = (vectors.sizes[x] == 0) | (vectors.sizes[y] == 0)
        pair_ids = np.minimum(profiles[x], profiles[y]), np.maximum(
            profiles[x], profiles[y]
        )
        pairs = pa.record_batch(
            [*pair_ids, pa.array(cosines, mask=missing_vector)], ["a", "b", "cosine"]
        )
        yield pairs.filter(missing_vector | (cosines >= threshold))


def _iter_candidate_pairs(
    entries: pa.Table, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of candidate row pairs. Each tile must be sorted by descending suffix norm."""
    terms, tiles, sides, weights, suffix_norms = (
        entries[name].to_numpy()
        for name in ("term_id", "tile", "side", "weight", "left")
    )
    residual_norms = np.sqrt(np.maximum(suffix_norms**2 - weights**2, 0))
    rows = np.arange(len(terms))
    tile_ends = np.flatnonzero(
        np.append((terms[1:] != terms[:-1]) | (tiles[1:] != tiles[:-1]), True)
    )
    pair_counts = (tile_ends[np.searchsorted(tile_ends, rows)] - rows) * (
        suffix_norms >= math.sqrt(threshold)
    )
    for chunk in np.split(
        rows, np.flatnonzero(np.diff(pair_counts.cumsum() // _ROWS_PER_BATCH)) + 1
    ):
        x = np.repeat(chunk, pair_counts[chunk])
        y = _concat_ranges(chunk + 1, pair_counts[chunk])
        upper_bounds = weights[x] * weights[y] + residual_norms[x] * residual_norms[y]
        is_candidate = (sides[x] == -sides[y]) & (upper_bounds >= threshold)
        yield x[is_candidate], y[is_candidate]


class _SparseVectors:
    """Sparse vectors from an Arrow table, indexed by row and term."""

    def __init__(self, table: pa.Table):
        self.sizes, ids, self._weights = _flatten_vectors(table)
        terms, self._columns = np.unique_inverse(ids)
        self._starts = self.sizes.cumsum() - self.sizes
        self._width = len(terms)
        cells = (
            np.repeat(np.arange(table.num_rows), self.sizes) * self._width
            + self._columns
        )
        self._order = np.argsort(cells)
        self._cells = cells[self._order]

    def dots(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Compute the dot product of each row in ``x`` with the corresponding row in ``y``."""
        pair_indices = np.repeat(np.arange(len(y)), self.sizes[y])
        positions = _concat_ranges(self._starts[y], self.sizes[y])
        target_cells = x[pair_indices] * self._width + self._columns[positions]
        nearest = np.searchsorted(self._cells, target_cells, "right") - 1
        is_shared = self._cells[nearest] == target_cells
        products = (
            self._weights[positions[is_shared]]
            * self._weights[self._order[nearest[is_shared]]]
        )
        return np.bincount(pair_indices[is_shared], products, len(y)).astype(float)


def _concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    return np.arange(sizes.sum()) + np.repeat(starts - (sizes.cumsum() - sizes), sizes)


def tiled_cosines(pairs: DataFrame, profiles: DataFrame, total_terms: int) -> DataFrame:
    """Compute ``cosine`` for pairs ``(a, b)`` of large vectors with ``total_terms`` terms overall.

    Pairs are grouped into tiles, so each vector is shuffled once per tile instead of once per pair.
    """
    tiles_per_side = F.lit(total_terms // _TERMS_PER_TILE_SIDE + 1)
    row, column = (F.pmod(F.xxhash64(name), tiles_per_side) for name in "ab")
    tiled = pairs.withColumn("tile", row * tiles_per_side + column)
    tile_profiles = tiled.select(
        F.col("tile").alias("to"), F.explode(F.array("a", "b")).alias("profile")
    )
    vectors = tile_profiles.distinct().join(
        profiles.select(*_VECTOR_COLUMNS), "profile"
    )
    tiles = tiled.groupBy("tile").cogroup(vectors.groupBy("to"))
    return tiles.applyInArrow(_tile_cosines, _PAIR_SCHEMA)


def _tile_cosines(pairs: pa.Table, vectors: pa.Table) -> pa.Table:
    sizes, ids, weights = _flatten_vectors(vectors)
    terms, columns = np.unique_inverse(ids)
    sparse_rows = zip(
        *(np.split(values, sizes.cumsum()) for values in (columns, weights))
    )
    sparse = dict(zip(vectors["profile"].to_pylist(), sparse_rows))
    pairs = pairs.select(["a", "b"]).sort_by("a")
    cosines = np.empty(pairs.num_rows)
    dense = np.zeros(len(terms))
    current = None
    for index, (a, b) in enumerate(zip(pairs["a"].to_numpy(), pairs["b"].to_numpy())):
        if a != current:
            if current is not None:
                dense[sparse[current][0]] = 0
            dense[sparse[a][0]], current = sparse[a][1], a
        cosines[index] = dense[sparse[b][0]] @ sparse[b][1]
    return pairs.append_column("cosine", [cosines])


def _flatten_vectors(profiles: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Return each profile's term count, plus flat arrays of term IDs and normalized weights."""
    sizes = pc.list_value_length(profiles["shared_ids"]).fill_null(0).to_numpy()
    ids, raw = (
        pc.list_flatten(profiles[name]).to_numpy()
        for name in ("shared_ids", "shared_raw")
    )
    return sizes, ids, raw / np.repeat(profiles["length"].to_numpy(), sizes)


def count_comparisons(
    probe_entries: DataFrame, index_entries: DataFrame, threshold: float
) -> Staged:
    """Stage per-term comparison counts (``checks``) with their sum (``total``) and max (``most``)."""
    is_probe = F.col("seeks")
    is_long = _has_large_suffix_norm(threshold)
    entries = probe_entries.select(*ENTRY_COLUMNS, F.lit(True).alias("seeks"))
    entries = entries.union(index_entries.select(*ENTRY_COLUMNS, F.lit(False))).filter(
        F.col("left") >= threshold
    )
    long_comparisons = F.count_if(is_probe) * F.count_if(~is_probe & is_long).cast(
        "double"
    )
    short_comparisons = F.count_if(is_probe & is_long) * F.count_if(
        ~is_probe & ~is_long
    ).cast("double")
    counts = entries.groupBy("term_id").agg(
        (long_comparisons + short_comparisons).alias("checks")
    )
    return stage(
        counts, total=F.zeroifnull(F.sum("checks")), most=F.zeroifnull(F.max("checks"))
    )


def find_candidate_pairs(
    probe_entries: DataFrame,
    index_entries: DataFrame,
    threshold: float,
    comparisons: Staged | None,
) -> DataFrame:
    """Find pairs ``(a, b)`` that could reach ``threshold`` if joined on their first shared term.

    A probe entry's optional ``floor`` overrides the threshold when it is higher. The join is salted
    for hot terms, identified by their counts in ``comparisons``.
    """
    floor = F.col("floor") if "floor" in probe_entries.columns else F.lit(None)
    min_similarity = F.greatest(floor, F.lit(threshold))
    is_long = _has_large_suffix_norm(threshold)
    residual_norm = F.sqrt(
        F.greatest(F.col("left") ** 2 - F.col("weight") ** 2, F.lit(0.0))
    )
    entry = F.struct("profile", "weight", residual_norm.alias("rest"))
    target_is_long = F.explode(
        F.when(is_long, F.lit([True, False])).otherwise(F.lit([True]))
    )
    probe_entries = (
        probe_entries.filter(F.col("left") >= min_similarity)
        .withColumn("is_long", target_is_long)
        .select(*_JOIN_KEY, entry.alias("x"), min_similarity.alias("needed"))
    )
    index_entries = index_entries.filter(F.col("left") >= threshold).select(
        "term_id", is_long.alias("is_long"), entry.alias("y")
    )
    if (
        comparisons
        and comparisons.measures["most"] > _COMPARISONS_PER_ROW * joins.ROWS_PER_LANE
    ):
        loads = comparisons.rows.withColumn(
            "load", F.col("checks") / _COMPARISONS_PER_ROW
        )
        loads = loads.withColumn("is_long", F.explode(F.lit([True, False])))
        joined = joins.salted_join(
            probe_entries, index_entries, _JOIN_KEY, loads=loads, spread_by="x"
        )
    else:
        joined = probe_entries.join(index_entries.hint("merge"), _JOIN_KEY)
    x, y = F.col("x"), F.col("y")
    upper_bound = x["weight"] * y["weight"] + x["rest"] * y["rest"]
    pair_ids = x["profile"], y["profile"]
    return (
        joined.filter((upper_bound >= F.col("needed")) & (pair_ids[0] != pair_ids[1]))
        .select(F.least(*pair_ids).alias("a"), F.greatest(*pair_ids).alias("b"))
        .distinct()
    )


def _has_large_suffix_norm(threshold: float) -> Column:
    return F.col("left") >= math.sqrt(threshold)
