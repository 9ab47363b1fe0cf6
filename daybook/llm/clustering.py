"""K-means clustering of quantized vectors, using scalar lookup tables for distances.

Quantized components have low cardinality, so each iteration builds a per-dimension lookup table of
squared differences between a batch's distinct values and the centroids. A vector's distances are
computed by gathering and summing one table row per dimension. All arithmetic uses exact integers,
so results do not depend on partitioning or summation order.

Vectors are never shuffled. Each task emits one partial sum per centroid and dimension, regardless
of cluster skew. The centroids are the only state between iterations, and their size is validated.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm.columns import with_struct_fields
from daybook.sources.scratch import stage

CLUSTERS = 16
ROUNDS = 3
SCALE = 64
SEED = 1

# The centroids are broadcast, so cap their total number of components.
MAX_CENTROID_CELLS = 2**21

_CELLS_AT_ONCE = 2**20
_LONG_LIMIT = 2**63
_ASSIGNMENT_SCHEMA = (
    "cluster INT, distance BIGINT, centroid ARRAY<BIGINT>, cluster_size BIGINT, "
    "cluster_inertia BIGINT, inertia BIGINT"
)


@dataclass(frozen=True)
class ClusterModel:
    """Fitted ``centroids`` with their cluster ``sizes`` and ``inertias``."""

    scale: int
    centroids: np.ndarray
    sizes: list[int]
    inertias: list[int]


def fit_clusters(
    vectors: DataFrame,
    dimensions: int,
    clusters: int = CLUSTERS,
    rounds: int = ROUNDS,
    scale: int = SCALE,
    seed: int = SEED,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> ClusterModel:
    """Run Lloyd's algorithm on all vectors that have exactly ``dimensions`` finite components.

    Each component x is quantized to ``floor(scale * x)``, clamped to the int64 range. The initial
    centroids are the vectors with the smallest SHA-256 of ``<seed>:<id>``; null IDs sort last, and
    ties are broken by vector value. Each iteration updates the centroid of every non-empty cluster
    to the floored mean of its vectors. Duplicate rows are all counted. With fewer vectors than
    ``clusters`` there is one centroid per vector, so empty input produces no centroids.
    """
    if min(dimensions, clusters) < 1 or dimensions * clusters > MAX_CENTROID_CELLS:
        raise ValueError(
            f"clusters times dimensions must be from 1 to {MAX_CENTROID_CELLS}"
        )
    valid_df = vectors.filter(_is_valid_vector(vector_col, dimensions))
    points = stage(
        valid_df.select(F.col(id_col), _quantize(vector_col, scale)).toDF("id", "point")
    )
    sample_key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    seeds = points.rows.select(sample_key.alias("draw"), "point")
    seeds = seeds.orderBy(F.asc_nulls_last("draw"), "point").take(clusters)
    centroids = np.array([row.point for row in seeds], np.int64).reshape(-1, dimensions)

    sums, sizes, inertias = _compute_cluster_totals(points.rows, centroids)
    for _ in range(rounds):
        new_centroids = centroids.copy()
        is_nonempty = sizes > 0
        new_centroids[is_nonempty] = sums[is_nonempty] // sizes[is_nonempty, None]
        if np.array_equal(new_centroids, centroids):
            break
        centroids = new_centroids
        sums, sizes, inertias = _compute_cluster_totals(points.rows, centroids)
    points.discard()
    return ClusterModel(scale, centroids, sizes.tolist(), inertias.tolist())


def assign_clusters(
    vectors: DataFrame, fitted_model: ClusterModel, vector_col: str = "embedding"
) -> DataFrame:
    """Add the nearest ``cluster``, its squared ``distance`` and its ``centroid`` to each row.

    Ties go to the lowest cluster index. ``cluster_size``, ``cluster_inertia`` and ``inertia`` are
    totals over the training vectors. Distances and totals that overflow int64 are returned as
    null, though comparisons remain exact. Rows are dropped if their vector is null, has the wrong
    length or has a null or non-finite component. All rows are dropped if there are no centroids.
    """
    n_clusters, dimensions = fitted_model.centroids.shape
    broadcast_model = vectors.sparkSession.sparkContext.broadcast(fitted_model)

    @F.arrow_udf(_ASSIGNMENT_SCHEMA)
    def predict_cluster(points: pa.Array) -> pa.Array:
        model = broadcast_model.value
        labels, distances = find_nearest_centroids(
            _to_matrix(points, dimensions), model.centroids
        )
        offsets = np.arange(len(labels) + 1) * dimensions
        fields = {
            "cluster": pa.array(labels, pa.int32()),
            "distance": _to_nullable_int64(distances),
            "centroid": pa.ListArray.from_arrays(
                offsets, model.centroids[labels].ravel()
            ),
            "cluster_size": _to_nullable_int64(model.sizes).take(labels),
            "cluster_inertia": _to_nullable_int64(model.inertias).take(labels),
            "inertia": pa.repeat(
                _to_nullable_int64([sum(model.inertias)])[0], len(labels)
            ),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    valid_df = vectors.filter(
        _is_valid_vector(vector_col, dimensions) & F.lit(n_clusters > 0)
    )
    return with_struct_fields(
        valid_df, predict_cluster(_quantize(vector_col, fitted_model.scale))
    )


def find_nearest_centroids(
    points: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each integer vector's nearest centroid index (lowest on ties) and squared distance."""
    dtype = _select_overflow_safe_dtype(points, centroids)
    labels = np.empty(len(points), np.int64)
    distances = np.empty(len(points), dtype)
    chunk_size = max(_CELLS_AT_ONCE // len(centroids), 1)
    for rows in (
        slice(start, start + chunk_size) for start in range(0, len(points), chunk_size)
    ):
        chunk_distances = np.zeros((len(points[rows]), len(centroids)), dtype)
        for point_coords, centroid_coords in zip(
            points[rows].T.copy(), centroids.T.astype(dtype)
        ):
            encoded = pc.dictionary_encode(point_coords)
            lookup = (
                encoded.dictionary.to_numpy().astype(dtype)[:, None] - centroid_coords
            ) ** 2
            chunk_distances += lookup[encoded.indices.to_numpy()]
        labels[rows], distances[rows] = chunk_distances.argmin(
            axis=1
        ), chunk_distances.min(axis=1)
    return labels, distances


def _compute_cluster_totals(
    points: DataFrame, centroids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each cluster's vector sum, size and inertia as Python integers."""
    n_clusters, dimensions = centroids.shape
    shape = n_clusters, dimensions + 2
    broadcast_centroids = points.sparkSession.sparkContext.broadcast(centroids)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape, object)
        for batch in batches:
            matrix = _to_matrix(batch["point"], dimensions)
            labels, distances = find_nearest_centroids(
                matrix, broadcast_centroids.value
            )
            order = labels.argsort()
            cluster_ids, offsets = np.unique(labels[order], return_index=True)
            point_stats = np.column_stack((matrix, np.ones_like(distances), distances))
            totals[cluster_ids] += np.add.reduceat(point_stats[order], offsets).astype(
                object
            )
        # Clamp inertia, since any value at or above this limit is reported as an overflow.
        totals[:, -1] = np.minimum(totals[:, -1], _LONG_LIMIT)
        nonzero_indices = np.flatnonzero(totals)
        values = pa.array(
            map(Decimal, totals.ravel()[nonzero_indices]), pa.decimal128(38)
        )
        yield pa.record_batch([nonzero_indices, values], ["cell", "total"])

    partials = points.select("point").mapInArrow(
        sum_partition, "cell BIGINT, total DECIMAL(38, 0)"
    )
    merged = partials.groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    broadcast_centroids.destroy()
    totals = np.zeros(shape, object)
    totals.flat[merged["cell"].to_numpy()] = [
        int(total) for total in merged["total"].to_pylist()
    ]
    return totals[:, :-2], totals[:, -2], totals[:, -1]


def _is_valid_vector(vector_col: str, dimensions: int) -> Column:
    # Spark orders NaN above infinity, and a null component makes the whole predicate null.
    is_finite = F.forall(vector_col, lambda x: F.abs(x.cast("double")) < float("inf"))
    return (F.array_size(vector_col) == dimensions) & is_finite


def _quantize(vector_col: str, scale: int) -> Column:
    return F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale))


def _to_matrix(points: pa.Array, dimensions: int) -> np.ndarray:
    return points.flatten().to_numpy().reshape(-1, dimensions)


def _select_overflow_safe_dtype(points: np.ndarray, centroids: np.ndarray) -> type:
    """Return int64 if the sum of all distances cannot overflow it, else object (Python ints)."""
    arrays = points, centroids
    span = max(int(x.max(initial=0)) for x in arrays) - min(
        int(x.min(initial=0)) for x in arrays
    )
    return np.int64 if span**2 * points.size < _LONG_LIMIT else object


def _to_nullable_int64(values: np.ndarray | list[int]) -> pa.Array:
    """Convert non-negative integers to an Arrow int64 array, with null on overflow."""
    values = values if isinstance(values, np.ndarray) else np.array(values, object)
    is_overflow = values >= _LONG_LIMIT
    return pa.array(np.where(is_overflow, 0, values).astype(np.int64), mask=is_overflow)
