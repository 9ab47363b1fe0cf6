"""Test k-means clustering against a pure-Python integer version of Lloyd's algorithm and SQL."""

import math
import random
from hashlib import sha256

import numpy as np
import pytest

from daybook.llm.clustering import assign_clusters, fit_clusters, find_nearest_centroids
from daybook.llm.queries import EMBEDDING_CLUSTERS_SQL, embedding_clusters
from daybook.llm.tables import SCHEMAS
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    assert_matches_sql,
    get_physical_plan,
    with_colliding_columns,
    write_corpus,
)
from tests.support import assert_same_rows, collect_dicts, make_df

OUTPUT_COLUMNS = (
    "vec_id cluster distance centroid cluster_size cluster_inertia inertia".split()
)


def random_vectors(count, dimensions, spread=1.0):
    rng = random.Random(count)
    return [
        (n, [rng.uniform(-spread, spread) for _ in range(dimensions)])
        for n in range(count)
    ]


def invalid_vectors(dimensions):
    non_finite = [
        [0.5] * (dimensions - 1) + [x] for x in (None, math.nan, math.inf, -math.inf)
    ]
    return [
        (-1, vector)
        for vector in (None, [], [0.5], [0.5] * (dimensions + 1), *non_finite)
    ]


def reference_kmeans(rows, clusters, rounds):
    def find_nearest(point):
        distances = [
            sum((x - y) ** 2 for x, y in zip(point, candidate))
            for candidate in centroids
        ]
        return distances.index(min(distances)), min(distances)

    def init_sort_key(row):
        return row[0] is None, sha256(f"1:{row[0]}".encode()).hexdigest(), row[1]

    def null_on_overflow(value):
        return value if value < 2**63 else None

    rows = [
        (n, [min(max(math.floor(64 * x), -(2**63)), 2**63 - 1) for x in v])
        for n, v in rows
    ]
    centroids = [point for _, point in sorted(rows, key=init_sort_key)[:clusters]]
    for _ in range(rounds):
        members = [
            [p for _, p in rows if find_nearest(p)[0] == n]
            for n in range(len(centroids))
        ]
        centroids = [
            [sum(values) // len(points) for values in zip(*points)] or centroid
            for centroid, points in zip(centroids, members)
        ]
    assignments = [find_nearest(point) for _, point in rows]
    inertia = null_on_overflow(sum(distance for _, distance in assignments))
    for (vec_id, _), (cluster, distance) in zip(rows, assignments):
        cluster_dists = [
            dist for cluster_id, dist in assignments if cluster_id == cluster
        ]
        yield vec_id, cluster, null_on_overflow(distance), centroids[cluster], len(
            cluster_dists
        ), null_on_overflow(sum(cluster_dists)), inertia


CASES = {
    "random": random_vectors(200, 3),
    "ties and empty clusters": [(n, [n % 3 / 32, 0.0, -1e-9]) for n in range(40)],
    "repeated and unnamed": [(n % 4 or None, v) for n, v in random_vectors(9, 3)] * 2,
    "fewer than the clusters": random_vectors(2, 3),
    "beyond doubles' precision": random_vectors(30, 3, spread=3e6),
    "beyond 64 bits": [*random_vectors(30, 3, spread=1e8), (99, [1e300, -1e300, 0.0])]
    * 2,
}


@pytest.mark.parametrize("case", CASES)
def test_clusters_match_reference_kmeans(spark, case):
    df = with_colliding_columns(
        make_df(spark, CASES[case] + invalid_vectors(3), SCHEMAS["embeddings"])
    )
    model = fit_clusters(df.repartition(5), dimensions=3, clusters=5, rounds=4)
    assigned = collect_dicts(
        assign_clusters(df.withColumn("cluster", df.vec_id), model)
    )
    actual = [[row[name] for name in OUTPUT_COLUMNS] for row in assigned]
    assert_same_rows(actual, reference_kmeans(CASES[case], clusters=5, rounds=4))
    assert_colliding_columns_preserved(assigned)


def test_batched_nearest_centroids_match_direct_computation(monkeypatch):
    monkeypatch.setattr("daybook.llm.clustering._CELLS_AT_ONCE", 50)
    points, centroids = np.split(
        np.random.default_rng(0).integers(-3, 4, (107, 5)), [100]
    )
    pairwise = ((points[:, None] - centroids) ** 2).sum(axis=2)
    nearest, distances = find_nearest_centroids(points, centroids)
    assert (nearest == pairwise.argmin(axis=1)).all() and (
        distances == pairwise.min(axis=1)
    ).all()


def test_query_matches_sql_without_shuffling_vectors(spark, sample_dir, tmp_path):
    edge_case_dir = write_corpus(
        spark, tmp_path, embeddings=random_vectors(40, 64) * 2 + invalid_vectors(64)
    )
    for corpus_dir in (sample_dir, edge_case_dir):
        result_df = embedding_clusters(spark, corpus_dir)
        assert_matches_sql(result_df, EMBEDDING_CLUSTERS_SQL, corpus_dir)
        assert "Exchange" not in get_physical_plan(result_df)


@pytest.mark.parametrize("rows", [[], invalid_vectors(64)])
def test_returns_no_rows_without_valid_vectors(spark, tmp_path, rows):
    assert not collect_dicts(
        embedding_clusters(spark, write_corpus(spark, tmp_path, embeddings=rows))
    )


def test_rejects_centroids_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="clusters times dimensions"):
        fit_clusters(
            make_df(spark, [], SCHEMAS["embeddings"]), dimensions=4_096, clusters=1_000
        )
