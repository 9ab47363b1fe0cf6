"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.operators.joins import Lookup, salted_join
from daybook.sources.scratch import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edges ``(a, b)`` with a ``component``, the id of one member.

    Each iteration merges every node into the neighbour with the smallest hash, until no edges
    remain. This is expected to remove a constant fraction of the nodes, so even a long chain
    needs only a logarithmic number of iterations. A self-loop only declares its node.
    """
    remaining = stage(edges.select("a", "b"))
    merges = []
    while remaining.count or not merges:
        merges.append(
            Lookup(
                _choose_merge_targets(remaining.rows, len(merges)), ["node"], "degree"
            )
        )
        contracted = stage(_contract_edges(remaining.rows, merges[-1]))
        remaining.discard()
        remaining = contracted
    remaining.discard()

    labels = merges[-1].rows.select("node", F.col("target").alias("component"))
    for next_merge, merge in pairwise(reversed(merges)):
        labels = _propagate_labels(merge.rows, labels, next_merge.is_small)
    return labels


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    adjacency = edges.select(
        F.stack(F.lit(2), "a", "b", "b", "a").alias("node", "other")
    )
    node_hash, neighbour_hash = (
        F.xxhash64(name, F.lit(seed)) for name in ("node", "other")
    )
    target = F.when(
        F.min(neighbour_hash) < node_hash, F.min_by("other", neighbour_hash)
    ).otherwise(F.col("node"))
    return adjacency.groupBy("node").agg(
        target.alias("target"), F.count("*").alias("degree")
    )


def _contract_edges(edges: DataFrame, targets: Lookup) -> DataFrame:
    edges = edges.withColumn("edge", F.xxhash64("a", "b"))
    for endpoint, other_endpoint in (("a", "b"), ("b", "a")):
        joined = targets.join(
            edges.withColumnRenamed(endpoint, "node"), spread_by="edge"
        )
        edges = joined.select(F.col("target").alias(endpoint), other_endpoint, "edge")
    sorted_endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return edges.filter(F.col("a") != F.col("b")).select(*sorted_endpoints).distinct()


def _propagate_labels(
    targets: DataFrame, labels: DataFrame, broadcast_labels: bool
) -> DataFrame:
    """Assign each merged node the component of its merge target.

    ``labels`` has one row per node of the next iteration, whose size was already measured.
    """
    labels = labels.withColumnRenamed("node", "target")
    if broadcast_labels:
        labelled = targets.join(F.broadcast(labels), "target", "left")
    else:
        loads = targets.select(
            F.col("node").alias("target"), F.col("degree").alias("load")
        )
        labelled = salted_join(
            targets, labels, ["target"], loads=loads, spread_by="node", how="left"
        )
    return labelled.select("node", F.coalesce("component", "target").alias("component"))
