"""Test skew-resistant joins, row numbering and connected components."""

import random

import pytest
from pyspark.sql import functions as F

from daybook.operators.components import connected_components
from daybook.operators.joins import lookup_join
from daybook.operators.numbering import number_rows
from daybook.session import changed_settings
from tests.support import assert_same_rows, make_df, collect_tuples


@pytest.fixture
def facts(spark):
    """Return a skewed DataFrame where 50% of the keys are 0 and 10% are null."""
    key = F.when(F.col("id") < 3_000, 0).when(
        F.col("id") >= 3_600, F.col("id") % 500 + 1
    )
    return spark.range(6_000).withColumn("key", key)


def largest_partition_fraction(df):
    sizes = [
        size for _, size in collect_tuples(df.groupBy(F.spark_partition_id()).count())
    ]
    return max(sizes) / sum(sizes)


def test_row_numbers_are_consecutive_across_range_partitions(spark, facts):
    with changed_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = number_rows(facts, ["key", "id"], "number", after=2**40)
    assert len(numbered_df.inputFiles()) == 8
    sorted_rows = collect_tuples(facts.orderBy("key", "id"))
    assert_same_rows(
        numbered_df, [(n, *row) for n, row in enumerate(sorted_rows, 2**40 + 1)]
    )


@pytest.mark.parametrize("broadcast_rows", [30, 10_000])
def test_connected_components_of_chain_star_and_isolated_node(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr("daybook.operators.joins.BROADCAST_MAX_ROWS", broadcast_rows)
    monkeypatch.setattr("daybook.operators.joins.ROWS_PER_LANE", 3)
    chain = random.Random(1).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((1_000, leaf) for leaf in range(1_001, 1_100)),
        (-5, -5),
    ]
    labels_df = connected_components(make_df(spark, edges, "a BIGINT, b BIGINT"))
    components = collect_tuples(
        labels_df.groupBy("component").agg(F.sort_array(F.collect_list("node")))
    )
    assert all(component_id in nodes for component_id, nodes in components)
    assert sorted(nodes for _, nodes in components) == [
        [-5],
        sorted(chain),
        [*range(1_000, 1_100)],
    ]
