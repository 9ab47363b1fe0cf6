"""Test the intermediate write and shuffle volume of title jobs. Titles and names are fictional."""

import random
import re
from datetime import date
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from daybook import schemas
from daybook.operators import joins
from daybook.sources import scratch
from daybook.streaming.crawl import PageIngest
from daybook.titles import prediction, similarity
from daybook.titles.corpus import Corpus, title_tfidf, top_terms_by_schedule
from tests import brute_force
from tests.support import (
    activities,
    make_activity,
    assert_same_rows,
    collect_dicts,
    make_fetch,
    make_df,
    read_table_rows,
    activities_from_titles,
)
from tests.test_similarity_search import (
    compute_dense_cosine_matrix,
    compute_dense_neighbours,
    compute_dense_pairs,
    make_templated_titles,
)


class WriteMetrics(NamedTuple):
    columns: list[str]
    count: int
    size: int


@pytest.fixture
def writes(monkeypatch):
    """Record metrics for each intermediate table written during the test."""
    metrics, original_staged = [], scratch.Staged

    def record_write(*args):
        table = original_staged(*args)
        metrics.append(WriteMetrics(table.rows.columns, table.count, table.size()))
        return table

    monkeypatch.setattr(scratch, "Staged", record_write)
    return metrics


@pytest.fixture
def plans(spark, monkeypatch, capsys):
    """Return a function that collects the plans of a result and its intermediate tables."""
    df_class = type(spark.range(0))
    original_observe = df_class.observe

    def explain_and_observe(df, *args):
        df.explain()
        return original_observe(df, *args)

    def collect_plans(result_df):
        result_df.explain()
        return capsys.readouterr().out

    monkeypatch.setattr(df_class, "observe", explain_and_observe)
    return collect_plans


def count_shuffles_by(column, plan):
    return len(re.findall(rf"Exchange hashpartitioning\(.*\b{column}#", plan))


def total_step_bytes(writes):
    return sum(
        w.size for w in writes if "block" in w.columns and "entries" not in w.columns
    )


def count_distinct_titles(data_dir):
    return len({row["title"] for row in read_table_rows(data_dir, "activities")})


def meetings(count):
    rng = random.Random(count)
    return (
        [
            f"{rng.choice(['visita', 'reunião', 'reunião'])} nome{i // 3} sala{i % 7}"
            for i in range(count)
        ]
        + ["despacho interno"] * (count // 2)
        + ["almoço"] * (count // 4)
    )


def test_tfidf_vectors_match_reference_without_shuffle_by_term(
    spark, plans, monkeypatch
):
    monkeypatch.setattr("daybook.titles.weighting.WORDS_PER_BLOCK", (10, 30))
    titles = [*meetings(60), "sala1 sala1 sala1 nome2", "", None]
    vectors_df = Corpus(activities_from_titles(spark, titles), ()).vectors.rows
    assert count_shuffles_by("term", plans(vectors_df)) == 0
    rows = collect_dicts(vectors_df)
    dense = brute_force.DenseTfidf(titles, ()).matrix[
        [row["title_id"] - 1 for row in rows]
    ]
    assert len(rows) == len(set(titles))
    for row, shared_weights in zip(rows, dense[:, np.count_nonzero(dense, axis=0) > 1]):
        actual = sorted(weight / row["length"] for weight in row["shared_raw"] or ())
        assert actual == pytest.approx(
            sorted(shared_weights[shared_weights > 0]), abs=1e-12
        )


def make_guest_list_titles():
    """Build long titles from a small guest pool, plus near-duplicates and single-guest titles."""
    rng = random.Random(1)
    guests = [f"nome{i}" for i in range(70)]
    guest_lists = [rng.sample(guests, 60) for _ in range(12)]
    guest_lists += [
        [
            rng.choice(guests) if rng.random() < edit_rate else guest
            for guest in guest_list
        ]
        for guest_list in guest_lists
        for edit_rate in (0.03, 0.06, 0.1, 0.15, 0.2)
    ]
    guest_lists.append([*guest_lists[0], *["nome1", "nome2"] * 30])
    titles = [" ".join(guest_list) for guest_list in guest_lists]
    return [
        *titles,
        titles[0].upper(),
        "nome1 nome2",
        "nome1 nome2 nome1 nome2",
        *guests,
    ]


def test_neighbour_search_does_not_write_long_titles_once_per_term(
    spark, monkeypatch, writes
):
    monkeypatch.setattr("daybook.titles.similarity.CROWD", 2)
    monkeypatch.setattr("daybook.titles.similarity.LEVELS", ())
    monkeypatch.setattr(
        "daybook.titles.meetings._TERMS_PER_TILE_SIDE", 4_000, raising=False
    )
    titles = make_guest_list_titles()
    assert_same_rows(
        similarity.similar_titles(activities_from_titles(spark, titles), ()),
        compute_dense_neighbours(titles),
    )
    assert max(write.count for write in writes if "title" in write.columns) <= len(
        titles
    )
    assert sum(write.count for write in writes if "heaviest" in write.columns) > 0


def test_bloom_filter_keeps_all_matches_with_few_false_positives(spark):
    keys = [None, *(f"sala{i}" for i in range(0, 5_000, 10))]
    facts_df = make_df(
        spark, [(None,), *((f"sala{i}",) for i in range(5_000))], "key STRING"
    )
    filtered_rows = collect_dicts(
        joins.apply_bloom_filter(
            facts_df, make_df(spark, zip(keys), "key STRING"), ["key"], len(keys)
        )
    )
    assert set(keys) <= {row["key"] for row in filtered_rows}
    assert len(filtered_rows) < 1.5 * len(keys)


def test_long_title_families_avoid_shuffle_by_term(spark, monkeypatch, plans):
    monkeypatch.setattr("daybook.titles.similarity.CROWD", 2)
    titles, cosines = compute_dense_cosine_matrix(make_guest_list_titles())
    reachable = np.linalg.matrix_power(
        (cosines >= 0.7) | np.eye(len(titles), dtype=bool), len(titles)
    )
    families_df = similarity.title_families(
        activities_from_titles(spark, make_guest_list_titles()), ()
    )
    assert count_shuffles_by("term", plans(families_df)) == 0
    assert_same_rows(
        families_df.select("title", "family_title"),
        zip(titles, titles[reachable.argmax(1)]),
    )


def max_pairs_written(writes):
    return max(write.count for write in writes if {"a", "b"} <= set(write.columns))


@pytest.mark.parametrize("crowd", [2, 16])
def test_candidate_pairs_below_threshold_are_not_written(
    spark, monkeypatch, writes, crowd
):
    monkeypatch.setattr("daybook.titles.similarity.CROWD", crowd)
    monkeypatch.setattr("daybook.titles.meetings.ENTRIES_PER_SLICE", 4, raising=False)
    titles = make_templated_titles(600, slots=7, choices=3)
    expected = compute_dense_pairs(titles)
    assert_same_rows(
        similarity.similar_title_pairs(activities_from_titles(spark, titles), ()),
        expected,
    )
    assert 0 < max_pairs_written(writes) <= len(expected)


def test_approximate_pairs_avoid_shuffle_by_term(spark, monkeypatch, plans):
    monkeypatch.setattr("daybook.titles.similarity.CROWD", 2)
    pairs_df = similarity.approx_similar_title_pairs(
        activities_from_titles(spark, make_guest_list_titles()), ()
    )
    assert count_shuffles_by("term", plans(pairs_df)) == 0
    assert_same_rows(pairs_df, compute_dense_pairs(make_guest_list_titles()))


def test_approximate_pairs_skip_lsh_bands_when_cost_exceeds_savings(
    spark, monkeypatch, writes
):
    monkeypatch.setattr("daybook.titles.similarity.BANDED_CHECKS", 100)
    titles = make_templated_titles(300, slots=12, choices=2)
    expected = compute_dense_pairs(titles)
    assert_same_rows(
        similarity.approx_similar_title_pairs(
            activities_from_titles(spark, titles), ()
        ),
        expected,
    )
    assert sum(write.count for write in writes if "square" in write.columns) > 0
    assert max(write.count for write in writes) < 30 * len(titles)
    assert 0 < max_pairs_written(writes) <= len(expected)


def test_prediction_features_for_small_schedules_are_not_written(
    spark, monkeypatch, writes
):
    rows = [
        (day, title, f"Sala {(schedule_id + room) % 3}", schedule_id)
        for schedule_id in range(30)
        for day in ("2019-05-06", "2019-05-07", "2020-01-06")
        for room, title in enumerate(["visita técnica", "posse"])
    ]
    activities_df = activities(
        spark,
        *(
            make_activity(n, day, "09:00", "10:00", *rest)
            for n, (day, *rest) in enumerate(rows)
        ),
    )
    baseline = prediction.predict_locations(activities_df, (), date(2020, 1, 1))
    assert baseline.score == 1
    assert sum(write.count for write in writes if "term" in write.columns) == 4
    monkeypatch.setattr(joins, "ROWS_PER_LANE", 0.5)
    assert_same_rows(
        prediction.predict_locations(activities_df, (), date(2020, 1, 1)).rows,
        baseline.rows,
    )


def test_page_ingest_limits_arrow_batch_size(spark, tmp_path):
    max_batch_sizes = []

    @F.arrow_udf("long")
    def batch_bytes(pages: pa.Array) -> pa.Array:
        return pa.array([pages.nbytes] * len(pages))

    class InstrumentedPageIngest(PageIngest):
        def transform(self, stream):
            return stream.select(batch_bytes("html").alias("size"))

        def store(self, batch_df, batch_id):
            max_batch_sizes.append(batch_df.agg(F.max("size")).first()[0])

    fetches = [
        make_fetch(fetch_id, 1, "2020-01-06", "x" * 20_000) for fetch_id in range(400)
    ]
    fetches_df = make_df(spark, fetches, schemas.PAGE_FETCHES).coalesce(1)
    InstrumentedPageIngest(spark, str(tmp_path / "job")).replay(
        fetches_df, deliveries=1
    )
    assert 0 < max(max_batch_sizes) < 2 * 1024 * 1024
