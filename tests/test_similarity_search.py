"""Test descending-threshold neighbour search and LSH pair search against a dense cosine matrix."""

import random

import numpy as np
import pytest

from daybook.queries import sql_versions
from daybook.queries import titles as queries
from daybook.titles import similarity
from daybook.titles.bands import FALSE_NEGATIVE_RATE, band_shape, vector_band_keys
from daybook.titles.corpus import Corpus
from tests import brute_force
from tests.support import (
    assert_same_rows,
    run_sql,
    activities_from_titles,
    collect_tuples,
)
from tests.test_title_models import fill_title_template


def compute_dense_cosine_matrix(titles):
    """Return the sorted distinct titles and their cosine similarity matrix with a zero diagonal."""
    distinct_titles, first_indices = np.unique(
        np.array(titles, object), return_index=True
    )
    vectors = brute_force.DenseTfidf(titles, ()).matrix[first_indices]
    cosines = np.rint(vectors @ vectors.T * 1e6) / 1e6
    np.fill_diagonal(cosines, 0)
    return distinct_titles, cosines


def compute_dense_neighbours(titles):
    distinct_titles, cosines = compute_dense_cosine_matrix(titles)
    return [
        (title, rank, distinct_titles[neighbour_index], float(row[neighbour_index]))
        for title, row in zip(distinct_titles, cosines)
        for rank, neighbour_index in enumerate(np.argsort(-row, kind="stable")[:5], 1)
        if row[neighbour_index] >= 0.5
    ]


def compute_dense_pairs(titles):
    distinct_titles, cosines = compute_dense_cosine_matrix(titles)
    pair_indices = np.argwhere(np.triu(cosines) >= 0.7)
    return {
        (distinct_titles[a], distinct_titles[b], float(cosines[a, b]))
        for a, b in pair_indices
    }


def make_templated_titles(count, slots, choices):
    """Build titles from one template with few choices per slot, so every term is frequent."""
    rng = random.Random(count)
    return [
        " ".join(f"w{n}x{rng.randrange(choices)}" for n in range(slots))
        for _ in range(count)
    ]


def make_two_slot_titles():
    rng = random.Random(0)
    skewed_pairs = [
        (20 + int(rng.expovariate(0.2)), 20 + rng.randrange(12)) for _ in range(150)
    ]
    return fill_title_template(
        [divmod(i, 9) for i in range(81)] + skewed_pairs, words=40
    )


def test_templated_title_families_match_dense_reference(spark, monkeypatch):
    monkeypatch.setattr("daybook.titles.similarity.CROWD", 3)
    titles, cosines = compute_dense_cosine_matrix(make_two_slot_titles())
    reachable = (cosines >= 0.7) | np.eye(len(titles), dtype=bool)
    for _ in range(len(titles).bit_length()):
        reachable = reachable @ reachable
    families_df = similarity.title_families(
        activities_from_titles(spark, make_two_slot_titles()), ()
    )
    assert_same_rows(
        families_df.select("title", "family_title"),
        zip(titles, titles[reachable.argmax(1)]),
    )


def test_descending_search_prunes_most_candidates_for_near_duplicate_titles(spark):
    titles = [
        f"{prefix} sala{room}"
        for prefix in make_templated_titles(100, 12, 2)
        for room in range(8)
    ]
    corpus = Corpus(activities_from_titles(spark, titles), ())
    single_pass_count, descending_count = (
        search_class(corpus, 0.5, wanted=6).candidates.count()
        for search_class in (similarity.Profiles, similarity.NearestProfiles)
    )
    assert 2 * descending_count < single_pass_count


def make_near_duplicate_titles(count):
    """Build long titles with two choices per slot, plus a copy of each with 1-2 slots changed."""
    rng = random.Random(0)
    titles = make_templated_titles(count // 2, slots=24, choices=2)
    for title in list(titles):
        words = title.split()
        for slot in rng.sample(range(24), rng.randint(1, 2)):
            words[slot] = f"w{slot}x{1 - int(words[slot][-1])}"
        titles.append(" ".join(words))
    return titles


def test_lsh_has_high_recall_and_no_false_positives(spark, monkeypatch):
    monkeypatch.setattr("daybook.titles.similarity.BANDED_CHECKS", 100)
    titles = make_near_duplicate_titles(1_200)
    titles += [title.upper() for title in titles[:100]]
    activities_df = activities_from_titles(spark, titles)
    expected = compute_dense_pairs(titles)
    actual = collect_tuples(similarity.approx_similar_title_pairs(activities_df, ()))
    assert len(set(actual)) == len(actual) >= 0.95 * len(expected)
    assert {pair for pair in expected if pair[2] == 1} < set(actual) <= expected


def test_lsh_candidates_grow_roughly_linearly_for_mostly_dissimilar_titles(
    spark, monkeypatch
):
    monkeypatch.setattr("daybook.titles.similarity.BANDED_CHECKS", 100)
    for count in (600, 2_400):
        corpus = Corpus(
            activities_from_titles(spark, make_near_duplicate_titles(count)), ()
        )
        assert (
            similarity.BandedProfiles(corpus, 0.7, seed=0).candidates.count()
            < 25 * count
        )


def test_approximate_query_has_high_recall_on_sample_data(spark, sample_dir):
    expected = set(
        collect_tuples(
            run_sql(sql_versions()["similar_title_pairs"], sample_dir).to_pylist()
        )
    )
    actual = collect_tuples(queries.approx_similar_title_pairs(spark, sample_dir))
    assert len(set(actual)) == len(actual) >= 0.95 * len(expected)
    assert {pair for pair in expected if pair[2] == 1} <= set(actual) <= expected


@pytest.mark.parametrize("crowd_size", [300, 20_000])
def test_band_keys_collide_for_similar_vectors_and_rarely_for_dissimilar(crowd_size):
    def estimate_collision_rate(cosine):
        shape = band_shape(crowd_size, 0.7)
        weights = np.full(10, (cosine / 10) ** 0.5)
        left_ids, right_ids = (
            np.append(np.arange(10), unique_id) for unique_id in (-1, -2)
        )
        keys = [
            [vector_band_keys(ids, weights, shape, n) for ids in (left_ids, right_ids)]
            for n in range(500)
        ]
        return np.mean([len(np.intersect1d(*pair)) > 0 for pair in keys])

    assert estimate_collision_rate(0.7) >= 1 - FALSE_NEGATIVE_RATE
    assert estimate_collision_rate(0.2) < 30 / crowd_size + 0.01
