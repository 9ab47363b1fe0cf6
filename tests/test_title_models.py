"""Invariant tests for clustering, topics, nearest neighbours, sketches and predictions."""

import math
import random
import statistics
from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from daybook.queries import HELD_OUT_FROM, reports, sql_versions
from daybook.queries import titles as queries
from daybook.sources.tables import read_stop_words, read_table
from daybook.titles import prediction, similarity
from daybook.titles.corpus import Corpus
from tests import brute_force
from tests.odd_tables import write_tables
from tests.support import (
    activities,
    make_activity,
    assert_same_rows,
    collect_dicts,
    run_sql,
    read_table_rows,
    activities_from_titles,
    collect_tuples,
)

SPLIT_TIMESTAMP = datetime(2020, 1, 1)


def sort_by_activity_id(rows):
    return sorted(rows, key=lambda row: row["activity_id"])


def assert_kmeans_converged(rows, titles, stop_words):
    """Assert k-means convergence and return the ratio of within-cluster to total sum of squares."""
    vectors = brute_force.DenseTfidf(titles, stop_words).matrix
    has_terms = vectors.any(axis=1)
    assert [row["cluster_id"] is not None for row in rows] == has_terms.tolist()
    assert [row["sq_distance"] is not None for row in rows] == has_terms.tolist()
    rows, vectors = [row for row, keep in zip(rows, has_terms) if keep], vectors[
        has_terms
    ]

    labels = np.array([row["cluster_id"] for row in rows])
    num_clusters = min(8, len({vector.round(9).tobytes() for vector in vectors}))
    assert [label for label, _ in Counter(labels).most_common()] == list(
        range(num_clusters)
    )
    centroids = np.array(
        [vectors[labels == label].mean(axis=0) for label in range(num_clusters)]
    )
    sq_distances = 1 - 2 * vectors @ centroids.T + (centroids**2).sum(axis=1)
    sq_errors = sq_distances[np.arange(len(rows)), labels]
    np.testing.assert_allclose(
        [row["sq_distance"] for row in rows], sq_errors, atol=1e-9
    )
    assert np.mean(sq_errors <= sq_distances.min(axis=1) + 1e-12) >= 0.99
    return sq_errors.sum() / max(((vectors - vectors.mean(axis=0)) ** 2).sum(), 1e-6)


def test_templated_titles_with_serial_numbers_avoid_pairwise_comparison(spark):
    template = " ".join(f"palavra{i}" for i in range(300))
    activities_df = activities_from_titles(
        spark, [f"{template} {serial}" for serial in range(1_000, 3_000)]
    )
    families_df = similarity.title_families(activities_df, ()).select(
        "family_title", "family_size"
    )
    assert set(collect_tuples(families_df)) == {(f"{template} 1000", 2_000)}

    serial = F.substring("neighbour", -4, 4)
    neighbour_counts = dict(
        collect_tuples(
            similarity.similar_titles(activities_df, ()).groupBy(serial).count()
        )
    )
    assert neighbour_counts == {
        **{str(i): 1_999 for i in range(1_000, 1_005)},
        "1005": 5,
    }


def fill_title_template(placeholder_values, words=150):
    """Generate one templated title for each (person, room) pair."""
    prefix = " ".join(f"palavra{i}" for i in range(words))
    return [
        f"{prefix} pessoa{person} em seu novo gabinete sala{room}"
        for person, room in placeholder_values
    ]


@pytest.mark.parametrize(("threshold", "wanted"), [(0.5, 6), (0.7, 1)])
def test_candidate_pairs_scale_linearly_for_two_placeholder_template(
    spark, threshold, wanted
):
    candidate_counts = []
    for grid_size in (20, 40):
        activities_df = activities_from_titles(
            spark,
            fill_title_template(divmod(i, grid_size) for i in range(grid_size**2)),
        )
        candidate_counts.append(
            similarity.Profiles(
                Corpus(activities_df, ()), threshold, wanted
            ).candidates.count()
        )
    assert 0 < candidate_counts[0] <= 3 * wanted * 400
    assert candidate_counts[1] <= 3 * wanted * 1_600


@pytest.mark.parametrize(
    "name", ["similar_titles", "title_families", "similar_title_pairs"]
)
def test_large_groups_of_templated_titles_match_brute_force(
    spark, tmp_path, monkeypatch, name
):
    monkeypatch.setattr("daybook.titles.similarity.CROWD", 3)
    rng = random.Random(0)
    skewed_values = [
        (20 + int(rng.expovariate(0.2)), 20 + rng.randrange(12)) for _ in range(150)
    ]
    titles = fill_title_template(
        [divmod(i, 9) for i in range(81)] + skewed_values, words=40
    )
    tables_dir = write_tables(
        tmp_path, {"activities": collect_tuples(activities_from_titles(spark, titles))}
    )
    expected = run_sql(sql_versions()[name], tables_dir).to_pylist()
    assert len(expected) > 100
    assert_same_rows(getattr(queries, name)(spark, tables_dir), expected)


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    stop_words = read_stop_words(spark, data_dir)
    rows_by_month = defaultdict(list)
    for row in read_table_rows(data_dir, "activities"):
        rows_by_month[row["begin_ts"].date().replace(day=1)].append(row)
    estimates = sorted(
        collect_tuples(queries.approx_distinct_by_month(spark, data_dir))
    )
    assert [row[:2] for row in estimates] == sorted(
        (key, len(rows_by_month[key])) for key in rows_by_month
    )

    cumulative_terms = set()
    for month, _, *approx_counts in estimates:
        titles, locations = (
            {row[column] for row in rows_by_month[month]}
            for column in ("title", "location")
        )
        terms = {
            term for title in titles for term in brute_force.terms(title, stop_words)
        }
        cumulative_terms |= terms
        exact_counts = [
            len(values - {None})
            for values in (titles, locations, terms, cumulative_terms)
        ]
        assert approx_counts == pytest.approx(exact_counts, rel=0.05)


def test_approx_day_length_quantiles_are_within_rank_tolerance(spark, data_dir):
    hours_by_month = defaultdict(list)
    for row in collect_dicts(reports.hours_by_day(spark, data_dir)):
        hours_by_month[row["activity_date"].replace(day=1)].append(row["hours"])
    rows = collect_tuples(reports.approx_day_length_quantiles(spark, data_dir))
    assert {row[:2] for row in rows} == {
        (month, len(hours)) for month, hours in hours_by_month.items()
    }
    for month, count, *estimates in rows:
        for quantile, estimate in zip((0.1, 0.5, 0.9, 0.99), estimates):
            min_rank = math.floor((quantile - 0.005) * count)
            max_rank = math.ceil((quantile + 0.005) * count)
            assert (
                estimate
                in sorted(hours_by_month[month])[max(min_rank - 1, 0) : max_rank]
            )


def most_frequent_location(counts):
    return min(counts, key=lambda location: (-counts[location], location))


def test_location_model_outperforms_most_frequent_baseline(spark, sample_dir):
    activity_rows = sort_by_activity_id(read_table_rows(sample_dir, "activities"))
    location_counts = defaultdict(Counter)
    rows_to_predict = []
    for row in activity_rows:
        if row["begin_ts"] < SPLIT_TIMESTAMP and row["location"] is not None:
            for key in ((row["schedule_id"], row["title"]), row["schedule_id"], None):
                location_counts[key][row["location"]] += 1
        else:
            rows_to_predict.append(row)

    inputs = read_table(spark, sample_dir, "activities"), read_stop_words(
        spark, sample_dir
    )
    result = prediction.predict_locations(*inputs, HELD_OUT_FROM)
    hits, baseline_hits = [], []
    for row, predicted_row in zip(
        rows_to_predict, sort_by_activity_id(collect_dicts(result.rows)), strict=True
    ):
        assert predicted_row["actual_location"] == row["location"]
        assert predicted_row["predicted_location"] in location_counts[None]
        if row["location"] is not None:
            schedule_id = row["schedule_id"]
            counts = (
                location_counts[schedule_id, row["title"]]
                or location_counts[schedule_id]
                or location_counts[None]
            )
            hits.append(predicted_row["predicted_location"] == row["location"])
            baseline_hits.append(most_frequent_location(counts) == row["location"])
    assert result.score == pytest.approx(np.mean(hits))
    assert result.baseline_score == pytest.approx(np.mean(baseline_hits))
    assert result.score > result.baseline_score + 0.05


def test_duration_model_outperforms_median_baseline(spark, sample_dir):
    activities_df, records_df = (
        read_table(spark, sample_dir, table)
        for table in ("activities", "scraped_records")
    )
    result = prediction.estimate_durations(
        activities_df, records_df, read_stop_words(spark, sample_dir), HELD_OUT_FROM
    )
    train_hours, test_hours = {}, {}
    for row in collect_dicts(activities_df.filter("end_ts > begin_ts")):
        hours = (row["end_ts"] - row["begin_ts"]).total_seconds() / 3600
        (train_hours if row["begin_ts"] < SPLIT_TIMESTAMP else test_hours)[
            row["activity_id"]
        ] = hours
    open_ended_ids = {
        row["record_id"]
        for row in collect_dicts(records_df.filter("record_class = 'item-compromisso'"))
        for field_classes in [{field["field_class"] for field in row["fields"] or []}]
        if "compromisso-inicio" in field_classes
        and "compromisso-fim" not in field_classes
    }

    rows = collect_tuples(result.rows.drop("schedule_id"))
    assert_same_rows(
        [row[:3] for row in rows],
        [("activity", *pair) for pair in test_hours.items()]
        + [("record", record_id, None) for record_id in open_ended_ids],
    )
    assert all(0 < row[3] <= 24 for row in rows)
    median = statistics.median(train_hours.values())
    errors = [abs(predicted - actual) for *_, actual, predicted in rows if actual]
    assert result.score == pytest.approx(np.mean(errors))
    baseline_errors = [abs(hours - median) for hours in test_hours.values()]
    assert result.baseline_score == pytest.approx(np.mean(baseline_errors))
    assert result.score < 0.7 * result.baseline_score
