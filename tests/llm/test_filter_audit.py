"""Test the filter audit against applying the filters sequentially. All texts are synthetic."""

from collections import defaultdict
from itertools import permutations, product

import pytest
from pyspark.sql import functions as F

from daybook.llm.filter_audit import audit_filters
from daybook.llm.queries import (
    FILTER_INTERACTIONS_SQL,
    filter_interactions,
    quality_filters,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    assert_matches_sql,
    make_documents_df,
    random_text,
    write_corpus,
)
from tests.support import collect_dicts, make_df, collect_tuples


def reference_audit(docs, filter_names, separator):
    """Audit every filter order over ``docs``, given as ``(group, failed_filters, is_labelled)``."""
    rows, shapley = [], defaultdict(int)
    for group, order in product({doc[0] for doc in docs}, permutations(filter_names)):
        remaining = group_docs = [doc[1:] for doc in docs if doc[0] == group]
        for step, name in enumerate(order, 1):
            removed = [
                is_labelled
                for failed_filters, is_labelled in remaining
                if name in failed_filters
            ]
            remaining = [doc for doc in remaining if name not in doc[0]]
            failing = [
                failed_filters
                for failed_filters, _ in group_docs
                if name in failed_filters
            ]
            redundant = sum(
                bool(failed_filters & set(order[: step - 1]))
                for failed_filters in failing
            )
            counts = (
                len(remaining),
                len(removed),
                redundant,
                failing.count({name}),
                sum(removed),
            )
            rows.append((group, separator.join(order), step, name, *counts))
            shapley[group, name] += len(removed)
    return [(*row, shapley[row[0], row[3]]) for row in rows]


def test_quality_filters_at_boundary_values(spark):
    def make_text(num_words, num_distinct):
        return "\x0b".join(f"w {n % num_distinct}" for n in range(num_words))

    cases = [
        (make_text(200, 100), ""),
        (make_text(199, 199), "A"),
        (make_text(201, 100), "B"),
        ("ABC" + "É🙂" * 48 + "x", "A"),
        ("ABC" + "É🙂" * 48, "AC"),
        ("a A a A", "AC"),
        *((symbol, "AD") for symbol in "#$%&*|"),
        (None, "A"),
    ]
    predicates = [
        predicate.alias(name)
        for name, predicate in quality_filters().items()
        if name != "E"
    ]
    result_df = make_df(spark, cases, "text STRING, expected STRING").select(
        "expected", *predicates
    )
    for expected, *outcomes in collect_tuples(result_df):
        assert outcomes == [name in expected for name in "ABCD"]


def test_query_matches_sql(spark, sample_dir, tmp_path):
    texts = [
        *EDGE_CASE_DOCS,
        (1, random_text(1, 200_000)),
        (2, random_text(1, 200_000)),
        (3, "SAME #1 " * 300),
    ]
    docs = [(*doc, [None, "", "en"][n % 3], None, None) for n, doc in enumerate(texts)]
    labels = [(2, 1, 1), (2, 1, 0), (3, None, 1), (105, 1, None), (None, 1, 1)]
    for corpus_dir in (
        sample_dir,
        write_corpus(spark, tmp_path, documents=docs, labels=labels),
    ):
        assert_matches_sql(
            filter_interactions(spark, corpus_dir), FILTER_INTERACTIONS_SQL, corpus_dir
        )


def test_group_without_failures_reports_zero_counts(spark):
    report = audit_filters(
        make_documents_df(spark, [(1, "a")]), {"x": F.lit(False)}, F.lit("all")
    )
    assert collect_tuples(report) == [("all", "x", 1, "x", 1, 0, 0, 0, 0)]


def test_empty_tables_return_no_rows(spark, tmp_path):
    corpus_dir = write_corpus(spark, tmp_path, documents=[], labels=[])
    assert not collect_dicts(filter_interactions(spark, corpus_dir))


@pytest.mark.parametrize("names", ["", "abcdefgh"])
def test_rejects_too_few_or_too_many_filters(spark, names):
    with pytest.raises(ValueError, match="from 1 to 7"):
        audit_filters(
            make_documents_df(spark, []), dict.fromkeys(names, F.lit(True)), F.lit(0)
        )
