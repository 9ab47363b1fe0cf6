"""Test benchmark decontamination against a brute-force search."""

import re
from collections import defaultdict
from hashlib import sha256

import pytest

from daybook.llm import queries
from daybook.llm.decontamination import (
    _find_window_matches,
    drop_contaminated,
    mark_contamination,
    remove_benchmark_spans,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    assert_colliding_columns_preserved,
    assert_no_python_udfs,
    make_documents_df,
    random_text,
    with_colliding_columns,
)
from tests.support import assert_same_rows, collect_dicts, make_df, read_table_rows

QUESTION = random_text(1, 20)
QUESTION_13_GRAM = " ".join(QUESTION.split()[:13])
BENCHMARK_ITEMS = [
    (10, QUESTION),
    (10, QUESTION),
    (9, f"{QUESTION_13_GRAM} differently"),
    (3, "Short_item, É"),
    (4, "lonely"),
    (None, "nameless item"),
    (5, None),
    (6, "?!"),
]
DOCS = [
    *EDGE_CASE_DOCS,
    (1, f"Before. {QUESTION.upper().replace(' ', ',  ')}; after."),
    (2, " ".join(QUESTION.split()[:12])),
    (3, f"{QUESTION_13_GRAM} {random_text(2, 247)}"),
    (4, f"{QUESTION_13_GRAM} {random_text(2, 248)}"),
    (5, "- short item É short item é short ITEM É lonely"),
    (6, f"{random_text(3, 100_000)} {QUESTION}"),
    (None, "a nameless item"),
    (7, "Lonely"),
    (7, "Lonely"),
    (7, "not alone"),
]


def make_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return make_df(spark, items, "item_id BIGINT, text STRING")


def reference_contamination(docs, items):
    def tokenize(text):
        lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased))

    windows = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - 12, bool(words))):
            windows[words[start : start + 13]].add(item_id)
    for doc_id, text in docs:
        words = tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for length in set(map(len, windows)):
            for start in range(len(words) - length + 1):
                if ids := windows.get(words[start : start + length]):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= ids - {None}
        yield doc_id, len(words), len(matched_positions), sorted(matched_ids), 20 * len(
            matched_positions
        ) >= len(words) > 0


@pytest.mark.parametrize("lowered", [(), ("BYTES",), ("BYTES", "WINDOWS")])
def test_contamination_matches_reference_for_every_join_strategy(
    spark, monkeypatch, lowered
):
    for limit in lowered:
        monkeypatch.setattr(f"daybook.llm.decontamination.BROADCAST_MAX_{limit}", 0)
    marked_df = mark_contamination(
        with_colliding_columns(make_documents_df(spark, DOCS)), make_benchmark_df(spark)
    )
    rows = collect_dicts(marked_df)
    columns = ("doc_id", "n_words", "n_hit", "item_ids", "contaminated")
    assert_same_rows(
        [[row[name] for name in columns] for row in rows],
        reference_contamination(DOCS, BENCHMARK_ITEMS),
    )
    assert_colliding_columns_preserved(rows)
    assert_no_python_udfs(marked_df)


def test_query_matches_reference(spark, sample_dir):
    docs = [
        (row["doc_id"], row["text"]) for row in read_table_rows(sample_dir, "documents")
    ]
    items = [
        (row["item_id"], row["text"])
        for row in read_table_rows(sample_dir, "benchmark")
    ]
    expected = [
        (
            *counts,
            len(ids),
            sha256(",".join(sorted(map(str, ids))).encode()).hexdigest(),
            is_contaminated,
        )
        for *counts, ids, is_contaminated in reference_contamination(docs, items)
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(queries.benchmark_contamination(spark, sample_dir), expected)


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    clean_rows = collect_dicts(
        drop_contaminated(
            with_colliding_columns(make_documents_df(spark, DOCS)),
            make_benchmark_df(spark),
        )
    )
    expected = [
        doc
        for doc, result in zip(DOCS, reference_contamination(DOCS, BENCHMARK_ITEMS))
        if not result[-1]
    ]
    assert {3, 4} & {doc_id for doc_id, _ in expected} == {4}
    assert_same_rows([(row["doc_id"], row["text"]) for row in clean_rows], expected)
    assert_colliding_columns_preserved(clean_rows)


def test_removes_spans_from_original_text(spark):
    docs = [doc for doc in DOCS if doc[0] in (1, 5)] + EDGE_CASE_DOCS
    cleaned_df = remove_benchmark_spans(
        make_documents_df(spark, docs), make_benchmark_df(spark)
    )
    assert_same_rows(
        cleaned_df, [(1, "Before. after."), (5, "- short item é "), *EDGE_CASE_DOCS]
    )


def test_window_shared_by_many_items_yields_one_row_per_match(spark):
    items = [(item_id, f"{QUESTION_13_GRAM} {item_id}") for item_id in range(2_000)]
    docs = [(1, f"{QUESTION_13_GRAM} " * 500)]
    words_df = make_documents_df(spark, docs).selectExpr(
        "doc_id AS doc", "split(text, ' ') AS words"
    )
    assert (
        _find_window_matches(words_df, make_benchmark_df(spark, items), 13).count()
        == 500
    )
    marked_df = mark_contamination(
        make_documents_df(spark, docs), make_benchmark_df(spark, items)
    )
    columns = "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    assert_same_rows(marked_df.select(*columns), reference_contamination(docs, items))


def test_empty_tables(spark):
    assert not collect_dicts(
        mark_contamination(make_documents_df(spark, []), make_benchmark_df(spark))
    )
    assert_same_rows(
        drop_contaminated(
            make_documents_df(spark, EDGE_CASE_DOCS), make_benchmark_df(spark, [])
        ),
        EDGE_CASE_DOCS,
    )
