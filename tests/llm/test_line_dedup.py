"""Test the suffix array and line deduplication against brute-force sorting and searching."""

import random
from os.path import commonprefix

import pytest

from daybook.llm.line_dedup import remove_repeated_lines
from daybook.llm.queries import deduplicated_lines
from daybook.llm.suffix_array import find_longest_previous_matches, suffix_array
from daybook.session import changed_settings
from daybook.sources.scratch import stage
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    assert_colliding_columns_preserved,
    make_documents_df,
    random_text,
    with_colliding_columns,
)
from tests.support import assert_same_rows, collect_dicts, make_df, read_table_rows


@pytest.fixture
def in_small_pieces(spark, monkeypatch):
    """Lower the size limits so that groups span ranges and batches, and intervals span blocks."""
    monkeypatch.setattr("daybook.llm.suffix_array.BLOCK_SUFFIXES", 7)
    monkeypatch.setattr("daybook.llm.suffix_array.BLOCKS_PER_MERGE", 6)
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "11",
    }
    with changed_settings(spark, settings):
        yield


def reference_line_dedup(texts, min_lines, min_chars):
    """Deduplicate lines by searching all earlier suffixes for each suffix's longest match."""
    seen_suffixes, results = [], []
    for text in texts:
        lines = text.split("\n")
        non_blank = [
            (line_no, line.strip())
            for line_no, line in enumerate(lines)
            if line.strip()
        ]
        removed = set()
        for start in range(len(non_blank)):
            suffix = [line for _, line in non_blank[start:]]
            run = max(
                (commonprefix([suffix, other]) for other in seen_suffixes),
                key=len,
                default=[],
            )
            if run and (len(run) >= min_lines or sum(map(len, run)) >= min_chars):
                removed.update(
                    range(non_blank[start][0], non_blank[start + len(run) - 1][0] + 1)
                )
            seen_suffixes.append(suffix)
        deduped_text = "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        )
        results.append((deduped_text, len(removed)))
    return results


def test_ranks_lcps_and_matches_agree_with_reference(spark, in_small_pieces):
    rng = random.Random(1)
    shared = "".join(rng.choices("abc", k=23))
    sequences = ["".join(rng.choices("ab", k=rng.randint(1, 17))) for _ in range(25)]
    sequences += [
        "a" * 32,
        shared + "a",
        "c" + shared + "b",
        shared,
        "a" * 16,
        "ab" * 9,
        "z",
    ]
    rows, suffixes = [], []
    for sequence in sequences:
        start = len(rows)
        for offset, symbol in enumerate(sequence):
            rows.append((start + offset, start, start + len(sequence), symbol))
            suffixes.append(sequence[offset:])
    symbols_df = make_df(
        spark, rows, "position BIGINT, start BIGINT, stop BIGINT, symbol STRING"
    )

    order = sorted(range(len(rows)), key=suffixes.__getitem__)
    sorted_suffixes = ["", *(suffixes[position] for position in order)]
    actual = stage(suffix_array(symbols_df)).rows
    lcps = [
        len(commonprefix(pair)) for pair in zip(sorted_suffixes, sorted_suffixes[1:])
    ]
    assert_same_rows(actual, zip(order, range(len(order)), lcps))
    match_lengths = [
        max(
            (len(commonprefix([suffix, other])) for other in suffixes[:index]),
            default=0,
        )
        for index, suffix in enumerate(suffixes)
    ]
    assert_same_rows(
        find_longest_previous_matches(actual),
        [row for row in enumerate(match_lengths) if row[1]],
    )


def test_query_matches_reference_with_default_thresholds(spark, small_dir):
    docs = sorted(
        (row["doc_id"], row["text"]) for row in read_table_rows(small_dir, "documents")
    )
    expected = reference_line_dedup(
        [text for _, text in docs], min_lines=1, min_chars=100
    )
    assert any(num_removed for _, num_removed in expected)
    deduped_df = deduplicated_lines(spark, small_dir).select(
        "doc_id", "text", "n_removed_lines"
    )
    assert_same_rows(
        deduped_df, [(doc[0], *result) for doc, result in zip(docs, expected)]
    )


def test_removes_later_duplicates_of_single_short_line(spark):
    texts = [f"Start {doc_id}\nShare this page\nEnd {doc_id}" for doc_id in range(5)]
    expected = [texts[0], *(f"Start {doc_id}\nEnd {doc_id}" for doc_id in range(1, 5))]
    texts += ["Hello.", "Hello.", "One\nrare", "rare\nTwo"]
    expected += ["Hello.", "", "One\nrare", "Two"]
    deduped_df = remove_repeated_lines(make_documents_df(spark, enumerate(texts)))
    assert_same_rows(deduped_df.select("doc_id", "text"), enumerate(expected))


def test_preserves_first_occurrences_and_edge_case_rows(spark):
    passage = random_text(1, 51)
    long_text = "\n".join(f"line {line_no}" for line_no in range(50_000))
    changed = {
        2: (f"Intro\n{passage}\nThanks!", "Intro"),
        3: ("Menu\n\nHome\nOwn words", "Own words"),
        4: (f"{passage}\nMenu\nHome\nThanks!", ""),
        5: ("ha\nha\nha\nha", "ha"),
    }
    unchanged = [(1, changed[4][0]), (6, long_text), *EDGE_CASE_DOCS]
    rows = (
        unchanged
        + [(doc_id, texts[0]) for doc_id, texts in changed.items()]
        + [(None, passage)]
    )
    result = collect_dicts(
        remove_repeated_lines(with_colliding_columns(make_documents_df(spark, rows)))
    )
    expected = (
        unchanged
        + [(doc_id, texts[1]) for doc_id, texts in changed.items()]
        + [(None, "")]
    )
    assert_same_rows([(row["doc_id"], row["text"]) for row in result], expected)
    assert {row["doc_id"]: row["removed_runs"] for row in result}[3] == [
        {"start": 0, "stop": 3}
    ]
    assert_colliding_columns_preserved(result)


def test_empty_table_returns_no_rows(spark):
    assert not collect_dicts(remove_repeated_lines(make_documents_df(spark, [])))
