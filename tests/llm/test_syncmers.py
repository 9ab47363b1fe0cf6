"""Tests for closed-syncmer fingerprints."""

import random
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pytest

from daybook.llm.syncmers import (
    fingerprint,
    likeness,
    decode_anchors,
    shared_passages,
    hash_smers,
)
from tests.llm.corpus import EDGE_CASE_DOCS, make_documents_df, random_text
from tests.support import collect_dicts, make_df, collect_tuples


def compare_fingerprints(spark, pairs, compare_fn):
    pairs_df = make_df(spark, pairs, "a STRING, b STRING")
    return [
        value
        for (value,) in collect_tuples(
            pairs_df.select(compare_fn(fingerprint("a"), fingerprint("b")))
        )
    ]


@pytest.mark.parametrize("k, s", [(32, 8), (11, 3)])
def test_anchors_are_closed_syncmers(spark, k, s):
    texts = [random_text(1, 300), "é漢🙂 " * 30 + random_text(2, 20), "a" * 70]
    fingerprints_df = make_documents_df(spark, enumerate(texts)).select(
        fingerprint("text", k, s)
    )
    for text, (value,) in zip(texts, collect_tuples(fingerprints_df)):
        data, anchors = text.encode(), decode_anchors(value.encode())
        smer_hashes = [
            hash_smers(data[pos : pos + k], s) for pos in range(len(data) - k + 1)
        ]
        expected = [
            pos
            for pos, hashes in enumerate(smer_hashes)
            if hashes.min() in (hashes[0], hashes[-1])
        ]
        assert anchors.positions.tolist() == expected
        assert np.diff(expected).max() <= k - s
        kmers = [data[pos : pos + k] for pos in expected]
        assert (
            len(set(zip(kmers, anchors.hashes)))
            == len(set(kmers))
            == len(set(anchors.hashes))
        )


def reference_similarity(left, right, k=32, s=8):
    """Compute Dice similarity by matching each syncmer's n-th occurrences and counting constant-shift runs' matches."""

    def find_syncmers(text):
        data, positions = text.encode(), defaultdict(list)
        for pos in range(len(data) - k + 1):
            hashes = hash_smers(data[pos : pos + k], s)
            if hashes.min() in (hashes[0], hashes[-1]):
                positions[data[pos : pos + k]].append(pos)
        return positions

    a = find_syncmers(left)
    b = find_syncmers(right)
    runs = []
    for pos, shift in sorted(
        (x, y - x) for kmer in a for x, y in zip(a[kmer], b[kmer])
    ):
        if not runs or runs[-1][0] != shift or pos - runs[-1][1][-1] > k:
            runs.append((shift, []))
        runs[-1][1].append(pos)
    match_count = sum(len(run) for shift, run in runs if len(run) > 1 or shift == 0)
    return 2 * match_count / sum(map(len, [*a.values(), *b.values()]))


def test_similarity_matches_reference(spark):
    rng = random.Random(0)
    passages = [random_text(n, 5 + 4 * n) for n in range(8)] + ["é🙂" * 20]
    texts = [
        random_text(n, 30) + " ".join(rng.choices(passages, k=4)) for n in range(10, 40)
    ]
    pairs = list(pairwise(texts))
    pairs += [(a, a[: len(a) - len(a) // 3] + b[: len(a) // 3]) for a, b in pairs]
    assert compare_fingerprints(spark, pairs, likeness) == [
        reference_similarity(*pair) for pair in pairs
    ]


def test_similarity_approximates_overlap_fraction(spark):
    a, b, c, d = (random_text(seed, 400) for seed in range(4))
    pairs = [
        (a + b + c, a + b + c),
        (a + b + c, a + b + d),
        (a + b, b + a),
        (a, b),
        (a, None),
    ]
    assert compare_fingerprints(spark, pairs, likeness) == pytest.approx(
        [1, 2 / 3, 1, 0, 0], abs=0.04
    )


def test_short_text_is_more_similar_to_edited_copy_than_unrelated_text(spark):
    unrelated_pairs = [
        (random_text(n, 60)[:n], random_text(n + 500, 60).upper()[:n])
        for n in range(1, 140)
    ]
    edited_pairs = [
        (a, a[: len(a) - len(a) // 3] + b[: len(a) // 3]) for a, b in unrelated_pairs
    ]
    edited_scores = compare_fingerprints(spark, edited_pairs, likeness)
    unrelated_scores = compare_fingerprints(spark, unrelated_pairs, likeness)
    assert min(edited_scores) > max(unrelated_scores) == 0
    assert np.median(edited_scores) == pytest.approx(2 / 3, abs=0.1)


def test_compares_short_texts_with_different_level_counts(spark):
    text = random_text(1, 60)
    pairs = [(text[: length - 1], text[:length]) for length in (16, 32, 64, 128)]
    assert min(compare_fingerprints(spark, pairs, likeness)) > 0.8


def test_locates_moved_passage_in_both_texts(spark):
    passage = random_text(1, 60)
    left = random_text(2, 50) + passage + random_text(3, 9)
    right = "¡" + random_text(4, 200) + passage
    [[span]] = compare_fingerprints(spark, [(left, right)], shared_passages)
    matched_bytes = left.encode()[span["start"] :][: span["length"]]
    assert matched_bytes == right.encode()[span["other_start"] :][: span["length"]]
    assert len(matched_bytes) >= len(passage) - 2 * 24


def test_self_similarity_is_one(spark):
    texts = [text for _, text in EDGE_CASE_DOCS] + [
        "ab" * 200_000,
        random_text(5, 200_000),
    ]
    texts += [random_text(length, 20)[:length] for length in range(28, 60)]
    assert set(
        compare_fingerprints(spark, [(text, text or "") for text in texts], likeness)
    ) == {1.0}


def test_similarity_is_null_for_missing_or_incompatible_fingerprints(spark):
    texts_df = make_df(spark, [("some text", None)], "text STRING, missing STRING")
    fingerprint_col = fingerprint("text")
    result_df = texts_df.select(
        likeness(fingerprint_col, "missing"),
        likeness(fingerprint_col, fingerprint("text", 16, 4)),
    )
    assert result_df.collect() == [(None, None)]
    assert not collect_dicts(make_documents_df(spark, []).select(fingerprint("text")))
    with pytest.raises(ValueError):
        fingerprint("text", k=4, s=4)
