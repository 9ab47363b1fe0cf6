"""Tests for SimHash fingerprints, Golay keys and near-duplicate grouping."""

import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from daybook.llm import queries
from daybook.llm.golay import (
    GolayKeyGenerator,
    generate_bit_patterns,
    compute_syndromes,
)
from daybook.llm.simhash import drop_near_duplicates, build_fingerprint_edges
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    assert_colliding_columns_preserved,
    make_documents_df,
    get_physical_plan,
    random_text,
    with_colliding_columns,
)
from tests.support import (
    assert_same_rows,
    collect_dicts,
    make_df,
    read_table_rows,
    collect_tuples,
)


def reference_simhash(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return components


def near_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def expected_groups(rows):
    fingerprints = [reference_simhash(text) for _, text in rows]
    components = reference_components(fingerprints, near_pairs(set(fingerprints), 2))
    for (doc_id, _), fingerprint in zip(rows, fingerprints):
        ids = [
            row[0]
            for row, other in zip(rows, fingerprints)
            if other in components[fingerprint]
        ]
        yield doc_id, fingerprint, min(
            (i for i in ids if i is not None), default=None
        ), len(ids)


def test_golay_code_is_perfect():
    assert sorted(compute_syndromes(np.array(generate_bit_patterns(23, 3)))) == list(
        range(2048)
    )
    nearby = GolayKeyGenerator(2).nearby_codewords(np.arange(2048))
    assert Counter((nearby >= 0).sum(axis=1).tolist()) == {1: 277, 6: 1771}


@pytest.mark.parametrize("distance", [2, 3])
def test_fingerprints_within_hamming_distance_share_a_key(distance):
    golay = GolayKeyGenerator(distance)
    flip_masks = np.array(generate_bit_patterns(64, distance), np.uint64).view(np.int64)
    for centre in np.random.default_rng(0).integers(-(2**63), 2**63, 4):
        keys, fingerprints = golay.of(centre ^ flip_masks)
        assert len(
            set(fingerprints[np.isin(keys, keys[fingerprints == centre])])
        ) == len(flip_masks)


@pytest.mark.parametrize(
    "distance, bucket", [(2, 10_000), (2, 6), (1, 6), (3, 40), (0, 6)]
)
def test_edges_produce_same_components_as_brute_force(
    spark, monkeypatch, distance, bucket
):
    monkeypatch.setattr("daybook.llm.simhash.MAX_BUCKET", bucket)
    rng, fingerprints = random.Random(distance), set()
    for size in (150, 20, 5, 5, 2, 1):
        centre, flippable_bits = rng.getrandbits(64), [63, *rng.sample(range(63), 17)]
        for _ in range(size):
            flip_mask = sum(
                1 << bit for bit in rng.sample(flippable_bits, rng.randint(0, 5))
            )
            fingerprints.add((centre ^ flip_mask) - 2**63)
    fingerprints_df = make_df(
        spark, [(value,) for value in fingerprints], "fingerprint BIGINT"
    )
    edges = collect_tuples(build_fingerprint_edges(fingerprints_df, distance))
    reference_edges = near_pairs(fingerprints, distance)
    assert set(edges) <= set(reference_edges)
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, reference_edges
    )


def test_query_matches_brute_force(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(sample_dir, "documents")
    ]
    expected = [
        (doc_id, f"{fingerprint:016x}", *group)
        for doc_id, fingerprint, *group in expected_groups(rows)
    ]
    assert_same_rows(queries.near_duplicates(spark, sample_dir), expected)


def test_keeps_one_row_per_duplicate_group(spark):
    rows = [
        *EDGE_CASE_DOCS,
        (9, random_text(1, 900)),
        (8, random_text(1, 900).upper()),
        (None, random_text(1, 900)),
    ]
    deduplicated_df = drop_near_duplicates(
        with_colliding_columns(make_documents_df(spark, rows))
    )
    assert (
        get_physical_plan(deduplicated_df).count("Exchange hashpartitioning") == 2
    ), "once the texts, once the keys"
    actual = collect_dicts(deduplicated_df)
    duplicates = {(102, ""), (103, " \t\r\n\n"), (None, None), rows[-1], rows[-3]}
    assert_same_rows(
        [(row["doc_id"], row["text"]) for row in actual], set(rows) - duplicates
    )
    assert_colliding_columns_preserved(actual)


def test_empty_input_returns_no_rows(spark):
    assert not collect_dicts(drop_near_duplicates(make_documents_df(spark, [])))
