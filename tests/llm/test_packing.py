"""Tests for tokenization and sequence packing. All texts are synthetic."""

import os
import struct
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from daybook.llm.packing import pack_sequences, write_buckets
from daybook.llm.queries import packed_sequences
from daybook.llm.token_ids import DEFAULT_VOCABULARY, Encoder
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    random_text,
    with_colliding_columns,
    write_corpus,
)
from tests.support import assert_same_rows, collect_dicts, make_df, read_table_rows

TOKENIZED_SCHEMA = "doc_id BIGINT, ids ARRAY<INT>"
SNIPPETS = [*"aJIΣ.,|'s1 \t\n\r\x0b\x0c\x1c\x85\xa0̌́가\x00", "<|endoftext|>"]


def read_tokenizer_definition(name=DEFAULT_VOCABULARY):
    return (Path(os.environ["TOKENIZER_DIR"]) / name).read_text("utf-8")


def reference_token_ids(tokenizer, texts):
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def reference_chunks(ids, max_length):
    """Append the end token and greedily split into power-of-two chunks of at most max_length."""
    tokens, start = [*(ids or []), 1], 0
    while start < len(tokens):
        length = max_length
        while length > len(tokens) - start:
            length //= 2
        yield len(tokens), start, length, tokens[start : start + length]
        start += length


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_str(read_tokenizer_definition())


@pytest.fixture(scope="module")
def encoder():
    return Encoder(read_tokenizer_definition())


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.none() | st.text() | st.lists(st.sampled_from(SNIPPETS)).map("".join))
)
def test_cached_encoding_matches_reference_tokenizer(tokenizer, encoder, texts):
    assert encoder.works_by_words
    assert encoder.encode(
        pa.array(texts, pa.string())
    ).to_pylist() == reference_token_ids(tokenizer, texts)


# These strings must name the cache limits in token_ids: WORD_TABLE_BYTES and _WORD_SLOTS.
@pytest.mark.parametrize("limit", ["WORD_TABLE_BYTES", "_WORD_SLOTS"])
def test_small_word_cache_does_not_change_token_ids(tokenizer, monkeypatch, limit):
    monkeypatch.setattr(f"daybook.llm.token_ids.{limit}", 7)
    small_cache_encoder = Encoder(read_tokenizer_definition())
    texts = [random_text(seed % 3, 2_000) for seed in range(6)]
    encoded = [
        small_cache_encoder.encode(pa.array([text]))[0].as_py() for text in texts
    ]
    assert encoded == reference_token_ids(tokenizer, texts)


def test_whitespace_preserving_tokenizer_encodes_full_texts():
    definition = read_tokenizer_definition("byte_bpe_50k.json")
    texts = [text for _, text in EDGE_CASE_DOCS]
    assert not Encoder(definition).works_by_words
    expected = reference_token_ids(Tokenizer.from_str(definition), texts)
    assert Encoder(definition).encode(pa.array(texts)).to_pylist() == expected


@pytest.mark.parametrize("vocabulary_size", [2**16, 2**20])
def test_packing_matches_reference_on_edge_cases(spark, vocabulary_size):
    docs = [
        (size, [vocabulary_size - 1 - n for n in range(size)]) for size in range(40)
    ]
    docs += [
        (None, None),
        (None, [5]),
        (7, [5, 6]),
        *[(50, [3] * 20)] * 30,
        (51, [2] * 20_000),
    ]
    docs_df = with_colliding_columns(make_df(spark, docs, TOKENIZED_SCHEMA))
    packed_df = pack_sequences(docs_df, vocabulary_size, max_length=8, batch_tokens=16)
    sequences = sorted(collect_dicts(packed_df), key=lambda row: row["sequence_id"])

    expected = [
        (doc_id, *chunk) for doc_id, ids in docs for chunk in reference_chunks(ids, 8)
    ]
    assert_same_rows([tuple(row.values())[:5] for row in sequences], expected)
    bucket_sizes = sorted(Counter(chunk[3] for chunk in expected).items(), reverse=True)
    expected_positions = [
        (length, slot, slot * length // 16)
        for length, n in bucket_sizes
        for slot in range(n)
    ]
    assert [
        (row["length"], row["slot"], row["batch"]) for row in sequences
    ] == expected_positions
    assert [row["sequence_id"] for row in sequences] == list(range(len(expected)))


def test_sequence_order_depends_on_seed_not_partitioning(spark):
    docs_df = make_df(
        spark, [(n % 50, [n % 7] * (n % 13)) for n in range(200)], TOKENIZED_SCHEMA
    )
    baseline, repartitioned, reseeded = (
        collect_dicts(pack_sequences(df, 10, seed=seed).orderBy("sequence_id"))
        for df, seed in ((docs_df, 0), (docs_df.repartition(7), 0), (docs_df, 1))
    )
    assert baseline == repartitioned != reseeded


def test_write_buckets_keeps_batches_intact_and_ordered(spark, tmp_path):
    docs_df = make_df(spark, [(n, [2] * n) for n in range(300)], TOKENIZED_SCHEMA)
    write_buckets(
        pack_sequences(docs_df, 10, max_length=16, batch_tokens=64),
        f"{tmp_path}/buckets",
    )
    total_tokens = 0
    for partition_dir in (tmp_path / "buckets").glob("length=*"):
        rows_by_file = [
            pq.read_table(path).to_pylist()
            for path in sorted(partition_dir.glob("*.parquet"))
        ]
        rows = [row for file_rows in rows_by_file for row in file_rows]
        assert [row["slot"] for row in rows] == list(range(len(rows)))
        assert {f"length={len(row['ids'])}" for row in rows} == {partition_dir.name}
        assert (
            sum(len({row["batch"] for row in file_rows}) for file_rows in rows_by_file)
            == rows[-1]["batch"] + 1
        )
        total_tokens += sum(len(row["ids"]) for row in rows)
    assert total_tokens == sum(range(1, 301))


@pytest.mark.parametrize("is_odd", [False, True])
def test_packed_sequences_contain_each_reference_token_once(
    spark, tokenizer, sample_dir, tmp_path, is_odd
):
    edge_case_rows = [
        (*doc, None, None, None)
        for doc in [*EDGE_CASE_DOCS, (1, random_text(1, 60_000))]
    ]
    data_dir = (
        write_corpus(spark, tmp_path, documents=edge_case_rows)
        if is_odd
        else sample_dir
    )
    docs = read_table_rows(data_dir, "documents")
    expected = [
        (
            doc["doc_id"],
            start,
            length,
            zlib.crc32(struct.pack(f"<{length}I", *chunk)),
            total_tokens,
        )
        for doc, ids in zip(
            docs, reference_token_ids(tokenizer, [doc["text"] for doc in docs])
        )
        for total_tokens, start, length, chunk in reference_chunks(ids, 2_048)
    ]
    rows = collect_dicts(packed_sequences(spark, data_dir))
    offsets_by_sequence = defaultdict(list)
    assert_same_rows([tuple(row.values())[:5] for row in rows], expected)
    for row in rows:
        offsets_by_sequence[row["sequence_id"]].append(row["offset"])
    assert offsets_by_sequence == dict.fromkeys(range(len(rows)), [0])


def test_empty_input_returns_no_sequences(spark):
    assert not collect_dicts(pack_sequences(make_df(spark, [], TOKENIZED_SCHEMA), 10))


@pytest.mark.parametrize("ids", [[10], [-1], [None]])
def test_rejects_out_of_vocabulary_ids(spark, ids):
    with pytest.raises(Exception, match="outside the vocabulary"):
        pack_sequences(make_df(spark, [(1, ids)], TOKENIZED_SCHEMA), 10)


@pytest.mark.parametrize(
    "wrong", [{"max_length": 12}, {"batch_tokens": 100}, {"end_id": 10}]
)
def test_rejects_invalid_settings(spark, wrong):
    with pytest.raises(ValueError, match=next(iter(wrong))):
        pack_sequences(make_df(spark, [], TOKENIZED_SCHEMA), 10, **wrong)
