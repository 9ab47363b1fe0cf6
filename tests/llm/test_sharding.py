"""Tests for stratified sharding."""

import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql import functions as F

from daybook.llm import queries
from daybook.llm.sharding import assign_shards, write_shards
from tests.support import assert_same_rows, collect_dicts, make_df, read_table_rows

SCHEMA = "doc_id BIGINT, text STRING, source STRING"


def assert_balanced_and_contiguous(rows, num_shards):
    slots_by_shard = [
        sorted(row["slot"] for row in rows if row["shard"] == n)
        for n in range(num_shards)
    ]
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)
    sizes = list(map(len, slots_by_shard))
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1


def test_every_shard_preserves_source_distribution(spark, sample_dir):
    docs = read_table_rows(sample_dir, "documents")
    rows = collect_dicts(queries.document_shards(spark, sample_dir))
    assert_balanced_and_contiguous(rows, 8)
    texts = [(doc["doc_id"], doc["text"].encode()) for doc in docs]
    assert_same_rows(
        [(row["doc_id"], row["size"], row["text_crc32"]) for row in rows],
        [(doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts],
    )
    shard_source_counts = Counter((row["shard"], row["source"]) for row in rows)
    for source, total in Counter(doc["source"] for doc in docs).items():
        assert all(
            abs(shard_source_counts[shard, source] - total / 8) < 2
            for shard in range(8)
        )


def test_assignments_match_reference_interleaving(spark, sample_dir):
    def seeded_hash(data):
        unsigned = xxhash.xxh64_intdigest(data, xxhash.xxh64_intdigest(bytes(4), 42))
        return unsigned - (unsigned >> 63 << 64)

    docs, ranked = read_table_rows(sample_dir, "documents"), []
    for source in {doc["source"] for doc in docs}:
        ids = [doc["doc_id"] for doc in docs if doc["source"] == source]
        ids.sort(
            key=lambda doc_id: seeded_hash(doc_id.to_bytes(8, "little", signed=True))
        )
        phase = seeded_hash(source.encode()) % 2**20 / 2**20
        ranked += [
            ((rank + phase) / len(ids), source, doc_id)
            for rank, doc_id in enumerate(ids)
        ]
    shards = np.array_split([doc_id for *_, doc_id in sorted(ranked)], 8)
    expected = [
        (n, *row) for n, ids in enumerate(shards) for row in enumerate(ids.tolist())
    ]
    sharded_df = queries.document_shards(spark, sample_dir)
    assert_same_rows(sharded_df.select("shard", "slot", "doc_id"), expected)


def test_sizes_and_checksums_are_computed_after_sharding(spark, small_dir, monkeypatch):
    def assign_and_corrupt(df, shards):
        # Simulate text corruption during sharding.
        return assign_shards(df, shards).withColumn(
            "text", F.concat("text", F.lit("!"))
        )

    monkeypatch.setattr(queries, "assign_shards", assign_and_corrupt)
    result_df = queries.document_shards(spark, small_dir).select("size", "text_crc32")
    texts = [
        f"{doc['text']}!".encode() for doc in read_table_rows(small_dir, "documents")
    ]
    assert_same_rows(result_df, [(len(text) + 1, zlib.crc32(text)) for text in texts])


def test_small_sources_are_spread_evenly_and_order_depends_only_on_seed(spark):
    docs_df = make_df(
        spark, [(n, "", "hot" if n % 2 else f"own {n}") for n in range(803)], SCHEMA
    )
    rows = collect_dicts(assign_shards(docs_df, 4))
    assert_balanced_and_contiguous(rows, 4)
    assert (
        min(Counter(row["shard"] for row in rows if row["source"] == "hot").values())
        > 85
    )
    assert_same_rows(assign_shards(docs_df.repartition(5), 4), rows)
    reseeded = {
        tuple(row.values()) for row in collect_dicts(assign_shards(docs_df, 4, seed=1))
    }
    assert len(reseeded & {tuple(row.values()) for row in rows}) < 20


def test_nondeterministic_input_raises_instead_of_dropping_rows(spark):
    docs_df = make_df(spark, [(1, "", "web")], SCHEMA).withColumn(
        "read_at", F.current_timestamp()
    )
    with pytest.raises(Exception, match="rows changed"):
        collect_dicts(assign_shards(docs_df, 2))


def test_shard_files_are_sorted_by_slot(spark, tmp_path):
    sharded_df = make_df(
        spark, [(n % 2, n // 2) for n in range(40)][::-1], "shard INT, slot BIGINT"
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    for shard in range(2):
        files = sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(20))


def test_empty_input_returns_no_rows_and_zero_shards_raises(spark):
    assert not collect_dicts(assign_shards(make_df(spark, [], SCHEMA), 8))
    with pytest.raises(ValueError):
        assign_shards(make_df(spark, [], SCHEMA), 0)
