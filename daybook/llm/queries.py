"""Predefined queries over a directory of corpus tables. Each takes ``(spark, data_dir)``.

Each query applies one operator to a full table with default settings. Outputs that would be as
large as the corpus are reported as digests, which are easy to compare between runs.
"""

import zlib
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm import sentence_pieces
from daybook.llm.batches import lengths_to_offsets
from daybook.llm.clustering import assign_clusters, fit_clusters
from daybook.llm.decontamination import mark_contamination
from daybook.llm.filter_audit import DuplicateFilter, audit_filters
from daybook.llm.html_extraction import extract_main_text, train_labeller_from_corpus
from daybook.llm.language_id import identify_language, fit_profiles
from daybook.llm.line_dedup import remove_repeated_lines
from daybook.llm.packing import pack_sequences
from daybook.llm.sharding import assign_shards
from daybook.llm.simhash import find_near_duplicate_groups
from daybook.llm.tables import read_corpus
from daybook.llm.token_ids import Vocabulary
from daybook.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls

SHARDS = 8
EMBEDDING_DIMENSIONS = 64
URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)

# DuckDB reference queries that the tests compare against. They read views named after the tables.
EMBEDDING_CLUSTERS_SQL = (
    Path(__file__).with_name("embedding_clusters.sql").read_text("utf-8")
)
FILTER_INTERACTIONS_SQL = (
    Path(__file__).with_name("filter_interactions.sql").read_text("utf-8")
)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text, keeping only the first occurrence of repeated runs of lines."""
    docs = read_corpus(spark, data_dir, "documents")
    return remove_repeated_lines(docs.select("doc_id", "text"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and near-duplicate group."""
    groups = find_near_duplicate_groups(
        read_corpus(spark, data_dir, "documents", spread=True)
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text."""
    labeller = train_labeller_from_corpus(read_corpus(spark, data_dir, "pages"))
    extracted = extract_main_text(
        read_corpus(spark, data_dir, "pages", spread=True), labeller
    )
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap, with a count and digest of the matching items."""
    docs = read_corpus(spark, data_dir, "documents", spread=True)
    marked = mark_contamination(docs, read_corpus(spark, data_dir, "benchmark"))
    return marked.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        _digest(F.sort_array(F.col("item_ids").cast("array<string>"))).alias(
            "items_sha256"
        ),
        "contaminated",
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's SentencePiece ids and decoded text.

    ``covered_bytes`` is the number of source bytes covered by the pieces' spans.
    """
    docs = read_corpus(spark, data_dir, "documents", spread=True)
    return sentence_pieces.round_trip(docs).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        _digest(F.col("ids").cast("array<string>")).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        (F.element_at("offsets", -1) - F.col("offsets")[0]).alias("covered_bytes"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to models trained from them."""
    pages = read_corpus(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(pages, URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "score", "block_probability"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 20% of the documents from training."""
    docs = read_corpus(spark, data_dir, "documents", spread=True)
    predicted = identify_language(docs, fit_profiles(docs.filter(~is_held_out())))
    return predicted.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight evenly sized shards, stratified by source."""
    text = F.coalesce("text", F.lit(""))
    return assign_shards(read_corpus(spark, data_dir, "documents"), SHARDS).select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split documents into pieces of up to 2,048 tokens, each with a checksum of its ids.

    Each piece is a complete sequence, so ``offset`` is always 0 and there is no padding.
    """
    docs = read_corpus(spark, data_dir, "documents", spread=True)
    vocabulary = Vocabulary(spark)
    tokenized = docs.select("doc_id", vocabulary.ids("text").alias("ids"))
    return pack_sequences(tokenized, vocabulary.size).select(
        "doc_id",
        "start",
        "length",
        _ids_crc32(F.col("ids")).alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        F.lit(0).cast("long").alias("offset"),
        "slot",
        "batch",
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each valid vector to one of 16 clusters, with inertia and a centroid digest."""
    vectors = read_corpus(spark, data_dir, "embeddings")
    return assign_clusters(vectors, fit_clusters(vectors, EMBEDDING_DIMENSIONS)).select(
        "vec_id",
        "cluster",
        "distance",
        "cluster_inertia",
        "inertia",
        _digest(F.col("centroid").cast("array<string>")).alias("centroid_sha256"),
        "cluster_size",
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what the :func:`quality_filters` remove per language, for all 120 orderings."""
    docs = read_corpus(spark, data_dir, "documents", spread=True)
    labels = read_corpus(spark, data_dir, "labels")
    labelled = {
        "good": labels.filter("quality = 1"),
        "toxic": labels.filter("toxic = 1"),
    }
    report = audit_filters(
        docs, quality_filters(), F.coalesce("lang", F.lit("")), labelled
    )
    return report.select(*report.drop("filter").columns, "filter")


def quality_filters() -> dict[str, Column | DuplicateFilter]:
    """Return five common rejection rules for the ``text`` column, treating null as empty.

    A: fewer than 200 words. B: fewer than half of the words are distinct. C: over 3% of characters
    are uppercase. D: contains a code or markup symbol. E: exact duplicate of a row with a lower id.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.regexp_extract_all(text, F.lit(r"\S+"), 0)
    uppercase_count = F.regexp_count(text, F.lit("[A-Z]")).cast("long")
    return {
        "A": F.size(words) < 200,
        "B": 2 * F.size(F.array_distinct(words)).cast("long") < F.size(words),
        "C": 100 * uppercase_count > 3 * F.length(text).cast("long"),
        "D": text.rlike("[#$%&*|]"),
        "E": DuplicateFilter(text),
    }


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout split. Null ids are always held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")), F.lit(0)) % 5 == 0


def _digest(strings: Column) -> Column:
    return F.sha2(F.array_join(strings, ","), 256)


def _ids_crc32(ids: Column) -> Column:
    """Compute the CRC-32 of each id list, encoded as little-endian 32-bit integers."""

    @F.arrow_udf("long")
    def ids_crc32(id_lists: pa.Array) -> pa.Array:
        data = memoryview(id_lists.flatten().to_numpy().astype("<u4"))
        offsets = lengths_to_offsets(pc.list_value_length(id_lists).to_numpy()).tolist()
        return pa.array(
            [zlib.crc32(data[a:b]) for a, b in pairwise(offsets)], pa.int64()
        )

    return ids_crc32(ids)
