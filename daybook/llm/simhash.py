"""Near-duplicate detection using SimHash fingerprints (Charikar, STOC 2002) and Golay-code keys.

Fingerprints are deduplicated, self-joined on their fuzzy keys, verified by Hamming distance and
grouped into connected components. Candidate generation has no false negatives.
"""

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.concurrency import run_concurrently
from daybook.llm.batches import iter_utf8_bytes
from daybook.llm.columns import document_key, unique_column_name
from daybook.llm.golay import GolayKeyGenerator, generate_bit_patterns
from daybook.operators.components import connected_components
from daybook.operators.joins import Lookup, lookup_join, salted_join
from daybook.sources.scratch import stage

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42

# Keys with more fingerprints than this skip the self-join; see ``_build_hot_key_edges``.
MAX_BUCKET = 64
_HASHES_PER_BATCH = 2**16 - 1


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash fingerprint of the full text as a signed 64-bit integer.

    Text is split on ASCII whitespace, and only A-Z are lowercased. A bit is 1 if it is set in the
    XXH64 hash of more than half the shingles, counting duplicates. Text with too few words forms
    a single shingle. Null text or text with no words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    @F.arrow_udf("long")
    def simhash_fingerprint(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            _compute_simhash(data, shingle_words) for data in iter_utf8_bytes(texts)
        )
        return pa.array(np.frombuffer(packed, "<i8"))

    return simhash_fingerprint(text)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint``, ``component_id`` and ``group_size`` (a row count).

    Fingerprints are connected if their Hamming distance is at most ``max_distance`` (0 to 4).
    ``component_id`` is the smallest id in the component, and is null only if all its ids are null.
    Texts with no words share fingerprint 0 and are grouped like any others. Texts are never
    truncated, duplicate rows are preserved, and empty input produces empty output.
    """
    return _assign_duplicate_groups(
        docs, shingle_words, max_distance, id_col, text_col
    ).select(
        F.col("doc.id").alias(id_col),
        "fingerprint",
        F.col("first.id").alias("component_id"),
        "group_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
    original_docs: DataFrame | None = None,
) -> DataFrame:
    """Keep exactly one unmodified row per group from :func:`find_near_duplicate_groups`.

    The row with the smallest id is kept. Ties are broken by a hash of the text, then by a hash
    of the other columns.

    Line deduplication can reduce a near-duplicate to a fragment that no longer matches anything.
    To handle this, pass the table from before that step as ``original_docs``. Among rows derived
    from the same original group, only the first is then eligible to be kept. A row derives from
    the original row that has the same id and contains all of its lines.
    """
    key_col = unique_column_name(docs, "doc")
    row_num_col = unique_column_name(docs, "copy_no")
    settings = shingle_words, max_distance, id_col, text_col
    if original_docs is None:
        representatives = _assign_duplicate_groups(docs, *settings).filter(
            F.col("doc") == F.col("first")
        )
    else:
        line_hashes = F.transform(
            F.split(text_col, "\n"), lambda line: F.hash(line)
        ).alias("lines")
        jobs = (
            partial(_assign_duplicate_groups, df, *settings, line_hashes)
            for df in (docs, original_docs)
        )
        representatives = _select_common_representatives(
            *run_concurrently(docs.sparkSession, *jobs)
        )
    representatives = representatives.select(F.col("doc").alias(key_col))
    tiebreaker = F.xxhash64(F.struct("*").dropFields(text_col).cast("string"))
    # Match the staged key's type exactly so the join reuses the window's shuffle of the texts.
    join_key = document_key(id_col, text_col).cast(
        representatives.schema[key_col].dataType
    )
    return (
        docs.withColumns({key_col: join_key, row_num_col: tiebreaker})
        .withColumn(
            row_num_col,
            F.row_number().over(Window.partitionBy(key_col).orderBy(row_num_col)),
        )
        .filter(F.col(row_num_col) == 1)
        .join(representatives.distinct().hint("merge"), key_col)
        .drop(key_col, row_num_col)
    )


def build_fingerprint_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return verified edges ``(a, b)`` that transitively connect all near-duplicate fingerprints.

    The ``fingerprint`` values must be distinct. Cost and edge count are linear in their number.
    """
    if not 0 <= max_distance <= 4:
        raise ValueError("max_distance must be from 0 to 4")
    key_generator = GolayKeyGenerator(max_distance)

    def generate_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                list(key_generator.of(batch[0].to_numpy())), ["key", "a"]
            )

    keyed_df = fingerprints.select("fingerprint").mapInArrow(
        generate_keys, "key BIGINT, a BIGINT"
    )
    hot_keys = keyed_df.groupBy("key").count().filter(F.col("count") > MAX_BUCKET)
    hot_keys = Lookup(hot_keys, ["key"], "count")
    non_hot_df = hot_keys.join(keyed_df, spread_by="a", how="anti")
    pairs = non_hot_df.join(non_hot_df.withColumnRenamed("a", "b"), "key").select(
        "a", "b"
    )
    if hot_keys.count:
        hot_df = (
            hot_keys.join(keyed_df, spread_by="a", how="semi").select("a").distinct()
        )
        pairs = pairs.union(_build_hot_key_edges(hot_df, max_distance))
    a, b = F.col("a"), F.col("b")
    return pairs.filter(
        (a > b) & (F.bit_count(a.bitwiseXOR(b)) <= max_distance)
    ).distinct()


def _build_hot_key_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Build edges between fingerprints in hot keys without pairwise comparison.

    Each fingerprint probes all values within Hamming distance ``ceil(max_distance / 2)``. Two
    near-duplicates share a probe, where both connect to the smallest fingerprint within
    ``floor(max_distance / 2)`` of it. Each window partition is bounded by the number of probes
    per fingerprint: 65 for a distance of two.
    """
    masks = np.array(
        generate_bit_patterns(64, (max_distance + 1) // 2), np.uint64
    ).view(np.int64)
    probes = fingerprints.select("a", F.explode(F.lit(masks.tolist())).alias("flip"))
    window = Window.partitionBy(F.col("a").bitwiseXOR(F.col("flip")))
    representative = F.min(
        F.when(F.bit_count("flip") <= max_distance // 2, F.col("a"))
    ).over(window)
    return probes.select("a", representative.alias("b"))


def _select_common_representatives(
    cleaned_df: DataFrame, original_df: DataFrame
) -> DataFrame:
    """Keep the first remaining ``doc`` per original group, then the first per cleaned group.

    If several original near-duplicates share an id, only the one in the earliest group is checked.
    """
    duplicates = original_df.filter(F.col("group_size") > 1).groupBy(
        F.col("doc.id").alias("id")
    )
    duplicates = duplicates.agg(F.min(F.struct("first", "lines")).alias("uncut"))
    keyed_df = cleaned_df.withColumn("id", F.col("doc.id"))
    key_counts = keyed_df.groupBy("id").agg(F.count("*").alias("load"))
    joined_df = salted_join(
        keyed_df, duplicates, ["id"], loads=key_counts, spread_by="doc", how="left"
    )
    is_line_subset = F.array_size(F.array_except("lines", "uncut.lines")) == 0
    group_key = F.when(is_line_subset, F.col("uncut.first")).otherwise(F.col("doc"))
    candidates = joined_df.groupBy(group_key).agg(
        F.min(F.struct("doc", "first")).alias("row")
    )
    return stage(
        candidates.groupBy("row.first").agg(F.min("row.doc").alias("doc"))
    ).rows


def _assign_duplicate_groups(
    docs: DataFrame,
    shingle_words: int,
    max_distance: int,
    id_col: str,
    text_col: str,
    *extra_cols: Column,
) -> DataFrame:
    """Return each row's ``doc`` key and ``fingerprint`` with its group's ``first`` key and size."""
    key = document_key(id_col, text_col)
    fingerprint = simhash(text_col, shingle_words)
    hashed_df = stage(
        docs.select(key.alias("doc"), fingerprint.alias("fingerprint"), *extra_cols)
    ).rows
    unique_fingerprints = stage(
        hashed_df.groupBy("fingerprint").agg(
            F.min("doc").alias("doc"), F.count("*").alias("copies")
        )
    )
    edges = build_fingerprint_edges(unique_fingerprints.rows, max_distance)
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    members = stage(
        unique_fingerprints.rows.join(components, "fingerprint", "left")
        .filter(F.isnotnull("component") | (F.col("copies") > 1))
        .withColumn("component", F.coalesce("component", "fingerprint"))
    )
    groups = members.rows.groupBy("component").agg(
        F.min("doc").alias("first"),
        F.sum("copies").alias("group_size"),
        F.count("*").alias("load"),
    )
    lookup = lookup_join(
        members.rows, groups, ["component"], load="load", spread_by="fingerprint"
    )
    lookup = Lookup(lookup.drop("doc", "component", "load"), ["fingerprint"], "copies")
    unique_fingerprints.discard()
    members.discard()
    return lookup.join(hashed_df, spread_by="doc", how="left").withColumns(
        {
            "first": F.coalesce("first", "doc"),
            "group_size": F.coalesce("group_size", F.lit(1)),
        }
    )


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shifted = (words[start:] for start in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASHES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _HASHES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()
