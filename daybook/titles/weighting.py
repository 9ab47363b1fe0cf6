"""Compute TF-IDF weights for the terms of each title without shuffling one row per term.

Titles are partitioned into bounded-size blocks, co-locating those that share a rare word. Each
block counts its terms by 64-bit hash and gets their corpus-wide frequencies from
:mod:`daybook.titles.term_sums`.
"""

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.session import task_count
from daybook.titles.bands import mix64
from daybook.titles.term_sums import (
    MESSAGE_SCHEMA,
    reduce_partial_sums,
    encode_totals,
    decode_totals,
    encode_partial_sums,
)
from daybook.titles.terms import MAX_TERM_WORDS, phrase_to_tokens

WORDS_PER_BLOCK = (10_000, 300_000)
# Approximate limit on the total number of terms in the titles that share an anchor word.
MAX_TERMS_PER_ANCHOR = 50_000
# Maximum frequency of a rare word, raised as needed to leave at most MAX_COMMON_WORDS common words.
RARE_WORD_THRESHOLD = 16
MAX_COMMON_WORDS = 1_000_000

_VECTOR_SCHEMA = (
    "corpus_id BIGINT, title_id BIGINT, copies BIGINT, length DOUBLE, own_raw DOUBLE, "
    "shared_ids ARRAY<BIGINT>, shared_raw ARRAY<DOUBLE>, holders ARRAY<INT>"
)
_TITLE_COLUMNS = ("corpus_id", "title_id", "copies", "size", "phrase", "anchor")
_WEIGHT_SCHEMA = "length DOUBLE, raw ARRAY<DOUBLE>, is_shared ARRAY<BOOLEAN>"


class _TermCounts(NamedTuple):
    """Sparse term counts: term ``ids[columns[i]]`` occurs ``counts[i]`` times in title ``rows[i]``.

    A title's ``occurrences`` are ordered by n-gram length, then by start position. ``places[i]``
    is the index of the term's first occurrence in that title, counted across the whole block.
    """

    ids: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    counts: np.ndarray
    places: np.ndarray
    occurrences: np.ndarray

    @classmethod
    def of(cls, titles: pa.Table) -> Self:
        lengths = pc.list_value_length(titles["words"]).fill_null(0).to_numpy()
        words = pc.list_flatten(titles["words"]).to_numpy().view(np.uint64)
        title_indices = np.repeat(np.arange(len(lengths)), lengths)
        ends = lengths.cumsum()[title_indices]
        starts = np.arange(len(words))
        rows, hashes = [title_indices], [words]
        for offset in range(1, MAX_TERM_WORDS):
            in_bounds = starts + offset < ends[starts]
            starts = starts[in_bounds]
            rows.append(title_indices[starts])
            hashes.append(mix64(hashes[-1][in_bounds]) + words[starts + offset])
        rows = np.concatenate(rows)
        order = np.argsort(rows, kind="stable")
        rows = rows[order]
        ids, columns = np.unique_inverse(np.concatenate(hashes).view(np.int64)[order])
        flat_indices = rows * len(ids) + columns
        _, first_indices, counts = np.unique(
            flat_indices, return_index=True, return_counts=True
        )
        occurrences = np.bincount(rows, None, len(lengths))
        return cls(
            ids,
            rows[first_indices],
            columns[first_indices],
            counts,
            first_indices,
            occurrences,
        )


class _TermWeights(NamedTuple):
    """Raw TF-IDF weight and number of titles containing the term, for each entry of ``terms``.

    ``shared`` indexes the entries whose term also occurs in other titles, by title, rarest first.
    """

    terms: _TermCounts
    raw: np.ndarray
    holders: np.ndarray
    shared: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, titles: pa.Table, terms: _TermCounts, frequencies: np.ndarray) -> Self:
        corpus_sizes, copies = (titles[name].to_numpy() for name in ("size", "copies"))
        doc_freqs, title_freqs = frequencies[terms.columns].T
        raw = terms.counts * _idf(doc_freqs, corpus_sizes[terms.rows])
        shared = np.flatnonzero(title_freqs > 1)
        shared = shared[np.lexsort((title_freqs[shared], terms.rows[shared]))]
        # Integer counts and a fixed summation order make the L2 norms exactly reproducible.
        unshared_sum_sq = np.bincount(
            terms.rows, terms.counts**2 * (title_freqs == 1), len(corpus_sizes)
        )
        shared_sum_sq = np.bincount(
            terms.rows[shared], raw[shared] ** 2, len(corpus_sizes)
        )
        norms = np.sqrt(
            unshared_sum_sq * _idf(copies, corpus_sizes) ** 2 + shared_sum_sq
        )
        return cls(terms, raw, title_freqs.astype(np.int32), shared, norms)

    def vectors(self, titles: pa.Table) -> pa.Table:
        terms = self.terms
        shared = self.shared
        num_titles = titles.num_rows
        is_empty = terms.occurrences == 0
        is_unshared = self.holders == 1
        max_unshared_weights = np.zeros(num_titles)
        np.maximum.at(
            max_unshared_weights, terms.rows[is_unshared], self.raw[is_unshared]
        )

        rows = terms.rows[shared]
        ids = terms.ids[terms.columns[shared]]
        sizes = np.bincount(rows, None, num_titles)
        return pa.table(
            {
                **{name: titles[name] for name in ("corpus_id", "title_id", "copies")},
                "length": pa.array(self.lengths, mask=is_empty),
                "own_raw": pa.array(
                    max_unshared_weights, mask=max_unshared_weights == 0
                ),
                "shared_ids": _to_list_array(ids, sizes, is_empty),
                "shared_raw": _to_list_array(self.raw[shared], sizes, is_empty),
                "holders": _to_list_array(self.holders[shared], sizes, is_empty),
            }
        )

    def beside(self, titles: pa.Table, kept: Sequence[str]) -> pa.Table:
        sizes = self.terms.occurrences
        raw = np.zeros(sizes.sum())
        is_shared = np.zeros(sizes.sum(), bool)
        raw[self.terms.places], is_shared[self.terms.places] = (
            self.raw,
            self.holders > 1,
        )
        return pa.table(
            {
                **{name: titles[name] for name in kept},
                "length": self.lengths,
                "raw": _to_list_array(raw, sizes, sizes == 0),
                "is_shared": _to_list_array(is_shared, sizes, sizes == 0),
            }
        )


def anchor_key(tokenized: DataFrame, total_words: int) -> Column:
    """Return each title's partition key: the rarest word of its ``phrase``, or else ``title_id``.

    This co-locates the terms containing that word. Only the counts of common words are broadcast.
    """
    if total_words <= WORDS_PER_BLOCK[1]:
        return F.col("title_id")
    rare_threshold = max(RARE_WORD_THRESHOLD, total_words // MAX_COMMON_WORDS)
    words_df = tokenized.select(F.explode("tokens").alias("word"))
    word_counts = words_df.groupBy(F.xxhash64("word").alias("id")).count()
    common_counts = word_counts.filter(F.col("count") > rare_threshold).toArrow()
    counts_bc = tokenized.sparkSession.sparkContext.broadcast(common_counts)

    @F.arrow_udf("bigint")
    def select_anchors(title_ids: pa.Array, hashes: pa.Array) -> pa.Array:
        ids = pc.list_flatten(hashes)
        sizes = pc.list_value_length(hashes).fill_null(0).to_numpy()
        freqs = counts_bc.value["count"].take(
            pc.index_in(ids, counts_bc.value["id"].combine_chunks())
        )
        ids = ids.to_numpy()
        freqs = freqs.fill_null(rare_threshold).to_numpy()
        rows = np.repeat(np.arange(len(sizes)), sizes)
        order = np.lexsort((ids, freqs, rows))
        order = order[
            (freqs * sizes[rows] * MAX_TERM_WORDS <= MAX_TERMS_PER_ANCHOR)[order]
        ]
        anchored_rows, first_indices = np.unique(rows[order], return_index=True)
        anchors = title_ids.to_numpy().copy()
        anchors[anchored_rows] = ids[order[first_indices]]
        return pa.array(anchors)

    return select_anchors(
        "title_id", F.transform(phrase_to_tokens(), lambda token: F.xxhash64(token))
    )


def title_vectors(titles: DataFrame, total_words: int) -> DataFrame:
    """Return the TF-IDF vectors of ``titles``, which contain ``total_words`` words in total.

    Each title needs its corpus ``size``, an ``anchor``, and its tokens joined into a ``phrase``.
    """
    num_blocks = task_count(titles.sparkSession, total_words, *WORDS_PER_BLOCK)
    return vector_blocks(titles, num_blocks, lambda _, vectors: vectors, _VECTOR_SCHEMA)


def vector_blocks(
    titles: DataFrame,
    num_blocks: int,
    build_rows: Callable[[int, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``build_rows`` to each block's ID and title vectors, and return the resulting rows."""

    def process_block(weights: _TermWeights, block: pa.Table) -> pa.Table:
        return build_rows(block["block"][0].as_py(), weights.vectors(block))

    return _compute_tfidf(
        titles.select(*_TITLE_COLUMNS), range(num_blocks), process_block, schema
    )


def occurrence_weights(
    titles: DataFrame, total_words: int, kept: Sequence[str]
) -> DataFrame:
    """Return the ``kept`` columns with the ``raw`` term weights and their L2 norm, ``length``.

    ``titles`` needs the same columns as for :func:`title_vectors`. There is one weight per
    occurrence, shortest terms first; later occurrences of a repeated term get 0. ``is_shared``
    flags the weights whose term also occurs in another title.
    """
    num_blocks = task_count(titles.sparkSession, total_words, *WORDS_PER_BLOCK)
    schema = f"{titles.select(*kept).schema.toNullable().toDDL()}, {_WEIGHT_SCHEMA}"
    projected_df = titles.select(*dict.fromkeys([*_TITLE_COLUMNS, *kept]))
    return _compute_tfidf(
        projected_df, range(num_blocks), partial(_TermWeights.beside, kept=kept), schema
    )


def _compute_tfidf(
    titles: DataFrame,
    bins: range,
    build_output: Callable[[_TermWeights, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    def count_terms(key: tuple, block: pa.Table) -> pa.Table:
        terms = _TermCounts.of(block)
        copies = block["copies"].to_numpy()[terms.rows]
        sums = [
            np.bincount(terms.columns, weights, len(terms.ids))
            for weights in (copies, None)
        ]
        return encode_partial_sums(
            key[0].as_py(), bins, terms.ids, np.column_stack(sums).astype(np.int64)
        )

    def reduce_counts(key: tuple, messages: pa.Table) -> pa.Table:
        return encode_totals(key[0].as_py(), reduce_partial_sums(messages))

    def compute_weights(block: pa.Table, messages: pa.Table) -> pa.Table:
        # Keep titles with a common prefix adjacent so that their rows compress well.
        block = block.sort_by("phrase")
        terms = _TermCounts.of(block)
        totals = (
            decode_totals(messages, bins, terms.ids)
            if len(terms.ids)
            else np.empty((0, 2))
        )
        return build_output(_TermWeights.of(block, terms, totals), block)

    block_id = F.pmod(F.xxhash64("anchor"), F.lit(len(bins))).cast("int")
    word_hashes = F.transform(
        phrase_to_tokens(), lambda token: F.xxhash64("corpus_id", token)
    )
    blocks = (
        titles.withColumn("block", block_id)
        .drop("anchor")
        .repartitionById(len(bins), "block")
        .withColumn("words", word_hashes)
        .groupBy("block")
    )
    partial_sums_df = blocks.applyInArrow(count_terms, MESSAGE_SCHEMA).repartitionById(
        len(bins), "address"
    )
    totals_df = partial_sums_df.groupBy("address").applyInArrow(
        reduce_counts, MESSAGE_SCHEMA
    )
    totals_by_block = totals_df.repartitionById(len(bins), "address").groupBy("address")
    return blocks.cogroup(totals_by_block).applyInArrow(compute_weights, schema)


def _idf(doc_freqs: np.ndarray, corpus_sizes: np.ndarray) -> np.ndarray:
    return np.log((1.0 + corpus_sizes) / (1 + doc_freqs)) + 1


def _to_list_array(
    values: np.ndarray, sizes: np.ndarray, is_null: np.ndarray
) -> pa.ListArray:
    offsets = pa.array(np.append(0, sizes.cumsum()), pa.int32())
    return pa.ListArray.from_arrays(offsets, values, mask=pa.array(is_null))
