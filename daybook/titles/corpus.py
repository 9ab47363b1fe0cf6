"""TF-IDF vectors of activity titles.

Each activity is a document, but identical titles are deduplicated and their count is kept in
``copies``. Even a title shared by a third of all activities is processed as a single row.
"""

from collections.abc import Collection
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.operators import joins
from daybook.operators.joins import (
    Lookup,
    lookup_join,
    salted_join,
    apply_bloom_filter,
    split_hot_keys,
)
from daybook.session import task_count
from daybook.sources.scratch import Staged, stage
from daybook.titles.terms import (
    tokens_to_phrase,
    term_counts,
    weighted_terms,
    with_tokens,
)
from daybook.titles.weighting import anchor_key, occurrence_weights, title_vectors

MIN_WORDS_PER_TASK = 10_000
# A task can sort or aggregate the terms of this many words without spilling.
MAX_WORDS_PER_TASK = 500_000

_TITLE_KEY = ("corpus_id", "title")
_ROW_OVERHEAD_BYTES = 40
_CHARACTERS_PER_WORD = 8


class Corpus:
    """Distinct activity titles with their terms and TF-IDF vectors.

    With ``per_schedule``, each schedule is a separate corpus identified by ``corpus_id``.
    A null title is an empty document. ``title_id`` is the title's minimum activity ID.
    """

    def __init__(
        self,
        activities: DataFrame,
        stop_words: Collection[str],
        per_schedule: bool = False,
    ):
        self.per_schedule = per_schedule
        self.activities = activities.withColumn(
            "corpus_id", F.col("schedule_id") if per_schedule else F.lit(0).cast("long")
        )
        titles = self.activities.groupBy(*_TITLE_KEY).agg(
            F.min("activity_id").alias("title_id"), F.count("*").alias("copies")
        )
        staged = stage(
            with_tokens(titles, stop_words),
            activities=F.sum("copies"),
            words=F.sum(F.array_size("tokens")),
            with_terms=F.zeroifnull(
                F.sum(F.when(F.array_size("tokens") > 0, F.col("copies")))
            ),
            text_bytes=F.zeroifnull(F.sum(F.octet_length("title"))),
            longest=F.zeroifnull(F.max(F.length("title"))),
        )
        self._staged = staged
        self.longest_title = staged.measures["longest"]
        self.activity_count = staged.measures["activities"] or 0
        self.with_terms = staged.measures["with_terms"]
        self.words = _words(staged)
        self.titles = staged.rows.select(*titles.columns)
        self.tokenized = partition_by_words(staged, "title_id")

    @cached_property
    def terms(self) -> DataFrame:
        """One row per title and distinct term, with its ``term_count``."""
        return term_counts(self.tokenized)

    @cached_property
    def frequencies(self) -> DataFrame:
        """The number of activities (``doc_freq``) and distinct titles containing each term."""
        return self.terms.groupBy("corpus_id", "term").agg(
            F.sum("copies").alias("doc_freq"), F.count("*").alias("title_count")
        )

    @cached_property
    def vectors(self) -> Staged:
        """Each title's unit vector, restricted to the components that affect dot products.

        These are the terms shared with other titles, rarest first: ``shared_ids`` holds their
        64-bit hashes, ``holders`` their title counts and ``shared_raw`` their weights before
        normalization by ``length``. ``own_raw`` is the largest weight of an unshared term. All are
        null for titles without terms.
        """
        return stage(
            title_vectors(self.phrases(), self.words),
            entries=F.sum(matrix_entry_count()),
        )

    def phrases(self, title_attrs: DataFrame | None = None) -> DataFrame:
        """Prepare titles for weighting, optionally joining ``title_attrs`` on ``title_id``."""
        titles = self._phrases
        if title_attrs is not None:
            titles = titles.join(title_attrs, "title_id", "left")
        return titles.withColumn("anchor", self._anchor)

    def attach_to(self, subset: Staged, title_attrs: DataFrame) -> DataFrame:
        """Like :meth:`attach` for a subset of activities. A Bloom filter reduces the shuffle."""
        titles = apply_bloom_filter(self.titles, subset.rows, _TITLE_KEY, subset.count)
        enriched_titles = titles.join(title_attrs, "title_id", "left")
        return self._join_by_title(subset.rows, enriched_titles, "activity_id").drop(
            "corpus_id"
        )

    def attach(self, title_attrs: DataFrame) -> DataFrame:
        """Join ``title_attrs``, a DataFrame keyed by ``title_id``, to the activities."""
        activities = self.activities
        enriched_titles = self.titles.join(title_attrs, "title_id", "left")
        if self._may_be_broadcast():
            joined = lookup_join(
                activities,
                enriched_titles,
                _TITLE_KEY,
                load="copies",
                spread_by="activity_id",
            )
            return joined.drop("corpus_id", "title_id", "copies")
        # Broadcast hot titles to avoid shuffling their activities, often half of all rows.
        is_hot = F.col("copies") > max(self.activity_count // joins.MAX_HOT_KEYS, 1)
        hot_titles = Lookup(enriched_titles.filter(is_hot), _TITLE_KEY, "copies")
        if hot_titles.is_small:
            unmatched_df = hot_titles.join(activities, "activity_id", "anti")
            joined = self._join_by_title(
                unmatched_df, enriched_titles, spread_by="activity_id"
            )
            joined = joined.unionByName(
                hot_titles.join(activities, "activity_id").select(*joined.columns)
            )
        else:
            joined = self._join_by_title(
                activities, enriched_titles, spread_by="activity_id"
            )
        return joined.drop("corpus_id")

    def weighted(self, *kept: str, title_attrs: DataFrame | None = None) -> DataFrame:
        """Return titles in the input format of :func:`weighted_terms`, plus the ``kept`` columns.

        These columns may also come from ``title_attrs``, a DataFrame keyed by ``title_id``.
        """
        return occurrence_weights(
            self.phrases(title_attrs), self.words, [*kept, "phrase"]
        )

    def with_weights(self, df: DataFrame, spread_by: str) -> DataFrame:
        """Add the columns :func:`weighted_terms` needs, joining on ``corpus_id`` and ``title``."""
        return self._join_by_title(
            df, self.weighted(*_TITLE_KEY).drop("is_shared"), spread_by
        )

    @cached_property
    def _anchor(self) -> Column:
        return anchor_key(self._staged.rows, self.words)

    @cached_property
    def _phrases(self) -> DataFrame:
        """Titles with their tokens concatenated into one string, which halves the shuffle size."""
        phrases = self._staged.rows.select(
            *self.titles.columns, tokens_to_phrase().alias("phrase")
        )
        return self._with_corpus_size(phrases)

    def _may_be_broadcast(self) -> bool:
        """Return False if titles clearly exceed broadcast limits, avoiding a write to size them."""
        row_count = self._staged.count
        estimated_bytes = (
            self._staged.measures["text_bytes"] + row_count * _ROW_OVERHEAD_BYTES
        )
        return (
            row_count <= joins.BROADCAST_MAX_ROWS
            and estimated_bytes <= joins.BROADCAST_MAX_BYTES
        )

    def _join_by_title(
        self, df: DataFrame, enriched_titles: DataFrame, spread_by: str
    ) -> DataFrame:
        key_counts = self.titles.withColumnRenamed("copies", "load")
        lookup_df = enriched_titles.drop("title_id", "copies")
        return salted_join(
            df, lookup_df, _TITLE_KEY, loads=key_counts, spread_by=spread_by
        )

    def _with_corpus_size(self, titles: DataFrame) -> DataFrame:
        if not self.per_schedule:
            return titles.withColumn("size", F.lit(self.activity_count))
        corpus_sizes = self.titles.groupBy("corpus_id").agg(
            F.sum("copies").alias("size")
        )
        return lookup_join(
            titles, corpus_sizes, ["corpus_id"], load="size", spread_by="title_id"
        )


def partition_by_words(
    titles: Staged, key: str, df: DataFrame | None = None
) -> DataFrame:
    """Repartition ``titles``, or a ``df`` with the same word count, by ``key``.

    The partition count is based on the ``words`` metric, since file size is a poor predictor of
    downstream work.
    """
    word_count = _words(titles)
    num_partitions = task_count(
        titles.rows.sparkSession, word_count, MIN_WORDS_PER_TASK, MAX_WORDS_PER_TASK
    )
    return (titles.rows if df is None else df).repartition(num_partitions, key)


def _words(titles: Staged) -> int:
    return titles.count + (titles.measures["words"] or 0)


def idf(doc_freq: Column, corpus_size: Column | int) -> Column:
    """Return the smoothed inverse document frequency, which is always at least 1."""
    return F.log((1.0 + corpus_size) / (1 + doc_freq)) + 1


def matrix_entry_count() -> Column:
    """Count a :attr:`Corpus.vectors` row's entries: one per shared term, plus one for the rest."""
    return F.coalesce(F.array_size("shared_ids"), F.lit(0)) + 1


def shared_weights() -> Column:
    """Return the shared-term weights of a :attr:`Corpus.vectors` row, divided by its L2 norm."""
    return F.transform("shared_raw", lambda raw_weight: raw_weight / F.col("length"))


def title_vocabulary(activities: DataFrame, stop_words: Collection[str]) -> DataFrame:
    """Return every term with its document frequency and IDF, without frequency filtering."""
    corpus = Corpus(activities, stop_words)
    return corpus.frequencies.select(
        "term", "doc_freq", idf(F.col("doc_freq"), corpus.activity_count).alias("idf")
    )


def title_tfidf(activities: DataFrame, stop_words: Collection[str]) -> DataFrame:
    """Return L2-normalized TF-IDF weights, with one row per activity and term."""
    corpus = Corpus(activities, stop_words)
    weights = weighted_terms(
        corpus.with_weights(corpus.activities, spread_by="activity_id")
    )
    return weights.select("activity_id", "term", "weight")


def top_terms_by_schedule(
    activities: DataFrame, stop_words: Collection[str], limit: int = 10
) -> DataFrame:
    """Return each schedule's top terms by total TF-IDF weight across its activities."""
    corpus = Corpus(activities, stop_words)
    title_counts = corpus.activities.groupBy("corpus_id", "title", "schedule_id").agg(
        F.count("*").alias("uses")
    )
    word_counts = activities.groupBy("schedule_id").agg(
        (F.sum(F.length("title")) / _CHARACTERS_PER_WORD).cast("long").alias("load")
    )
    word_counts = stage(word_counts, words=F.sum("load"))
    weighted_df = corpus.with_weights(title_counts, spread_by="schedule_id").drop(
        *_TITLE_KEY
    )
    cold_df, hot_df = split_hot_keys(
        weighted_df, word_counts.rows, "schedule_id", spread_by="phrase"
    )

    def score_terms(titles: DataFrame) -> DataFrame:
        return (
            weighted_terms(titles)
            .groupBy("schedule_id", "term")
            .agg(
                round_for_ranking(F.sum(F.col("weight") * F.col("uses"))).alias(
                    "score"
                ),
                F.sum("uses").alias("activity_count"),
            )
        )

    # Repartition non-skewed schedules before exploding their titles to avoid shuffling terms.
    partitioned_df = partition_by_words(word_counts, "schedule_id", cold_df)
    return _top_terms(score_terms(partitioned_df), limit).union(
        _top_terms(score_terms(hot_df), limit)
    )


def _top_terms(scores: DataFrame, limit: int) -> DataFrame:
    rank_window = Window.partitionBy("schedule_id").orderBy(F.desc("score"), "term")
    # Spark also applies the rank limit before the shuffle, so hot schedules do not cause skew.
    return (
        scores.withColumn("term_rank", F.row_number().over(rank_window))
        .filter(F.col("term_rank") <= limit)
        .select("schedule_id", "term_rank", "term", "score", "activity_count")
    )


def round_for_ranking(value: Column) -> Column:
    """Round a sum before ranking so that floating-point summation order does not break ties."""
    return F.rint(value * 1e6) / 1e6
