"""Split whole titles into terms: n-grams of one or more adjacent words.

Stop words are removed first, so a term can span both stop words and punctuation.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.words import remove_stop_words, tokenize

MAX_TERM_WORDS = 4

_TEXT_COLUMNS = ("title", "tokens", "repeats_a_word")


def with_tokens(titles: DataFrame, stop_words: Collection[str]) -> DataFrame:
    """Add the ``tokens`` of each ``title`` and a ``repeats_a_word`` flag."""
    tokens = remove_stop_words(tokenize(F.col("title")), stop_words)
    # Explode a single-element array so that predicate pushdown cannot duplicate the tokenization.
    return titles.withColumn("tokens", F.explode(F.array(tokens))).withColumn(
        "repeats_a_word",
        F.array_size(F.array_distinct("tokens")) < F.array_size("tokens"),
    )


def tokens_to_phrase() -> Column:
    """Join ``tokens`` with spaces."""
    return F.array_join("tokens", " ")


def phrase_to_tokens() -> Column:
    """Split ``phrase`` into tokens, returning null if it is empty."""
    return F.split(F.nullif("phrase", F.lit("")), " ")


def term_occurrences(
    tokenized: DataFrame, max_words: int = MAX_TERM_WORDS
) -> DataFrame:
    """Explode each tokenized title into one row per occurrence of a ``term`` of ``n`` words."""
    return _explode_ngrams(tokenized, max_words).drop("start", *_TEXT_COLUMNS)


def weighted_terms(weighted: DataFrame) -> DataFrame:
    """Explode each ``phrase`` into one row per distinct ``term``, with its ``weight``.

    ``raw`` holds one unnormalized weight per occurrence, ordered by n-gram size and then by start
    position, with 0 for repeats. ``weight`` is that value divided by the vector norm, ``length``.
    """
    tokenized = weighted.withColumn("tokens", phrase_to_tokens())
    previous_n = F.col("n") - 1
    offset = previous_n * F.array_size("tokens") - F.shiftright(
        previous_n * (previous_n - 1), 1
    )
    array_columns = [name for name in ("raw", "is_shared") if name in weighted.columns]
    return (
        _explode_ngrams(tokenized, MAX_TERM_WORDS)
        .withColumns(
            {
                name: F.element_at(name, offset + F.col("start"))
                for name in array_columns
            }
        )
        .filter(F.col("raw") > 0)
        .withColumn("weight", F.col("raw") / F.col("length"))
        .drop("phrase", "tokens", "raw", "length", "n", "start")
    )


def sums_by_term(weighted: DataFrame, *keys: str, **values: Column) -> DataFrame:
    """Sum ``values`` over :func:`weighted_terms`, grouped by ``keys`` and term.

    Most terms occur in only one title. They need no aggregation, so they bypass the shuffle.
    """
    terms = weighted_terms(weighted).withColumns(values)
    sums = (F.sum(name).alias(name) for name in values)
    shared = terms.filter("is_shared").groupBy(*keys, "term").agg(*sums)
    return shared.union(terms.filter(~F.col("is_shared")).select(*shared.columns))


def _explode_ngrams(tokenized: DataFrame, max_words: int) -> DataFrame:
    num_tokens = F.array_size("tokens")
    ngram_sizes = F.when(
        num_tokens > 0, F.sequence(F.lit(1), F.least(num_tokens, F.lit(max_words)))
    )
    return (
        tokenized.withColumn("n", F.explode(ngram_sizes))
        .withColumn(
            "start", F.explode(F.sequence(F.lit(1), num_tokens - F.col("n") + 1))
        )
        .withColumn("term", F.concat_ws(" ", F.slice("tokens", "start", "n")))
    )


def term_counts(tokenized: DataFrame, max_words: int = MAX_TERM_WORDS) -> DataFrame:
    """Explode each tokenized title into one row per distinct term, with its ``term_count``.

    The other columns must uniquely identify the row. Only the few titles with a repeated word can
    have a repeated term, so the terms of all other titles are neither aggregated nor shuffled.
    """
    has_repeats = F.col("repeats_a_word")
    unique_terms = term_occurrences(tokenized.filter(~has_repeats), max_words)
    terms_to_count = term_occurrences(tokenized.filter(has_repeats), max_words)
    return unique_terms.withColumn("term_count", F.lit(1).cast("long")).union(
        terms_to_count.groupBy(*terms_to_count.columns).count()
    )


def title_ngrams(activities: DataFrame, stop_words: Collection[str]) -> DataFrame:
    """Return the n-grams of each activity's title with their counts."""
    tokenized = with_tokens(activities.select("activity_id", "title"), stop_words)
    return term_counts(tokenized).select("activity_id", "term", "n", "term_count")
