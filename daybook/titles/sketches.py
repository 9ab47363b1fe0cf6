"""Vocabulary statistics computed in fixed memory, without shuffling the terms themselves."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.times import start_of_month
from daybook.sources.scratch import stage
from daybook.titles.corpus import Corpus
from daybook.titles.terms import term_occurrences, with_tokens

# 2 ** 14 registers give a HyperLogLog sketch a standard error below one percent.
SKETCH_BITS = 14
TERM_BUCKETS = 2**16


def distinct_by_month(activities: DataFrame, stop_words: Collection[str]) -> DataFrame:
    """Estimate distinct titles, locations and terms per month, and cumulative distinct terms."""
    with_month = activities.withColumn("month_start", start_of_month(F.col("begin_ts")))
    monthly_counts = with_month.groupBy("month_start").agg(
        F.count("*").alias("activity_count"),
        F.hll_sketch_estimate(_hll_sketch("title")).alias("distinct_titles"),
        F.hll_sketch_estimate(_hll_sketch("location")).alias("distinct_locations"),
    )
    term_sketches = (
        term_occurrences(with_tokens(with_month, stop_words))
        .groupBy("month_start")
        .agg(_hll_sketch("term").alias("terms"))
    )
    months = stage(
        monthly_counts.join(term_sketches, "month_start", "left"),
        last=F.max("month_start"),
    )
    remaining_months = F.sequence(
        "month_start",
        F.lit(months.measures["last"]).cast("date"),
        F.expr("INTERVAL 1 MONTH"),
    )
    cumulative_terms = (
        months.rows.select(F.explode(remaining_months).alias("month_start"), "terms")
        .groupBy("month_start")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("terms")).alias("terms_to_date"))
    )
    return months.rows.join(cumulative_terms, "month_start").select(
        *monthly_counts.columns,
        F.zeroifnull(F.hll_sketch_estimate("terms")).alias("distinct_terms"),
        "terms_to_date",
    )


def frequent_terms(
    activities: DataFrame, stop_words: Collection[str], min_support: float = 0.005
) -> DataFrame:
    """Return the terms that occur in at least a ``min_support`` fraction of the activities.

    The first pass counts into a fixed number of hash buckets, which can only overestimate a term's
    frequency. The second counts only the terms in frequent buckets, so there are no false negatives
    and the counts are exact.
    """
    corpus = Corpus(activities, stop_words)
    is_frequent = (
        F.col("approx_doc_freq") / max(corpus.activity_count, 1) >= min_support
    )
    frequency = F.sum("copies").alias("approx_doc_freq")
    occurrences = term_occurrences(corpus.tokenized).withColumn(
        "bucket", F.pmod(F.xxhash64("term"), TERM_BUCKETS)
    )
    frequent_buckets = (
        occurrences.groupBy("bucket")
        .agg(frequency)
        .filter(is_frequent)
        .select("bucket")
    )
    # Safe to broadcast: there are at most TERM_BUCKETS frequent buckets.
    return (
        occurrences.join(F.broadcast(frequent_buckets), "bucket", "left_semi")
        .select("title_id", "copies", "term")
        .distinct()
        .groupBy("term")
        .agg(frequency)
        .filter(is_frequent)
    )


def _hll_sketch(column: str) -> Column:
    """Build an HLL sketch of a column, hashing values first because sketches skip empty strings."""
    return F.hll_sketch_agg(
        F.when(F.col(column).isNotNull(), F.xxhash64(column)), SKETCH_BITS
    )
