"""Predict missing locations and durations from the title and the schedule.

Both models are tables of counts and moments per unigram or bigram. They are trained with
aggregations and applied with joins, so neither has to fit on one machine.
"""

import logging
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.times import start_of_day, to_hours
from daybook.operators.activities import with_duration
from daybook.operators.joins import (
    lookup_join,
    null_safe_join,
    apply_bloom_filter,
    split_hot_keys,
)
from daybook.operators.quality import most_frequent
from daybook.operators.records import APPOINTMENTS, field_text, has_field
from daybook.sources.scratch import Staged, stage
from daybook.titles.corpus import partition_by_words, round_for_ranking
from daybook.titles.terms import (
    tokens_to_phrase,
    phrase_to_tokens,
    term_counts,
    with_tokens,
)

_log = logging.getLogger(__name__)

MAX_FEATURE_WORDS = 2

# Pseudo-count of activities used to shrink each feature's variance towards the overall variance.
PRIOR_ACTIVITIES = 3
# Features are weighted by their precision raised to this power, so the most precise one dominates.
PRECISION_POWER = 4
DEFAULT_HOURS = 1.0

_SAMPLE_KEY = ("schedule_id", "title")
# A feature's scope is the schedule it applies to, or null for a global feature.
_FEATURE_KEY = ("scope", "term")


@dataclass(frozen=True)
class Predictions:
    """Predicted rows, with model and baseline scores on held-out activities."""

    rows: DataFrame
    score: float | None
    baseline_score: float | None


def predict_locations(
    activities: DataFrame, stop_words: Collection[str], holdout_start: date
) -> Predictions:
    """Predict a location for activities that lack one and for held-out activities.

    Each term predicts a location, both globally and per schedule, and the most reliable prediction
    is used. Every schedule's most frequent location maps to one shared label, so patterns such as
    "desk work happens at one's own desk" generalize. The metric is exact-match accuracy; the
    baseline predicts the most frequent location for the same title and schedule.
    """
    is_training = _begins_before(holdout_start) & F.col("location").isNotNull()
    staged = _build_samples(
        activities.groupBy(
            *_SAMPLE_KEY, F.when(is_training, F.col("location")).alias("location")
        ).agg(
            F.count_if(is_training).alias("seen"),
            F.count_if(~is_training).alias("asked"),
        ),
        stop_words,
    )
    samples = staged.rows
    home_locations = _most_frequent_location(samples, "schedule_id").select(
        "schedule_id",
        F.col("location").alias("home"),
        F.expr("seen + asked").alias("load"),
    )
    with_home = lookup_join(
        samples,
        home_locations,
        ["schedule_id"],
        load="load",
        spread_by="case_id",
        how="left",
    )
    term_predictions = _predict_locations_from_terms(
        staged, with_home.withColumn("location", F.nullif("location", "home"))
    )
    baseline_samples = apply_bloom_filter(
        samples,
        samples.filter(_needs_prediction()),
        _SAMPLE_KEY,
        staged.measures["asked"],
    )
    baselines = _most_frequent_location(baseline_samples, *_SAMPLE_KEY).filter(
        _needs_prediction()
    )
    baselines = baselines.select(*_SAMPLE_KEY, F.col("location").alias("habit"))

    fallback = F.coalesce(
        "home", _most_frequent_location(samples).select("location").scalar()
    )
    predictions = (
        null_safe_join(
            with_home.filter(_needs_prediction()), baselines, _SAMPLE_KEY, "left"
        )
        .join(term_predictions, "case_id", "left")
        .select(
            *_SAMPLE_KEY,
            "asked",
            F.coalesce("place", fallback).alias("predicted_location"),
            F.coalesce("habit", fallback).alias("baseline"),
        )
    )
    to_predict = activities.filter(~is_training).withColumnRenamed(
        "location", "actual_location"
    )
    rows = lookup_join(
        to_predict, predictions, _SAMPLE_KEY, load="asked", spread_by="activity_id"
    ).select(
        "activity_id",
        "schedule_id",
        "actual_location",
        "predicted_location",
        "baseline",
    )

    def accuracy(prediction_col: str) -> Column:
        return F.avg((F.col(prediction_col) == F.col("actual_location")).cast("int"))

    return _score_predictions(
        rows, "accuracy", accuracy("predicted_location"), accuracy("baseline")
    )


def estimate_durations(
    activities: DataFrame,
    records: DataFrame,
    stop_words: Collection[str],
    holdout_start: date,
) -> Predictions:
    """Estimate durations in hours for raw appointments without an end and for held-out activities.

    The features are the title's terms and the schedule, each with the mean and variance of its
    log durations. The estimate is based on the precision-weighted average of those means. The
    metric is mean absolute error in hours; the baseline always predicts the median.
    """
    timed = with_duration(activities).filter(F.col("seconds") > 0)
    examples = timed.select(
        F.lit("activity").alias("source"),
        F.col("activity_id").alias("source_id"),
        *_SAMPLE_KEY,
        to_hours(F.col("seconds")).alias("actual_hours"),
        F.when(_begins_before(holdout_start), F.log(to_hours(F.col("seconds")))).alias(
            "log_hours"
        ),
    ).unionByName(_open_ended_appointments(records), allowMissingColumns=True)
    log_hours = F.col("log_hours")

    # Durations are whole minutes within a day, so the exact median needs little memory.
    training = examples.filter(log_hours.isNotNull())
    median, variance = training.agg(
        F.median("actual_hours"), F.var_pop(log_hours)
    ).first()
    median = median or DEFAULT_HOURS
    variance = max(variance or 0.0, 1e-6)

    staged = _build_samples(
        examples.groupBy(*_SAMPLE_KEY).agg(
            F.count(log_hours).alias("seen"),
            F.count_if(log_hours.isNull()).alias("asked"),
            F.sum(log_hours).alias("total"),
            F.sum(log_hours * log_hours).alias("squares"),
        ),
        stop_words,
    )
    samples = partition_by_words(staged, "case_id")
    estimates = samples.select(*_SAMPLE_KEY, "case_id", "asked").join(
        _estimate_hours(samples, variance), "case_id"
    )
    to_predict = examples.filter(log_hours.isNull())
    rows = lookup_join(
        to_predict,
        estimates,
        _SAMPLE_KEY,
        load="asked",
        spread_by="source_id",
        how="left",
    )
    predicted = F.coalesce("estimate", F.lit(median)).alias("predicted_hours")
    rows = rows.select("source", "source_id", "schedule_id", "actual_hours", predicted)

    def mae(prediction: Column) -> Column:
        return F.avg(F.abs(prediction - F.col("actual_hours")))

    return _score_predictions(
        rows, "error", mae(F.col("predicted_hours")), mae(F.lit(median))
    )


def _begins_before(day: date) -> Column:
    return F.col("begin_ts") < start_of_day(F.lit(day))


def _build_samples(counts: DataFrame, stop_words: Collection[str]) -> Staged:
    """Tokenize and assign IDs to groups of training (``seen``) and inference (``asked``) rows."""
    with_ids = counts.withColumn("case_id", F.monotonically_increasing_id())
    return stage(
        with_tokens(with_ids, stop_words),
        words=F.sum(F.array_size("tokens")),
        asked=F.count_if(_needs_prediction()),
    )


def _needs_prediction() -> Column:
    return F.col("asked") > 0


def _most_frequent_location(samples: DataFrame, *keys: str) -> DataFrame:
    """Return each key's top ``location``, its count (``hits``), and total ``seen`` and ``asked``."""
    totals = F.sum("seen").alias("seen"), F.sum("asked").alias("asked")
    top_location = most_frequent("location", "seen").alias("location"), F.max(
        "seen"
    ).alias("hits")
    per_location = samples.groupBy(*keys, "location").agg(*totals)
    return (
        per_location.groupBy(*keys)
        .agg(*top_location, *totals)
        .filter(F.col("hits") > 0)
    )


def _predict_locations_from_terms(staged: Staged, samples: DataFrame) -> DataFrame:
    """Predict each inference sample's ``place`` from its most reliable term.

    A null ``place`` means the schedule's most frequent location. Samples from schedules that are
    not hot keys are partitioned by schedule, so their per-schedule features need no further shuffle.
    """

    def repartition_samples(df: DataFrame, key: str) -> DataFrame:
        phrases = df.withColumn("phrase", tokens_to_phrase()).drop("tokens")
        partitioned = partition_by_words(staged, key, phrases)
        return partitioned.withColumn("tokens", phrase_to_tokens()).drop("phrase")

    samples = samples.drop("title", "home", "load")
    token_counts = staged.rows.groupBy("schedule_id").agg(
        F.sum(F.array_size("tokens")).alias("load")
    )
    cold_samples, hot_samples = split_hot_keys(
        samples, token_counts, "schedule_id", spread_by="case_id"
    )
    local_candidates = _best_locations_within_schedule(
        repartition_samples(cold_samples, "schedule_id")
    )

    scoped = hot_samples.withColumnRenamed("schedule_id", "scope")
    scoped = scoped.unionByName(samples.drop("schedule_id"), allowMissingColumns=True)
    # Co-locate identical titles so their features are partially aggregated before the shuffle.
    features = term_counts(repartition_samples(scoped, "phrase"), MAX_FEATURE_WORDS)
    feature_stats = _most_frequent_location(features, *_FEATURE_KEY).select(
        *_FEATURE_KEY, "asked", "location", _reliability()
    )
    joined_candidates = _lookup_feature_stats(features, feature_stats).select(
        *local_candidates.columns
    )
    best_location = most_frequent("location", "reliability").alias("place")
    return (
        joined_candidates.union(local_candidates).groupBy("case_id").agg(best_location)
    )


def _best_locations_within_schedule(samples: DataFrame) -> DataFrame:
    """Return each inference sample's best ``location`` and ``reliability`` within its schedule."""
    per_location = (
        term_counts(samples, MAX_FEATURE_WORDS)
        .groupBy("schedule_id", "term", "location")
        .agg(
            F.sum("seen").alias("seen"),
            F.collect_list(F.when(_needs_prediction(), F.col("case_id"))).alias(
                "askers"
            ),
        )
    )
    feature_stats = per_location.groupBy("schedule_id", "term").agg(
        most_frequent("location", "seen").alias("location"),
        F.max("seen").alias("hits"),
        F.sum("seen").alias("seen"),
        F.flatten(F.collect_list("askers")).alias("askers"),
    )
    best_location = most_frequent("location", "reliability").alias("location")
    return (
        feature_stats.filter(F.col("hits") > 0)
        .select(
            "schedule_id",
            F.explode("askers").alias("case_id"),
            "location",
            _reliability(),
        )
        .groupBy("schedule_id", "case_id")
        .agg(best_location, F.max("reliability").alias("reliability"))
        .drop("schedule_id")
    )


def _reliability() -> Column:
    return (F.col("hits") / (F.col("seen") + 1)).alias("reliability")


def _estimate_hours(samples: DataFrame, overall_variance: float) -> DataFrame:
    """Estimate hours for each inference sample with a term or schedule seen in training."""
    features = term_counts(samples, MAX_FEATURE_WORDS).unionByName(
        samples.withColumn("scope", F.col("schedule_id")), allowMissingColumns=True
    )
    count, total, sum_squares = map(F.sum, ("seen", "total", "squares"))
    mean = F.try_divide(total, count)
    scatter = F.greatest(sum_squares - total * mean, F.lit(0.0)) / overall_variance
    precision = (count - 1 + PRIOR_ACTIVITIES) / (scatter + PRIOR_ACTIVITIES)
    weight = precision**PRECISION_POWER * count / (count + PRIOR_ACTIVITIES)
    feature_stats = features.groupBy(*_FEATURE_KEY).agg(
        F.sum("asked").alias("asked"), mean.alias("mean"), weight.alias("weight")
    )
    estimate = F.exp(F.sum(F.col("weight") * F.col("mean")) / F.sum("weight"))
    known_features = _lookup_feature_stats(
        features, feature_stats.dropna(subset="mean")
    )
    return known_features.groupBy("case_id").agg(
        round_for_ranking(F.least(estimate, F.lit(24.0))).alias("estimate")
    )


def _lookup_feature_stats(features: DataFrame, feature_stats: DataFrame) -> DataFrame:
    """Join the training statistics to the features of each sample that needs a prediction."""
    to_predict = features.filter(_needs_prediction()).select("case_id", *_FEATURE_KEY)
    return lookup_join(
        to_predict,
        feature_stats.filter(_needs_prediction()),
        _FEATURE_KEY,
        load="asked",
        spread_by="case_id",
    )


def _open_ended_appointments(records: DataFrame) -> DataFrame:
    fields = F.col("fields")
    return (
        records.filter(F.col("record_class") == APPOINTMENTS.record)
        .filter(has_field(fields, APPOINTMENTS.begin))
        .filter(~has_field(fields, APPOINTMENTS.end))
        .select(
            F.lit("record").alias("source"),
            F.col("record_id").alias("source_id"),
            "schedule_id",
            field_text(fields, APPOINTMENTS.title).alias("title"),
        )
        .distinct()
    )


def _score_predictions(
    rows: DataFrame, metric_name: str, score: Column, baseline_score: Column
) -> Predictions:
    staged = stage(rows, score=score, baseline_score=baseline_score)
    result = Predictions(staged.rows.drop("baseline"), **staged.measures)
    _log.info(
        "held-out %s: %s, baseline %s", metric_name, result.score, result.baseline_score
    )
    return result
