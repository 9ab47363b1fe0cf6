"""Filter URLs with allow/block rules, falling back to a classifier trained on rule-labelled URLs.

One character model is trained on allowed URLs and another on blocked URLs. A URL's score is the
per-character log-likelihood ratio. 20% of the labelled URLs are held out to calibrate the score
into a probability using Platt scaling (Platt, 1999) with balanced class weights, and to select
the smoothing value with the lowest log loss.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm.columns import lower_ascii, unique_column_name
from daybook.llm.url_models import ORDER, BroadcastModels, JoinedModels, fit_models
from daybook.sources.scratch import stage

ALLOW, BLOCK = "allow", "block"
# Rules are inlined into the query plan, so their number is capped.
MAX_RULES = 1_000
# Ranges from plain Witten-Bell to smoothing strong enough to mostly ignore random URL segments.
SMOOTHING_CANDIDATES = (1.0, 8.0, 64.0)
# Decimal places for binning holdout scores. Smoothing bounds the scores and thus the bin count.
_SCORE_DIGITS = 2


class Rule(NamedTuple):
    """An allow/block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"


class UrlClassifier(NamedTuple):
    """Both character models, their smoothing, and a linear map from score to block log-odds."""

    models: BroadcastModels | JoinedModels
    smoothing: float = 1.0
    slope: float = 1.0
    intercept: float = 0.0

    def with_score(self, df: DataFrame, url: Column, output_col: str) -> DataFrame:
        """Add a score column, positive for URLs more like the blocked class.

        Null URLs are treated as empty strings.
        """
        scored_df = self.models.with_scores(df, url, [self.smoothing], output_col)
        return scored_df.withColumn(output_col, F.col(output_col)[0])


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    classifier: UrlClassifier | None = None,
    block_threshold: float = 0.5,
    url_col: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``score``, ``block_probability`` and ``verdict`` columns.

    The longest matching rule applies, with ties going to the first listed. A URL that matches no
    rule is blocked if its probability exceeds ``block_threshold``. If ``classifier`` is omitted,
    one is trained on the URLs in ``pages`` that match a rule. URLs that are null or lack ``://``
    get an empty host and path and fall back to the classifier. URLs are never truncated,
    duplicate rows are preserved, and empty input produces empty output.
    """
    url = F.col(url_col)
    if classifier is None:
        labelled_df = _with_matching_rule(
            pages.select(url.alias("url")), F.col("url"), rules
        )
        classifier = fit_classifier(
            labelled_df.withColumn("rejected", F.col("rule.verdict") == BLOCK)
        )
    score_col = unique_column_name(pages, "score")
    scored_df = classifier.with_score(pages, url, score_col)
    probability = 1 / (
        1 + F.exp(-classifier.slope * F.col(score_col) - classifier.intercept)
    )
    prediction = F.when(probability > block_threshold, BLOCK).otherwise(ALLOW)
    output_cols = {
        "rule": F.concat("rule.host", "rule.path"),
        "score": F.col(score_col),
        "block_probability": probability,
        "verdict": F.coalesce("rule.verdict", prediction),
    }
    return (
        _with_matching_rule(scored_df, url, rules)
        .withColumns(output_cols)
        .drop(score_col)
    )


def fit_classifier(labelled_df: DataFrame, order: int = ORDER) -> UrlClassifier:
    """Train a classifier on the distinct, non-null ``(url, rejected)`` pairs.

    If the training set lacks either class, every probability is 0.5. Otherwise, if the holdout
    set lacks either class, the uncalibrated score is used as the log-odds.
    """
    is_holdout = F.pmod(F.xxhash64("url"), F.lit(5)) == 0
    is_rejected = F.col("rejected")
    examples = stage(labelled_df.select("url", "rejected").dropna().distinct())
    classifier = UrlClassifier(fit_models(examples.rows.filter(~is_holdout), order))
    candidates = [
        classifier._replace(smoothing=smoothing) for smoothing in SMOOTHING_CANDIDATES
    ]
    holdout_df = examples.rows.filter(is_holdout)
    histogram = (
        classifier.models.with_scores(
            holdout_df, F.col("url"), SMOOTHING_CANDIDATES, "scores"
        )
        .select("rejected", F.posexplode("scores").alias("candidate", "score"))
        .groupBy("candidate", F.round("score", _SCORE_DIGITS))
        .agg(F.count_if(~is_rejected), F.count_if(is_rejected))
        .collect()
    )
    examples.discard()
    if not classifier.models.has_both_classes:
        return classifier._replace(slope=0.0)
    bins = np.array(sorted(histogram)).reshape(-1, 4)
    if not bins[:, 2:].any(axis=0).all():
        return classifier
    fits = [
        _calibrate(*bins[bins[:, 0] == index, 1:].T) for index in range(len(candidates))
    ]
    (_, slope, intercept), best = min(zip(fits, candidates), key=lambda fit: fit[0])
    return best._replace(slope=slope, intercept=intercept)


def _with_matching_rule(df: DataFrame, url: Column, rules: Sequence[Rule]) -> DataFrame:
    """Add ``host``, ``path`` and a ``rule`` struct holding the longest matching rule."""
    if len(rules) > MAX_RULES or any(
        rule.verdict not in (ALLOW, BLOCK) for rule in rules
    ):
        raise ValueError(
            f"there may be {MAX_RULES} rules, each to {ALLOW} or to {BLOCK}"
        )
    sorted_rules = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    rules_array = F.array(
        *(
            F.struct(*map(F.lit, rule._replace(host=rule.host.lower())))
            for rule in sorted_rules
        )
    ).cast("ARRAY<STRUCT<verdict: STRING, host: STRING, path: STRING>>")

    def extract_part(group: int) -> Column:
        return F.coalesce(
            F.regexp_extract(url, "://([^/?#]*)([^?#]*)", group), F.lit("")
        )

    def matches_rule(rule: Column) -> Column:
        dotted_host, dotted_rule = (
            F.concat(F.lit("."), host) for host in ("host", rule["host"])
        )
        return dotted_host.endswith(dotted_rule) & F.col("path").startswith(
            rule["path"]
        )

    parsed_df = df.withColumns(
        {"host": lower_ascii(extract_part(1)), "path": extract_part(2)}
    )
    return parsed_df.withColumn("rule", F.get(F.filter(rules_array, matches_rule), 0))


def _calibrate(
    scores: np.ndarray, accepted: np.ndarray, rejected: np.ndarray
) -> list[float]:
    """Fit a logistic regression to per-score class counts using Newton's method.

    Returns ``[loss, slope, intercept]``. Label smoothing keeps the slope finite when the classes
    are perfectly separable.
    """
    label_smoothing = 1 / (min(accepted.sum(), rejected.sum()) + 2)
    accepted = accepted / accepted.sum()
    rejected = rejected / rejected.sum()
    weights = accepted + rejected
    targets = rejected * (1 - label_smoothing) + accepted * label_smoothing
    design = np.column_stack((scores, np.ones(len(scores))))
    coefs = np.zeros(2)

    def loss(candidate: np.ndarray) -> float:
        return (
            weights @ np.logaddexp(0, design @ candidate) - targets @ design @ candidate
        )

    while True:
        predicted = 0.5 + 0.5 * np.tanh(design @ coefs / 2)
        hessian = design.T * (weights * predicted * (1 - predicted)) @ design
        step = np.linalg.lstsq(hessian, design.T @ (targets - weights * predicted))[0]
        while loss(coefs + step) > loss(coefs):
            step /= 2
        if loss(coefs) - loss(coefs + step) < 1e-12:
            return [loss(coefs), *coefs.tolist()]
        coefs += step
