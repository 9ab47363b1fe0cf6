"""Tests for URL filtering rules and character n-gram models. All URLs are synthetic."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from daybook.llm import queries
from daybook.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    _calibrate,
    classify_urls,
    fit_classifier,
)
from daybook.llm.url_models import NUM_SYMBOLS, fit_models, mean_log_likelihood_ratios
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    random_text,
    with_colliding_columns,
)
from tests.support import assert_same_rows, collect_dicts, make_df, read_table_rows

LABELLED_URL_SCHEMA = "url STRING, rejected BOOLEAN"


def synthetic_urls(seed, count):
    rng = random.Random(seed)
    topics = {
        True: "casino pills win-big free-bonus",
        False: "news library science recipes",
    }
    for index in range(count):
        rejected = index % 4 == 0
        site, page = rng.choices(topics[rejected].split(), k=2)
        yield f"https://{site}{random_text(rng.random(), 1)}.example/{page}/{index}", rejected


def reference_log_likelihood(url, training_urls, order):
    def extract_ngrams(text):
        padded = "$" * order + text + "$"
        return [(padded[i - order : i], padded[i]) for i in range(order, len(padded))]

    counts_by_context = defaultdict(Counter)
    for context, symbol in (
        ngram for text in training_urls for ngram in extract_ngrams(text)
    ):
        for length in range(order + 1):
            counts_by_context[context[order - length :]][symbol] += 1
    total = 0
    for context, symbol in extract_ngrams(url):
        probability = 1 / NUM_SYMBOLS
        for length in range(order + 1):
            counts = counts_by_context[context[order - length :]]
            if counts:
                backoff_weight = 2 * len(counts)
                probability = (counts[symbol] + backoff_weight * probability) / (
                    counts.total() + backoff_weight
                )
        total += math.log(probability)
    return total / (len(url) + 1)


def test_scores_match_reference_model(spark):
    training_rows = list(synthetic_urls(0, 60))
    urls = ["", *(url for url, _ in synthetic_urls(1, 8))]
    models = fit_models(make_df(spark, training_rows, LABELLED_URL_SCHEMA), order=3)
    urls_by_class = [
        [url for url, rejected in training_rows if rejected == label]
        for label in (False, True)
    ]
    likelihoods = [
        [reference_log_likelihood(url, class_urls, 3) for class_urls in urls_by_class]
        for url in urls
    ]
    expected = [rejected - accepted for accepted, rejected in likelihoods]
    assert mean_log_likelihood_ratios(
        pa.array(urls), *models, smoothing=2
    ).tolist() == pytest.approx(expected)


def test_rare_context_is_retained_in_large_corpus(spark):
    rare_url = "https://zqxj.example/"
    accepted_urls = ["https://news.example/"]
    rejected_urls = ["https://casino.example/"] * 2_000 + [rare_url]
    training_rows = [(url, False) for url in accepted_urls] + [
        (url, True) for url in rejected_urls
    ]
    models = fit_models(make_df(spark, training_rows, LABELLED_URL_SCHEMA), order=3)
    expected = reference_log_likelihood(
        rare_url, rejected_urls, 3
    ) - reference_log_likelihood(rare_url, accepted_urls, 3)
    assert mean_log_likelihood_ratios(
        pa.array([rare_url]), *models, smoothing=2
    ).tolist() == pytest.approx([expected])


def test_classifies_unseen_urls_with_probabilities_calibrated_to_label_noise(spark):
    rng = random.Random(0)
    balanced_rows = [
        row for index, row in enumerate(synthetic_urls(0, 12_000)) if index % 4 < 2
    ]
    noisy_rows = [
        (url, rejected != (rng.random() < 0.1)) for url, rejected in balanced_rows
    ]
    classifier = fit_classifier(make_df(spark, noisy_rows, LABELLED_URL_SCHEMA))
    classified = collect_dicts(
        classify_urls(
            make_df(spark, synthetic_urls(1, 400), LABELLED_URL_SCHEMA), [], classifier
        )
    )
    assert (
        sum((row["verdict"] == BLOCK) == row["rejected"] for row in classified) >= 390
    )
    probabilities = [row["block_probability"] for row in classified if row["rejected"]]
    assert sum(probabilities) / len(probabilities) == pytest.approx(0.9, abs=0.06)


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "http://A.Example.COM/en/x?q=/#f",
            "a.example.com",
            "/en/x",
            "example.com/en/",
        ),
        (
            "http://m.www.example.com/en/",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/"),
        ("http://example.com?/en/", "example.com", "", None),
        ("http://example.com:80/en/", "example.com:80", "/en/", None),
        ("x://É.net/fr/\n://b.com/", "É.net", "/fr/\n://b.com/", "net/fr/"),
        ("://net/es/" + "a" * 600_000, "net", "/es/" + "a" * 600_000, "net/es/"),
        ("example.com/en/", "", "", None),
        ("", "", "", None),
        *[(None, "", "", None)] * 2,
    ]
    pages_df = with_colliding_columns(
        make_df(spark, [case[:1] for case in cases], "url STRING")
    )
    classified = collect_dicts(classify_urls(pages_df, queries.URL_RULES))
    assert_same_rows(
        [(row["url"], row["host"], row["path"], row["rule"]) for row in classified],
        cases,
    )
    verdicts_by_rule = {
        rule.host + rule.path: {rule.verdict} for rule in queries.URL_RULES
    }
    assert all(
        row["verdict"] in verdicts_by_rule.get(row["rule"], {ALLOW, BLOCK})
        for row in classified
    )
    assert_colliding_columns_preserved(classified)


def test_first_rule_takes_precedence_when_lengths_tie(spark):
    pages_df = make_df(spark, [("https://ab.example/x/y/z",)], "url STRING")
    rules = [Rule(ALLOW, "ab.example", "/"), Rule(BLOCK, "example", "/x/y")]
    classifier = fit_classifier(make_df(spark, [], LABELLED_URL_SCHEMA))
    for ordered_rules in (rules, rules[::-1]):
        assert (
            collect_dicts(classify_urls(pages_df, ordered_rules, classifier))[0][
                "verdict"
            ]
            == ordered_rules[0].verdict
        )


def test_calibration_matches_grid_search():
    scores = [-1.0, -0.2, 0.1, 0.9]
    accepted = [40, 25, 10, 1]
    rejected = [1, 3, 6, 10]
    label_smoothing = 1 / (sum(rejected) + 2)

    def loss(slope, intercept):
        total = 0
        for counts, target in (
            (accepted, label_smoothing),
            (rejected, 1 - label_smoothing),
        ):
            for score, count in zip(scores, counts):
                p = 1 / (1 + math.exp(-slope * score - intercept))
                cross_entropy = -target * math.log(p) - (1 - target) * math.log(1 - p)
                total += cross_entropy * count / sum(counts)
        return total, slope, intercept

    best = min(loss(a / 20, b / 20) for a in range(120) for b in range(-40, 40))
    fitted = _calibrate(*map(np.array, (scores, accepted, rejected)))
    assert fitted[0] <= best[0] and fitted == pytest.approx(best, abs=0.05)


def test_only_rules_block_with_fewer_than_two_classes(spark):
    pages_df = make_df(spark, synthetic_urls(0, 20), LABELLED_URL_SCHEMA)
    classified = collect_dicts(
        classify_urls(pages_df, [Rule(BLOCK, "example", "/news/")])
    )
    assert {(row["rule"], row["verdict"]) for row in classified} == {
        ("example/news/", BLOCK),
        (None, ALLOW),
    }
    assert not collect_dicts(classify_urls(pages_df.limit(0), queries.URL_RULES))


def test_predictions_agree_with_rule_based_training_labels(spark, sample_dir):
    classified = collect_dicts(queries.url_verdicts(spark, sample_dir))
    assert len(classified) == len(read_table_rows(sample_dir, "pages"))
    rule_matches = [row for row in classified if row["rule"]]
    agreements = [
        (row["block_probability"] > 0.5) == (row["verdict"] == BLOCK)
        for row in rule_matches
    ]
    assert sum(agreements) >= 0.9 * len(rule_matches)
