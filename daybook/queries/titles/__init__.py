"""Text analysis of titles: terms, similarity maps, nearest neighbours, clusters and predictions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.times import start_of_day
from daybook.queries import HELD_OUT_FROM
from daybook.sources.scratch import create_scratch_folder
from daybook.sources.tables import read_stop_words, read_table
from daybook.titles import (
    contacts,
    corpus,
    prediction,
    similarity,
    sketches,
    terms,
)


def title_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract n-grams of one to four words from every title."""
    return terms.title_ngrams(*_read_inputs(spark, data_dir, spread=True))


def title_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every term with its document frequency and IDF."""
    return corpus.title_vocabulary(*_read_inputs(spark, data_dir))


def title_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unit-length TF-IDF vector of every activity."""
    return corpus.title_tfidf(*_read_inputs(spark, data_dir))


def top_terms_by_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most characteristic terms for each schedule."""
    return corpus.top_terms_by_schedule(*_read_inputs(spark, data_dir))


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find terms that occur in at least 0.5% of activities, without counting every term."""
    return sketches.frequent_terms(*_read_inputs(spark, data_dir))


def approx_distinct_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct titles, locations and terms per month, along with vocabulary growth."""
    return sketches.distinct_by_month(*_read_inputs(spark, data_dir, spread=True))


def similar_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five most similar other titles for each distinct title."""
    return similarity.similar_titles(*_read_inputs(spark, data_dir))


def similar_title_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs of highly similar titles."""
    return similarity.similar_title_pairs(*_read_inputs(spark, data_dir))


def approx_similar_title_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nearly all highly similar title pairs, avoiding all-pairs comparison in large groups."""
    return similarity.approx_similar_title_pairs(*_read_inputs(spark, data_dir))


def title_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group highly similar titles into connected components, with the time spent on each."""
    return similarity.title_families(*_read_inputs(spark, data_dir))


def time_by_contact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate meetings and hours per schedule for each person or organisation named in titles."""
    return contacts.time_by_contact(read_table(spark, data_dir, "activities"))


def predict_location(
    spark: SparkSession, data_dir: str, split_date: date = HELD_OUT_FROM
) -> DataFrame:
    """Predict locations for activities that lack one and for those on or after ``split_date``."""
    return prediction.predict_locations(*_read_inputs(spark, data_dir), split_date).rows


def estimate_missing_durations(
    spark: SparkSession, data_dir: str, split_date: date = HELD_OUT_FROM
) -> DataFrame:
    """Estimate hours for raw appointments with no end time and activities from ``split_date`` on."""
    activities, stop_words = _read_inputs(spark, data_dir)
    records = read_table(spark, data_dir, "scraped_records")
    return prediction.estimate_durations(
        activities, records, stop_words, split_date
    ).rows


def _read_inputs(
    spark: SparkSession, data_dir: str, spread: bool = False
) -> tuple[DataFrame, frozenset[str]]:
    return read_table(spark, data_dir, "activities", spread), read_stop_words(
        spark, data_dir
    )
