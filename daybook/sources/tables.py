"""Readers for a folder of input tables, each stored as ``<name>.parquet``."""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession

from daybook import schemas
from daybook.sources.files import Folder

MAX_STOP_WORDS = 100_000
SMALL_BYTES_PER_CORE = 8 * 1024 * 1024


def read_table(
    spark: SparkSession, folder: str, name: str, spread: bool = False
) -> DataFrame:
    """Read an input table with its declared schema; see :func:`read_parquet`."""
    return read_parquet(
        spark, f"{folder}/{name}.parquet", schemas.INPUT_TABLES[name], spread
    )


def read_parquet(
    spark: SparkSession, path: str, schema: str, spread: bool = False
) -> DataFrame:
    """Read Parquet files with the given schema.

    Set ``spread`` before expensive per-row work: a table too small to provide one input split
    per core is then repartitioned evenly. Large tables are never shuffled.
    """
    df = spark.read.schema(schema).parquet(path)
    cores = spark.sparkContext.defaultParallelism
    if spread and Folder(spark, path).size() < cores * SMALL_BYTES_PER_CORE:
        return df.repartition(cores)
    return df


def read_stop_words(spark: SparkSession, folder: str) -> frozenset[str]:
    """Read the stop words, enforcing a size limit because they are embedded in query plans."""
    rows = read_table(spark, folder, "stop_words").take(MAX_STOP_WORDS + 1)
    if len(rows) > MAX_STOP_WORDS:
        raise ValueError(f"a stop list may have at most {MAX_STOP_WORDS} entries")
    return frozenset(row.word for row in rows)


def default_stop_words(language: str = "portuguese") -> frozenset[str]:
    """Return Spark's built-in stop words, for use when no custom list is provided."""
    return frozenset(StopWordsRemover.loadDefaultStopWords(language))
