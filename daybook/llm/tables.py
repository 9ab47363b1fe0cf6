"""Schemas and reader for the corpus tables, each stored as ``<name>.parquet`` in one directory."""

from pyspark.sql import DataFrame, SparkSession

from daybook.llm.batches import configure_arrow_batch_size
from daybook.sources.tables import read_parquet

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "pages": "page_id BIGINT, url STRING, html STRING",
    "benchmark": "item_id BIGINT, text STRING",
    "conversations": "conv_id BIGINT, turn BIGINT, role STRING, text STRING",
    "embeddings": "vec_id BIGINT, embedding ARRAY<DOUBLE>",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
}


def read_corpus(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read a corpus table and configure the session's Arrow batch size for long texts.

    If ``spread`` is set, small tables are repartitioned to use all cores.
    """
    configure_arrow_batch_size(spark)
    return read_parquet(spark, f"{data_dir}/{name}.parquet", SCHEMAS[name], spread)
