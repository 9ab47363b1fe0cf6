"""Column helpers for annotating DataFrames with arbitrary schemas."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.sources.scratch import stage_result

_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

RANGES_SCHEMA = "ARRAY<STRUCT<start: INT, stop: INT>>"


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with one or more underscores to avoid colliding with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a top-level column."""
    temp_col = unique_column_name(df, "fields")
    df = df.withColumn(temp_col, struct)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def document_key(doc_id: Column | str, text: Column | str) -> Column:
    """Build a non-null join key from the ID and text hash that sorts by ID, nulls last."""
    return F.named_struct(
        F.lit("unnamed"),
        F.isnull(doc_id),
        F.lit("id"),
        doc_id,
        F.lit("hash"),
        F.xxhash64(text),
    )


def with_document_results(
    docs: DataFrame,
    join_key: Column,
    compute_results: Callable[[], DataFrame],
    derive_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left-join per-document results to ``docs`` and add the columns derived from them.

    ``compute_results`` returns at most one row per ``doc``, which holds the ``join_key`` value.
    ``derive_columns`` receives that row as a struct, or null for an unmatched document. Results
    are materialized first so that Spark can split join partitions skewed by heavily duplicated
    rows. They grow with the corpus and are therefore never broadcast.
    """
    results = stage_result(compute_results)
    key_col = unique_column_name(docs, "doc")
    result_col = unique_column_name(docs, "found")
    packed = results.select(
        F.col("doc").alias(key_col), F.struct("*").alias(result_col)
    )
    joined = docs.withColumn(key_col, join_key).join(
        packed.hint("merge"), key_col, "left"
    )
    return joined.withColumns(dict(derive_columns(F.col(result_col)))).drop(
        key_col, result_col
    )


def remove_ranges(items: Column, ranges: Column) -> Column:
    """Remove ``[start, stop)`` index ranges from an array. Starts and stops must be ascending."""

    def concat_gaps(array: Column) -> Column:
        starts = F.array_prepend(ranges["stop"], 0)
        stops = F.array_append(ranges["start"], F.size(array))
        gaps = F.zip_with(
            starts,
            stops,
            lambda a, b: F.slice(array, a + 1, F.greatest(b - a, F.lit(0))),
        )
        return F.flatten(gaps)

    # Bind the array to a lambda argument so it is evaluated once instead of once per range.
    return F.transform(F.array(items), concat_gaps)[0]


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    is_ascii = F.octet_length(text) == F.length(text)
    lowered = F.translate(text, _UPPER_CASE, _UPPER_CASE.lower())
    return F.when(is_ascii, F.lower(text)).otherwise(lowered)
