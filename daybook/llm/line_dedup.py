"""Deduplication of repeated runs of lines using a suffix array.

Text is split on line feeds, and lines are compared by a 128-bit hash after trimming ASCII
whitespace. Blank lines are ignored and do not break a run. Documents are ordered by id, and a run
is a duplicate if the same lines start at any earlier position, including in the same document.
The first occurrence of every line is therefore kept.

A unique line cannot be part of a duplicate run, so only segments between unique lines are sorted.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.llm.columns import (
    RANGES_SCHEMA,
    document_key,
    with_document_results,
    remove_ranges,
)
from daybook.llm.suffix_array import find_longest_previous_matches, suffix_array
from daybook.operators.joins import lookup_join
from daybook.operators.numbering import number_rows
from daybook.sources.scratch import stage

# Any line of over 50 words has at least this many characters.
MIN_CHARS = 100

_WHITE_SPACE = " \t\r\f\v"


def remove_repeated_lines(
    docs: DataFrame,
    min_lines: int = 1,
    min_chars: int = MIN_CHARS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove duplicate lines and runs of lines, by default regardless of length or frequency.

    All rows are kept with their remaining text. ``removed_runs`` lists the removed runs as possibly
    overlapping ``[start, stop)`` ranges of the original lines; ``n_removed_lines`` counts the lines
    they cover. A fully duplicated text becomes empty. Nulls and texts with no removed runs are
    unchanged. Rows with the same id and text count as one document, not as duplicates of each other.
    Texts and lines are searched without truncation, and empty input gives an empty result.

    Maximal duplicate runs below both ``min_lines`` lines and ``min_chars`` characters are kept.
    """
    doc_key = document_key(id_col, text_col)

    def find_duplicate_runs() -> DataFrame:
        return (
            _find_maximal_duplicates(
                _find_repeated_lines(docs.select(doc_key, text_col).toDF("doc", "text"))
            )
            .filter((F.col("lines") >= min_lines) | (F.col("chars") >= min_chars))
            .groupBy("doc")
            .agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("runs"))
        )

    def remove_runs(duplicates: Column) -> dict[str, Column]:
        deduped_text = F.array_join(
            remove_ranges(F.split(text_col, "\n"), duplicates["runs"]), "\n"
        )
        removed_runs = F.coalesce(duplicates["runs"], F.array().cast(RANGES_SCHEMA))
        return {
            text_col: F.when(duplicates.isNull(), F.col(text_col)).otherwise(
                deduped_text
            ),
            "removed_runs": removed_runs,
            "n_removed_lines": _count_covered_lines(removed_runs),
        }

    return with_document_results(docs, doc_key, find_duplicate_runs, remove_runs)


def _count_covered_lines(runs: Column) -> Column:
    """Count the distinct lines covered by ranges whose starts and stops are both ascending."""
    new_line_counts = F.transform(
        runs,
        lambda run, i: run["stop"]
        - F.greatest(run["start"], F.get(runs, i - 1)["stop"]),
    )
    return F.aggregate(
        new_line_counts, F.lit(0).cast("long"), lambda acc, count: acc + count
    )


def _find_repeated_lines(docs: DataFrame) -> DataFrame:
    """Return the lines that occur more than once, as input for a suffix array.

    Each row includes ``doc``, ``line_no``, ``chars`` and the running total ``chars_so_far``.
    """
    numbered_lines = F.transform(
        F.split("text", "\n"),
        lambda line, i: F.struct(
            i.alias("no"), F.btrim(line, F.lit(_WHITE_SPACE)).alias("text")
        ),
    )
    non_blank_lines = F.posexplode(
        F.filter(numbered_lines, lambda line: line["text"] != "")
    )
    staged_lines = stage(
        docs.select("doc", non_blank_lines.alias("ordinal", "line")).select(
            "doc",
            "ordinal",
            F.col("line.no").alias("line_no"),
            F.length("line.text").alias("chars"),
            F.unhex(F.md5("line.text")).alias("symbol"),
        )
    )
    duplicate_counts_df = (
        staged_lines.rows.groupBy("symbol").count().filter(F.col("count") > 1)
    )
    salted_df = staged_lines.rows.withColumn("place", F.xxhash64("doc", "ordinal"))
    repeated_df = lookup_join(
        salted_df,
        duplicate_counts_df,
        ["symbol"],
        load="count",
        spread_by="place",
        how="semi",
    )

    ordinal = F.col("ordinal")
    doc_window = Window.partitionBy("doc").orderBy("ordinal")
    segment_window = Window.partitionBy("doc", "stretch")
    offsets_df = (
        repeated_df.drop("place")
        .distinct()
        .withColumn("stretch", ordinal - F.row_number().over(doc_window))
        .withColumn("chars_so_far", F.sum("chars").over(doc_window))
        .withColumn("behind", ordinal - F.min(ordinal).over(segment_window))
        .withColumn("ahead", F.max(ordinal).over(segment_window) - ordinal)
        .drop("stretch", "ordinal")
    )
    indexed_df = number_rows(
        offsets_df, ["doc.unnamed", "doc.id", "doc.hash", "line_no"], "position"
    )
    staged_lines.discard()
    position = F.col("position")
    return indexed_df.withColumns(
        {"start": position - F.col("behind"), "stop": position + F.col("ahead") + 1}
    )


def _find_maximal_duplicates(lines_df: DataFrame) -> DataFrame:
    """Return the duplicate runs that are not contained in a longer one.

    Each row has the ``doc``, the ``[start, stop)`` range within it, and the ``lines`` and ``chars``
    counts. Among matches ending at the same line, the longest contains all the others.
    """
    matches_df = find_longest_previous_matches(
        suffix_array(lines_df.select("position", "start", "stop", "symbol"))
    )
    last_position = F.col("position") + F.col("matched") - 1
    maximal_df = matches_df.groupBy(last_position.alias("last")).agg(
        F.min("position").alias("first")
    )
    run_starts_df = lines_df.select(
        F.col("position").alias("first"),
        "doc",
        F.col("line_no").alias("start"),
        (F.col("chars_so_far") - F.col("chars")).alias("chars_before"),
    )
    run_ends_df = lines_df.select(
        F.col("position").alias("last"),
        (F.col("line_no") + 1).alias("stop"),
        "chars_so_far",
    )
    return (
        maximal_df.join(run_ends_df, "last")
        .join(run_starts_df, "first")
        .withColumn("lines", F.col("last") - F.col("first") + 1)
        .withColumn("chars", F.col("chars_so_far") - F.col("chars_before"))
        .select("doc", "start", "stop", "lines", "chars")
    )
