"""Finds and removes benchmark passages in training documents, with built-in functions only.

Words are runs of ASCII letters, digits and any non-ASCII characters, with A to Z lower-cased.
A window is ``window_words`` consecutive words of a benchmark item, or all of a shorter item.
The windows' hashes are broadcast and every position of every document is probed against them.
A hit is verified word by word, so a hash collision marks nothing, and only hits are shuffled.

A null text has no words. Items that share an id count as one; an item with a null id marks
words but is not listed. With an empty benchmark every document is clean. A text of any length
is scanned whole, the copies of a repeated row fare alike, and an empty table stays empty.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.llm.columns import (
    RANGES_SCHEMA,
    document_key,
    lower_ascii,
    with_document_results,
    remove_ranges,
)
from daybook.sources.scratch import stage

WINDOW_WORDS = 13
# A document is contaminated once this percentage of its words lies in benchmark windows.
MIN_HIT_PERCENT = 5

# The hashes are broadcast only for this many windows, and their words only up to this size.
BROADCAST_MAX_WINDOWS = 4_000_000
BROADCAST_MAX_BYTES = 32 * 1024 * 1024
# Beyond that, hits are shuffled, each window's over this many lanes.
SALT_BUCKETS = 32

# Java looks listed characters up in a table, but tests ranges one after another.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_WORD = f"[^{_SEPARATORS}]+"


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_hit_percent: float = MIN_HIT_PERCENT,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Compares every document with the ``item_id`` and ``text`` of a benchmark.

    Adds ``n_words``; ``n_hit``, the words inside any window; ``hit_spans``, their ranges
    ``[start, stop)`` counted in words; the sorted ``item_ids``; and ``contaminated``.
    """
    search = partial(_aggregate_hits, docs, benchmark, window_words, id_col, text_col)
    n_words = F.coalesce(F.regexp_count(text_col, F.lit(_WORD)), F.lit(0)).cast("long")

    def findings(found: Column) -> dict[str, Column]:
        return {
            "n_hit": F.coalesce(found["n_hit"], F.lit(0)),
            "hit_spans": F.coalesce(found["spans"], F.array().cast(RANGES_SCHEMA)),
            "item_ids": F.coalesce(found["item_ids"], F.array()),
            "contaminated": found.isNotNull()
            & _is_contaminated(found, min_hit_percent),
        }

    counted = docs.withColumn("n_words", n_words)
    return with_document_results(
        counted, document_key(id_col, text_col), search, findings
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_hit_percent: float = MIN_HIT_PERCENT,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """The rows that :func:`mark_contamination` does not call contaminated, unchanged."""
    hits = _aggregate_hits(docs, benchmark, window_words, id_col, text_col)
    spoiled = stage(
        hits.filter(_is_contaminated(hits, min_hit_percent)).select("doc")
    ).rows
    key = document_key(docs[id_col], docs[text_col])
    return docs.join(spoiled, key == spoiled["doc"], "anti")


def remove_benchmark_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cuts every hit word, with the separators after it, out of the texts. All rows stay."""
    pieces = F.regexp_extract_all(text_col, F.lit(f"{_WORD}[{_SEPARATORS}]*"), 0)
    opening = F.regexp_extract(text_col, f"^[{_SEPARATORS}]*", 0)

    def cut(found: Column) -> dict[str, Column]:
        rest = F.concat(
            opening, F.array_join(remove_ranges(pieces, found["spans"]), "")
        )
        return {text_col: F.when(found.isNull(), F.col(text_col)).otherwise(rest)}

    search = partial(_aggregate_hits, docs, benchmark, window_words, id_col, text_col)
    return with_document_results(docs, document_key(id_col, text_col), search, cut)


def _is_contaminated(hits: Column | DataFrame, min_hit_percent: float) -> Column:
    return 100 * hits["n_hit"] >= min_hit_percent * hits["n_words"]


def _words(text_col: str) -> Column:
    return F.regexp_extract_all(lower_ascii(F.col(text_col)), F.lit(_WORD), 0)


def _starts(length: int) -> Column:
    """Explodes to the index of each run of ``length`` words, or to 0 if there is none."""
    return F.explode(
        F.sequence(F.lit(0), F.greatest(F.array_size("words") - length, F.lit(0)))
    )


def _slice_words(length: Column | int) -> Column:
    return F.slice("words", F.col("start") + 1, length)


def _aggregate_hits(
    docs: DataFrame, benchmark: DataFrame, window_words: int, id_col: str, text_col: str
) -> DataFrame:
    """Per ``doc`` with any hit: ``n_words``, ``n_hit``, merged ``spans`` and ``item_ids``."""
    words = docs.select(document_key(id_col, text_col), _words(text_col)).toDF(
        "doc", "words"
    )
    in_order = Window.partitionBy("doc", "n_words").orderBy("start")
    reached = F.max("stop").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    return (
        _find_window_matches(words, benchmark, window_words)
        .groupBy("doc", "n_words")
        .agg(
            F.collect_set(F.struct("start", "stop")).alias("hits"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias(
                "item_ids"
            ),
        )
        .select(
            "doc", "n_words", "item_ids", F.posexplode("hits").alias("hit_no", "hit")
        )
        # The document's items travel with just one of its hits.
        .withColumn("item_ids", F.when(F.col("hit_no") == 0, F.col("item_ids")))
        .select("doc", "n_words", "item_ids", "hit.*")
        .withColumn("opens_span", F.col("start") > reached)
        .withColumn("span", F.count_if("opens_span").over(in_order))
        .groupBy("doc", "n_words", "span")
        .agg(
            F.min("start").alias("start"),
            F.max("stop").alias("stop"),
            F.max("item_ids").alias("item_ids"),
        )
        .groupBy("doc", "n_words")
        .agg(
            F.sum(F.col("stop") - F.col("start")).alias("n_hit"),
            F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("spans"),
            F.max("item_ids").alias("item_ids"),
        )
    )


def _find_window_matches(
    words: DataFrame, benchmark: DataFrame, window_words: int
) -> DataFrame:
    """One row per range ``[start, stop)`` of a document that is a window of some ``item_ids``."""
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    windows = stage(
        benchmark.select("item_id", _words("text").alias("words"))
        .withColumn("start", _starts(window_words))
        .select("item_id", _slice_words(window_words).alias("run"))
        .filter(F.array_size("run") > 0)
        .groupBy("run")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids")),
        compress=False,
        lengths=F.collect_set(F.size("run")),
    )
    lengths = sorted(windows.measures["lengths"]) or [window_words]
    places = words.withColumn("start", _starts(lengths[0]))
    if windows.count <= BROADCAST_MAX_WINDOWS:
        places = _find_candidate_positions(
            places, windows.rows, lead_words=min(lengths[0], 3)
        )
    else:
        places = places.withColumn("length", F.explode(F.lit(lengths)))
    candidates = places.select(
        "doc",
        F.size("words").cast("long").alias("n_words"),
        "start",
        _slice_words(F.col("length")).alias("run"),
    )

    if windows.size() <= BROADCAST_MAX_BYTES:
        verified = candidates.join(F.broadcast(windows.rows), "run")
    else:
        dealt = candidates.withColumn(
            "lane", F.pmod(F.hash("doc", "start"), F.lit(SALT_BUCKETS))
        )
        copied = windows.rows.withColumn(
            "lane", F.explode(F.lit(list(range(SALT_BUCKETS))))
        )
        verified = dealt.join(copied.hint("merge"), ["run", "lane"])
    return verified.withColumn("stop", F.col("start") + F.size("run")).drop(
        "run", "lane"
    )


def _find_candidate_positions(
    places: DataFrame, windows: DataFrame, lead_words: int
) -> DataFrame:
    """The places, each with a ``length``, at which the words hash like some window.

    The first few words tell which lengths are worth hashing, and at most places none is.
    """
    leads = windows.select(
        F.xxhash64(F.slice("run", 1, lead_words)).alias("lead"),
        F.size("run").alias("length"),
    )
    hashes = windows.select(F.xxhash64("run").alias("hash"))
    led = places.join(
        F.broadcast(leads.distinct()),
        F.xxhash64(_slice_words(lead_words)) == F.col("lead"),
    )
    is_known = F.xxhash64(_slice_words(F.col("length"))) == F.col("hash")
    return led.join(F.broadcast(hashes.distinct()), is_known, "semi")
