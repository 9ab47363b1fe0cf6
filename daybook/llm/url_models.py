"""Character language models of URLs: variable-order Markov chains with Witten-Bell smoothing.

Training counts every character n-gram of every labelled URL, with context lengths from 0 to
``order``. Contexts are never pruned, so the models grow with the corpus. Models whose measured
size is within the broadcast limits are broadcast; larger ones are joined with the URLs. Both
strategies give the same scores.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm.batches import chunk_texts, lengths_to_offsets, iter_utf8_bytes
from daybook.llm.columns import with_document_results
from daybook.operators import joins
from daybook.sources.scratch import stage

ORDER = 5

# Letters are case-insensitive. Symbol 1 marks a URL boundary and 2 is any other byte.
ALPHABET = b"abcdefghijklmnopqrstuvwxyz0123456789./-_?=&#%:+~"
NUM_SYMBOLS = len(ALPHABET) + 2
_BOUNDARY_SYMBOL = b"\x01"
_SYMBOL_OF_BYTE = bytes(ALPHABET.find(bytes([byte]).lower()) + 3 for byte in range(256))
_BITS_PER_SYMBOL = 6
_CHUNK_BYTES = 512 * 1024
_CLASSES = ("accepted", "rejected")


class MarkovModel(NamedTuple):
    """Sorted n-grams with counts, and sorted contexts with total and distinct successor counts."""

    order: int
    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    seen: np.ndarray
    kinds: np.ndarray

    def probabilities(self, windows: np.ndarray, smoothing: float) -> np.ndarray:
        """Return the probability of each window's last symbol given the preceding symbols.

        The lower-order estimate has a weight of ``smoothing`` per distinct successor of a context.
        """
        probability = np.full(len(windows), 1 / NUM_SYMBOLS)
        for grams in _iter_suffixes(windows, self.order) if len(self.grams) else ():
            gram_idx, has_gram = _search_sorted_keys(self.grams, grams)
            ctx_idx, has_ctx = _search_sorted_keys(
                self.contexts, grams >> _BITS_PER_SYMBOL
            )
            weight = smoothing * self.kinds[ctx_idx]
            smoothed = self.counts[gram_idx] * has_gram + weight * probability
            probability = np.where(
                has_ctx, smoothed / (self.seen[ctx_idx] + weight), probability
            )
        return probability


class BroadcastModels(NamedTuple):
    """In-memory models of both classes, small enough to broadcast."""

    accepted: MarkovModel
    rejected: MarkovModel

    @property
    def has_both_classes(self) -> bool:
        return all(len(model.grams) for model in self)

    def with_scores(
        self, df: DataFrame, url: Column, smoothings: Sequence[float], output_col: str
    ) -> DataFrame:
        """Add ``output_col``, an array of :func:`mean_log_likelihood_ratios`, one per smoothing."""
        # Broadcast plain tuples so they can be unpickled where this package is not installed.
        models = df.sparkSession.sparkContext.broadcast(tuple(map(tuple, self)))

        def score(smoothing: float) -> Column:
            @F.arrow_udf("double")
            def url_log_ratio(urls: pa.Array) -> pa.Array:
                return pa.array(
                    mean_log_likelihood_ratios(
                        urls, *map(MarkovModel._make, models.value), smoothing
                    )
                )

            return url_log_ratio(url)

        return df.withColumn(output_col, F.array(*map(score, smoothings)))


class JoinedModels(NamedTuple):
    """Models stored as a scratch table of ``accepted`` and ``rejected`` counts per ``gram``."""

    order: int
    counts: DataFrame
    has_both_classes: bool

    def with_scores(
        self, df: DataFrame, url: Column, smoothings: Sequence[float], output_col: str
    ) -> DataFrame:
        """Add the same scores as :meth:`BroadcastModels.with_scores`, reading ``df`` twice."""
        order = self.order
        url_text = F.coalesce(url, F.lit(""))
        url_hash = F.unhex(F.sha2(url_text, 256).substr(1, 32))

        @F.arrow_udf("ARRAY<BIGINT>")
        def url_windows(urls: pa.Array) -> pa.Array:
            values = list(iter_utf8_bytes(urls))
            offsets = pa.array(
                lengths_to_offsets([len(value) + 1 for value in values]), pa.int32()
            )
            return pa.ListArray.from_arrays(offsets, symbol_windows(values, order))

        def score_distinct_urls() -> DataFrame:
            urls = stage(
                df.select(url_hash.alias("doc"), url_text.alias("url")).distinct()
            ).rows
            windows = urls.select(
                "doc", F.explode_outer(url_windows("url")).alias("gram")
            )
            ratios = self._ratios(windows.groupBy("gram").count(), smoothings)
            means = F.array(
                *(F.avg(F.col("ratios")[i]) for i in range(len(smoothings)))
            )
            scored = joins.lookup_join(
                windows, ratios, ["gram"], load="count", spread_by="doc"
            )
            return scored.groupBy("doc").agg(means.alias("scores"))

        return with_document_results(
            df,
            url_hash,
            score_distinct_urls,
            lambda result: {output_col: result["scores"]},
        )

    def _ratios(self, windows: DataFrame, smoothings: Sequence[float]) -> DataFrame:
        """Return each window's ``gram``, ``count`` and log-likelihood ``ratios`` per smoothing.

        Each distinct suffix is joined to its context and to the suffix one symbol shorter. At
        most ``NUM_SYMBOLS`` suffixes share either join key, so these joins have no hot keys.
        """

        def suffix(length: int) -> Column:
            return F.col("gram").bitwiseAND((1 << _BITS_PER_SYMBOL * length) - 1)

        def smooth(label: str, i: int) -> Column:
            backoff = F.col(f"p_{label}")[i]
            weight = smoothings[i] * F.col(f"kinds_{label}")
            count = F.coalesce(label, F.lit(0))
            total = F.col(f"seen_{label}")
            return F.when(
                total > 0, (count + weight * backoff) / (total + weight)
            ).otherwise(backoff)

        lengths = range(1, self.order + 2)
        indices = range(len(smoothings))
        context = F.shiftright("gram", _BITS_PER_SYMBOL).alias("context")
        contexts = self.counts.groupBy(context).agg(
            *(F.sum(label).alias(f"seen_{label}") for label in _CLASSES),
            *(
                F.count_if(F.col(label) > 0).alias(f"kinds_{label}")
                for label in _CLASSES
            ),
        )
        suffixes_by_depth = F.posexplode(F.array(*map(suffix, lengths))).alias(
            "depth", "suffix"
        )
        suffixes = stage(
            windows.select("count", suffixes_by_depth)
            .groupBy("depth", F.col("suffix").alias("gram"))
            .agg(F.sum("count").alias("count"))
            .join(self.counts.hint("merge"), "gram", "left")
            .select("*", context)
            .join(contexts.hint("merge"), "context", "left")
        ).rows

        uniform = {
            f"p_{label}": F.lit([1 / NUM_SYMBOLS for _ in indices])
            for label in _CLASSES
        }
        smoothed = {
            f"p_{label}": F.array(*(smooth(label, i) for i in indices))
            for label in _CLASSES
        }
        probs = (
            suffixes.filter(F.col("depth") == 0)
            .withColumns(uniform)
            .withColumns(smoothed)
        )
        for depth in range(1, self.order + 1):
            shorter = probs.select(F.col("gram").alias("shorter"), *smoothed)
            longer = suffixes.filter(F.col("depth") == depth).withColumn(
                "shorter", suffix(depth)
            )
            probs = longer.join(shorter.hint("merge"), "shorter").withColumns(smoothed)
        ratios = F.zip_with(
            "p_rejected",
            "p_accepted",
            lambda p_rejected, p_accepted: F.log(p_rejected / p_accepted),
        )
        return probs.select("gram", "count", ratios.alias("ratios"))


def fit_models(
    labelled: DataFrame, order: int = ORDER
) -> BroadcastModels | JoinedModels:
    """Fit one model per class on the ``url`` column, using ``rejected`` as the label.

    A class without URLs gets a uniform distribution over the symbols.
    """
    if not 0 <= order < 64 // _BITS_PER_SYMBOL:
        raise ValueError(f"order must be from 0 to {64 // _BITS_PER_SYMBOL - 1}")

    def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label in batch["rejected"].unique():
                urls = batch["url"].filter(pc.equal(batch["rejected"], label))
                for chunk in chunk_texts(iter_utf8_bytes(urls), _CHUNK_BYTES):
                    for suffixes in _iter_suffixes(symbol_windows(chunk, order), order):
                        grams, counts = np.unique(suffixes, return_counts=True)
                        columns = [pa.repeat(label, len(grams)), grams, counts]
                        yield pa.record_batch(columns, ["rejected", "gram", "n"])

    is_rejected = F.col("rejected")
    counts = stage(
        labelled.select("rejected", "url")
        .mapInArrow(count_grams, "rejected BOOLEAN, gram BIGINT, n BIGINT")
        .groupBy("gram")
        .agg(
            F.sum(F.when(~is_rejected, F.col("n")).otherwise(0)).alias("accepted"),
            F.sum(F.when(is_rejected, F.col("n")).otherwise(0)).alias("rejected"),
        ),
        compress=False,
        has_both_classes=(F.max("accepted") > 0) & (F.max("rejected") > 0),
    )
    if (
        counts.count > joins.BROADCAST_MAX_ROWS
        or counts.size() > joins.BROADCAST_MAX_BYTES
    ):
        return JoinedModels(
            order, counts.rows, bool(counts.measures["has_both_classes"])
        )
    table = counts.rows.toArrow().sort_by("gram")
    counts.discard()

    def build_model(label: str) -> MarkovModel:
        class_table = table.filter(pc.greater(table[label], 0))
        grams = class_table["gram"].to_numpy()
        gram_counts = class_table[label].to_numpy()
        contexts, offsets, num_successors = np.unique(
            grams >> _BITS_PER_SYMBOL, return_index=True, return_counts=True
        )
        return MarkovModel(
            order,
            grams,
            gram_counts,
            contexts,
            np.add.reduceat(gram_counts, offsets),
            num_successors,
        )

    return BroadcastModels(*map(build_model, _CLASSES))


def mean_log_likelihood_ratios(
    urls: pa.Array, accepted: MarkovModel, rejected: MarkovModel, smoothing: float
) -> np.ndarray:
    """Return each URL's mean ``ln(p_rejected / p_accepted)`` over all symbols and the end marker."""
    means = [np.empty(0)]
    for chunk in chunk_texts(iter_utf8_bytes(urls), _CHUNK_BYTES):
        windows, inverse = np.unique(
            symbol_windows(chunk, accepted.order), return_inverse=True
        )
        p_accepted, p_rejected = (
            model.probabilities(windows, smoothing) for model in (accepted, rejected)
        )
        ratios = np.log(p_rejected / p_accepted)
        lengths = [len(url) + 1 for url in chunk]
        means.append(
            np.add.reduceat(ratios[inverse], lengths_to_offsets(lengths)[:-1]) / lengths
        )
    return np.concatenate(means)


def symbol_windows(urls: Sequence[bytes], order: int) -> np.ndarray:
    """Pack each URL symbol and end marker into an int64 with the preceding ``order`` symbols."""
    padded = b"".join(
        _BOUNDARY_SYMBOL * order + url.translate(_SYMBOL_OF_BYTE) + _BOUNDARY_SYMBOL
        for url in urls
    )
    symbols = np.frombuffer(padded, np.uint8).astype(np.int64)
    windows = symbols.copy()
    for lag in range(1, order + 1):
        windows[lag:] |= symbols[:-lag] << _BITS_PER_SYMBOL * lag
    starts = lengths_to_offsets([order + len(url) + 1 for url in urls])[:-1]
    return np.delete(windows, (starts[:, None] + np.arange(order)).ravel())


def _iter_suffixes(windows: np.ndarray, order: int) -> Iterator[np.ndarray]:
    return (
        windows & (1 << _BITS_PER_SYMBOL * length) - 1 for length in range(1, order + 2)
    )


def _search_sorted_keys(
    keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(keys.searchsorted(queries), len(keys) - 1)
    return indices, keys[indices] == queries
