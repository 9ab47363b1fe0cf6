"""Language identification by rank-order profiles (Cavnar and Trenkle, SDAIR 1994).

A profile lists a text's most frequent character n-grams of length one to three, extracted from
lower-cased words padded with a space on each side. Ties are broken by length and then by code
point. Each document is assigned the language whose profile has the smallest out-of-place distance
to its own.
"""

import sys
import unicodedata
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.llm.batches import chunk_texts, iter_texts
from daybook.llm.columns import with_struct_fields

UNDETERMINED = "und"
LANGUAGE_PROFILE_SIZE = 2_000
DOCUMENT_PROFILE_SIZE = 300
# Text in an unseen script scores 0. Separating languages that share a script requires calibration.
MIN_SCORE = 0.2
# Random letters and unrelated languages reach up to about half of a language's median score.
MEDIAN_SCORE_FRACTION = 0.6
# Smaller samples do not give a reliable median.
MIN_CALIBRATION_ROWS = 10
# Profiles are collected to the driver and broadcast, so their number is limited.
MAX_LANGUAGES = 1_000

_SALT_BUCKETS = 16
_CHUNK_LENGTH = 256 * 1024
_CHARACTER_BITS = 21
# The median aggregate keeps one count per distinct score, so rounding bounds its memory use.
_SCORE_DIGITS = 3
_SPACE = ord(" ")

# Maps each language to its n-grams in descending order of frequency.
Profiles = Mapping[str, Sequence[str]]


def fit_profiles(
    docs: DataFrame,
    size: int = LANGUAGE_PROFILE_SIZE,
    text_col: str = "text",
    lang_col: str = "lang",
) -> Profiles:
    """Return the ``size`` most frequent n-grams per language, counted over untruncated texts.

    Rows with no language or no letters are ignored; duplicate rows are counted each time.
    The result is JSON-serialisable.
    """
    labelled_df = (
        docs.select(F.col(lang_col).cast("string"), text_col)
        .toDF("lang", "text")
        .dropna()
    )
    counts_df = (
        labelled_df.mapInArrow(
            _count_ngrams_by_language, "lang STRING, gram BIGINT, count BIGINT"
        )
        .groupBy("lang", "gram")
        .agg((-F.sum("count")).alias("rarity"))
    )
    # Salt so that no task ranks a whole language. The per-bucket top N include the overall top N.
    salted_window = Window.partitionBy(
        "lang", F.pmod(F.xxhash64("gram"), F.lit(_SALT_BUCKETS))
    )
    ranked_ngrams = F.sort_array(F.collect_list(F.struct("rarity", "gram")))["gram"]
    profiles = (
        counts_df.withColumn(
            "place", F.row_number().over(salted_window.orderBy("rarity", "gram"))
        )
        .filter(F.col("place") <= size)
        .groupBy("lang")
        .agg(F.slice(ranked_ngrams, 1, size))
        .orderBy("lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(profiles) > MAX_LANGUAGES:
        raise ValueError(f"{lang_col} has more than {MAX_LANGUAGES} different values")
    return {
        lang: [_unpack_ngram(ngram) for ngram in ngrams] for lang, ngrams in profiles
    }


def identify_language(
    docs: DataFrame,
    profiles: Profiles,
    size: int = DOCUMENT_PROFILE_SIZE,
    text_col: str = "text",
) -> DataFrame:
    """Add ``lang_pred`` and ``score``, based on each text's ``size`` most frequent n-grams.

    The score is 1 minus the out-of-place distance divided by its maximum. Ties are broken by
    language name. The result is ``und`` with a score of 0 if the text is null or has no letters,
    or if there are no profiles. Texts are never truncated, duplicate rows are preserved, and empty
    input gives an empty result.
    """
    return with_struct_fields(docs, _predict_language(docs, profiles, size, text_col))


def calibrate_min_scores(
    holdout_df: DataFrame,
    profiles: Profiles,
    text_col: str = "text",
    lang_col: str = "lang",
) -> dict[str, float]:
    """Compute per-language score thresholds from labelled rows not used to fit the profiles.

    Each threshold is ``MEDIAN_SCORE_FRACTION`` of the median score of the language's correctly
    classified rows, and at least ``MIN_SCORE``. This is robust to label noise and corpus size, and
    avoids dropping a language that consistently scores low. Languages with fewer than
    ``MIN_CALIBRATION_ROWS`` correctly classified rows are omitted.
    """
    labelled_df = holdout_df.select(F.col(lang_col).cast("string"), text_col).toDF(
        "lang", "text"
    )
    score_if_correct = F.when(
        F.col("lang_pred") == F.col("lang"), F.round("score", _SCORE_DIGITS)
    )
    medians = (
        identify_language(
            labelled_df.filter(F.col("lang").isin(list(profiles))), profiles
        )
        .groupBy("lang")
        .agg(
            F.median(score_if_correct).alias("median"),
            F.count(score_if_correct).alias("rows"),
        )
        .filter(F.col("rows") >= MIN_CALIBRATION_ROWS)
        .select("lang", "median")
        .collect()
    )
    return {
        lang: max(MIN_SCORE, MEDIAN_SCORE_FRACTION * median) for lang, median in medians
    }


def filter_by_language(
    docs: DataFrame,
    profiles: Profiles,
    languages: Sequence[str] | None = None,
    min_score: float | Mapping[str, float] = MIN_SCORE,
    text_col: str = "text",
) -> DataFrame:
    """Return the unmodified rows classified as one of ``languages`` with at least ``min_score``.

    ``languages`` defaults to all languages in ``profiles``. ``und`` is always rejected.
    ``min_score`` can be a per-language mapping, as returned by :func:`calibrate_min_scores`;
    languages missing from it fall back to ``MIN_SCORE``.
    """
    allowed_langs = sorted(
        set(profiles if languages is None else languages) - {UNDETERMINED}
    )
    prediction = _predict_language(docs, profiles, DOCUMENT_PROFILE_SIZE, text_col)
    min_scores = (
        min_score
        if isinstance(min_score, Mapping)
        else dict.fromkeys(allowed_langs, min_score)
    )
    thresholds = F.lit(
        [float(min_scores.get(lang, MIN_SCORE)) for lang in allowed_langs]
    )
    threshold_map = F.map_from_arrays(
        F.lit(allowed_langs).cast("ARRAY<STRING>"), thresholds.cast("ARRAY<DOUBLE>")
    )
    return docs.filter(
        prediction["score"] >= F.try_element_at(threshold_map, prediction["lang_pred"])
    )


def _predict_language(
    docs: DataFrame, profiles: Profiles, size: int, text_col: str
) -> Column:
    languages = sorted(profiles)
    broadcast_profiles = docs.sparkSession.sparkContext.broadcast(
        [
            np.array([_pack_ngram(ngram) for ngram in profiles[lang]], np.int64)
            for lang in languages
        ]
    )
    result_type = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])

    @F.arrow_udf("lang_pred STRING, score DOUBLE")
    def find_nearest_profile(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _NgramCounter()
        rank_index = _ProfileRankIndex(broadcast_profiles.value, size)

        def predict(text: str) -> tuple[str, float]:
            if not languages or not _has_letter(text):
                return UNDETERMINED, 0.0
            scores = rank_index.scores(*counter.count(text))
            return languages[np.argmax(scores)], max(scores)

        for texts in batches:
            yield pa.array([predict(text) for text in iter_texts(texts)], result_type)

    return find_nearest_profile(text_col)


class _ProfileRankIndex:
    """Index for looking up n-gram ranks in each language profile."""

    def __init__(self, profiles: list[np.ndarray], doc_profile_size: int):
        self.languages = [(np.sort(ngrams), np.argsort(ngrams)) for ngrams in profiles]
        self.document_grams = doc_profile_size
        self.penalty = max([doc_profile_size, *map(len, profiles)])

    def scores(self, ngrams: np.ndarray, counts: np.ndarray) -> list[float]:
        """Score a text's sorted n-grams and their counts against each language profile."""
        sort_keys = np.sort(-counts << 32 | np.arange(len(ngrams)))
        doc_ngrams = ngrams[sort_keys[: self.document_grams] & 0xFFFFFFFF]
        doc_ranks = np.arange(len(doc_ngrams))
        max_distance = self.penalty * len(doc_ngrams)
        scores = []
        for lang_ngrams, ranks in self.languages:
            idx = np.minimum(lang_ngrams.searchsorted(doc_ngrams), len(lang_ngrams) - 1)
            distances = np.where(
                lang_ngrams[idx] == doc_ngrams,
                abs(ranks[idx] - doc_ranks),
                self.penalty,
            )
            scores.append(1 - int(distances.sum()) / max_distance)
        return scores


class _NgramCounter:
    """Counter for n-grams packed into integers, with a cache of normalised characters."""

    def __init__(self):
        self.read_as = np.zeros(sys.maxunicode + 1, np.int32)

    def count(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return a text's sorted distinct n-grams and their counts."""
        code_points = np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4")
        symbols = self.read_as.take(code_points)
        if not symbols.all():
            for code_point in np.unique(code_points[symbols == 0]).tolist():
                is_letter_or_mark = unicodedata.category(chr(code_point))[0] in "LM"
                self.read_as[code_point] = (
                    ord(chr(code_point).lower()[0]) if is_letter_or_mark else _SPACE
                )
            symbols = self.read_as.take(code_points)
        unigrams = symbols.astype(np.int64)
        in_word = symbols != _SPACE
        bigrams = unigrams[:-1] << _CHARACTER_BITS | unigrams[1:]
        trigrams = bigrams[:-1] << _CHARACTER_BITS | unigrams[2:]
        # N-grams outside a word or spanning two words are masked to 0 and dropped after sorting.
        ngrams = np.concatenate(
            (
                unigrams * in_word,
                bigrams * (in_word[:-1] | in_word[1:]),
                trigrams * in_word[1:-1],
            )
        )
        ngrams.sort()
        run_ends = np.append(np.flatnonzero(ngrams[1:] != ngrams[:-1]), len(ngrams) - 1)
        return ngrams[run_ends[1:]], run_ends[1:] - run_ends[:-1]


def _count_ngrams_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    counter = _NgramCounter()
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for chunk in chunk_texts(
                filter(_has_letter, iter_texts(texts)), _CHUNK_LENGTH
            ):
                ngrams, counts = counter.count(" ".join(chunk))
                columns = [pa.repeat(lang, len(ngrams)), ngrams, counts]
                yield pa.record_batch(columns, ["lang", "gram", "count"])


def _has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def _pack_ngram(ngram: str) -> int:
    return sum(
        ord(char) << _CHARACTER_BITS * i for i, char in enumerate(reversed(ngram))
    )


def _unpack_ngram(packed: int) -> str:
    return (
        _unpack_ngram(packed >> _CHARACTER_BITS) + chr(packed % 2**_CHARACTER_BITS)
        if packed
        else ""
    )
