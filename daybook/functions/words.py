"""Tokenization and text normalization."""

from collections.abc import Collection

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is two or more Unicode letters, numbers or underscores.
_TOKEN = r"[\p{L}\p{N}_]{2,}"


def lower_case(text: Column) -> Column:
    """Lowercase ``text`` using Unicode rules, regardless of the system locale."""
    return F.collate(F.lower(F.collate(text, "UNICODE")), "UTF8_BINARY")


def tokenize(text: Column) -> Column:
    """Split ``text`` into lowercase tokens, preserving order and accents."""
    return F.regexp_extract_all(lower_case(text), F.lit(_TOKEN), 0)


def remove_stop_words(tokens: Column, stop_words: Collection[str]) -> Column:
    """Remove stop words, preserving order and duplicates in the remaining tokens."""
    return F.filter(tokens, lambda token: ~token.isin(sorted(set(stop_words))))


def spelling_key(text: Column) -> Column:
    """Normalize ``text`` to a key that ignores case, accents, punctuation and extra whitespace."""

    @F.arrow_udf("string")
    def decompose(values: pa.Array) -> pa.Array:
        return pc.utf8_normalize(values, "NFD")

    unaccented = F.regexp_replace(decompose(text), r"\p{M}+", "")
    return F.trim(F.regexp_replace(lower_case(unaccented), r"[^\p{L}\p{N}]+", " "))
