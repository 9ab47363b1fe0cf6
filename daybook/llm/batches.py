"""Helpers for processing Arrow batches in Python workers."""

from collections.abc import Iterable, Iterator, Sized

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

BATCH_BYTES = 4 * 1024 * 1024
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# The 64-bit golden ratio constant used in Fibonacci hashing.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size to limit Python worker memory, unless it is already configured."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, str(BATCH_BYTES))


def iter_utf8_bytes(texts: pa.Array) -> Iterator[bytes]:
    """Yield each text as bytes, treating nulls as empty."""
    for text in texts.cast(pa.large_binary()):
        yield text.as_py() or b""


def iter_texts(texts: pa.Array) -> Iterator[str]:
    """Yield each text, treating nulls as empty and replacing invalid UTF-8 with U+FFFD."""
    return (data.decode(errors="replace") for data in iter_utf8_bytes(texts))


def chunk_texts(texts: Iterable[Sized], target_size: int) -> Iterator[list]:
    """Group whole texts into chunks, yielding each once its length reaches ``target_size``."""
    chunk, chunk_size = [], 0
    for text in texts:
        chunk.append(text)
        chunk_size += len(text) + 1
        if chunk_size >= target_size:
            yield chunk
            chunk, chunk_size = [], 0
    if chunk:
        yield chunk


def lengths_to_offsets(lengths: Iterable[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def sliding_uint64(data: bytes) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset, zero-padding past the end."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))


def hash_uint64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to unsigned 64-bit integers."""
    values = values * _MULTIPLIER
    values ^= values >> 32
    values *= _MULTIPLIER
    return values
