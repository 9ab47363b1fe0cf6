"""Build training sequences by power-of-two decomposition (Pouransari et al., NeurIPS 2024).

Each document is split into as many maximum-length pieces as fit, and the remainder is split by the
binary representation of its length: 2,061 ids become 2,048 + 8 + 4 + 1. Each piece is its own
sequence, so there is no padding, truncation or cross-document attention. Sequences are bucketed by
length, and each batch draws a fixed number of tokens from a single bucket.

Pieces are staged once, using two bytes per id when the vocabulary fits. Only their keys are sorted,
using range partitioning to tolerate skew from large buckets or heavily duplicated documents. The
token ids are shuffled once, to join them to their sequence ids.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm.batches import lengths_to_offsets
from daybook.operators.numbering import number_rows
from daybook.sources.scratch import stage

MAX_LENGTH = 2_048
BATCH_TOKENS = 2**19
END_ID = 1

_PIECES_SCHEMA = (
    "ARRAY<STRUCT<start: BIGINT, length: BIGINT, doc_tokens: BIGINT, packed: BINARY>>"
)


def pack_sequences(
    docs: DataFrame,
    vocabulary_size: int,
    max_length: int = MAX_LENGTH,
    batch_tokens: int = BATCH_TOKENS,
    end_id: int = END_ID,
    seed: int = 0,
    id_col: str = "doc_id",
    ids_col: str = "ids",
) -> DataFrame:
    """Append ``end_id`` to each document's token ids and split them into one row per sequence.

    Each row has the document id, ``doc_tokens``, the ``start`` offset in the document, ``length``
    and ``ids``. Each bucket is randomly ordered using ``seed``, and ``slot`` and ``batch`` are
    zero-based within it; only its last batch may have fewer than ``batch_tokens`` tokens.
    ``sequence_id`` is global across buckets, longest sequences first. All numbering is contiguous
    and independent of partitioning.

    A null or empty list yields only the end id, and long lists are never truncated. Duplicate rows
    each get their own sequences, null document ids are allowed, and other columns are ignored.
    Empty input returns no rows. A null or out-of-vocabulary token id raises an error.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError("max_length must be a power of two")
    if batch_tokens < 1 or batch_tokens % max_length:
        raise ValueError("batch_tokens must be a multiple of max_length")
    if not 0 <= end_id < vocabulary_size:
        raise ValueError("end_id must be in the vocabulary")
    lengths = [2**power for power in reversed(range(max_length.bit_length()))]
    split = _split_token_ids(
        F.col(ids_col).cast("array<int>"), vocabulary_size, max_length, end_id
    )
    pieces = stage(
        docs.select(F.col(id_col).alias("doc"), split.alias("pieces"))
        .select("doc", F.inline_outer("pieces"))
        .withColumn(
            "draw", F.xxhash64(F.lit(seed), "doc", "start", "doc_tokens", "packed")
        )
        .withColumn("serial", F.monotonically_increasing_id()),
        compress=False,
        **{f"n{length}": F.count_if(F.col("length") == length) for length in lengths},
    )

    bucket = F.lit(len(lengths) - 1) - F.bit_count(F.col("length") - 1)
    keys = pieces.rows.select(bucket.alias("bucket"), "draw", "serial")
    ranked = number_rows(keys, keys.columns, "sequence_id", after=-1)
    offsets = lengths_to_offsets(
        [pieces.measures[f"n{length}"] for length in lengths]
    ).tolist()
    slot = F.col("sequence_id") - F.get(F.lit(offsets), bucket)
    return pieces.rows.join(
        ranked.select("serial", "sequence_id").hint("merge"), "serial"
    ).select(
        F.col("doc").alias(id_col),
        "doc_tokens",
        "start",
        "length",
        _unpack_token_ids(F.col("packed"), vocabulary_size).alias("ids"),
        "sequence_id",
        slot.alias("slot"),
        F.call_function("div", slot * F.col("length"), F.lit(batch_tokens)).alias(
            "batch"
        ),
    )


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write one ``length=<n>`` Parquet partition per bucket, sorted by slot in file name order.

    Multiple tasks can write to a bucket, but no batch spans files. ``path`` must not exist yet.
    """
    ordered = sequences.repartitionByRange("length", "batch").sortWithinPartitions(
        "length", "slot"
    )
    ordered.write.partitionBy("length").parquet(path)


def compute_piece_lengths(
    sizes: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and length of each piece, in order, given the document sizes."""
    lengths = max_length >> np.arange(max_length.bit_length())
    counts = sizes[:, None] // lengths
    counts[:, 1:] &= 1
    doc_idx = np.repeat(np.arange(len(sizes)), counts.sum(axis=1))
    return doc_idx, np.repeat(np.tile(lengths, len(sizes)), counts.ravel())


def _token_id_dtype(vocabulary_size: int) -> np.dtype:
    return np.dtype("<u2" if vocabulary_size <= 2**16 else "<u4")


def _split_token_ids(
    ids: Column, vocabulary_size: int, max_length: int, end_id: int
) -> Column:
    id_type = _token_id_dtype(vocabulary_size)

    @F.arrow_udf(_PIECES_SCHEMA)
    def split_into_pieces(id_lists: pa.Array) -> pa.Array:
        flat_ids = id_lists.flatten().fill_null(-1).to_numpy()
        if (
            len(flat_ids)
            and not 0 <= flat_ids.min() <= flat_ids.max() < vocabulary_size
        ):
            raise ValueError("a token id is null or outside the vocabulary")
        sizes = pc.list_value_length(id_lists).fill_null(0).to_numpy().astype(np.int64)
        tokens = np.insert(flat_ids.astype(id_type), np.cumsum(sizes), end_id)
        sizes += 1
        doc_idx, lengths = compute_piece_lengths(sizes, max_length)
        offsets = lengths_to_offsets(lengths)
        buffers = None, pa.py_buffer(offsets * id_type.itemsize), pa.py_buffer(tokens)
        packed = pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
            pa.binary()
        )
        pieces = pa.StructArray.from_arrays(
            [
                offsets[:-1] - lengths_to_offsets(sizes)[doc_idx],
                lengths,
                sizes[doc_idx],
                packed,
            ],
            ["start", "length", "doc_tokens", "packed"],
        )
        return pa.ListArray.from_arrays(
            doc_idx.searchsorted(np.arange(len(sizes) + 1)), pieces
        )

    return split_into_pieces(ids)


def _unpack_token_ids(packed: Column, vocabulary_size: int) -> Column:
    id_type = _token_id_dtype(vocabulary_size)

    @F.arrow_udf("array<int>")
    def unpack_ids(pieces: pa.Array) -> pa.Array:
        offsets = (
            lengths_to_offsets(pc.binary_length(pieces).to_numpy()) // id_type.itemsize
        )
        ids = np.frombuffer(b"".join(pieces.to_numpy(zero_copy_only=False)), id_type)
        return pa.ListArray.from_arrays(offsets, ids.astype(np.int32))

    return unpack_ids(packed)
