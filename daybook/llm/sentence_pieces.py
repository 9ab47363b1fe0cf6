"""SentencePiece encoding and decoding, with byte offsets into the original text.

Texts are normalised here so that their alignment can be tracked. Each distinct word in a batch is
then encoded once, with the model's built-in normaliser disabled, and piece boundaries are mapped
back to source offsets. The ids match those of the sentencepiece library, without BOS/EOS ids or
sampling. No shuffle is required.

The model file is read on the driver and broadcast, so executors do not need a local copy.
"""

import os
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from daybook.llm.batches import chunk_texts, lengths_to_offsets, iter_utf8_bytes
from daybook.llm.columns import with_struct_fields
from daybook.llm.piece_normalizer import SPACE_MARKER, Normalizer

DEFAULT_MODEL = "piece_bpe_32k.model"
MAX_MODEL_BYTES = 64 * 1024 * 1024

_CHUNK_BYTES = 2 * 1024 * 1024
_WORDS_PER_BATCH = 10_000
_ENCODED_TYPE = pa.struct(
    [("ids", pa.list_(pa.int32())), ("offsets", pa.list_(pa.int32()))]
)


def encode(
    docs: DataFrame, model_path: str | None = None, text_col: str = "text"
) -> DataFrame:
    """Add each text's token ``ids`` and their ``offsets``, including a trailing end offset.

    Piece i covers the UTF-8 bytes from ``offsets[i]`` up to ``offsets[i + 1]``. If one character
    produces several pieces, the last covers its bytes and the others have empty spans. Null or
    empty text has no ids. Invalid UTF-8 is replaced with U+FFFD before encoding. Texts are never
    truncated, duplicate rows are preserved, and empty input returns no rows.

    The default model is ``piece_bpe_32k.model`` in the directory set by ``TOKENIZER_DIR``.
    """
    model = _broadcast_model(docs, model_path)

    @F.arrow_udf("ids ARRAY<INT>, offsets ARRAY<INT>")
    def encode_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(Encoder(model.value), batches)

    return with_struct_fields(docs, encode_pieces(F.make_valid_utf8(text_col)))


def decode(
    df: DataFrame,
    model_path: str | None = None,
    ids_col: str = "ids",
    output_col: str = "decoded",
) -> DataFrame:
    """Decode each list of token ids and add the text as ``output_col``.

    A null list decodes to an empty string. Null and out-of-vocabulary ids map to the unknown token.
    """
    model = _broadcast_model(df, model_path)

    @F.arrow_udf("string")
    def decode_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = SentencePieceProcessor(model_proto=model.value)
        yield from (_decode(processor, id_lists) for id_lists in batches)

    return df.withColumn(output_col, decode_pieces(ids_col))


def round_trip(
    docs: DataFrame, model_path: str | None = None, text_col: str = "text"
) -> DataFrame:
    """Combine :func:`encode` and :func:`decode`, using one Python worker per task, not two."""
    model = _broadcast_model(docs, model_path)

    @F.arrow_udf("ids ARRAY<INT>, offsets ARRAY<INT>, decoded STRING")
    def encode_and_decode_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = SentencePieceProcessor(model_proto=model.value)
        for encoded in map(Encoder(model.value), batches):
            columns = [*encoded.flatten(), _decode(processor, encoded.field("ids"))]
            yield pa.StructArray.from_arrays(columns, [*_ENCODED_TYPE.names, "decoded"])

    return with_struct_fields(
        docs, encode_and_decode_pieces(F.make_valid_utf8(text_col))
    )


def _decode(processor: SentencePieceProcessor, id_lists: pa.ListArray) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    ids = np.where((ids >= 0) & (ids < processor.vocab_size()), ids, processor.unk_id())
    bounds = lengths_to_offsets(
        id_lists.value_lengths().fill_null(0).to_numpy()
    ).tolist()
    texts = (
        processor.decode(ids[start:stop].tolist()) for start, stop in pairwise(bounds)
    )
    return pa.array([text or "" for text in texts], pa.string())


def _broadcast_model(df: DataFrame, model_path: str | None) -> Broadcast:
    path = Path(model_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    if path.stat().st_size > MAX_MODEL_BYTES:
        raise ValueError(f"{path} is too large for a SentencePiece model")
    return df.sparkSession.sparkContext.broadcast(path.read_bytes())


class Encoder:
    """Per-task SentencePiece encoder that tracks source offsets."""

    def __init__(self, serialized_model: bytes):
        model = sentencepiece_model_pb2.ModelProto.FromString(serialized_model)
        self.normalize = Normalizer(model)
        self.piece_bytes = np.int32(
            [
                1 if piece.type == piece.BYTE else len(piece.piece.encode())
                for piece in model.pieces
            ]
        )
        # Words can be encoded independently unless a piece spans a word boundary.
        pieces = {piece.piece for piece in model.pieces}
        self.by_word = "▁" in pieces and not any(
            "▁" in piece.lstrip("▁") for piece in pieces
        )

        merge_model = sentencepiece_model_pb2.ModelProto.FromString(serialized_model)
        merge_model.normalizer_spec.precompiled_charsmap = b""
        merge_model.normalizer_spec.add_dummy_prefix = False
        merge_model.normalizer_spec.remove_extra_whitespaces = False
        self.merges = SentencePieceProcessor(
            model_proto=merge_model.SerializeToString()
        )

    def __call__(self, texts: pa.Array) -> pa.StructArray:
        """Encode a batch of any size in chunks of a few megabytes."""
        parts = [
            self.encode(chunk)
            for chunk in chunk_texts(iter_utf8_bytes(texts), _CHUNK_BYTES)
        ]
        return pa.chunked_array(parts, _ENCODED_TYPE).combine_chunks()

    def encode(self, texts: list[bytes]) -> pa.StructArray:
        """Return the ``ids`` and ``offsets`` for a non-empty list of texts."""
        normalized, origins = zip(*map(self.normalize, texts))
        text_bounds = lengths_to_offsets([len(text) for text in normalized])
        words = self._words(b"".join(normalized), text_bounds).dictionary_encode()
        encoded_words = self._merge(words.dictionary)
        ids, lengths = (array.take(words.indices).flatten() for array in encoded_words)

        piece_bounds = lengths_to_offsets(lengths.to_numpy())
        id_bounds = piece_bounds.searchsorted(text_bounds)
        offsets = [
            origin[piece_bounds[first : last + 1] - start]
            for origin, start, first, last in zip(
                origins, text_bounds, id_bounds, id_bounds[1:]
            )
        ]
        offset_bounds = id_bounds + np.arange(len(id_bounds))
        columns = [
            pa.ListArray.from_arrays(id_bounds, ids),
            pa.ListArray.from_arrays(offset_bounds, np.concatenate(offsets)),
        ]
        return pa.StructArray.from_arrays(columns, fields=list(_ENCODED_TYPE))

    def _words(self, joined: bytes, text_bounds: np.ndarray) -> pa.Array:
        """Split normalised texts before each run of space markers."""
        is_boundary = np.zeros(len(joined) + 1, bool)
        if self.by_word and len(joined) > len(SPACE_MARKER):
            data, (a, b, c) = np.frombuffer(joined, np.uint8), SPACE_MARKER
            is_marker = (data[:-2] == a) & (data[1:-1] == b) & (data[2:] == c)
            is_boundary[3 : len(is_marker)] = is_marker[3:] & ~is_marker[:-3]
        is_boundary[text_bounds] = True
        word_bounds = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(word_bounds), pa.py_buffer(joined)]
        return pa.Array.from_buffers(pa.large_string(), len(word_bounds) - 1, buffers)

    def _merge(self, words: pa.Array) -> tuple[pa.ListArray, pa.ListArray]:
        """Return each word's token ids and the length of each token in normalised bytes."""
        list_type, parts = _ENCODED_TYPE["ids"].type, []
        for start in range(0, len(words), _WORDS_PER_BATCH):
            batch = (
                words.slice(start, _WORDS_PER_BATCH)
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            parts.append(pa.array(self.merges.encode(batch, num_threads=1), list_type))
        id_lists = pa.chunked_array(parts, list_type).combine_chunks()
        ids = id_lists.values.to_numpy()
        bounds = id_lists.offsets.to_numpy()
        lengths = self.piece_bytes[ids]
        # Unknown tokens have no fixed length, so measure them from the piece text.
        unknown_positions = np.flatnonzero(ids == self.merges.unk_id())
        for idx in np.unique(bounds.searchsorted(unknown_positions, "right") - 1):
            pieces = self.merges.encode_as_pieces(words[idx].as_py())
            lengths[bounds[idx] : bounds[idx + 1]] = [
                len(piece.encode()) for piece in pieces
            ]
        return id_lists, pa.ListArray.from_arrays(bounds, lengths)
