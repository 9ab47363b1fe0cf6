"""Encode text as token ids using a vocabulary file from the ``tokenizers`` library.

Most words in a corpus are repeats. For tokenizers that discard whitespace, each worker therefore
encodes a word once and then looks up its ids in a bounded cache. The ids match the library's
output exactly with or without the cache, and no shuffle is required.
"""

import os
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from daybook.llm.batches import chunk_texts, lengths_to_offsets, iter_utf8_bytes

DEFAULT_VOCABULARY = "word_bpe_49k.json"
MAX_VOCABULARY_BYTES = 64 * 1024 * 1024

# A worker resets its word cache once it exceeds this size. Token ids are unaffected.
WORD_TABLE_BYTES = 48 * 1024 * 1024
_WORD_SLOTS = 2**23
_CHARS_PER_CHUNK = 4_096

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_DELIMITER = "|"
# Tests a tokenizer on every ASCII whitespace character and the punctuation split from words.
_PROBE_TEXT = (
    " It's  a\tword, or\n\n12\r3 ,\x0b. é\x0ć 漢 字 etc., www.example.com end. "
)


class Vocabulary:
    """A tokenizer loaded from a file, by default ``$TOKENIZER_DIR/word_bpe_49k.json``.

    The file is read on the driver and broadcast, so executors do not need a local copy.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        file_path = Path(path or Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_VOCABULARY)
        if file_path.stat().st_size > MAX_VOCABULARY_BYTES:
            raise ValueError(
                f"a tokenizer file may have at most {MAX_VOCABULARY_BYTES} bytes"
            )
        definition = file_path.read_text("utf-8")
        self.size = Tokenizer.from_str(definition).get_vocab_size()
        self._encoder = spark.sparkContext.broadcast(Encoder(definition))

    def ids(self, text: Column | str) -> Column:
        """Encode text as token ids, without truncation or added BOS/EOS tokens.

        Null or empty text yields an empty array. Invalid UTF-8 bytes are replaced with U+FFFD.
        """
        encoder = self._encoder

        @F.arrow_udf("array<int>")
        def token_ids(texts: pa.Array) -> pa.Array:
            return encoder.value.encode(texts)

        return token_ids(F.make_valid_utf8(text))


class Encoder:
    """Batch text encoder that caches per-word token ids across batches."""

    def __init__(self, definition: str):
        self._definition, self._table = definition, None

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each text, or an empty list for null."""
        if self.works_by_words:
            return self._encode_by_words(texts)
        return self._encode_each(texts.fill_null("").to_pylist())

    @cached_property
    def works_by_words(self) -> bool:
        """Whether encoding words and punctuation separately matches encoding the full text."""
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probes = [_PROBE_TEXT, *added_tokens, f"a {_DELIMITER} b"]
        words = _split_words(pa.array(probes)).flatten().to_pylist()
        ids_match = (
            self._encode_each(probes).flatten() == self._encode_each(words).flatten()
        )
        return ids_match and len(self._encode_each([_DELIMITER]).flatten()) == 1

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark allocates one core per task, so disable the library's own multithreading.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _encode_by_words(self, texts: pa.Array) -> pa.ListArray:
        if self._table is None or self._table.size() > WORD_TABLE_BYTES:
            self._table = _WordCache()
        words = _split_words(texts)
        dict_array = words.flatten().dictionary_encode()
        ids = self._table.ids(dict_array.dictionary, self._encode_words).take(
            dict_array.indices
        )
        return pa.ListArray.from_arrays(ids.offsets.take(words.offsets), ids.values)

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        """Encode each chunk as one delimited string, or per word if any contains the delimiter."""
        (delimiter_id,) = self._encode_each([_DELIMITER]).flatten().to_pylist()
        encoded_chunks = [pa.array([], _TOKEN_IDS_TYPE)]
        for chunk in chunk_texts(words, _CHARS_PER_CHUNK):
            ids = (
                self._encode_each([f" {_DELIMITER} ".join([*chunk, ""])])
                .flatten()
                .to_numpy()
            )
            word_ends = np.flatnonzero(ids == delimiter_id)
            if len(word_ends) == len(chunk):
                offsets = np.append(0, word_ends - np.arange(len(word_ends)))
                encoded_chunks.append(
                    pa.ListArray.from_arrays(offsets, np.delete(ids, word_ends))
                )
            else:
                encoded_chunks.append(self._encode_each(chunk))
        return pa.concat_arrays(encoded_chunks)

    def _encode_each(self, texts: list[str]) -> pa.ListArray:
        encode = self._tokenizer.encode_batch_fast
        batches = (
            encode(chunk, add_special_tokens=False)
            for chunk in chunk_texts(texts, _CHARS_PER_CHUNK)
        )
        return pa.array(
            [encoding.ids for encoding in chain.from_iterable(batches)], _TOKEN_IDS_TYPE
        )


class _WordCache:
    """Direct-mapped cache from words to token ids. A hash collision overwrites the slot."""

    def __init__(self):
        self._slots = np.zeros(_WORD_SLOTS, np.int32)
        self._words = pa.array([""])
        self._ids = pa.array([[]], _TOKEN_IDS_TYPE)

    def size(self) -> int:
        return self._words.nbytes + self._ids.nbytes

    def ids(self, unique_words: pa.Array, encode) -> pa.ListArray:
        """Return the token ids for each of ``unique_words``, calling ``encode`` on cache misses."""
        strings = unique_words.to_numpy(zero_copy_only=False)
        slots = np.fromiter(map(hash, strings), np.int64, len(strings)) % _WORD_SLOTS
        indices = self._slots[slots]
        is_miss = pc.not_equal(self._words.take(indices), unique_words).to_numpy(
            zero_copy_only=False
        )
        indices[is_miss] = self._slots[slots[is_miss]] = len(self._words) + np.arange(
            is_miss.sum()
        )
        self._ids = pa.concat_arrays([self._ids, encode(strings[is_miss].tolist())])
        self._words = pa.concat_arrays([self._words, unique_words.filter(is_miss)])
        return self._ids.take(indices)


def _split_words(texts: pa.Array) -> pa.ListArray:
    """Split on ASCII whitespace and before any comma or period that follows a letter a-z."""
    encoded = list(iter_utf8_bytes(texts))
    data = np.frombuffer(b"".join(encoded), np.uint8)
    split_points = np.flatnonzero((data[1:] == ord(",")) | (data[1:] == ord("."))) + 1
    split_points = split_points[
        (data[split_points - 1] >= ord("a")) & (data[split_points - 1] <= ord("z"))
    ]
    offsets = lengths_to_offsets([len(text) for text in encoded])
    buffers = (offsets + split_points.searchsorted(offsets)).astype(
        np.int32
    ), np.insert(data, split_points, 32)
    spaced_texts = pa.StringArray.from_buffers(
        len(encoded), *map(pa.py_buffer, buffers)
    )
    return pc.ascii_split_whitespace(spaced_texts)
