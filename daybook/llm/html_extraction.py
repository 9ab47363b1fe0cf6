"""Main-text extraction with a recurrent block labeller (based on Leonhardt et al., WWW 2020).

A page is a sequence of leaf blocks. Each is encoded as a vector of its tag path, hashed words and a
few numeric features, and a bidirectional LSTM classifies it as content or boilerplate using the
whole page as context. The model has a fixed size of about 140 kB. It is trained on a bounded
sample in the submitting process, and applied to all pages without a shuffle.
"""

from collections.abc import Sequence
from functools import lru_cache
from itertools import chain, cycle, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.batches import (
    chunk_texts,
    sliding_uint64,
    lengths_to_offsets,
    hash_uint64,
    iter_texts,
)
from daybook.llm.bilstm import BiLstm
from daybook.llm.html_blocks import Block, join_blocks, extract_leaf_blocks
from daybook.llm.html_layouts import (
    LabelledPage,
    label_by_landmarks,
    generate_random_layouts,
)
from daybook.llm.html_names import BLOCK_TAGS, PATH_BITS, REGIONS

SAMPLE_PAGES = 200
SAMPLE_BYTES = 8 * 1024 * 1024
NUM_LAYOUTS = 2_000
TRAINING_STEPS = 700

WORD_BUCKETS = 256
_NUM_NUMERIC_FEATURES = 13
_INNERMOST_REGION_OFFSET = WORD_BUCKETS + PATH_BITS + len(BLOCK_TAGS)
NUM_FEATURES = _INNERMOST_REGION_OFFSET + 2 * len(REGIONS) + _NUM_NUMERIC_FEATURES
_PATH_REGION_OFFSET = WORD_BUCKETS + len(BLOCK_TAGS)
_REGION_FEATURE_INDICES = (
    np.array([[_PATH_REGION_OFFSET], [_INNERMOST_REGION_OFFSET]])
    + np.arange(2 * len(REGIONS))
).ravel()

_SEGMENTS_PER_STEP = 24
_BLOCKS_PER_SEGMENT = 96
_MAX_SEGMENTS_IN_MEMORY = 4_096
_LENGTH_BUCKETS = 4
_CHUNK_LENGTH = 1024 * 1024
_BLOCKS_PER_BATCH = 1_024


def extract_main_text(
    pages: DataFrame, labeller: BiLstm, html_col: str = "html"
) -> DataFrame:
    """Add a ``text`` column with each page's content blocks in order, joined by a space.

    Every block is classified, regardless of page length. Null pages, empty pages and pages without
    content yield an empty string. Duplicate rows are preserved, and empty input returns no rows.
    """

    @F.arrow_udf("string")
    def main_text(htmls: pa.Array) -> pa.Array:
        text_chunks = (
            extract_article_texts(chunk, labeller)
            for chunk in chunk_texts(iter_texts(htmls), _CHUNK_LENGTH)
        )
        return pa.array(chain.from_iterable(text_chunks), pa.string())

    return pages.withColumn("text", main_text(html_col))


def train_labeller_from_corpus(
    pages: DataFrame,
    sample_pages: int = SAMPLE_PAGES,
    sample_bytes: int = SAMPLE_BYTES,
    num_layouts: int = NUM_LAYOUTS,
    seed: int = 0,
    html_col: str = "html",
) -> BiLstm:
    """Train a labeller on an unlabelled corpus, sampled with :func:`sample_distinct_pages`.

    Sampled pages with article landmarks are labelled automatically, and the sample's words fill
    ``num_layouts`` synthetic pages. For an empty corpus, only the synthetic pages are used.
    """
    sample = sample_distinct_pages(pages, sample_pages, sample_bytes, seed, html_col)
    return fit_labeller(build_training_pages(sample, num_layouts, seed), seed=seed)


def sample_distinct_pages(
    pages: DataFrame,
    sample_pages: int,
    sample_bytes: int,
    seed: int = 0,
    html_col: str = "html",
) -> list[str]:
    """Sample distinct, complete pages until ``sample_pages`` or ``sample_bytes`` is reached.

    Sampling is hash-based, so it is not biased by page length or partitioning.
    """
    size = F.octet_length("html")
    page_hash = F.xxhash64(F.lit(seed), "html")
    htmls = pages.select(F.make_valid_utf8(html_col).alias("html")).dropna()
    sizes = htmls.select(page_hash.alias("draw"), size.alias("size")).distinct()
    candidates = sizes.orderBy("draw").take(sample_pages)
    byte_offsets = lengths_to_offsets([row.size for row in candidates])
    sampled_hashes = [
        row.draw
        for row, offset in zip(candidates, byte_offsets)
        if offset < sample_bytes
    ]
    return sorted(
        row.html
        for row in htmls.filter(page_hash.isin(sampled_hashes)).distinct().collect()
    )


def build_training_pages(
    htmls: Sequence[str], num_layouts: int, seed: int
) -> list[LabelledPage]:
    """Return the pages labelled by their landmarks, plus synthetic layouts using words from all pages."""
    pages = [extract_leaf_blocks(html) for html in htmls]
    words = [
        word for blocks in pages for block in blocks for word in block.text.split()
    ]
    labelled = [page for page in map(label_by_landmarks, pages) if page]
    # Oversample the real pages 3x so that the synthetic layouts do not outweigh them.
    return 3 * labelled + generate_random_layouts(words, num_layouts, seed)


def fit_labeller(
    pages: Sequence[LabelledPage], steps: int = TRAINING_STEPS, seed: int = 0
) -> BiLstm:
    """Fit a labeller to labelled pages, at least one of which must contain a block.

    Long pages are split into segments that are sampled uniformly, and backpropagation is truncated
    at segment boundaries.
    """
    segments = [
        (page, slice(start, start + _BLOCKS_PER_SEGMENT))
        for page in pages
        for start in range(0, len(page.blocks), _BLOCKS_PER_SEGMENT)
    ]
    if not segments:
        raise ValueError("there is no labelled block to learn from")
    rng = np.random.default_rng(seed)
    # Bucket segments by length, since the longest segment in a batch determines the step time.
    indices_by_length = np.argsort(
        [len(page.blocks[span]) for page, span in segments], kind="stable"
    )
    length_buckets = np.array_split(
        indices_by_length, min(_LENGTH_BUCKETS, len(segments))
    )

    @lru_cache(_MAX_SEGMENTS_IN_MEMORY)
    def build_example(index: int) -> tuple[np.ndarray, np.ndarray]:
        page, span = segments[index]
        return extract_block_features(page.blocks[span]), np.array(
            page.is_content[span], np.float32
        )

    def sample_batch(bucket: np.ndarray) -> tuple:
        indices = rng.choice(bucket, size=_SEGMENTS_PER_STEP)
        features, labels = zip(*map(build_example, indices.tolist()))
        inputs = np.concatenate(features)
        lengths = [len(segment_labels) for segment_labels in labels]
        # Word dropout on some blocks helps the labeller generalise to unseen vocabulary, and
        # region dropout on some pages keeps it from over-relying on element names.
        inputs[rng.random(len(inputs)) < 0.3, :WORD_BUCKETS] = 0
        inputs[
            np.ix_(
                np.repeat(rng.random(len(lengths)) < 0.05, lengths),
                _REGION_FEATURE_INDICES,
            )
        ] = 0
        return inputs, lengths, np.concatenate(labels)

    labeller = BiLstm(NUM_FEATURES, seed=seed)
    labeller.fit(map(sample_batch, cycle(length_buckets)), steps)
    return labeller


def extract_article_texts(htmls: Sequence[str], labeller: BiLstm) -> list[str]:
    """Return the article text of each page."""
    pages = [extract_leaf_blocks(html) for html in htmls]
    return list(map(join_blocks, pages, label_blocks(pages, labeller)))


def label_blocks(
    pages: Sequence[Sequence[Block]], labeller: BiLstm
) -> list[list[bool]]:
    """Predict whether each block of each page is content."""
    blocks = list(chain.from_iterable(pages))
    lengths = [len(page) for page in pages]
    if not blocks:
        return [[] for _ in pages]
    embeddings = [
        labeller.embed(
            extract_block_features(blocks[start : start + _BLOCKS_PER_BATCH])
        )
        for start in range(0, len(blocks), _BLOCKS_PER_BATCH)
    ]
    is_content = (labeller.logits(np.concatenate(embeddings), lengths) > 0).tolist()
    return [
        is_content[start:stop] for start, stop in pairwise(lengths_to_offsets(lengths))
    ]


def extract_block_features(blocks: Sequence[Block]) -> np.ndarray:
    """Return one row per block: hashed words, tag path, own tag, innermost regions and numeric features."""
    columns = Block(*zip(*blocks))
    word_counts = _count_hashed_words(columns.text)
    num_words = word_counts.sum(axis=1)
    paths = b"".join(
        path.to_bytes(PATH_BITS // 8 + 1, "little") for path in columns.path
    )
    paths = np.frombuffer(paths, np.uint8).reshape(len(blocks), -1)
    numeric_features = (
        np.minimum(np.log1p(num_words), 5) / 2.5,
        [text.endswith((".", "!", "?", "。")) for text in columns.text],
        columns.link_share,
        np.minimum(columns.closed, 4) / 2,
        np.minimum(columns.opened, 4) / 2,
        columns.is_inline,
        columns.continues,
        columns.parent_share,
        columns.grandparent_share,
        columns.named_share,
        columns.own_share,
        columns.named_has_headline,
        np.logical_not(columns.furniture_has_headline),
    )
    feature_groups = (
        # Down-weight a lone word, since its hash may collide with that of an informative one.
        np.sqrt(word_counts / (num_words + 3)[:, None]),
        np.unpackbits(paths, axis=1, count=PATH_BITS, bitorder="little"),
        np.eye(len(BLOCK_TAGS), dtype=bool)[list(columns.tag)],
        np.array(columns.region)[:, None] == np.arange(len(REGIONS)),
        np.array(columns.hint)[:, None] == np.arange(len(REGIONS)),
        np.column_stack(numeric_features),
    )
    return np.concatenate(feature_groups, axis=1, dtype=np.float32)


def _count_hashed_words(texts: Sequence[str]) -> np.ndarray:
    """Count the words per hash bucket for each text. Words are hashed without truncation."""
    encoded = [text.encode() for text in texts]
    joined = b" ".join(encoded).lower() + b" "
    stops = np.flatnonzero(np.frombuffer(joined, np.uint8) == ord(" "))
    starts = np.append(0, stops[:-1] + 1)
    # A word's hash is the sum of the hashes of its 8-byte slices, each mixed with its byte offset.
    slice_offsets = lengths_to_offsets((stops - starts + 7) // 8)
    word_indices = np.repeat(np.arange(len(starts)), np.diff(slice_offsets))
    byte_offsets = 8 * (np.arange(len(word_indices)) - slice_offsets[word_indices])
    unused_bits = (
        64 - 8 * np.minimum((stops - starts)[word_indices] - byte_offsets, 8)
    ).astype(np.uint64)
    slices = sliding_uint64(joined)[starts[word_indices] + byte_offsets] << unused_bits
    hashes = np.add.reduceat(
        hash_uint64(slices + byte_offsets.astype(np.uint64)), slice_offsets[:-1]
    )
    buckets = (hashes >> 40) % WORD_BUCKETS
    words_per_text = np.diff(
        starts.searchsorted(lengths_to_offsets([len(text) + 1 for text in encoded]))
    )
    flat_indices = np.repeat(
        np.arange(len(texts)) * WORD_BUCKETS, words_per_text
    ) + buckets.astype(int)
    counts = np.bincount(flat_indices, minlength=len(texts) * WORD_BUCKETS)
    return counts.reshape(len(texts), WORD_BUCKETS).astype(np.float32)
