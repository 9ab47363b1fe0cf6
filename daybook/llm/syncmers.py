"""Document fingerprints from closed syncmers (Edgar, PeerJ 2021).

A k-mer (here, k bytes of UTF-8) is a closed syncmer if its first or last s-mer has the smallest
hash. Selection depends only on the k-mer, so a passage has the same anchors regardless of its
position. Every window of ``k - s`` consecutive k-mers contains at least one anchor.

A fingerprint is serialized as ``k:s:`` followed by each anchor's delta-encoded position and
32-bit hash in Base64. Text shorter than ``4 * k`` bytes has too few k-mers to be robust to edits,
so further ``;``-separated levels are appended, halving ``k`` and ``s`` each time, down to 2-mers.
Two texts are compared at their finest common level.

All functions operate row by row on texts of any length and require no shuffle. Duplicate rows
get identical results, and empty input produces empty output.
"""

import base64
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from daybook.llm.batches import sliding_uint64, hash_uint64, iter_utf8_bytes

_ANCHOR_DTYPE = np.dtype([("gap", "u1"), ("hash", "<u4")])
_PASSAGE_FIELDS = ("start", "other_start", "length", "anchors")
# Text length, in multiples of k bytes, at which each half is guaranteed a complete syncmer.
_AMPLE_LENGTH = 4


class Anchors(NamedTuple):
    """A decoded fingerprint level: its parameters and its anchors' byte positions and hashes."""

    k: int
    s: int
    positions: np.ndarray
    hashes: np.ndarray


def fingerprint(text: Column | str, k: int = 32, s: int = 8) -> Column:
    """Compute the fingerprint of the full text, with about ``2 / (k - s + 1)`` anchors per byte.

    Null is treated as empty. Short texts get extra levels with smaller k-mers. If the text is
    shorter than a level's ``k``, the entire text is that level's only anchor.
    """
    if not (1 <= s <= 8 and s < k <= 255):
        raise ValueError("s must be from 1 to 8, and k greater than s and at most 255")

    @F.arrow_udf("string")
    def syncmer_fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array(
            (_encode_levels(data, k, s) for data in iter_utf8_bytes(texts)), pa.string()
        )

    return syncmer_fingerprint(text)


def likeness(one: Column | str, other: Column | str) -> Column:
    """Compute Dice similarity: the fraction (0 to 1) of all anchors in :func:`shared_passages`.

    Identical fingerprints score 1. Returns null if either is null or their parameters differ.
    """

    @F.arrow_udf("double")
    def syncmer_likeness(left: pa.Array, right: pa.Array) -> pa.Array:
        return _compare(left, right, _dice_similarity, pa.float64())

    return syncmer_likeness(one, other)


def shared_passages(one: Column | str, other: Column | str) -> Column:
    """Find passages shared by two fingerprinted texts.

    ``start``, ``other_start`` and ``length`` are in bytes. A passage is a run of two or more
    matching ``anchors`` with the same shift, or a single unshifted anchor. This detects moved
    passages while rejecting spurious matches. Occurrences are paired in order, so a passage that
    appears once in ``one`` and twice in ``other`` is reported only at its first occurrence.
    """
    fields = ", ".join(f"{name}: BIGINT" for name in _PASSAGE_FIELDS)
    return_type = pa.list_(pa.struct([(name, pa.int64()) for name in _PASSAGE_FIELDS]))

    @F.arrow_udf(f"ARRAY<STRUCT<{fields}>>")
    def syncmer_passages(left: pa.Array, right: pa.Array) -> pa.Array:
        return _compare(
            left,
            right,
            lambda a, b: list(zip(*_find_shared_passages(a, b))),
            return_type,
        )

    return syncmer_passages(one, other)


def decode_anchors(encoded: bytes, level: int = 0) -> Anchors:
    """Decode one fingerprint level. Defaults to the coarsest, which is always present."""
    k, s, payload = encoded.split(b";")[level].split(b":")
    anchors = np.frombuffer(base64.b64decode(payload), _ANCHOR_DTYPE)
    return Anchors(
        int(k), int(s), anchors["gap"].cumsum(dtype=np.int64), anchors["hash"]
    )


def hash_smers(data: bytes, s: int) -> np.ndarray:
    """Return the hashes used to rank the s-mers of ``data``."""
    smers = sliding_uint64(data)[: len(data) - s + 1] & np.uint64(256**s - 1)
    return (hash_uint64(smers) >> 32).astype(np.uint32)


def _find_closed_syncmers(data: bytes, k: int, s: int) -> np.ndarray:
    hashes = window_min = hash_smers(data, s)
    width, covered = k - s + 1, 1
    while covered < width:
        step = min(covered, width - covered)
        window_min = np.minimum(window_min[:-step], window_min[step:])
        covered += step
    return np.flatnonzero(
        window_min == np.minimum(hashes[: len(window_min)], hashes[width - 1 :])
    )


def _encode_levels(data: bytes, k: int, s: int) -> bytes:
    levels = [_write(data, k, s)]
    while k > 2 and len(data) < _AMPLE_LENGTH * k:
        k, s = (k + 1) // 2, max(s // 2, 1)
        levels.append(_write(data, k, s))
    return b";".join(levels)


def _write(data: bytes, k: int, s: int) -> bytes:
    if len(data) < k:
        anchors = np.array([(0, xxhash.xxh32_intdigest(data))], _ANCHOR_DTYPE)
    else:
        positions = _find_closed_syncmers(data, k, s)
        words = sliding_uint64(data)
        # Text too short for the window guarantee may have no syncmer; use the first and last k-mer.
        positions = positions if len(positions) else np.unique([0, len(data) - k])
        hashes = np.zeros(len(positions), np.uint64)
        for offset in range(0, k, 8):
            word = words[positions + offset] & np.uint64(256 ** min(8, k - offset) - 1)
            hashes = hash_uint64(hashes ^ word)
        anchors = np.empty(len(positions), _ANCHOR_DTYPE)
        anchors["gap"][0], anchors["gap"][1:] = (
            positions[0],
            positions[1:] - positions[:-1],
        )
        anchors["hash"] = hashes >> 32
    return b"%d:%d:%b" % (k, s, base64.b64encode(anchors.tobytes()))


def _compare(
    left: pa.Array, right: pa.Array, compare_fn, return_type: pa.DataType
) -> pa.Array:
    def compare_pair(one: bytes, other: bytes):
        if not one or not other or one.split(b":", 2)[:2] != other.split(b":", 2)[:2]:
            return None
        finest_level = min(one.count(b";"), other.count(b";"))
        return compare_fn(
            decode_anchors(one, finest_level), decode_anchors(other, finest_level)
        )

    return pa.array(
        list(map(compare_pair, iter_utf8_bytes(left), iter_utf8_bytes(right))),
        return_type,
    )


def _dice_similarity(a: Anchors, b: Anchors) -> float:
    *_, anchor_counts = _find_shared_passages(a, b)
    return 2 * int(anchor_counts.sum()) / (len(a.hashes) + len(b.hashes))


def _find_shared_passages(a: Anchors, b: Anchors) -> tuple[np.ndarray, ...]:
    positions, shifts = _match_anchors(a, b)
    is_boundary = np.ones(len(shifts) + 1, bool)
    is_boundary[1:-1] = shifts[1:] != shifts[:-1]
    is_boundary[1:-1] |= positions[1:] - positions[:-1] > a.k
    boundaries = np.flatnonzero(is_boundary)
    first, last = boundaries[:-1], boundaries[1:] - 1
    is_passage = (last > first) | (shifts[first] == 0)
    first, last = first[is_passage], last[is_passage]
    starts = positions[first]
    return (
        starts,
        starts + shifts[first],
        positions[last] + a.k - starts,
        last - first + 1,
    )


def _match_anchors(a: Anchors, b: Anchors) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions in ``a`` of anchors also found in ``b``, and their shifts.

    The n-th occurrence of an anchor is paired only with its n-th occurrence in the other text,
    so repetitive texts add no extra cost.
    """
    packed_a, packed_b = (
        np.sort(x.hashes.astype(np.int64) << 31 | x.positions) for x in (a, b)
    )
    hashes, position_mask = packed_a >> 31, 2**31 - 1
    occurrence = np.arange(len(packed_a)) - hashes.searchsorted(hashes)
    candidates = np.append(packed_b, -1).take(
        packed_b.searchsorted(hashes << 31) + occurrence, mode="clip"
    )
    is_match = candidates >> 31 == hashes
    pairs = np.sort(
        (packed_a[is_match] & position_mask) << 31
        | candidates[is_match] & position_mask
    )
    return pairs >> 31, (pairs & position_mask) - (pairs >> 31)
