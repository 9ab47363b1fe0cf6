"""Fuzzy hash keys for 64-bit fingerprints, based on the binary Golay code.

The (23, 12, 7) code is perfect: every 23-bit word lies within three bits of exactly one codeword,
and within four bits of one or six. Two words that differ in at most two bits share one of those
nearby codewords, namely the one that a word halfway between them decodes to.

A fingerprint is split into three segments, and each key covers two adjacent ones. By the pigeonhole
principle, at Hamming distance two some segment is equal and the next is within two bits, so a key
combines one raw segment with a codeword index of the next: about 16 keys of 33 bits or more.
At distances up to five, two segments are within two bits each, so both are decoded.
"""

from itertools import combinations

import numpy as np

# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
GENERATOR_POLYNOMIAL = 0b1100_0111_0101
WORD_BITS, CHECK_BITS, INDEX_BITS = 23, 11, 12

# The bit offset and width of each segment. Segments are zero-padded to a full word.
SEGMENTS = ((0, 21), (21, 21), (42, 22))


def generate_bit_patterns(width: int, max_weight: int) -> list[int]:
    """Return all ``width``-bit integers with at most ``max_weight`` set bits, ordered by Hamming weight."""
    return [
        sum(1 << bit for bit in bits)
        for weight in range(max_weight + 1)
        for bits in combinations(range(width), weight)
    ]


def compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word modulo the generator polynomial, which is zero for a codeword."""
    for bit in reversed(range(CHECK_BITS, WORD_BITS)):
        words = words ^ (words >> bit & 1) * (GENERATOR_POLYNOMIAL << bit - CHECK_BITS)
    return words


class GolayKeyGenerator:
    """Generates keys so that fingerprints within Hamming distance ``max_distance`` share at least one."""

    def __init__(self, max_distance: int):
        if not 0 <= max_distance <= 5:
            raise ValueError("the keys cover distances from 0 to 5")
        self.decodes_both = max_distance > 2
        errors = np.array(generate_bit_patterns(WORD_BITS, 4))
        errors = errors[np.argsort(compute_syndromes(errors), kind="stable")]
        syndromes = compute_syndromes(errors)
        self._errors = np.full((2**CHECK_BITS, 6), -1, np.int32)
        self._errors[
            syndromes, np.arange(len(errors)) - syndromes.searchsorted(syndromes)
        ] = errors

    def nearby_codewords(self, words: np.ndarray) -> np.ndarray:
        """Return the indices of the codewords within four bits of each word, padded to six with -1."""
        errors = self._errors[compute_syndromes(words)]
        return np.where(errors < 0, -1, (words[:, None] ^ errors) >> CHECK_BITS)

    def of(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all keys for the signed 64-bit fingerprints, and the source fingerprint of each key."""
        segments = [
            fingerprints >> offset & (1 << width) - 1 for offset, width in SEGMENTS
        ]
        decoded = [self.nearby_codewords(segment) for segment in segments]
        keys, source_fingerprints = [], []
        for segment_index, segment in enumerate(segments):
            first = decoded[segment_index] if self.decodes_both else segment[:, None]
            second = decoded[(segment_index + 1) % len(segments)]
            row, i, j = np.nonzero((first >= 0)[:, :, None] & (second >= 0)[:, None, :])
            keys.append(
                (segment_index << WORD_BITS | first[row, i]) << INDEX_BITS
                | second[row, j]
            )
            source_fingerprints.append(fingerprints[row])
        return np.concatenate(keys), np.concatenate(source_fingerprints)
