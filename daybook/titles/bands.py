"""Seeded locality-sensitive hashing (LSH) to find similar titles without comparing all pairs.

Each hash samples one term of a unit vector with probability equal to its squared weight, using
exponential variates shared by all vectors (Moulton and Jiang, ICDM 2018). For two titles with no
repeated words, the collision probability is at least their squared cosine similarity. A band
combines several hashes, and titles become a candidate pair if they match on a whole band. Larger
groups use more hashes per band to limit false positives, and more bands to preserve recall. The
number of bands per title grows more slowly than the square root of the group size.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Maximum probability that a pair exactly at the similarity threshold matches in no band.
FALSE_NEGATIVE_RATE = 0.02
# Add one hash per band each time the group size grows by this factor.
_GROWTH_PER_HASH = 6

# SplitMix64 generator constants.
_SPLITMIX_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX_ROUNDS = (
    (30, np.uint64(0xBF58476D1CE4E5B9)),
    (27, np.uint64(0x94D049BB133111EB)),
)


def band_shape(group_size: int, threshold: float) -> tuple[int, int]:
    """Return the number of hashes per band and the number of bands."""
    hashes_per_band = max(math.ceil(math.log(group_size, _GROWTH_PER_HASH)), 1)
    return hashes_per_band, math.ceil(
        -math.log(FALSE_NEGATIVE_RATE) / threshold ** (2 * hashes_per_band)
    )


def band_keys(
    id_col: str, term_ids_col: str, weights: Column, shape: tuple[int, int], seed: int
) -> Column:
    """Return an array column of each vector's LSH band keys.

    ``weights`` covers the shared terms in ``term_ids_col``. The rest of the unit norm comes from
    terms unique to the vector identified by ``id_col``. Bands that sample a unique term cannot
    match another vector and are omitted.
    """

    @F.arrow_udf("array<bigint>")
    def compute_band_keys(
        vector_ids: pa.Array, term_ids: pa.Array, term_weights: pa.Array
    ) -> pa.Array:
        rows = zip(
            *(
                column.to_numpy(zero_copy_only=False)
                for column in (vector_ids, term_ids, term_weights)
            )
        )
        keys = (
            vector_band_keys(np.append(shared_ids, vector_id), w, shape, seed)
            for vector_id, shared_ids, w in rows
        )
        return pa.array(keys, pa.list_(pa.int64()))

    return compute_band_keys(id_col, term_ids_col, weights)


def vector_band_keys(
    term_ids: np.ndarray, weights: np.ndarray, shape: tuple[int, int], seed: int
) -> np.ndarray:
    """Compute one vector's band keys. The last ID has no weight and represents its unique terms."""
    hashes_per_band, num_bands = shape
    rates = np.append(weights**2, max(1 - weights @ weights, 1e-12))
    keys = mix64(
        np.int64(seed).view(np.uint64)
        + _SPLITMIX_GAMMA * np.arange(num_bands, dtype=np.uint64)
    )
    for _ in range(hashes_per_band):
        hashes = mix64(keys[:, None] + _SPLITMIX_GAMMA * term_ids.view(np.uint64))
        sampled_indices = (np.log((hashes + 0.5) / 2**64) / rates).argmax(axis=1)
        # The sampled term's hash seeds the next round, so equal keys imply equal samples so far.
        keys = hashes[np.arange(len(keys)), sampled_indices][
            sampled_indices < len(weights)
        ]
    return keys.view(np.int64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    for shift, multiplier in _SPLITMIX_ROUNDS:
        values = (values ^ values >> shift) * multiplier
    return values ^ values >> 31
