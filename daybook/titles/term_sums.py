"""Distributed per-term sums over blocks of titles.

Terms are partitioned into bins. Each block sends its partial sums to the bins; each bin reduces
them and replies to each block with the totals for its terms. Terms are shuffled in compressed
batches instead of one row each, zeros are omitted, and replies carry no term ids because they
preserve the request order.

Blocks that exchange sums repeatedly register their terms only once. The bins store the resulting
*routes*, after which only nonzero sums are sent in either direction.
"""

import math
from collections.abc import Iterable, Mapping, Sequence

import numpy as np
import pyarrow as pa

MESSAGE_SCHEMA = "address INT, sender INT, payload BINARY"

_WORD_BYTES = 8


def encode_partial_sums(
    sender: int, bins: range, terms: np.ndarray, sums: np.ndarray
) -> pa.Table:
    """Encode a block's terms and their rows of partial sums as one message per bin."""
    partitions = _term_indices_by_bin(terms, bins).items()
    return _encode_messages(
        sender,
        {
            bin_id: encode([terms[idx], *_to_sparse(sums[idx])])
            for bin_id, idx in partitions
        },
    )


def reduce_partial_sums(messages: pa.Table) -> list[np.ndarray]:
    """Return a bin's routes and totals, summing in sender order for deterministic results."""
    senders, payloads = _decode_messages(messages)
    terms, masks, values = zip(*payloads)
    routes = _routes_from_terms(senders, terms)
    return [*routes, *_compute_totals(routes, senders, masks, values)]


def encode_term_registrations(sender: int, bins: range, terms: np.ndarray) -> pa.Table:
    """Encode one message per bin listing the block's terms that belong to that bin."""
    return _encode_messages(
        sender,
        {
            bin_id: encode([terms[idx]])
            for bin_id, idx in _term_indices_by_bin(terms, bins).items()
        },
    )


def build_routes(messages: pa.Table) -> list[np.ndarray]:
    """Build a bin's routes (its senders and their terms) from :func:`encode_term_registrations`."""
    senders, payloads = _decode_messages(messages)
    return _routes_from_terms(senders, [terms for (terms,) in payloads])


def encode_routed_sums(
    sender: int, bins: range, terms: np.ndarray, sums: np.ndarray
) -> pa.Table:
    """Encode sums like :func:`encode_partial_sums`, for a block whose terms are registered."""
    return _encode_nonzero_sums(sender, _term_indices_by_bin(terms, bins).items(), sums)


def reduce_routed_sums(
    routes: Sequence[np.ndarray], messages: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Compute a bin's totals from :func:`encode_routed_sums` messages."""
    senders, payloads = _decode_messages(messages)
    return _compute_totals(routes, senders, *zip(*payloads))


def encode_totals(bin_id: int, routes_and_totals: Sequence[np.ndarray]) -> pa.Table:
    """Encode a bin's replies to the blocks from its routes and totals."""
    senders, sizes, positions, *totals = routes_and_totals
    return _encode_nonzero_sums(
        bin_id, zip(senders.tolist(), _split(positions, sizes)), _to_dense(*totals)
    )


def decode_totals(messages: pa.Table, bins: range, terms: np.ndarray) -> np.ndarray:
    """Decode one row of totals per term of a block, using zeros for bins that sent no reply."""
    (senders, payloads), partitions = _decode_messages(messages), _term_indices_by_bin(
        terms, bins
    )
    received = _to_dense(*map(np.concatenate, zip(*payloads)))
    totals = np.zeros((len(terms), received.shape[1]))
    totals[np.concatenate([partitions[sender] for sender in senders.tolist()])] = (
        received
    )
    return totals


def encode(arrays: Iterable[np.ndarray]) -> bytes:
    """Serialize arrays into one losslessly compressed binary value.

    With many blocks, each message holds only a few numbers, so the array header is kept small.
    """
    parts = []
    for array in map(np.asarray, arrays):
        header = [ord(array.dtype.char), np.isfortran(array), array.ndim, *array.shape]
        padding = bytes(-array.nbytes % _WORD_BYTES)
        parts += [np.array(header, np.int64).tobytes(), array.tobytes("A"), padding]
    uncompressed = b"".join(parts)
    return len(uncompressed).to_bytes(_WORD_BYTES) + pa.compress(
        uncompressed, "zstd", asbytes=True
    )


def decode(payload: bytes | pa.Buffer) -> list[np.ndarray]:
    """Deserialize a payload from :func:`encode` into read-only arrays."""
    view = memoryview(payload)
    uncompressed = pa.decompress(
        view[_WORD_BYTES:], int.from_bytes(view[:_WORD_BYTES]), "zstd"
    )
    words = np.frombuffer(memoryview(uncompressed).toreadonly(), np.int64)
    arrays = []
    while len(words):
        dtype_code, is_fortran, ndim = words[:3].tolist()
        shape = words[3 : 3 + ndim].tolist()
        words = words[3 + ndim :]
        array = words.view(chr(dtype_code))[: math.prod(shape)]
        arrays.append(array.reshape(shape, order="F" if is_fortran else "C"))
        words = words[math.ceil(array.nbytes / _WORD_BYTES) :]
    return arrays


def _decode_messages(messages: pa.Table) -> tuple[np.ndarray, list[list[np.ndarray]]]:
    """Return the sorted sender ids and their decoded payloads."""
    messages = messages.sort_by("sender")
    return messages["sender"].to_numpy(), [
        decode(payload.as_buffer()) for payload in messages["payload"]
    ]


def _routes_from_terms(
    senders: np.ndarray, terms: Sequence[np.ndarray]
) -> list[np.ndarray]:
    _, positions = np.unique_inverse(np.concatenate(terms))
    return [
        senders,
        np.array([len(term_ids) for term_ids in terms]),
        positions.astype(np.int32),
    ]


def _compute_totals(
    routes: Sequence[np.ndarray],
    senders: np.ndarray,
    masks: Sequence[np.ndarray],
    values: Sequence[np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    registered_senders, sizes, positions = routes
    num_terms = int(positions.max()) + 1
    width = masks[0].shape[1]
    sent_positions = positions[
        np.repeat(np.isin(registered_senders, senders), sizes)
    ].astype(np.intp)
    rows, columns = np.concatenate(masks).nonzero()
    totals = np.bincount(
        sent_positions[rows] * width + columns,
        np.concatenate(values),
        num_terms * width,
    )
    return _to_sparse(totals.reshape(num_terms, width))


def _encode_nonzero_sums(
    sender: int, partitions: Iterable[tuple[int, np.ndarray]], sums: np.ndarray
) -> pa.Table:
    """Encode the rows for each address as one message, skipping partitions that are all zero."""
    has_nonzero = sums.any(axis=1)
    nonzero_partitions = (
        (address, sums[idx]) for address, idx in partitions if has_nonzero[idx].any()
    )
    return _encode_messages(
        sender,
        {address: encode(_to_sparse(rows)) for address, rows in nonzero_partitions},
    )


def _term_indices_by_bin(terms: np.ndarray, bins: range) -> dict[int, np.ndarray]:
    """Map each bin id to the indices of the terms assigned to it."""
    bin_ids = bins.start + terms % len(bins)
    used_bins, sizes = np.unique(bin_ids, return_counts=True)
    return dict(
        zip(used_bins.tolist(), _split(np.argsort(bin_ids, kind="stable"), sizes))
    )


def _split(values: np.ndarray, sizes: np.ndarray) -> list[np.ndarray]:
    return np.split(values, sizes.cumsum())[:-1]


def _to_sparse(dense: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mask = dense != 0
    return mask.view(np.uint8), dense[mask]


def _to_dense(mask: np.ndarray, values: np.ndarray) -> np.ndarray:
    dense = np.zeros(mask.shape)
    dense[mask.view(bool)] = values
    return dense


def _encode_messages(sender: int, payloads: Mapping[int, bytes]) -> pa.Table:
    return pa.table(
        {
            "address": pa.array(list(payloads), pa.int32()),
            "sender": np.full(len(payloads), sender, np.int32),
            "payload": pa.array(list(payloads.values()), pa.binary()),
        }
    )
