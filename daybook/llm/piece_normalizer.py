"""SentencePiece normalisation with byte-level alignment to the source text.

A model's precompiled character map is a double-array trie over UTF-8 followed by its replacement
strings. The longest matching key at each position is replaced, and unmatched characters are copied.
Trie traversal is vectorised over all positions in a text.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
from sentencepiece import sentencepiece_model_pb2

from daybook.llm.batches import lengths_to_offsets

SPACE_MARKER = "▁".encode()
_SPACE = ord(" ")


class AlignedBytes(NamedTuple):
    """Normalised bytes with the source offset of each byte, plus a trailing end offset."""

    text: bytes
    origins: np.ndarray


class CharacterMap:
    """A model's precompiled replacement rules."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        units = np.frombuffer(compiled, "<u4", size // 4, offset=4).astype(np.int64)
        # Unpack the bit fields of each trie unit, as defined by the file format.
        self.labels = units & 0x800000FF
        self.ends_key = units & 0x100 > 0
        self.children = np.arange(len(units)) ^ units >> 10 << ((units & 0x200) >> 6)
        self.values = units & 0x7FFFFFFF
        self.replacements = np.frombuffer(compiled, np.uint8, offset=4 + size)
        self.terminators = np.flatnonzero(self.replacements == 0)

    def longest_keys(
        self, data: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Find the longest matching key at each start offset.

        Returns the match lengths (0 for no match), replacement offsets and replacement lengths.
        """
        lengths, offsets = np.zeros((2, len(starts)), np.int64)
        active = np.arange(len(starts))
        nodes = np.zeros(len(starts), np.int64)
        depth = 0
        while len(active):
            positions = starts[active] + depth
            byte = data.take(positions, mode="clip")
            nodes = self.children[nodes] ^ byte
            matched = (
                (self.labels[nodes] == byte) & (positions < len(data)) & (byte != 0)
            )
            active = active[matched]
            nodes = nodes[matched]
            depth = depth + 1
            is_terminal = self.ends_key[nodes]
            lengths[active[is_terminal]] = depth
            offsets[active[is_terminal]] = self.values[
                self.children[nodes[is_terminal]]
            ]
        return (
            lengths,
            offsets,
            self.terminators[self.terminators.searchsorted(offsets)] - offsets,
        )


class Normalizer:
    """Applies a model's character map and whitespace rules."""

    def __init__(self, model: sentencepiece_model_pb2.ModelProto):
        self.spec = model.normalizer_spec
        self.space_goes_last = model.trainer_spec.treat_whitespace_as_suffix
        compiled = self.spec.precompiled_charsmap
        self.rules = CharacterMap(compiled) if compiled else None
        user_symbols = [
            p.piece.encode() for p in model.pieces if p.type == p.USER_DEFINED
        ]
        longest_first = b"|".join(
            map(re.escape, sorted(user_symbols, key=len, reverse=True))
        )
        self.protected = (
            re.compile(b"(?=(%b))" % longest_first) if user_symbols else None
        )

    def __call__(self, source: bytes) -> AlignedBytes:
        """Normalise ``source``, which must be valid UTF-8."""
        data = np.frombuffer(source, np.uint8)
        is_char_start = data & 0xC0 != 0x80
        if self.rules is None:
            origins = np.maximum.accumulate(
                np.arange(len(data), dtype=np.int32) * is_char_start
            )
            indent = len(source) - len(source.lstrip(b" "))
        else:
            data, origins, indent = self._replace(
                source, data, np.flatnonzero(is_char_start)
            )
        start = indent if self.spec.remove_extra_whitespaces else 0
        if start == len(source):
            return AlignedBytes(b"", np.zeros(1, np.int32))
        return self._mark_spaces(data, np.append(origins, np.int32(len(source))), start)

    def _replace(self, source: bytes, data: np.ndarray, starts: np.ndarray) -> tuple:
        """Return the rewritten bytes, source offsets and leading whitespace length in bytes."""
        pool = np.concatenate((data, self.rules.replacements))
        widths = np.diff(starts, append=len(data))
        consumed, offsets, lengths = self.rules.longest_keys(data, starts)
        passthrough = consumed == 0
        consumed[passthrough] = widths[passthrough]
        for match in self.protected.finditer(source) if self.protected else ():
            idx = starts.searchsorted(match.start())
            passthrough[idx], consumed[idx] = True, len(match[1])
        offsets = np.where(passthrough, starts, offsets + len(data))
        lengths = np.where(passthrough, consumed, lengths)

        # Skip positions already consumed by an earlier multi-character match.
        keep_mask = np.ones(len(starts), bool)
        for idx in np.flatnonzero(consumed > widths).tolist():
            if keep_mask[idx]:
                keep_mask[
                    idx + 1 : starts.searchsorted(starts[idx] + consumed[idx])
                ] = False
        starts = starts[keep_mask]
        offsets = offsets[keep_mask]
        lengths = lengths[keep_mask]
        bounds = lengths_to_offsets(lengths)
        rewritten = pool[
            np.repeat(offsets - bounds[:-1], lengths) + np.arange(bounds[-1])
        ]
        indent = starts[(lengths != 1) | (pool[offsets] != _SPACE)].min(
            initial=len(data)
        )
        return rewritten, np.repeat(starts, lengths).astype(np.int32), indent

    def _mark_spaces(
        self, data: np.ndarray, origins: np.ndarray, start: int
    ) -> AlignedBytes:
        spec = self.spec
        marker = SPACE_MARKER if spec.escape_whitespaces else b" "
        if spec.remove_extra_whitespaces:
            keep_mask = (data != _SPACE) | (np.append(_SPACE, data)[:-1] != _SPACE)
            data = data[keep_mask]
            origins = origins[np.append(keep_mask, True)]
        widths = np.ones(len(origins), np.int64)
        widths[:-1] += (data == _SPACE) * np.uint8(len(marker) - 1)
        text = data.tobytes().replace(b" ", marker)
        origins = np.repeat(origins, widths)
        if spec.add_dummy_prefix and not self.space_goes_last:
            text = marker + text
            origins = np.append(np.full(len(marker), start, np.int32), origins)
        end = len(text)
        while spec.remove_extra_whitespaces and text.endswith(marker, 0, end):
            end -= len(marker)
        text, origins = text[:end], origins[: end + 1]
        if spec.add_dummy_prefix and self.space_goes_last:
            text = text + marker
            origins = np.pad(origins, (0, len(marker)), "edge")
        return AlignedBytes(text, origins)
