"""Vectorised NumPy utilities for processing batches of texts."""

from __future__ import annotations

import functools
import string
import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = 0x20
# The odd multipliers of the SplitMix64 generator.
GOLDEN, MIX_A, MIX_B = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
ASCII_NORMALIZATION_TABLE = bytes.maketrans(
    f"{string.ascii_uppercase}\t\n\v\f\r".encode(),
    f"{string.ascii_lowercase}     ".encode(),
)
ASCII_PUNCTUATION_TO_SPACE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else SPACE for byte in range(256)
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit values."""
    values = (values ^ (values >> 30)) * MIX_A
    values = (values ^ (values >> 27)) * MIX_B
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def value_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and their counts."""
    values = np.sort(values)
    run_starts = np.flatnonzero(run_start_mask(values))
    return values[run_starts], np.diff(run_starts, append=len(values))


def flatten(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten an Arrow list array into its values and list offsets."""
    return pc.list_flatten(lists).to_numpy(), lengths_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from values and offsets. This is the inverse of :func:`flatten`."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


class KeySet:
    """Sorted, distinct hashes for bulk lookups. A low-bit prefilter rejects most misses before the binary search."""

    def __init__(self, keys: np.ndarray) -> None:
        self.keys = keys
        self._mask = 2 ** (len(keys).bit_length() + 4) - 1
        self._possible = np.zeros(self._mask + 1, bool)
        self._possible[(keys & self._mask).astype(np.intp)] = True

    def find(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the values present in the set, and the indices of their matching keys."""
        candidate_idx = np.flatnonzero(
            self._possible[(values & self._mask).astype(np.intp)]
        )
        key_idx = np.minimum(
            np.searchsorted(self.keys, values[candidate_idx]), len(self.keys) - 1
        )
        is_match = self.keys[key_idx] == values[candidate_idx]
        return candidate_idx[is_match], key_idx[is_match]


class Tokens(NamedTuple):
    """64-bit token hashes for a batch of texts. The tokens of text ``i`` are ``hashes[bounds[i]:bounds[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    def grams(self, size: int, keep_short: bool = False) -> Tokens:
        """Hash every n-gram of ``size`` tokens. With ``keep_short``, a shorter non-empty text yields one n-gram."""
        lengths = np.diff(self.bounds)
        counts = np.maximum(lengths - size + 1, (lengths > 0) & keep_short)
        short_idx = np.flatnonzero((counts > 0) & (lengths < size))
        padded = np.concatenate([self.hashes, np.zeros(size, np.uint64)])
        ngram_hashes = np.zeros(len(self.hashes), np.uint64)
        short_hashes = np.zeros(len(short_idx), np.uint64)
        for i in range(size):
            ngram_hashes = (
                (ngram_hashes << 23) | (ngram_hashes >> 41)
            ) * GOLDEN + padded[i : i + len(ngram_hashes)]
            is_last_token = lengths[short_idx] == i + 1
            short_hashes[is_last_token] = ngram_hashes[
                self.bounds[short_idx[is_last_token]]
            ]
        ngram_hashes[self.bounds[short_idx]] = short_hashes
        return Tokens(
            mix64(ngram_hashes[concat_ranges(self.bounds[:-1], counts)]),
            lengths_to_offsets(counts),
        )

    def counted(self) -> tuple[Tokens, np.ndarray]:
        """Return each text's distinct tokens, sorted by hash, and their counts within that text."""
        hashes = self.hashes.copy()
        for segment in np.split(hashes, self.bounds[1:-1]):
            segment.sort()
        is_start = run_start_mask(hashes)
        is_start[self.bounds[self.bounds < len(hashes)]] = True
        starts = np.flatnonzero(is_start)
        return Tokens(hashes[starts], np.searchsorted(starts, self.bounds)), np.diff(
            starts, append=len(hashes)
        )


def concat_utf8_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Concatenate texts as UTF-8, each prefixed with a space. Return the bytes and offsets that include the prefix."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    return b" ".join([b"", *encoded]), lengths_to_offsets(
        np.fromiter(map(len, encoded), np.int64, len(encoded)) + 1
    )


def tokenize_whitespace(texts: pa.Array) -> Tokens:
    """Split texts on ASCII whitespace and hash the tokens, lowercasing only A to Z."""
    data, offsets = concat_utf8_bytes(texts)
    return _hash_words(
        np.frombuffer(data.translate(ASCII_NORMALIZATION_TABLE), np.uint8), offsets
    )


def tokenize_alphanumeric(
    texts: pa.Array, max_token_bytes: int | None = None
) -> Tokens:
    """Split texts into lowercase alphanumeric tokens and hash them, truncating each to ``max_token_bytes`` if set."""
    joined, offsets = concat_utf8_bytes(pc.utf8_lower(texts))
    data = np.frombuffer(
        joined.translate(ASCII_PUNCTUATION_TO_SPACE) + b" ", np.uint8
    ).copy()
    lead_byte_idx = np.flatnonzero((data >= 0xC0) & (data < 0xF0))
    b0, b1, b2 = (data[lead_byte_idx + i].astype(np.int32) for i in range(3))
    is_three_byte = b0 >= 0xE0
    code_points = np.where(
        is_three_byte,
        (b0 & 15) << 12 | (b1 & 63) << 6 | b2 & 63,
        (b0 & 31) << 6 | b1 & 63,
    )
    is_separator = ~_word_character_mask()[code_points]
    data[
        concat_ranges(lead_byte_idx[is_separator], 2 + is_three_byte[is_separator])
    ] = SPACE
    return _hash_words(data, offsets, max_token_bytes)


@functools.cache
def _word_character_mask() -> np.ndarray:
    """Return a mask of the Basic Multilingual Plane code points that are letters, combining marks or numbers."""
    return np.array(
        [
            unicodedata.category(chr(code_point))[0] in "LMN"
            for code_point in range(2**16)
        ]
    )


def _hash_words(
    data: np.ndarray, text_offsets: np.ndarray, max_token_bytes: int | None = None
) -> Tokens:
    """Hash space-delimited tokens in eight-byte chunks."""
    data = np.concatenate([data, np.full(9, SPACE, np.uint8)])
    in_token = data != SPACE
    edges = np.flatnonzero(in_token[1:] != in_token[:-1]) + 1
    starts = edges[::2]
    lengths = edges[1::2] - edges[::2]
    if max_token_bytes:
        lengths = np.minimum(lengths, max_token_bytes)
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    hashes = (
        uint64_view[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64) * GOLDEN
    long_idx = np.flatnonzero(lengths > 8)
    if len(long_idx):
        n_extra_chunks = (lengths[long_idx] - 1) // 8
        token_idx = np.repeat(long_idx, n_extra_chunks)
        offset = 8 * concat_ranges(np.ones_like(n_extra_chunks), n_extra_chunks)
        chunks = (
            uint64_view[starts[token_idx] + offset]
            & LOW_BYTE_MASKS[np.minimum(lengths[token_idx] - offset, 8)]
        )
        hashes[long_idx] += np.add.reduceat(
            mix64(chunks + offset.astype(np.uint64) * MIX_A),
            lengths_to_offsets(n_extra_chunks)[:-1],
        )
    return Tokens(mix64(hashes), np.searchsorted(starts, text_offsets))
