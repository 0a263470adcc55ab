"""Vectorized word splitting and 64-bit hashing of words and n-grams."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reportlift.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    flat_bytes,
    mix64,
    concat_ranges,
    row_numbers,
)

_SPACE = ord(" ")
_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def _build_translation_table(separators: bytes) -> bytes:
    """Return a translation table that lowercases A-Z and replaces the separators with spaces."""
    upper = string.ascii_uppercase.encode()
    lower = string.ascii_lowercase.encode()
    return bytes.maketrans(upper + separators, lower + b" " * len(separators))


WHITESPACE_TABLE = _build_translation_table(string.whitespace.encode())
PUNCTUATION_TABLE = _build_translation_table(
    bytes(code for code in range(128) if not chr(code).isalnum())
)


class Words(NamedTuple):
    """The words of a batch of texts, in order: each word's hash and 8-byte prefix, and each text's offsets."""

    hashes: np.ndarray
    heads: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def stems(self, length: int) -> np.ndarray:
        """Hash the first ``length`` bytes (at most eight) of each word."""
        return mix64(
            (self.heads & _LOW_BYTES[length]) * GOLDEN_RATIO_64 + np.uint64(length)
        )


def split_words(texts: pa.Array, translation_table: bytes) -> Words:
    """Lowercase A-Z and split using ``WHITESPACE_TABLE`` or ``PUNCTUATION_TABLE``; non-ASCII bytes count as letters."""
    padded, text_offsets = flat_bytes(pc.binary_replace_slice(texts, 0, 0, " "))
    data = padded.tobytes().translate(translation_table) + b" " * 8
    in_word = np.frombuffer(data, np.uint8) != _SPACE
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    return Words(
        *hash_spans(data, starts, lengths), np.searchsorted(starts, text_offsets)
    )


def hash_spans(
    data: bytes, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and 8-byte prefix of each span. ``data`` must extend eight bytes past the last span."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    prefixes = uint64_view[starts] & _LOW_BYTES[np.minimum(lengths, 8)]
    hashes = mix64(prefixes + lengths.astype(np.uint64) * GOLDEN_RATIO_64)

    long_idx = np.flatnonzero(lengths > 8)
    counts = (lengths[long_idx] - 1) // 8
    span_idx = long_idx[row_numbers(counts)]
    offset = 8 * concat_ranges(1, counts)
    parts = (
        uint64_view[starts[span_idx] + offset]
        & _LOW_BYTES[np.minimum(lengths[span_idx] - offset, 8)]
    )
    hashes[long_idx] += np.add.reduceat(
        mix64(mix64(parts) + offset.astype(np.uint64)), lengths_to_offsets(counts)[:-1]
    )
    return hashes, prefixes


def split_terms(texts: pa.Array) -> Words:
    """Split into runs of letters and digits, ignoring case and punctuation in all Unicode scripts."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pM\pN]", " "
    )
    return split_words(normalized, PUNCTUATION_TABLE)


def ngrams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash every n-gram of ``size`` consecutive words."""
    count = max(0, len(hashes) - size + 1)
    combined = hashes[:count].copy()
    for shift in range(1, size):
        combined *= GOLDEN_RATIO_64
        combined += hashes[shift : shift + count]
    return mix64(combined)
