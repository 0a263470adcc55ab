"""Length-limited canonical Huffman coding with independently decodable blocks."""

from functools import cached_property

import numpy as np

from reportlift.llm.arrays import lengths_to_offsets, run_starts

# A code must fit in the 32-bit window read from the byte in which it starts.
MAX_CODE_BITS = 24


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Return optimal code lengths of at most ``max_bits``, using package-merge (Larmore and Hirschberg, 1990).

    Unused symbols get length 0, and ties are broken by symbol.
    """
    used_symbols = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or len(used_symbols) > 1 << max_bits:
        raise ValueError(
            f"{len(used_symbols)} symbols cannot be coded with a limit of {max_bits} bits"
        )
    used_symbols = used_symbols[np.argsort(counts[used_symbols], kind="stable")]

    levels, packages = [], np.empty(0, np.int64)
    for _ in range(max_bits):
        weights = np.concatenate([counts[used_symbols], packages])
        order = np.argsort(weights, kind="stable")
        levels.append(order < len(used_symbols))
        packages = weights[order[: len(order) // 2 * 2]].reshape(-1, 2).sum(axis=1)

    lengths = np.zeros(len(counts), np.uint8)
    n_selected = max(1, 2 * len(used_symbols) - 2)
    for is_symbol in reversed(levels):
        n_symbols = int(is_symbol[:n_selected].sum())
        lengths[used_symbols[:n_symbols]] += 1
        n_selected = 2 * (n_selected - n_symbols)
    return lengths


class CanonicalCode:
    """A canonical prefix code, with codewords assigned sequentially by code length and then by symbol."""

    def __init__(self, lengths: np.ndarray) -> None:
        self.lengths = lengths
        self.width = int(lengths.max(initial=1))
        used_symbols = np.flatnonzero(lengths)
        self._in_order = used_symbols[np.argsort(lengths[used_symbols], kind="stable")]
        # Decoding table entries per code: the number of full-width bit strings that have it as a prefix.
        self._shares = 1 << (self.width - lengths[self._in_order].astype(np.int64))
        self._left_aligned = np.zeros(len(lengths), np.uint64)
        self._left_aligned[self._in_order] = lengths_to_offsets(self._shares)[
            :-1
        ].astype(np.uint64) << (64 - self.width)

    @cached_property
    def _table(self) -> np.ndarray:
        """The decoding table, which maps each full-width bit string to its first symbol."""
        return np.repeat(self._in_order, self._shares).astype(np.int32)

    def encode(self, symbols: np.ndarray, block_size: int) -> tuple[bytes, np.ndarray]:
        """Encode one or more symbols, returning the MSB-first bitstream and the bit offset of each block."""
        offsets = lengths_to_offsets(self.lengths[symbols])
        starts = offsets[:-1]
        shifted_codes = self._left_aligned[symbols] >> (starts & 31).view(np.uint64)
        # Pack the codes that start in the same 32-bit word; they may overflow into the next word.
        word_pairs = np.bitwise_or.reduceat(
            shifted_codes, np.flatnonzero(run_starts(starts >> 5))
        )
        words = np.append(word_pairs >> np.uint64(32), np.uint64(0))
        words[1:] |= word_pairs & np.uint64(0xFFFFFFFF)
        return (
            words.astype(">u4").tobytes()[: (offsets[-1] + 7) // 8],
            starts[::block_size].copy(),
        )

    def decode(
        self, bitstream: bytes, block_offsets: np.ndarray, block_size: int
    ) -> np.ndarray:
        """Decode the blocks at the given bit offsets, vectorized across blocks, and return one row per block.

        Values after the last symbol of a partial block are undefined.
        """
        word_at_byte = np.ndarray(
            len(bitstream), ">u4", bitstream + bytes(3), strides=(1,)
        ).astype(np.int64)
        blocks = np.empty((block_size, len(block_offsets)), np.int32)
        offsets = block_offsets.astype(np.int64)
        for symbols in blocks:
            window = word_at_byte.take(offsets >> 3, mode="clip") >> (
                32 - self.width - (offsets & 7)
            )
            symbols[:] = self._table[window & ((1 << self.width) - 1)]
            offsets += self.lengths.take(symbols)
        return blocks.T
