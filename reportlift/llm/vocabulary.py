"""Vocabulary loading and high-throughput encoding of large corpora with the ``tokenizers`` library."""

import itertools
import os
import string
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from reportlift.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    distinct_segments,
    flat_bytes,
    concat_ranges,
)
from reportlift.llm.words import hash_spans

BYTE_BPE = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"

# Larger slices deduplicate better, because a smaller fraction of their words is distinct.
ENCODER_SLICE_BYTES = 2 << 20
_WORDS_PER_CALL = 512
_MAX_CACHE_BYTES = 32 << 20

_IS_ASCII_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))


def read_vocabulary(path: str | None, default_name: str) -> bytes:
    """Read a vocabulary file, by default from ``TOKENIZER_DIR``. Tasks receive its bytes rather than its path."""
    return Path(
        path or os.path.join(os.environ["TOKENIZER_DIR"], default_name)
    ).read_bytes()


class TextEncoder:
    """Caching encoder that matches ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    Byte-level BPE never merges across word boundaries, so token ids are cached per word and only cache misses are
    sent to the tokenizer. Any other kind of tokenizer encodes the full texts.
    """

    def __init__(self, tokenizer_json: bytes, specials_as_text: bool = False) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.encode_special_tokens = specials_as_text
        vocabulary = self.tokenizer.get_vocab()
        self.size = max(vocabulary.values()) + 1
        # A byte-level vocabulary represents each byte as one character.
        self._token_bytes = np.zeros(self.size, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._forget_words()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and each text's offsets into them."""
        if not self._encodes_words_alone():
            return self._encode_whole(texts)

        data, text_offsets = flat_bytes(texts)
        is_boundary = _word_ends(data)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        distinct_words, inverse = distinct_segments(data, word_offsets)
        cache_idx = self._remember(distinct_words)
        starts = self._id_bounds[cache_idx]
        lengths = (self._id_bounds[cache_idx + 1] - starts)[inverse]
        ids = self._ids[concat_ranges(starts[inverse], lengths)]
        return (
            ids,
            lengths_to_offsets(lengths)[np.searchsorted(word_offsets, text_offsets)],
        )

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encode = self.tokenizer.encode_batch_fast
        ids = [
            encode([text], add_special_tokens=False)[0].ids
            for text in texts.cast(pa.large_string()).to_pylist()
        ]
        return np.fromiter(
            itertools.chain.from_iterable(ids), np.int32
        ), lengths_to_offsets(list(map(len, ids)))

    def _remember(self, words: pa.Array) -> np.ndarray:
        """Encode and cache any uncached words, and return each word's cache index. ``words`` must be distinct."""
        if self._words.nbytes > _MAX_CACHE_BYTES:
            self._forget_words()
        data, offsets = flat_bytes(words)
        hashes, _ = hash_spans(
            data.tobytes() + bytes(8), offsets[:-1], np.diff(offsets)
        )
        order = np.argsort(hashes)
        cache_idx = np.empty(len(words), np.int64)
        slots = np.searchsorted(self._hashes, hashes[order])
        cache_idx[order] = self._places.take(slots, mode="clip")

        is_miss = pc.not_equal(words, self._words.take(cache_idx)).to_numpy(
            zero_copy_only=False
        )[order]
        miss_idx = order[is_miss]
        cache_idx[miss_idx] = len(self._words) + np.arange(len(miss_idx))
        self._hashes = np.insert(self._hashes, slots[is_miss], hashes[miss_idx])
        self._places = np.insert(self._places, slots[is_miss], cache_idx[miss_idx])
        self._append(words.take(miss_idx))
        return cache_idx

    def _append(self, words: pa.Array) -> None:
        # Batch words by concatenating them wherever the pre-tokenizer is guaranteed to split them again.
        data, offsets = flat_bytes(words)
        needs_split = ~_word_ends(data)[offsets]
        needs_split[::_WORDS_PER_CALL] = True
        ids, _ = self._encode_whole(binary_array(data, offsets[needs_split]))
        id_ends = len(self._ids) + np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), offsets[1:]
        )
        self._words = pa.concat_arrays([self._words, words])
        self._ids, self._id_bounds = np.append(self._ids, ids), np.append(
            self._id_bounds, id_ends
        )

    def _forget_words(self) -> None:
        """Reset the cache to just the empty word. Sorted hashes map to cache indices, which map to token ids."""
        self._hashes, self._places = np.zeros(1, np.uint64), np.zeros(1, np.int32)
        self._words = pa.array([b""], pa.large_binary())
        self._ids, self._id_bounds = np.empty(0, np.int32), lengths_to_offsets([0])

    def _encodes_words_alone(self) -> bool:
        pre_tokenizer = self.tokenizer.pre_tokenizer
        return (
            self.tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and all(
                map(
                    _stays_in_one_word,
                    self.tokenizer.get_added_tokens_decoder().values(),
                )
            )
        )


def _stays_in_one_word(token) -> bool:
    is_one_word = (
        token.content.isascii()
        and not _word_ends(np.frombuffer(token.content.encode(), np.uint8)).any()
    )
    return is_one_word and not (token.lstrip or token.rstrip or token.single_word)


def _word_ends(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 byte offsets where the byte-level split pattern is guaranteed to end a match.

    These are a space or newline after a non-whitespace character, and a comma or full stop after a letter.
    """
    is_non_space = (data > 0x20) & (data < 0x7F)
    # Neither the two-byte characters from U+00C0 nor the three-byte ones from U+4000 include whitespace.
    is_non_space[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_non_space[2:] |= (data[:-2] >= 0xE4) & (data[:-2] <= 0xEF)
    next_byte = data[1:]
    is_end = np.zeros(len(data) + 1, bool)
    is_end[1:-1] = is_non_space[:-1] & (
        (next_byte == ord(" ")) | (next_byte == ord("\n"))
    )
    is_end[1:-1] |= _IS_ASCII_LETTER[data[:-1]] & (
        (next_byte == ord(",")) | (next_byte == ord("."))
    )
    return is_end
