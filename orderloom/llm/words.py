"""Vectorized word tokenization and hashing for text batches, without a Python object per word."""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from orderloom.llm.arrays import byte_view

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_SHORT_WORD_BYTES = 32
# In scripts written without spaces, each character is a word. Non-ASCII symbols are delimiters.
_NON_ASCII_BOUNDARY_PATTERN = (
    r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}])|[^\x00-\x7F\pL\pN\pM]"
)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | (data - np.uint8(0x09) <= 4)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padded at the end."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def shingle_hashes(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash every complete shingle of ``size`` consecutive words."""
    count = max(len(word_hashes) - size + 1, 0)
    combined = word_hashes[:count]
    for offset in range(1, size):
        combined = combined * _GOLDEN_GAMMA + word_hashes[offset : offset + count]
    return mix64(combined)


@dataclass(frozen=True)
class TokenizedTexts:
    """Words stored as byte ranges into ``data``, with ``offsets`` delimiting each text's words."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize texts on ASCII whitespace."""
        data, bounds = byte_view(texts)
        return cls.marked(data, bounds, ~is_space(data))

    @classmethod
    def folded(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize texts into alphanumeric runs after NFKC normalization and case folding."""
        normalized = [
            unicodedata.normalize("NFKC", text).casefold() for text in texts.to_pylist()
        ]
        delimited = pc.replace_substring_regex(
            pa.array(normalized, pa.string()), _NON_ASCII_BOUNDARY_PATTERN, r" \1 "
        )
        data, bounds = byte_view(delimited)
        is_letter = (data >= 0x80) | (data - np.uint8(ord("a")) < 26)
        return cls.marked(data, bounds, is_letter | (data - np.uint8(ord("0")) < 10))

    @classmethod
    def marked(
        cls, data: np.ndarray, bounds: np.ndarray, word_mask: np.ndarray
    ) -> TokenizedTexts:
        """Tokenize each text into the contiguous byte runs selected by ``word_mask``."""
        is_continuation = np.zeros(len(data) + 1, bool)
        is_continuation[1:-1] = word_mask[1:] & word_mask[:-1]
        is_continuation[bounds] = False
        starts = np.flatnonzero(word_mask & ~is_continuation[:-1])
        ends = np.flatnonzero(word_mask & ~is_continuation[1:]) + 1
        return cls(data, starts, ends, np.searchsorted(starts, bounds))

    def stems(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return prefix hashes and per-text offsets for words longer than ``size`` bytes.

        Each prefix is the word's first ``size`` bytes. ``size`` must be at most 8.
        """
        word_indices = np.flatnonzero(self.ends - self.starts > size)
        prefixes = (
            sliding_uint64(self.data)[self.starts[word_indices]] & _LOW_BYTE_MASKS[size]
        )
        return mix64(prefixes), np.searchsorted(word_indices, self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word."""
        lengths = self.ends - self.starts
        blocks = sliding_uint64(self.data)
        hashes = lengths.astype(np.uint64) * _GOLDEN_GAMMA
        for offset in range(0, _SHORT_WORD_BYTES, 8):
            active = np.flatnonzero(lengths > offset) if offset else slice(None)
            masks = _LOW_BYTE_MASKS[np.minimum(lengths[active] - offset, 8)]
            hashes[active] = mix64(
                hashes[active] ^ (blocks[self.starts[active] + offset] & masks)
            )
        for index in np.flatnonzero(lengths > _SHORT_WORD_BYTES):
            hashes[index] = xxhash.xxh64_intdigest(
                self.data[self.starts[index] : self.ends[index]]
            )
        return hashes
