"""Utilities for loading tokenizer files and splitting text at safe token boundaries."""

from __future__ import annotations

import os
from pathlib import Path

import numpy as np
import pyarrow as pa

from orderloom.llm.arrays import byte_view, to_string_array

MAX_FILE_BYTES = 64 * 2**20
ASCII_SPACES = b" \t\n\r"

# Pre-tokenizer patterns for byte-level BPE and BPE with end-of-word markers. In both, a word always
# ends where whitespace follows a non-whitespace character.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
WORD_END_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

_LOCAL_NORMALIZERS = (
    *({"type": kind} for kind in ("NFC", "NFD", "Lowercase")),
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)


def read_tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Read a tokenizer file from an absolute path or ``folder`` (default: ``$TOKENIZER_DIR``).

    The file size is capped because the content is broadcast. Executors need no folder access.
    """
    path = (
        Path(name)
        if os.path.isabs(name)
        else Path(folder or os.environ["TOKENIZER_DIR"], name)
    )
    if path.stat().st_size > MAX_FILE_BYTES:
        raise ValueError(f"{path} is too large for a tokenizer file")
    return path.read_bytes()


def split_pattern(config: dict) -> str | None:
    """Return the pre-tokenizer regex of a byte-level ``tokenizer.json``, or ``None`` if unknown."""
    match config["pre_tokenizer"]:
        case {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}:
            return BYTE_LEVEL_PATTERN
        case {
            "pretokenizers": [
                {"pattern": {"Regex": pattern}, "behavior": "Removed", "invert": True},
                {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
            ]
        }:
            return pattern
    return None


def safe_separators(config: dict) -> bytes:
    """Return the characters safe to split before for a ``tokenizer.json``; empty if unknown."""
    normalizer = config["normalizer"]
    steps = normalizer.get("normalizers", [normalizer]) if normalizer else []
    is_safe = (
        split_pattern(config) in (BYTE_LEVEL_PATTERN, WORD_END_PATTERN)
        and all(step in _LOCAL_NORMALIZERS for step in steps)
        and all(map(is_plain_token, config["added_tokens"]))
    )
    return ASCII_SPACES if is_safe else b""


def is_plain_token(added: dict) -> bool:
    """Return whether an added token has no whitespace and matches literally in any context."""
    options = ("single_word", "lstrip", "rstrip", "normalized")
    return added["content"].split() == [added["content"]] and not any(
        map(added.get, options)
    )


def _build_whitespace_suffix_table() -> np.ndarray:
    """Build a lookup table of byte pairs that can end whitespace or the space marker U+2581."""
    table = np.zeros((256, 256), bool)
    for character in ["▁", *filter(str.isspace, map(chr, range(0x3001)))]:
        *prefix, last_byte = character.encode()
        table[prefix[-1] if prefix else slice(None), last_byte] = True
    return table


_WHITESPACE_SUFFIX_TABLE = _build_whitespace_suffix_table()


def split_distinct_pieces(
    texts: pa.Array, separators: bytes
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split before each separator that follows non-whitespace and does not end its text.

    Returns the distinct pieces, the dictionary index of each occurrence, and per-text offsets into
    those indices.
    """
    data, bounds = byte_view(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    for start in range(0, len(data), 2**20):
        chunk = data[start : start + 2**20]
        positions = start + np.flatnonzero(
            np.logical_or.reduce([chunk == s for s in separators])
        )
        preceding_bytes = (data.take(positions - lag, mode="clip") for lag in (2, 1))
        is_boundary[positions] = ~_WHITESPACE_SUFFIX_TABLE[tuple(preceding_bytes)]
    is_boundary[bounds - 1] = False
    is_boundary[bounds] = True
    split_offsets = np.flatnonzero(is_boundary)
    pieces = to_string_array(data, split_offsets).dictionary_encode()
    return (
        pieces.dictionary,
        pieces.indices.to_numpy(),
        np.searchsorted(split_offsets, bounds),
    )
