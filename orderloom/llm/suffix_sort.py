"""Hash-based suffix sorting for the groups of pieces within one task.

Polynomial prefix hashes compare any two substrings in constant time, so a binary search finds the
longest common prefix (LCP) of two suffixes, and hence their order, in logarithmic time. A merge
sort vectorizes these comparisons across all groups. The result is then verified against the bytes.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache, partial

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from orderloom.llm import arrays

HASH_BASE = 0xD6E8FEB86659FD93

Extension = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


@lru_cache(maxsize=8)
def _power_table(base: int, bits: int) -> np.ndarray:
    return np.cumprod(np.full(2**bits, base, np.uint64))


def _powers(base: int, count: int) -> np.ndarray:
    """Return ``base`` raised to the powers 1 through ``count``, modulo 2**64."""
    return _power_table(base, count.bit_length())[:count]


class PrefixHashes:
    """Polynomial hashes, modulo 2**64, of every prefix of a byte array."""

    def __init__(self, data: np.ndarray, base: int = HASH_BASE):
        self._base = base
        self._powers = _powers(base, len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.multiply(data, self._powers[:-1], out=self._sums[1:])
        np.cumsum(self._sums, out=self._sums)

    def substrings(self, length: int) -> np.ndarray:
        """Return the rolling hash of every ``length``-byte substring."""
        hashes = self._sums[length:] - self._sums[:-length]
        hashes *= _powers(pow(self._base, -1, 2**64), len(hashes))
        return hashes * np.uint64(self._base)

    def common_extension(
        self, a: np.ndarray, b: np.ndarray, limit: np.ndarray
    ) -> np.ndarray:
        """Return the hash-based LCP length at offsets ``a`` and ``b``, capped at ``limit``."""
        lcp = limit.copy()
        mismatches = np.flatnonzero(~self._agreement(a, b)(limit))
        if len(mismatches):
            hashes_match = self._agreement(a[mismatches], b[mismatches])
            limit = limit[mismatches]
            match_len = np.zeros_like(limit)
            for bit in reversed(range(int(limit.max()).bit_length())):
                probe_len = np.minimum(match_len + 2**bit, limit)
                match_len = np.where(hashes_match(probe_len), probe_len, match_len)
            lcp[mismatches] = match_len
        return lcp

    def _agreement(
        self, a: np.ndarray, b: np.ndarray
    ) -> Callable[[np.ndarray], np.ndarray]:
        sums = self._sums
        scale_a = self._powers[b]
        scale_b = self._powers[a]
        start_diff = sums[a] * scale_a - sums[b] * scale_b
        return (
            lambda length: sums[a + length] * scale_a - sums[b + length] * scale_b
            == start_diff
        )


def true_extension(
    data: np.ndarray, a: np.ndarray, b: np.ndarray, limit: np.ndarray
) -> np.ndarray:
    """Return the exact, bytewise LCP length at offsets ``a`` and ``b``, capped at ``limit``."""
    width = int(limit.max(initial=0)) + 1
    windows = sliding_window_view(
        np.concatenate((data, np.zeros(width, np.uint8))), width
    )
    is_mismatch = windows[a] != windows[b]
    is_mismatch[:, -1] = True
    return np.minimum(is_mismatch.argmax(axis=1), limit)


def sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    group_offsets: np.ndarray,
    base: int = HASH_BASE,
) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array and LCP array for each group of ``data[start:start + length]``.

    ``group_offsets`` holds offsets into ``starts``. Returns the suffix indices in sorted order and
    each suffix's LCP length with its predecessor (-1 for the first suffix of a group).

    The order is verified by comparing adjacent suffixes bytewise. If a hash collision corrupted it,
    the sort is rerun with byte comparisons, so the result is always exact.
    """

    def compare(
        lcp_func: Extension, a: np.ndarray, b: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return whether suffix ``a`` sorts before suffix ``b``, and their LCP length."""
        limit = np.minimum(lengths[a], lengths[b])
        lcp = lcp_func(starts[a], starts[b], limit)
        next_a, next_b = (
            data.take(starts[suffix] + lcp, mode="clip") for suffix in (a, b)
        )
        return np.where(lcp == limit, lengths[a] < lengths[b], next_a < next_b), lcp

    compare_hashes = partial(compare, PrefixHashes(data, base).common_extension)
    compare_bytes = partial(compare, partial(true_extension, data))
    index_in_group = arrays.concat_ranges(0, np.diff(group_offsets))
    non_first_indices = np.flatnonzero(index_in_group)
    for comparator in (compare_hashes, compare_bytes):
        order = _merge_sort(comparator, index_in_group)
        is_out_of_order, lcp = compare_bytes(
            order[non_first_indices], order[non_first_indices - 1]
        )
        if not is_out_of_order.any():
            break
    lcp_array = np.full(len(starts), -1)
    lcp_array[non_first_indices] = lcp
    return order, lcp_array


def _merge_sort(compare: Callable, index_in_group: np.ndarray) -> np.ndarray:
    """Return the indices that sort each group, using a bottom-up merge sort.

    Each element of a right run is positioned by binary search in the left run, and the left run's
    elements fill the remaining slots.
    """
    order = np.arange(len(index_in_group))
    for level in range(int(index_in_group.max(initial=0)).bit_length()):
        width = 2**level
        is_right = index_in_group & width > 0
        right = np.flatnonzero(is_right)
        middle = right - index_in_group[right] % width
        low = middle - width
        high = middle.copy()
        active = np.arange(len(right))
        # Probe the end of the left run first, so equal suffixes resolve in one comparison.
        probe = middle - 1
        while len(active):
            is_less, _ = compare(order[right[active]], order[probe])
            high[active[is_less]] = probe[is_less]
            low[active[~is_less]] = probe[~is_less] + 1
            active = active[low[active] < high[active]]
            probe = (low[active] + high[active]) // 2
        # Hash collisions can make comparisons inconsistent; the running max keeps targets distinct.
        targets = np.maximum.accumulate(low) + right - middle
        merged = np.full(len(index_in_group), -1)
        merged[targets] = order[right]
        merged[merged < 0] = order[~is_right]
        order = merged
    return order
