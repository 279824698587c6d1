"""Similarity search that connects all 64-bit fingerprints within a given Hamming radius.

The bits are divided into partitions. By the general pigeonhole principle, if thresholds ``t[i]``
of -1 or more satisfy ``sum(t[i] + 1) = radius + 1``, then two fingerprints within the radius differ
by at most ``t[i]`` bits in some partition ``i`` (Qin et al., "GPH: Similarity Search in Hamming
Space", 2018). Any such allocation gives exact results, so each fingerprint uses its cheapest one.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache, cached_property
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from orderloom.functions.sql import aliased_columns
from orderloom.llm import arrays
from orderloom.llm.runtime import map_batches, map_partitions, checkpoint_stage

# Approximate cost of one key lookup, relative to verifying one candidate.
_PROBE_COST = 4.0
_HISTOGRAM_BITS = 11
_MAX_CELL_BITS = 24
_PROBES_PER_MEMBER = 8
_PAIR_BATCH_SIZE = 2**18
_MEMBER = -1


@cache
def flips(width: int, most: int) -> np.ndarray:
    """Return all masks of ``width`` bits that have at most ``most`` bits set."""
    bit_sets = (
        bits for size in range(most + 1) for bits in combinations(range(width), size)
    )
    return np.array([sum(1 << bit for bit in bits) for bits in bit_sets], np.int64)


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(math.comb(width, size) for size in range(radius + 1))


def _extract_bits(fingerprints: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Pack the given bits of each fingerprint into an integer key, least significant first."""
    keys = np.zeros(len(fingerprints), np.int64)
    for position, bit in enumerate(bits):
        keys |= (fingerprints >> bit & 1) << position
    return keys


def _split_bit_fields(partition: np.ndarray) -> list[np.ndarray]:
    """Split a partition into bit fields narrow enough for a full histogram."""
    return np.array_split(partition, math.ceil(len(partition) / _HISTOGRAM_BITS))


@dataclass(frozen=True)
class SearchPlan:
    """Bit partitions for the search, with a histogram over all fingerprints for each bit field.

    The first ``cell_bits`` bits of a partition identify the *cell* in which its keys are searched.
    """

    radius: int
    partitions: list[np.ndarray]
    histograms: list[list[np.ndarray]]
    cell_bits: int

    @cached_property
    def _neighbour_counts(self) -> list[list[np.ndarray]]:
        return [
            [self._by_distance(hist) for hist in field_hists]
            for field_hists in self.histograms
        ]

    def _by_distance(self, histogram: np.ndarray) -> np.ndarray:
        """Count the fingerprints at each exact Hamming distance from each value of a field."""
        counts = np.zeros((self.radius + 1, len(histogram)))
        values = np.arange(len(histogram))
        counts[0] = histogram
        for bit in range(len(histogram).bit_length() - 1):
            counts[1:] += counts[:-1, values ^ 1 << bit]
        return counts

    def _costs(self, fingerprints: np.ndarray, partition_idx: int) -> np.ndarray:
        """Estimate a partition's search cost, with one row per threshold from -1 to the radius.

        Candidate estimates assume that the partition's fields are independent.
        """
        partition = self.partitions[partition_idx]
        total = max(self.histograms[0][0].sum(), 1)
        expected = np.zeros((self.radius + 1, len(fingerprints)))
        expected[0] = total
        for field, counts in zip(
            _split_bit_fields(partition), self._neighbour_counts[partition_idx]
        ):
            fractions = counts[:, _extract_bits(fingerprints, field)] / total
            for distance in reversed(range(self.radius + 1)):
                expected[distance] = (
                    expected[: distance + 1] * fractions[distance::-1]
                ).sum(axis=0)
        probe_counts = [
            [_hamming_ball_size(len(partition), t)] for t in range(self.radius + 1)
        ]
        costs = np.cumsum(expected, axis=0) + _PROBE_COST * np.array(probe_counts)
        return np.vstack((np.zeros(len(fingerprints)), costs))

    def thresholds(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return each fingerprint's minimum-cost exact thresholds, with one row per partition.

        Dynamic programming allocates a budget of ``radius + 1``. A partition's threshold is its
        allocation minus one, so a partition with many candidates may be skipped entirely.
        """
        budget = self.radius + 1
        indices = np.arange(len(fingerprints))
        min_costs = np.full((budget + 1, len(fingerprints)), np.inf)
        min_costs[0] = 0
        choices = []
        for partition_idx in range(len(self.partitions)):
            costs = self._costs(fingerprints, partition_idx)
            options = [
                costs[: spent + 1] + min_costs[spent::-1] for spent in range(budget + 1)
            ]
            choices.append(np.array([option.argmin(axis=0) for option in options]))
            min_costs = np.array([option.min(axis=0) for option in options])
        remaining = np.full(len(fingerprints), budget)
        allocations = []
        for choice in reversed(choices):
            allocations.insert(0, choice[remaining, indices])
            remaining -= allocations[0]
        return np.array(allocations) - 1


def _aggregate_counts(
    df: DataFrame, count_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum the fixed-size count vectors returned by ``count_fn`` over all fingerprints."""
    zeros = count_fn(np.zeros(0, np.int64))

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = sum(
            (count_fn(batch["fingerprint"].to_numpy()) for batch in batches), zeros
        )
        yield pa.record_batch(
            {"slot": np.flatnonzero(counts), "amount": counts[counts > 0]}
        )

    grouped = map_partitions(df, sum_partition, "slot long, amount long").groupBy(
        "slot"
    )
    slots, amounts = grouped.sum("amount").toArrow().columns
    totals = zeros.copy()
    totals[slots.to_numpy()] = amounts.to_numpy()
    return totals


def _bit_pair_counts(fingerprints: np.ndarray) -> np.ndarray:
    """Return the flattened bit co-occurrence matrix, followed by the fingerprint count."""
    bits = (fingerprints[:, None] >> np.arange(64) & 1).astype(np.float64)
    return np.append(bits.T @ bits, len(fingerprints)).astype(np.int64)


def _choose_partition_count(num_rows: int, radius: int) -> int:
    """Choose the cheapest count. Larger inputs need fewer, wider partitions for selective keys."""

    def estimate_cost(num_partitions: int) -> float:
        width = 64 // num_partitions
        allocations = (
            len(chunk) for chunk in np.array_split(range(radius + 1), num_partitions)
        )
        return sum(_hamming_ball_size(width, n - 1) for n in allocations) * (
            _PROBE_COST + num_rows / 2**width
        )

    return min(range(2, max(radius, 2) + 1), key=estimate_cost)


def group_correlated_bits(
    cooccurrence: np.ndarray, num_partitions: int
) -> list[np.ndarray]:
    """Split the bits into balanced partitions, given the fraction of rows with each bit pair set.

    Greedily grouping the most correlated bits concentrates skew in a few partitions, which
    fingerprints with hot keys can skip. Each partition lists its least predictable bits first.
    """
    bit_freqs = np.diag(cooccurrence)
    affinity = (1 - 2 * (bit_freqs[:, None] + bit_freqs - 2 * cooccurrence)) ** 2
    remaining, partitions = list(range(64)), []
    for chunk in np.array_split(range(64), num_partitions):
        bits = []
        for _ in chunk:
            bits.append(
                remaining.pop(
                    affinity[np.ix_(remaining, bits or remaining)].sum(axis=1).argmax()
                )
            )
        partitions.append(np.array(bits[::-1]))
    return partitions


def plan_search(df: DataFrame, radius: int, block_size: int) -> SearchPlan:
    """Build a search plan from two fixed-size aggregates: bit pair counts and field histograms."""
    *pair_counts, num_rows = _aggregate_counts(df, _bit_pair_counts)
    cooccurrence = np.reshape(pair_counts, (64, 64)) / max(num_rows, 1)
    partitions = group_correlated_bits(
        cooccurrence, _choose_partition_count(num_rows, radius)
    )
    fields = [
        field for partition in partitions for field in _split_bit_fields(partition)
    ]

    def count_field_values(fingerprints: np.ndarray) -> np.ndarray:
        counts = (
            np.bincount(_extract_bits(fingerprints, f), minlength=2 ** len(f))
            for f in fields
        )
        return np.concatenate(list(counts))

    offsets = np.cumsum([2 ** len(field) for field in fields])
    field_hists = iter(np.split(_aggregate_counts(df, count_field_values), offsets))
    histograms = [
        [next(field_hists) for _ in _split_bit_fields(partition)]
        for partition in partitions
    ]
    cell_bits = min(
        int(2 * num_rows // block_size).bit_length(),
        len(partitions[-1]),
        _MAX_CELL_BITS,
    )
    return SearchPlan(radius, partitions, histograms, cell_bits)


def _route_to_cells(
    fingerprints: np.ndarray, plan: SearchPlan
) -> Iterator[pa.RecordBatch]:
    """Route each fingerprint to its own cells as a member and to all cells in range as a probe.

    A probe's ``reach`` is its threshold minus the Hamming distance to the target cell.
    """

    def build_batch(
        cells: np.ndarray, values: np.ndarray, reach: np.ndarray | int
    ) -> pa.RecordBatch:
        columns = (
            column.ravel() for column in np.broadcast_arrays(cells, values, reach)
        )
        return pa.record_batch(list(columns), ["cell", "fingerprint", "reach"])

    for partition_idx, thresholds in enumerate(plan.thresholds(fingerprints)):
        prefix_bits = plan.partitions[partition_idx][: plan.cell_bits]
        cell_ids = partition_idx << _MAX_CELL_BITS | _extract_bits(
            fingerprints, prefix_bits
        )
        yield build_batch(cell_ids, fingerprints, _MEMBER)
        for threshold in np.unique(thresholds[thresholds >= 0]):
            masks = flips(plan.cell_bits, int(threshold))
            for chunk in _portions(np.flatnonzero(thresholds == threshold), len(masks)):
                remaining = threshold - np.bitwise_count(masks)
                yield build_batch(
                    cell_ids[chunk, None] ^ masks, fingerprints[chunk, None], remaining
                )


def _portions(indices: np.ndarray, fan_out: int) -> list[np.ndarray]:
    return np.array_split(indices, math.ceil(len(indices) * fan_out / _PAIR_BATCH_SIZE))


def _candidates(
    keys: np.ndarray, reach: np.ndarray, width: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (probe, member) index pairs with keys within the probe's ``reach``."""
    members = np.flatnonzero(reach == _MEMBER)
    members = members[np.argsort(keys[members])]
    offsets = arrays.run_offsets(keys[members])
    bucket_keys = np.append(keys[members[offsets[:-1]]], 2**width)
    for distance in np.unique(reach[reach != _MEMBER]):
        masks = flips(width, int(distance))
        for probes in _portions(np.flatnonzero(reach == distance), len(masks)):
            lookup_keys = keys[probes, None] ^ masks
            bucket_ids = np.searchsorted(bucket_keys, lookup_keys)
            hits = np.nonzero(bucket_keys[bucket_ids] == lookup_keys)
            matched_probes = probes[hits[0]]
            starts = offsets[bucket_ids[hits]]
            sizes = offsets[bucket_ids[hits] + 1] - starts
            for chunk in arrays.batch_slices(
                arrays.lengths_to_offsets(sizes), _PAIR_BATCH_SIZE
            ):
                matched_members = members[
                    arrays.concat_ranges(starts[chunk], sizes[chunk])
                ]
                yield np.repeat(matched_probes[chunk], sizes[chunk]), matched_members


def _union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union the given pairs and return each node's root, the smallest node in its component."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _search_block(block: pa.Table, plan: SearchPlan) -> pa.Table:
    """Find and verify candidates, returning one edge per linked fingerprint, not every pair."""
    fingerprints = block["fingerprint"].to_numpy()
    reach = block["reach"].to_numpy()
    suffix_bits = plan.partitions[block["cell"][0].as_py() >> _MAX_CELL_BITS][
        plan.cell_bits :
    ]
    nodes, node_ids = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(nodes))
    unsigned = fingerprints.view(np.uint64)
    for probe, member in _candidates(
        _extract_bits(fingerprints, suffix_bits), reach, len(suffix_bits)
    ):
        is_match = np.bitwise_count(unsigned[probe] ^ unsigned[member]) <= plan.radius
        roots = _union_components(
            roots, node_ids[probe[is_match]], node_ids[member[is_match]]
        )
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.table({"source": nodes[non_roots], "target": nodes[roots[non_roots]]})


def find_spanning_edges(
    df: DataFrame, radius: int, block_size: int = 4096
) -> DataFrame:
    """Return edges spanning the connected components of ``fingerprint`` pairs within ``radius``.

    ``df`` is read several times and should be deduplicated. A skewed cell, with over ``block_size``
    members or too many probes, is salted into a grid of blocks that are searched independently.
    """
    broadcast_plan = df.sparkSession.sparkContext.broadcast(
        plan_search(df, radius, block_size)
    )
    routed_df = map_batches(
        df,
        lambda batch: _route_to_cells(
            batch["fingerprint"].to_numpy(), broadcast_plan.value
        ),
        "cell long, fingerprint long, reach long",
    )
    is_member = f"reach = {_MEMBER}"
    grid_sizes_df = routed_df.groupBy("cell").agg(
        *aliased_columns(
            height=f"ceil(count_if({is_member}) / {block_size})",
            width=f"ceil(count_if(NOT {is_member}) / {block_size * _PROBES_PER_MEMBER})",
        )
    )
    skewed_cells_df = checkpoint_stage(grid_sizes_df.where("height * width > 1"))

    def build_salt_expr(size_col: str, is_salted: str) -> str:
        salt = f"array(pmod(xxhash64(fingerprint), {size_col}))"
        return f"explode(IF({is_salted}, {salt}, sequence(0L, {size_col} - 1)))"

    return (
        routed_df.join(skewed_cells_df, "cell", "left")
        .fillna(1, ["height", "width"])
        .selectExpr("*", f"{build_salt_expr('height', is_member)} AS grid_row")
        .selectExpr(
            "*", f"{build_salt_expr('width', f'NOT {is_member}')} AS grid_column"
        )
        .drop("height", "width")
        .groupBy("cell", "grid_row", "grid_column")
        .applyInArrow(
            lambda block: _search_block(block, broadcast_plan.value),
            "source long, target long",
        )
    )
