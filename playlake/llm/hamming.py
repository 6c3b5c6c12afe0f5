"""Exact search for 64-bit codes within a Hamming distance, by the generalised pigeonhole principle.

Split the bits into partitions and give partition ``i`` a threshold ``t[i]`` of -1 or more, such
that the ``t[i] + 1`` add up to ``distance + 1``. Two codes that differ by more than ``t[i]`` in
every partition differ by more than the distance. It is therefore enough to probe each partition
within its threshold. Any such allocation is valid, so each code uses the one with the lowest
estimated cost (Qin et al., "GPH: Similarity Search in Hamming Space", 2018).

The leading bits of a partition identify a bucket (``cell``). Each code is indexed in one cell per
partition and queries the cells within its threshold; the remaining bits are probed inside the task
that holds the cell.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from playlake.llm.components import EDGE_SCHEMA, UnionFind
from playlake.llm.totals import sum_over_batches
from playlake.operators import skew

BITS = 64

# One index lookup costs about as much as verifying this many candidates.
PROBE_COST = 16

_SEGMENT_BITS = 11
_MIN_CELL_BITS = 8
_PAIRS_AT_ONCE = 2**19
_INDEX_ROW_RADIUS = -1
_ROUTED_SCHEMA = "part int, cell long, code long, radius int"


def find_hamming_edges(codes: DataFrame, max_distance: int) -> DataFrame:
    """Return edges that connect all distinct ``code`` values within ``max_distance`` bits.

    Every matching pair is verified, but each task returns only a spanning forest of its matches.
    Skewed cells are salted into tiles, each pairing a block of index rows with one of query rows.
    """
    plan = plan_search(codes, max_distance)
    sides = (
        codes.mapInArrow(route, _ROUTED_SCHEMA) for route in (plan.house, plan.send)
    )
    index_rows, query_rows, tile_key = skew.salt_both_sides(*sides, ["part", "cell"])
    tiles = index_rows.unionByName(query_rows).groupBy(*tile_key)
    return tiles.applyInArrow(lambda tile: plan.search(tile), EDGE_SCHEMA)


@dataclass(frozen=True)
class SearchPlan:
    """The bit partitions and the value statistics used to estimate search costs.

    ``histograms[part, segment, value]`` counts the codes by each 11-bit segment of a partition.
    """

    partitions: list[list[int]]
    histograms: np.ndarray
    cell_bits: int
    max_distance: int

    def thresholds(self, codes: np.ndarray) -> np.ndarray:
        """Return the lowest-cost thresholds for each code, one column per partition."""
        costs = np.zeros((len(self.partitions), len(codes), self.max_distance + 2))
        for part, bits in enumerate(self.partitions):
            n_probes = np.cumsum(
                [math.comb(len(bits), t) for t in range(self.max_distance + 1)]
            )
            costs[part, :, 1:] = PROBE_COST * n_probes + self._candidates(part, codes)
        return allocate_thresholds(costs) - 1

    def _candidates(self, part: int, codes: np.ndarray) -> np.ndarray:
        """Estimate the candidate count at each threshold, assuming independent segments."""
        n_radii = self.max_distance + 1
        total = max(self.histograms[part, 0].sum(), 1)
        all_values = np.arange(2**_SEGMENT_BITS, dtype=np.uint64)[:, None]
        probs = np.zeros((len(codes), n_radii))
        probs[:, 0] = 1
        segments = _iter_segments(codes, self.partitions[part])
        for histogram, segment in zip(self.histograms[part], segments, strict=False):
            prev_probs, probs = probs, np.zeros_like(probs)
            for flips in range(n_radii):
                flip_probs = (
                    histogram[all_values ^ _flip_masks(_SEGMENT_BITS, flips)].sum(
                        axis=1
                    )
                    / total
                )
                probs[:, flips:] += (
                    prev_probs[:, : n_radii - flips] * flip_probs[segment, None]
                )
        return total * probs.cumsum(axis=1)

    def house(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield index rows that assign each code to its cell in every partition."""
        for codes in map(_codes_to_numpy, batches):
            for part, bits in enumerate(self.partitions):
                cells = _extract_bits(codes, bits[: self.cell_bits])
                yield _build_routed_batch(
                    part, cells, codes, np.full(len(codes), _INDEX_ROW_RADIUS)
                )

    def send(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield a query row per cell within each code's threshold, with the remaining ``radius``."""
        for codes in map(_codes_to_numpy, batches):
            for part, thresholds in enumerate(self.thresholds(codes).T):
                cells = _extract_bits(codes, self.partitions[part][: self.cell_bits])
                for flips in range(thresholds.max(initial=-1) + 1):
                    active = thresholds >= flips
                    base_cells = cells[active]
                    queries = codes[active]
                    radii = thresholds[active] - flips
                    for mask in _flip_masks(self.cell_bits, flips):
                        yield _build_routed_batch(
                            part, base_cells ^ mask, queries, radii
                        )

    def search(self, tile: pa.Table) -> pa.Table:
        """Probe a tile's index with its queries, verify candidates and return spanning edges."""
        codes = _codes_to_numpy(tile)
        radii = tile["radius"].to_numpy()
        bits = self.partitions[tile["part"][0].as_py()][self.cell_bits :]
        keys = _extract_bits(codes, bits)
        index_rows = np.flatnonzero(radii == _INDEX_ROW_RADIUS)
        index_rows = index_rows[np.argsort(keys[index_rows])]
        index = keys[index_rows]
        union_find = UnionFind(codes.view(np.int64))
        for flips in range(radii.max() + 1):
            masks = _flip_masks(len(bits), flips)
            queries = np.flatnonzero(radii >= flips)
            for chunk in np.array_split(
                queries, 1 + len(queries) * len(masks) // _PAIRS_AT_ONCE
            ):
                for probe, hit in _probe_index(
                    index, (keys[chunk, None] ^ masks).ravel()
                ):
                    left = chunk[probe // len(masks)]
                    right = index_rows[hit]
                    is_match = (
                        np.bitwise_count(codes[left] ^ codes[right])
                        <= self.max_distance
                    )
                    union_find.link(left[is_match], right[is_match])
        return pa.Table.from_batches([union_find.links()])


def plan_search(codes: DataFrame, max_distance: int) -> SearchPlan:
    """Build a search plan in two full scans: one to partition the bits, one to build histograms."""
    moments = sum_over_batches(codes, _bit_moments, (BITS + 1, BITS + 1))
    n_codes = int(moments[BITS, BITS])
    partitions = group_correlated_bits(moments, _partition_count(n_codes, max_distance))
    shape = (
        len(partitions),
        math.ceil(len(partitions[0]) / _SEGMENT_BITS),
        2**_SEGMENT_BITS,
    )

    def build_histograms(batch: pa.RecordBatch) -> np.ndarray:
        histograms = np.zeros(shape)
        for part, bits in enumerate(partitions):
            for i, segment in enumerate(_iter_segments(_codes_to_numpy(batch), bits)):
                histograms[part, i] = np.bincount(segment, minlength=shape[-1])
        return histograms

    # Larger cells reduce the number of cells each code has to query.
    n_cells = 2 * n_codes // skew.group_rows(codes.sparkSession)
    cell_bits = min(max(n_cells.bit_length(), _MIN_CELL_BITS), len(partitions[-1]))
    histograms = sum_over_batches(codes, build_histograms, shape)
    return SearchPlan(partitions, histograms, cell_bits, max_distance)


def group_correlated_bits(moments: np.ndarray, n_partitions: int) -> list[list[int]]:
    """Split the bits evenly, greedily adding the most correlated remaining bit to each partition.

    Grouping the redundant bits in one partition keeps the others selective, and threshold
    allocation can then skip it. A partition's least redundant bits come first, as they form the
    cell key.
    """
    means = moments / max(moments[BITS, BITS], 1)
    probs = means[BITS, :BITS]
    stddev = np.sqrt(probs * (1 - probs))
    covariance = means[:BITS, :BITS] - np.outer(probs, probs)
    scale = np.outer(stddev, stddev)
    # Correlation is undefined for constant bits, so treat them as fully redundant with each other.
    both_constant = np.outer(stddev == 0, stddev == 0).astype(float)
    correlation = np.divide(
        np.abs(covariance), scale, out=both_constant, where=scale > 0
    )

    unassigned, groups = list(range(BITS)), []
    for size in map(len, np.array_split(np.arange(BITS), n_partitions)):
        group: list[int] = []
        while len(group) < size:
            scores = correlation[np.ix_(unassigned, group or unassigned)].sum(axis=1)
            group.append(unassigned.pop(int(scores.argmax())))
        groups.append(group[::-1])
    return groups


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Allocate each code's units to minimise the sum of ``costs[partition, code, units]``.

    The total budget equals the maximum that one partition can take. Dynamic programming tracks the
    minimum cost of each unit count over the partitions so far, then backtracks through the choices.
    """
    n_partitions, n_codes, n_options = costs.shape
    best = costs[0]
    choices = np.zeros(costs.shape, dtype=np.int32)
    choices[0] = np.arange(n_options)
    for part in range(1, n_partitions):
        prev_best, best = best, np.empty_like(best)
        for units in range(n_options):
            totals = costs[part, :, : units + 1] + prev_best[:, units::-1]
            best[:, units], choices[part, :, units] = totals.min(axis=1), totals.argmin(
                axis=1
            )

    allocation = np.empty((n_codes, n_partitions), dtype=np.int32)
    budget = np.full(n_codes, n_options - 1)
    for part in reversed(range(n_partitions)):
        allocation[:, part] = choices[part, np.arange(n_codes), budget]
        budget -= allocation[:, part]
    return allocation


def _partition_count(n_codes: int, max_distance: int) -> int:
    """Choose three partitions, or two if 21-bit keys would collide too often for ``n_codes``."""

    def estimate_cost(n_partitions: int) -> float:
        width = BITS // n_partitions
        n_probes = sum(
            math.comb(width, unit // n_partitions) for unit in range(max_distance + 1)
        )
        return n_probes * (PROBE_COST + n_codes / 2**width)

    return min((3, 2), key=estimate_cost)


def _probe_index(
    index: np.ndarray, probes: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the positions of matching values in ``probes`` and a sorted index, in bounded chunks."""
    stops = np.searchsorted(index, probes, "right")
    cumulative_hits = np.cumsum(stops - np.searchsorted(index, probes, "left"))
    for start in range(0, cumulative_hits.max(initial=0), _PAIRS_AT_ONCE):
        pairs = np.arange(start, min(start + _PAIRS_AT_ONCE, cumulative_hits[-1]))
        probe = np.searchsorted(cumulative_hits, pairs, "right")
        yield probe, stops[probe] - (cumulative_hits[probe] - pairs)


def _bit_moments(batch: pa.RecordBatch) -> np.ndarray:
    """Compute the co-occurrence matrix of set bits, including a 65th bit that is always set."""
    bits = np.ones((len(batch), BITS + 1))
    bits[:, :BITS] = (
        _codes_to_numpy(batch)[:, None] >> np.arange(BITS, dtype=np.uint64)
    ) & 1
    return bits.T @ bits


def _codes_to_numpy(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    return rows["code"].to_numpy().view(np.uint64)


def _extract_bits(codes: np.ndarray, bits: list[int]) -> np.ndarray:
    packed = np.zeros_like(codes)
    for bit in bits:
        packed = (packed << 1) | ((codes >> bit) & 1)
    return packed


def _iter_segments(codes: np.ndarray, bits: list[int]) -> Iterator[np.ndarray]:
    for start in range(0, len(bits), _SEGMENT_BITS):
        yield _extract_bits(codes, bits[start : start + _SEGMENT_BITS]).astype(np.intp)


def _flip_masks(width: int, flips: int) -> np.ndarray:
    """Return all ``width``-bit masks with exactly ``flips`` bits set."""
    masks = map(sum, combinations([1 << bit for bit in range(width)], flips))
    return np.fromiter(masks, np.uint64)


def _build_routed_batch(
    part: int, cells: np.ndarray, codes: np.ndarray, radii: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "part": np.full(len(codes), part, dtype=np.int32),
            "cell": cells.view(np.int64),
            "code": codes.view(np.int64),
            "radius": radii.astype(np.int32),
        }
    )
