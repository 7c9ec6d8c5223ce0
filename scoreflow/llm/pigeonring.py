"""Cluster near-duplicate fingerprints within a task's cells, pruning candidates by the pigeonring principle."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from scoreflow.llm.components import union_sets
from scoreflow.llm.texts import lengths_to_bounds, bounds_to_run_ids, run_starts

_SECOND_SEGMENT_PARTS = 4
# Split a cell when more than this many members are outside its largest cluster.
_MAX_MINORITY_MEMBERS = 128
_PAIRS_PER_STEP = 1 << 16


def _build_bitmask(bits: np.ndarray) -> np.uint64:
    return np.uint64(sum(1 << int(bit) for bit in bits))


@dataclass(frozen=True)
class Ring:
    """A partition of the 64 fingerprint bits into a ring of ``max_distance + 1`` segments.

    If two fingerprints are within Hamming distance ``max_distance``, there is a starting segment from
    which every chain of consecutive segments stays within its proportional share of that distance (Qin
    and Xiao, 2018). With this many segments, a chain of length ``n`` allows ``n - 1`` differing bits.
    """

    max_distance: int

    def __post_init__(self) -> None:
        if not 0 <= self.max_distance < 64:
            raise ValueError("max_distance must be from 0 to 63")

    @property
    def segments(self) -> list[np.ndarray]:
        return np.array_split(np.arange(64), self.max_distance + 1)

    def chain_masks(self) -> np.ndarray:
        """Return the bitmask of each chain, indexed by ``[length - 1, first_segment]``."""
        masks = np.array([_build_bitmask(segment) for segment in self.segments])
        return np.bitwise_or.accumulate(
            [np.roll(masks, -step) for step in range(len(masks))]
        )

    def probes(self) -> list[tuple[int, int]]:
        """Return (first segment, signed mask) pairs such that near duplicates match under at least one.

        A viable chain has no differing bit in its first segment and at most one in its second. The
        fingerprints therefore match on both segments except for one part of the second, which makes
        keys far more selective than a single segment.
        """
        segments, probes = self.segments, set()
        for index, segment in enumerate(segments):
            next_segment = segments[(index + 1) % len(segments)]
            for part in np.array_split(next_segment, _SECOND_SEGMENT_PARTS):
                probes.add(
                    (
                        index,
                        int(
                            (
                                _build_bitmask(segment)
                                | _build_bitmask(next_segment) & ~_build_bitmask(part)
                            ).view(np.int64)
                        ),
                    )
                )
        return sorted(probes)

    def viable(
        self,
        differences: np.ndarray,
        first_segments: np.ndarray,
        chain_masks: np.ndarray,
    ) -> np.ndarray:
        """Return the indices of pairs whose chains from ``first_segments`` are within their distance limits.

        The full ring is not checked.
        """
        indices = np.arange(len(differences))
        for length in range(1, len(chain_masks)):
            distances = np.bitwise_count(
                differences[indices] & chain_masks[length - 1][first_segments[indices]]
            )
            indices = indices[
                distances <= length * self.max_distance // len(chain_masks)
            ]
        return indices


def _sort_minority_first(
    cells: np.ndarray, cluster_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort by cell, largest cluster last, and return the order, cell bounds and minority count per cell."""
    order = np.lexsort((cluster_ids, cells))
    is_cell_start = run_starts(cells[order])
    run_ids = np.cumsum(is_cell_start | run_starts(cluster_ids[order]))
    sizes = np.bincount(run_ids)[run_ids]
    bounds = np.append(np.flatnonzero(is_cell_start), len(order))
    size_order = np.argsort(np.cumsum(is_cell_start) << 32 | sizes, kind="stable")
    return (
        order[size_order],
        bounds,
        np.diff(bounds) - sizes[size_order][bounds[1:] - 1],
    )


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    bounds = lengths_to_bounds(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def _iter_candidate_pairs(
    bounds: np.ndarray, n_leading: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of indices pairing each cell's first ``n_leading`` members with all later ones."""
    left_indices = _concat_ranges(bounds[:-1], n_leading)
    pair_counts = (
        bounds[1:][bounds_to_run_ids(lengths_to_bounds(n_leading))] - left_indices - 1
    )
    split_points = np.flatnonzero(
        run_starts(np.cumsum(pair_counts) // _PAIRS_PER_STEP)
    )[1:]
    for indices, counts in zip(
        np.split(left_indices, split_points), np.split(pair_counts, split_points)
    ):
        yield np.repeat(indices, counts), _concat_ranges(indices + 1, counts)


def _varying_bits(hashes: np.ndarray) -> np.ndarray:
    """Return the bit positions that vary across the fingerprints, most evenly split first."""
    ones = (
        np.unpackbits(hashes.astype("<u8").view(np.uint8), bitorder="little")
        .reshape(-1, 64)
        .sum(axis=0, dtype=int)
    )
    minority_counts = np.minimum(ones, len(hashes) - ones)
    return np.argsort(-minority_counts, kind="stable")[
        : np.count_nonzero(minority_counts)
    ]


class CellSearch:
    """Find connected components of near duplicates within cells, avoiding all-pairs comparison in large cells.

    Members of the same cluster need no comparison, so only those outside a cell's largest cluster are
    compared with the rest. If there are too many, the cell's varying bits are assigned round-robin to
    ``max_distance + 1`` parts. Near duplicates match on at least one part, so the cell is split by each
    part in turn. This separates unrelated members and quickly merges dense groups of near duplicates.
    """

    def __init__(
        self, ring: Ring, max_minority_members: int = _MAX_MINORITY_MEMBERS
    ) -> None:
        self._ring = ring
        self._chain_masks = ring.chain_masks()
        self._max_outsiders = max_minority_members

    def merged(
        self,
        hashes: np.ndarray,
        first_segments: np.ndarray,
        cells: np.ndarray,
        cluster_ids: np.ndarray,
    ) -> np.ndarray:
        """Return, for each member, the smallest of the ``cluster_ids`` in its connected component.

        Two members of a cell are linked if their chains from the cell's first segment meet the distance limits.
        """
        unique_ids, nodes = np.unique(cluster_ids, return_inverse=True)
        order, bounds, minority_counts = _sort_minority_first(cells, nodes)
        hashes = hashes[order]
        first_segments = first_segments[order]
        members = nodes[order]
        needs_split = minority_counts > self._max_outsiders
        merged_nodes = members.copy()
        for cell in map(slice, bounds[:-1][needs_split], bounds[1:][needs_split]):
            merged_nodes[cell] = self._merged_by_parts(
                hashes[cell], first_segments[cell], members[cell]
            )

        roots = union_sets(np.arange(len(unique_ids)), members, merged_nodes)
        for left, right in _iter_candidate_pairs(
            bounds, minority_counts * ~needs_split
        ):
            differences = hashes[left] ^ hashes[right]
            viable = self._ring.viable(
                differences, first_segments[left], self._chain_masks
            )
            linked = viable[
                np.bitwise_count(differences[viable]) <= self._ring.max_distance
            ]
            roots = union_sets(roots, members[left[linked]], members[right[linked]])
        return unique_ids[roots[nodes]]

    def _merged_by_parts(
        self, hashes: np.ndarray, first_segments: np.ndarray, cluster_ids: np.ndarray
    ) -> np.ndarray:
        varying = _varying_bits(hashes)
        n_parts = self._ring.max_distance + 1
        if len(varying) < n_parts:
            return np.full_like(cluster_ids, cluster_ids.min())
        for part in range(n_parts):
            if cluster_ids.min() != cluster_ids.max():
                cluster_ids = self.merged(
                    hashes,
                    first_segments,
                    hashes & _build_bitmask(varying[part::n_parts]),
                    cluster_ids,
                )
        return cluster_ids
