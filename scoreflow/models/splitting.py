"""Find the best split for every open leaf, using all training rows.

Split gain uses Friedman's criterion: the squared difference between the children's mean residuals,
times both row counts. Ties are broken by lowest feature index, then lowest threshold.

Residuals and Hessians are summed as fixed-point integers, so the trees don't depend on row order or
partitioning. *Packed stats* are arrays whose first axis holds five integers: the row count, the high
limbs of the residual and Hessian sums, and their low limbs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple, Protocol

import numpy as np

from scoreflow.models.blocks import (
    BinnedRows,
    Block,
    PrepickledFunction,
    SortedRows,
    gradients,
)
from scoreflow.models.trees import Tree, predict_leaf_indices

# Quantized gradients have two limbs of this many bits; limb sums over 2**43 rows are exact in a long.
_LIMB_BITS = 19
_FIXED_POINT_SCALE = float(1 << 2 * _LIMB_BITS)
# Full-width quantized gradients sum exactly in a double for up to this many rows.
_MAX_EXACT_ROWS = 1 << 53 - 2 * _LIMB_BITS
# Limit the size of a joint histogram of several features so that it fits in the CPU cache.
_MAX_JOINT_CELLS = 10_000


class GradientStats(NamedTuple):
    """A row count with the sums of the residuals and Hessians (``curvature``)."""

    rows: float
    residual: float
    curvature: float


class Split(NamedTuple):
    """A split with positive gain, and the gradient statistics of both children."""

    feature: int
    threshold: float
    left: GradientStats
    right: GradientStats


class PartialTree(NamedTuple):
    """A model's partially grown tree, with the leaves added at its last level."""

    model_no: int
    tree: Tree
    open_leaves: Sequence[int]


class SplitFinder(Protocol):
    """The split search interface used by boosting, independent of the training data layout."""

    def best_splits(self, drafts: Sequence[PartialTree]) -> list[dict[int, Split]]:
        """Return each partial tree's best splits by node index, omitting open leaves with no gain."""

    def add_tree(self, model_no: int, tree: Tree) -> None:
        """Include a completed tree when computing the model's subsequent residuals."""

    def drop_model(self, model_no: int) -> None:
        """Release the state of a model that has finished training."""


class NoOpSplitFinder:
    """A split finder for single-class data, where no split has any gain and no pass is needed."""

    def best_splits(self, drafts: Sequence[PartialTree]) -> list[dict[int, Split]]:
        return [{} for _ in drafts]

    def add_tree(self, model_no: int, tree: Tree) -> None:
        """Do nothing; a tree without splits has no effect."""

    def drop_model(self, model_no: int) -> None:
        """Do nothing; there is no state to release."""


def _quantize_gradients(labels: np.ndarray, margins: np.ndarray) -> list[np.ndarray]:
    return [
        np.rint(np.multiply(grad, _FIXED_POINT_SCALE, out=grad), out=grad)
        for grad in gradients(labels, margins)
    ]


def _pack_stats(rows: np.ndarray, grads: Sequence[np.ndarray]) -> np.ndarray:
    grads = np.array(grads, np.int64)
    return np.concatenate([[rows], grads >> _LIMB_BITS, grads & (1 << _LIMB_BITS) - 1])


def _sums(stats: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unpack ``stats`` into :class:`GradientStats` fields, carrying first so equal sums round identically."""
    high = stats[1:3] + (stats[3:] >> _LIMB_BITS)
    low = stats[3:] & (1 << _LIMB_BITS) - 1
    return stats[0].astype(float), *(
        (high * float(1 << _LIMB_BITS) + low) / _FIXED_POINT_SCALE
    )


def _split_gains(left: np.ndarray, total: np.ndarray) -> np.ndarray:
    (left_count, left_sum, _), (right_count, right_sum, _) = _sums(left), _sums(
        total - left
    )
    mean_diff = left_sum / np.maximum(left_count, 1) - right_sum / np.maximum(
        right_count, 1
    )
    return mean_diff * mean_diff * (left_count * right_count)


def _build_split(
    feature: int, threshold: float, left: np.ndarray, total: np.ndarray
) -> Split:
    return Split(
        feature,
        threshold,
        *(GradientStats(*map(float, _sums(side))) for side in (left, total - left)),
    )


def _group_features(bin_counts: Sequence[int], max_cells: int) -> Iterator[range]:
    """Yield ranges of consecutive features, each with at most ``max_cells`` bin combinations or a single feature."""
    start = 0
    for end in range(1, len(bin_counts) + 1):
        if end == len(bin_counts) or math.prod(bin_counts[start : end + 1]) > max_cells:
            yield range(start, end)
            start = end


def _marginalize_by_feature(
    joint: np.ndarray, shape: Sequence[int]
) -> Iterator[np.ndarray]:
    """Yield each feature's marginal histogram from a joint histogram."""
    for bin_count in shape[:-1]:
        joint = joint.reshape(bin_count, -1)
        yield joint.sum(axis=1)
        joint = joint.sum(axis=0)
    yield joint


def _compute_bin_stats(
    matrix: np.ndarray, grads: np.ndarray, bin_counts: Sequence[int], count_rows: bool
) -> np.ndarray:
    """Compute packed stats per bin for up to ``_MAX_EXACT_ROWS`` rows.

    Scatter-adds dominate the cost of a pass. To minimize them, each adds the residual and Hessian as
    one complex number to a joint histogram cell that covers several features.
    """
    row_counts, sums = [], []
    for group in _group_features(bin_counts, min(len(grads), _MAX_JOINT_CELLS)):
        shape = bin_counts[group.start : group.stop]
        cells = matrix[group.start]
        for feature in group[1:]:
            cells = cells.astype(np.uint16) * bin_counts[feature] + matrix[feature]
        cells = cells.astype(np.intp)
        joint = np.zeros(math.prod(shape), complex)
        np.add.at(joint, cells, grads)
        sums += _marginalize_by_feature(joint, shape)
        if count_rows:
            row_counts += _marginalize_by_feature(
                np.bincount(cells, minlength=len(joint)), shape
            )
    sums = np.concatenate(sums)
    return _pack_stats(
        np.concatenate(row_counts) if row_counts else np.zeros(len(sums), np.int64),
        [sums.real, sums.imag],
    )


def _group_rows_by_leaf(
    block: Block, model_no: int, tree: Tree, leaves: Sequence[int]
) -> tuple[Block, Sequence[int]]:
    """Return the rows that reach ``leaves``, grouped by leaf, and the group boundary offsets."""
    if len(tree) == 1:
        return block, (0, len(block.labels))
    leaf_indices = predict_leaf_indices(tree, block.matrix)
    row_indices = [np.flatnonzero(leaf_indices == leaf) for leaf in leaves]
    return block.part(np.concatenate(row_indices), model_no), np.cumsum(
        [0, *map(len, row_indices)]
    )


@PrepickledFunction
def _build_histograms(
    block: Block, drafts: Sequence[tuple], bin_counts: Sequence[int], count_root: bool
) -> np.ndarray:
    """Build a block's histograms for each partial tree's given leaves; count root rows only if ``count_root``."""
    histograms = []
    for model_no, tree, leaves in drafts:
        grouped_block, bounds = _group_rows_by_leaf(block, model_no, tree, leaves)
        margins = grouped_block.margins(model_no)
        count_rows = count_root or len(tree) > 1
        for leaf_start, leaf_end in pairwise(bounds):
            histograms.append(np.zeros((5, sum(bin_counts)), np.int64))
            for start in range(leaf_start, leaf_end, _MAX_EXACT_ROWS):
                chunk = slice(start, min(start + _MAX_EXACT_ROWS, leaf_end))
                grads = np.empty(chunk.stop - start, complex)
                grads.real, grads.imag = _quantize_gradients(
                    grouped_block.labels[chunk], margins[chunk]
                )
                histograms[-1] += _compute_bin_stats(
                    grouped_block.matrix[:, chunk], grads, bin_counts, count_rows
                )
    return np.stack(histograms, axis=1)


class HistogramSplitFinder:
    """Evaluates every bin's upper edge as a threshold, in one pass per tree level for all models.

    Only the smaller child of a split is aggregated; its sibling is derived by histogram subtraction.
    Executors return five numbers per aggregated leaf and bin, regardless of the row count.
    """

    def __init__(self, rows: BinnedRows) -> None:
        self._rows = rows
        self._bin_features = np.array([feature for feature, _ in rows.bin_ends])
        # Per model: the histograms of the most recently split leaves, and whether each right child is smaller.
        self._parents: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        # Per-bin row counts are the same for every root, so only the first pass computes them.
        self._root_rows: np.ndarray | None = None

    def add_tree(self, model_no: int, tree: Tree) -> None:
        self._rows.add_tree(model_no, tree)
        del self._parents[model_no]

    def drop_model(self, model_no: int) -> None:
        self._rows.drop_model(model_no)

    def best_splits(self, drafts: Sequence[PartialTree]) -> list[dict[int, Split]]:
        tree_specs = [
            (draft.model_no, self._rows.for_blocks(draft.tree), self._to_sum(draft))
            for draft in drafts
        ]
        end_offsets = np.cumsum([len(leaves) for *_, leaves in tree_specs])
        bin_count = len(self._bin_features)
        is_first_pass = self._root_rows is None
        histogram_fn = partial(
            _build_histograms,
            drafts=tree_specs,
            bin_counts=self._rows.bin_counts,
            count_root=is_first_pass,
        )
        histograms = self._rows.total(histogram_fn, (5, end_offsets[-1], bin_count))
        if is_first_pass:
            self._root_rows = histograms[:1, :1]
        tree_histograms = np.split(histograms, end_offsets[:-1], axis=1)
        return [
            self._choose(draft, self._with_siblings(draft, hist))
            for draft, hist in zip(drafts, tree_histograms)
        ]

    def _to_sum(self, draft: PartialTree) -> list[int]:
        if draft.model_no not in self._parents:
            return [0]
        return [
            draft.open_leaves[2 * i + side]
            for i, side in enumerate(self._parents[draft.model_no][1])
        ]

    def _with_siblings(
        self, draft: PartialTree, smaller_children: np.ndarray
    ) -> np.ndarray:
        if draft.model_no not in self._parents:
            return np.concatenate([self._root_rows, smaller_children[1:]])
        parents, right_is_smaller = self._parents[draft.model_no]
        left = np.where(
            right_is_smaller[:, None], parents - smaller_children, smaller_children
        )
        return np.stack([left, parents - left], axis=2).reshape(
            5, len(draft.open_leaves), -1
        )

    def _choose(self, draft: PartialTree, histograms: np.ndarray) -> dict[int, Split]:
        # Each feature's bins cover all of a leaf's rows, so the cumulative sum includes one total per earlier feature.
        total = histograms[:, :, self._bin_features == 0].sum(axis=2, keepdims=True)
        left = histograms.cumsum(axis=2) - total * self._bin_features
        gains = _split_gains(left, total)
        best_bins = gains.argmax(axis=1)
        splittable = np.flatnonzero(gains.max(axis=1) > 0)
        splits = [
            _build_split(
                *self._rows.bin_ends[best_bins[i]],
                left[:, i, best_bins[i]],
                total[:, i, 0],
            )
            for i in splittable
        ]
        self._parents[draft.model_no] = histograms[:, splittable], np.array(
            [s.right.rows < s.left.rows for s in splits]
        )
        return {draft.open_leaves[i]: split for i, split in zip(splittable, splits)}


# The state of a scan over one leaf and feature: the cumulative packed stats and the last value seen.
_INITIAL_SCAN_STATE = (np.zeros(5, np.int64), -np.inf)


def _iter_leaf_value_stats(
    blocks: Iterator[Block], drafts: Sequence[tuple]
) -> Iterator[tuple[tuple, np.ndarray, np.ndarray]]:
    """Yield the (model, leaf, feature) key, ascending values and their packed stats per block and open leaf."""
    for block in blocks:
        for model_no, tree, leaves in drafts:
            leaf_indices = predict_leaf_indices(tree, block.matrix)
            stats = block.copies * _pack_stats(
                np.ones_like(block.copies),
                _quantize_gradients(block.labels, block.margins(model_no)),
            )
            for leaf in leaves:
                if len(row_indices := np.flatnonzero(leaf_indices == leaf)):
                    yield (model_no, leaf, block.feature), block.matrix[
                        block.feature, row_indices
                    ], stats[:, row_indices]


@PrepickledFunction
def _compute_range_totals(
    _: int, blocks: Iterator[Block], drafts: Sequence[tuple]
) -> dict[tuple, tuple]:
    scan_states = {}
    for key, values, stats in _iter_leaf_value_stats(blocks, drafts):
        scan_states[key] = (
            scan_states.get(key, _INITIAL_SCAN_STATE)[0] + stats.sum(axis=1),
            values[-1],
        )
    return scan_states


@PrepickledFunction
def _find_range_splits(
    task_no: int,
    blocks: Iterator[Block],
    drafts: Sequence[tuple],
    starts: Sequence[dict],
    totals: dict,
) -> list[tuple]:
    """Return each scan's best split within one range partition as (negated gain, key, threshold, left stats)."""
    scan_states = dict(starts[task_no])
    best_by_key = {}
    for key, values, stats in _iter_leaf_value_stats(blocks, drafts):
        prefix_stats, last_value = scan_states[key]
        left = prefix_stats[:, None] + stats.cumsum(axis=1) - stats
        thresholds = np.append(last_value, values[:-1])
        gains = _split_gains(left, totals[key][:, None]) * (thresholds < values)
        best_idx = gains.argmax()
        if -gains[best_idx] < best_by_key.get(key, (0,))[0]:
            best_by_key[key] = (
                -gains[best_idx],
                key,
                float(thresholds[best_idx]),
                left[:, best_idx],
            )
        scan_states[key] = left[:, -1] + stats[:, -1], values[-1]
    return list(best_by_key.values())


class ExactSplitFinder:
    """Evaluates every value of every feature as a threshold, regardless of cardinality.

    Each tree level takes two passes and no shuffle. The first aggregates each range partition of the
    sorted rows to provide prefix sums for the second. Both return a few numbers per task and leaf.
    """

    def __init__(self, rows: SortedRows) -> None:
        self._rows = rows

    def add_tree(self, model_no: int, tree: Tree) -> None:
        self._rows.add_tree(model_no, tree)

    def drop_model(self, model_no: int) -> None:
        self._rows.drop_model(model_no)

    def best_splits(self, drafts: Sequence[PartialTree]) -> list[dict[int, Split]]:
        tree_specs = [
            (draft.model_no, self._rows.for_blocks(draft.tree), draft.open_leaves)
            for draft in drafts
        ]
        start_states, scan_states = [], {}
        for results in self._rows.by_task(
            partial(_compute_range_totals, drafts=tree_specs)
        ):
            start_states.append(
                {key: scan_states.get(key, _INITIAL_SCAN_STATE) for key in results}
            )
            scan_states.update(
                {
                    key: (start_states[-1][key][0] + stats, last_value)
                    for key, (stats, last_value) in results.items()
                }
            )
        totals = {key: stats for key, (stats, _) in scan_states.items()}

        results = self._rows.by_task(
            partial(
                _find_range_splits,
                drafts=tree_specs,
                starts=start_states,
                totals=totals,
            )
        )
        splits: dict[int, dict[int, Split]] = {draft.model_no: {} for draft in drafts}
        for _, key, threshold, left in sorted(
            (c for candidates in results for c in candidates), key=lambda c: c[:3]
        ):
            model_no, leaf, feature = key
            if leaf not in splits[model_no]:
                splits[model_no][leaf] = _build_split(
                    feature, threshold, left, totals[key]
                )
        return list(splits.values())
