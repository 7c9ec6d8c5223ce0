"""Front-code sorted runs of byte strings and merge them without rescanning common prefixes."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from scoreflow.llm.texts import to_binary_array, lengths_to_bounds, to_flat_bytes

_EXHAUSTED = -1


def padded(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int
) -> np.ndarray:
    """Return spans of ``data`` as matrix rows, zero-padded to ``width``."""
    windows = np.lib.stride_tricks.sliding_window_view(np.pad(data, (0, width)), width)
    return windows[starts] * (
        np.arange(width, dtype=np.int16) < lengths.astype(np.int16)[:, None]
    )


def to_padded_matrix(strings: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return binary strings as a :func:`padded` matrix, along with their lengths."""
    data, bounds = to_flat_bytes(strings)
    return padded(data, bounds[:-1], np.diff(bounds), width), np.diff(bounds)


def slice_rows_to_binary(
    matrix: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Return each row's ``[start, end)`` slice as a binary string."""
    columns = np.arange(matrix.shape[1], dtype=np.int16)
    mask = (columns >= starts.astype(np.int16)[:, None]) & (
        columns < ends.astype(np.int16)[:, None]
    )
    return to_binary_array(matrix[mask], lengths_to_bounds(ends - starts)).cast(
        pa.binary()
    )


def argsort_rows(*fields: np.ndarray) -> np.ndarray:
    """Return a stable argsort of rows by ``fields``, each a byte matrix or a non-negative integer array."""
    keys = np.hstack(
        [
            field if field.ndim == 2 else field.astype(">u4")[:, None].view(np.uint8)
            for field in fields
        ]
    )
    return np.argsort(keys.view(f"S{keys.shape[1]}").ravel(), kind="stable")


def common_prefix_lengths(matrix: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return each row's longest common prefix (LCP) length with the previous row; 0 for the first."""
    differs = np.ones((len(matrix), matrix.shape[1] + 1), bool)
    differs[1:, :-1] = matrix[1:] != matrix[:-1]
    return np.minimum(differs.argmax(axis=1), np.minimum(lengths, np.roll(lengths, 1)))


def compare_from(left: bytes, right: bytes, known: int) -> tuple[bool, int]:
    """Return whether ``left < right`` and their LCP length, assuming the first ``known`` bytes match."""
    end = min(len(left), len(right))
    left_rest = int.from_bytes(left[known:end])
    right_rest = int.from_bytes(right[known:end])
    if left_rest == right_rest:
        return len(left) < len(right), end
    return (
        left_rest < right_rest,
        end - ((left_rest ^ right_rest).bit_length() + 7) // 8,
    )


def merge_runs(
    shared: Sequence[int], tails: Sequence[bytes], bounds: Sequence[int]
) -> tuple[list[int], list[int]]:
    """Merge front-coded sorted runs with an LCP loser tree (Bingmann, Eberle and Sanders, 2017).

    String ``i`` is the first ``shared[i]`` bytes of its predecessor in the run, followed by
    ``tails[i]``. ``bounds`` delimits the runs, which must be non-empty. Returns the string indices
    in merged order and each string's LCP length with its predecessor in that order.

    Each node stores the loser of its comparison and that loser's LCP with the winner. Every candidate
    on the last winner's path therefore has a known LCP with that winner, and the longer LCP wins
    without a byte comparison. Bytes are compared only on a tie, starting after the common prefix.
    """
    n_runs = len(bounds) - 1
    cursors = list(bounds[:-1])
    heads = [tails[start] for start in bounds[:-1]]
    losers = [0] * n_runs
    loser_lcps = [0] * n_runs
    winners = [0] * n_runs + list(range(n_runs))
    for node in range(n_runs - 1, 0, -1):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        right_wins, loser_lcps[node] = compare_from(heads[right], heads[left], 0)
        winners[node], losers[node] = (right, left) if right_wins else (left, right)

    order, lcps = [], []
    run, lcp = (winners[1], 0) if n_runs else (0, _EXHAUSTED)
    while lcp != _EXHAUSTED:
        order.append(cursors[run])
        lcps.append(lcp)
        next_idx = cursors[run] = cursors[run] + 1
        if next_idx == bounds[run + 1]:
            lcp = _EXHAUSTED
        else:
            lcp = shared[next_idx]
            heads[run] = heads[run][:lcp] + tails[next_idx]
        node = (run + n_runs) // 2
        while node:
            if loser_lcps[node] > lcp:
                run, losers[node], lcp, loser_lcps[node] = (
                    losers[node],
                    run,
                    loser_lcps[node],
                    lcp,
                )
            elif loser_lcps[node] == lcp != _EXHAUSTED:
                should_swap, loser_lcps[node] = compare_from(
                    heads[losers[node]], heads[run], lcp
                )
                if should_swap:
                    run, losers[node] = losers[node], run
            node //= 2
    return order, lcps
