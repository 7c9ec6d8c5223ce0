"""Select the small subset of suffixes that must be sorted to find all duplicate windows in a text.

A window's anchor is the start of its minimizer: the n-gram with the lowest hash, leftmost on ties.
This depends only on the window's bytes, so identical windows have anchors at the same offset, and
the suffixes at those anchors sort together. Adjacent windows usually share an anchor.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

import numpy as np

from scoreflow.llm.texts import (
    SpanHasher,
    lengths_to_bounds,
    bounds_to_run_ids,
    run_starts,
)


def anchor_gram_length(window_size: int) -> int:
    """Return an n-gram length short enough to limit anchor count and long enough to limit chance matches."""
    return max(2 * window_size // 5, 1)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


@dataclass(frozen=True)
class Anchors:
    """Anchors at the byte offsets in ``places``, each covering all windows from ``starts`` to ``ends``.

    Anchors that cover identical windows have equal ``fingerprints``. ``contexts`` holds the hash of
    each anchor's full byte span.
    """

    places: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    fingerprints: np.ndarray
    contexts: np.ndarray

    @classmethod
    def find(
        cls, hasher: SpanHasher, text_bounds: np.ndarray, window_size: int
    ) -> Anchors:
        """Return the anchors, in order, of all ``window_size``-byte windows that lie within a single text."""
        num_bytes = int(text_bounds[-1])
        gram_length = anchor_gram_length(window_size)
        hashes = hasher(
            slice(0, max(num_bytes - gram_length + 1, 0)), slice(gram_length, None)
        )
        sort_keys = hashes << np.uint64(32) | np.arange(len(hashes), dtype=np.uint64)
        minimizers = _sliding_minimum(sort_keys, window_size - gram_length + 1)

        is_boundary = np.append(run_starts(minimizers), True)
        text_breaks = np.concatenate([text_bounds, text_bounds - window_size + 1])
        is_boundary[np.clip(text_breaks, 0, len(minimizers))] = True
        run_bounds = np.flatnonzero(is_boundary)
        starts = run_bounds[:-1]
        ends = run_bounds[1:] + window_size - 1
        within_text = ends <= text_bounds[np.searchsorted(text_bounds, starts, "right")]
        starts = starts[within_text]
        ends = ends[within_text]
        positions = minimizers[starts].astype(np.uint32).astype(np.int64)
        return cls(
            positions,
            starts,
            ends,
            hashes[positions].view(np.int64),
            hasher(starts, ends),
        )

    def __len__(self) -> int:
        return len(self.places)

    def __getitem__(self, index: np.ndarray | slice) -> Anchors:
        return Anchors(*(getattr(self, field.name)[index] for field in fields(self)))

    def split(
        self, split_mask: np.ndarray, hasher: SpanHasher, window_size: int
    ) -> Anchors:
        """Split each anchor in ``split_mask`` into one per window, using the window's start offset and hash."""
        bounds = lengths_to_bounds(
            np.where(split_mask, self.ends - self.starts - window_size + 1, 1)
        )
        parent_idx = bounds_to_run_ids(bounds)
        anchors = self[parent_idx]
        split_idx = np.flatnonzero(split_mask[parent_idx])
        starts = anchors.starts[split_idx] + split_idx - bounds[parent_idx[split_idx]]
        (
            anchors.places[split_idx],
            anchors.starts[split_idx],
            anchors.ends[split_idx],
        ) = (starts, starts, starts + window_size)
        anchors.contexts[split_idx] = hasher(starts, starts + window_size)
        anchors.fingerprints[split_idx] = anchors.contexts[split_idx].view(np.int64)
        return anchors
