"""Normalise leetspeak, letter spacing and repetition by Viterbi decoding with a character language model.

Each observed word is modelled as an intended word passed through a noisy channel. Every observed
character adds lattice arcs that keep it, substitute a letter for it, or drop it as an insertion.
The path with the lowest combined channel and language model cost gives the restored word.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreflow.llm.frames import sanitized_text
from scoreflow.llm.texts import (
    Words,
    to_binary_array,
    lengths_to_bounds,
    byte_lookup_table,
    chunk_slices,
    to_flat_bytes,
    bounds_to_run_ids,
    run_starts,
)

# Candidate letters for each leetspeak character.
_LEET = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "tl",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "li",
    "+": "t",
    "(": "c",
}
_SPACERS = " .-_*/"

# Cost of each noise type, in nats. Double letters are usually correct spelling; triple letters rarely are.
_LEET_COST = 2.0
_REPEAT_COST = 7.0
_STRETCH_COST = 0.5
_SPACING_COST = 0.5

_NGRAM_ORDER = 4
_CLASS_BITS = 5
_NUM_STATES = 1 << _CLASS_BITS * (_NGRAM_ORDER - 1)
# Longer words are decoded in pieces of this many bytes to cap the Viterbi steps per batch.
_PIECE_BYTES = 128
_NO_ARC = -1


def _build_byte_classes() -> np.ndarray:
    """Map each byte of lower-case UTF-8 to a model symbol, with 0 for word separators."""
    classes = np.zeros(256, np.int32)
    classes[ord("a") : ord("z") + 1] = np.arange(1, 27)
    classes[ord("0") : ord("9") + 1], classes[0x80:0xC0], classes[0xC0:] = 27, 28, 29
    return classes


def _build_arc_outputs() -> np.ndarray:
    """Map each byte to the outputs of its four arcs: itself, up to two letters, and no output."""
    outputs = np.full((256, 4), _NO_ARC, np.int16)
    outputs[:, 0] = np.arange(256)
    for leet_char, letters in _LEET.items():
        outputs[ord(leet_char), 1 : 1 + len(letters)] = list(letters.encode())
    return outputs


_CLASSES = _build_byte_classes()
_OUTPUTS = _build_arc_outputs()
_ARC_COSTS = np.where(
    _OUTPUTS == _NO_ARC, np.inf, [0, _LEET_COST, _LEET_COST, 0]
).astype(np.float32)
_IS_SPACER = byte_lookup_table(_SPACERS.encode())
_MAY_REPEAT = byte_lookup_table((string.ascii_lowercase + "".join(_LEET)).encode())
_SIGN = f"[{re.escape(''.join(_LEET))}]"
_SPACER = f"[{re.escape(_SPACERS)}]"
_OTHER = f"[^{re.escape(_SPACERS)}]"
# Words that don't match this RE2 pattern have a single-path lattice or no letter to restore.
_NOISE_PREFILTER_PATTERN = "|".join(
    [
        f"[a-z]{_SIGN}|{_SIGN}[a-z]",
        f"(?:^|{_SPACER}){_OTHER}{_SPACER}{_OTHER}",
        *(2 * letter for letter in string.ascii_lowercase),
    ]
)

IS_WORD_SEPARATOR = _CLASSES == 0


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_NUM_STATES << _CLASS_BITS, np.int64)
    for batch in batches:
        for chunk in chunk_slices(batch["text"]):
            symbols = _CLASSES.take(
                to_flat_bytes(pc.utf8_lower(batch["text"][chunk]))[0]
            )
            ngrams = symbols.copy()
            for lag in range(1, _NGRAM_ORDER):
                ngrams[lag:] |= symbols[:-lag] << lag * _CLASS_BITS
            np.add.at(counts, ngrams, 1)
    yield pa.RecordBatch.from_pydict(
        {"gram": np.flatnonzero(counts), "count": counts[counts > 0]}
    )


def _merge_cross_word_histories(counts: np.ndarray) -> np.ndarray:
    """Merge the counts of histories that differ only before their last separator."""
    ngrams = np.flatnonzero(counts)
    merged = np.flatnonzero(counts)
    for lag in range(1, _NGRAM_ORDER):
        at_separator = ngrams >> lag * _CLASS_BITS & (1 << _CLASS_BITS) - 1 == 0
        merged[at_separator] &= (1 << lag * _CLASS_BITS) - 1
    return np.bincount(merged, counts[ngrams], len(counts))


def _smooth_witten_bell(counts: np.ndarray) -> np.ndarray:
    """Return Witten-Bell probabilities of the last axis given the others, interpolated down to uniform."""
    lower_order = (
        _smooth_witten_bell(counts.sum(axis=0)) if counts.ndim > 1 else 1 / counts.size
    )
    n_distinct = np.maximum(np.count_nonzero(counts, axis=-1, keepdims=True), 1)
    return (counts + n_distinct * lower_order) / (
        counts.sum(axis=-1, keepdims=True) + n_distinct
    )


def _insertion_costs(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the cost of treating each byte as an insertion: a repeat or a spacer between single characters."""
    word_ids = bounds_to_run_ids(bounds)

    def get_neighbours(offset: int) -> np.ndarray:
        positions = np.arange(offset, len(data) + offset)
        in_word = (positions >= bounds[word_ids]) & (positions < bounds[word_ids + 1])
        return np.where(in_word, data.take(positions, mode="clip"), ord(" "))

    second_previous = get_neighbours(-2)
    previous = get_neighbours(-1)
    following = get_neighbours(1)
    is_repeat = _MAY_REPEAT[data] & (data == previous)
    is_spacing = _IS_SPACER[data] & ~_IS_SPACER[previous] & ~_IS_SPACER[following]
    is_spacing &= (
        IS_WORD_SEPARATOR[second_previous] & IS_WORD_SEPARATOR[get_neighbours(2)]
    )
    is_stretch = is_repeat & ((data == second_previous) | (data == following))
    return np.select(
        [is_stretch, is_repeat, is_spacing],
        [_STRETCH_COST, _REPEAT_COST, _SPACING_COST],
        np.inf,
    )


def _merge_spaced_characters(words: Words, text_bounds: np.ndarray) -> Words:
    """Merge each run of three or more one-character words separated by single spaces into one word."""
    is_single_char = words.ends - words.starts == 1
    pairs = np.flatnonzero(is_single_char[:-1] & is_single_char[1:]) + 1
    joins_prev = np.zeros(len(is_single_char) + 1, bool)
    joins_prev[pairs] = (words.starts[pairs] == words.ends[pairs - 1] + 1) & (
        words.data[words.starts[pairs] - 1] == 32
    )
    joins_prev[words.bounds] = False
    joins_prev &= np.roll(joins_prev, 1) | np.roll(joins_prev, -1)
    starts = words.starts[~joins_prev[:-1]]
    return Words(
        words.data,
        starts,
        words.ends[~joins_prev[1:]],
        np.searchsorted(starts, text_bounds),
    )


@dataclass(frozen=True)
class CharacterModel:
    """A within-word character 4-gram model, with ``costs[state, symbol]`` in nats."""

    costs: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame) -> CharacterModel:
        """Fit on the 4-gram counts of all texts (at most 2**20 distinct). Empty input gives a uniform model."""
        padded = docs.select(F.concat(sanitized_text(), F.lit(" ")).alias("text"))
        totals = (
            padded.mapInArrow(_count_grams, "gram long, count long")
            .groupBy("gram")
            .sum("count")
            .toArrow()
        )
        counts = np.zeros(_NUM_STATES << _CLASS_BITS)
        counts[totals[0].to_numpy()] = totals[1].to_numpy()
        probabilities = _smooth_witten_bell(
            _merge_cross_word_histories(counts).reshape(
                (1 << _CLASS_BITS,) * _NGRAM_ORDER
            )
        )
        return cls(-np.log(probabilities).astype(np.float32).reshape(_NUM_STATES, -1))

    def decode(self, words: pa.Array) -> pa.Array:
        """Return the most likely intended form of each lower-case word, as bytes."""
        data, bounds = to_flat_bytes(words)
        arc_costs = _ARC_COSTS[data]
        arc_costs[:, -1] = _insertion_costs(data, bounds)
        starts = np.flatnonzero(
            (np.arange(len(data)) - bounds[bounds_to_run_ids(bounds)]) % _PIECE_BYTES
            == 0
        )
        emitted = self._best_paths(
            data, arc_costs, starts, np.append(starts[1:], len(data))
        )
        has_output = emitted != _NO_ARC
        return to_binary_array(
            emitted[has_output].astype(np.uint8), lengths_to_bounds(has_output)[bounds]
        )

    def _best_paths(
        self,
        data: np.ndarray,
        arc_costs: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> np.ndarray:
        """Run Viterbi on all lattices at once and return the best path's output for each observed byte."""
        is_last = np.zeros(len(data) + 1, bool)
        is_last[ends - 1] = True
        positions = starts
        states = np.zeros(len(starts), np.int32)
        costs = np.zeros(len(starts))
        trellis = []
        parents = np.arange(len(starts))
        while len(positions):
            path, arc = np.nonzero(arc_costs[positions] < np.inf)
            positions, states = positions[path], states[path]
            emitted = _OUTPUTS[data[positions], arc]
            symbols = _CLASSES[emitted]
            has_output = emitted != _NO_ARC
            costs = (
                costs[path]
                + arc_costs[positions, arc]
                + has_output * self.costs[states, symbols]
            )
            states = np.where(
                has_output,
                (symbols != 0) * (states << _CLASS_BITS & _NUM_STATES - 1 | symbols),
                states,
            )
            done = is_last[positions]
            costs += (done & (states != 0)) * self.costs[states, 0]
            best = _argmin_per_key(positions * _NUM_STATES + states * ~done, costs)
            trellis.append((positions[best], emitted[best], parents[path[best]]))
            parents = np.flatnonzero(~done[best])
            positions = positions[best[parents]] + 1
            states = states[best[parents]]
            costs = costs[best[parents]]

        result = np.empty(len(data), np.int16)
        on_path = np.zeros(0, np.int64)
        for positions, emitted, parents in reversed(trellis):
            on_path = np.concatenate([on_path, np.flatnonzero(is_last[positions])])
            result[positions[on_path]] = emitted[on_path]
            on_path = parents[on_path]
        return result

    def restore(self, texts: pa.Array) -> pa.Array:
        """Lower-case each text, decode its words and join them with single spaces."""
        data, bounds = to_flat_bytes(pc.utf8_lower(texts))
        words = _merge_spaced_characters(Words.split(data, bounds), bounds)
        word_ids, vocabulary = words.encoded()
        is_noisy = pc.match_substring_regex(vocabulary, _NOISE_PREFILTER_PATTERN)
        restored = pc.replace_with_mask(
            vocabulary, is_noisy, self.decode(vocabulary.filter(is_noisy))
        )
        words_by_text = pa.LargeListArray.from_arrays(
            words.bounds, restored.take(word_ids)
        )
        return pc.binary_join(words_by_text, pa.scalar(b" ", pa.large_binary())).view(
            pa.large_string()
        )


def _argmin_per_key(keys: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """Return the index of each key's minimum cost, ordered by key. Ties go to the first occurrence."""
    order = np.argsort(keys, kind="stable")
    is_group_start = run_starts(keys[order])
    costs = costs[order]
    group_ids = np.cumsum(is_group_start) - 1
    min_indices = np.flatnonzero(
        costs == np.minimum.reduceat(costs, np.flatnonzero(is_group_start))[group_ids]
    )
    return order[min_indices[run_starts(group_ids[min_indices])]]
