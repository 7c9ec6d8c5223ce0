"""Score document quality with count-based heuristics and a calibrated classifier on hashed n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreflow.llm.frames import temp_column_name, with_text_columns
from scoreflow.llm.labelled import sample_labelled_texts
from scoreflow.llm.logistic import SparseRows, fit_calibrated, sigmoid
from scoreflow.llm.texts import (
    SpanHasher,
    Words,
    byte_lookup_table,
    chunk_slices,
    to_flat_bytes,
    is_blank,
    bounds_to_run_ids,
    run_sums,
    mix_hash64,
)

_SYMBOLS = byte_lookup_table(b"#*$%&|<>")
_FEATURE_BITS = 18
# N-grams that cross a text boundary map to this extra feature index, whose weight stays 0.
_NO_FEATURE = 1 << _FEATURE_BITS

_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, quality double, kept boolean"
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a document must meet to pass the quality filter."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_probability: float = 0.5

    def fail_rules(self, n_words: np.ndarray, n_repeat_words: np.ndarray) -> np.ndarray:
        return (n_words < self.min_words) | (
            100 * n_repeat_words > self.max_repeat_percent * n_words
        )


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words in each text that belong to a word trigram occurring more than once in that text."""
    word_ids = words.encoded()[0].astype(np.int64)
    text_ids = bounds_to_run_ids(words.bounds)
    left = text_ids[:-2] << 32 | word_ids[:-2]
    right = word_ids[1:-1] << 32 | word_ids[2:]
    has_duplicate_hash = pd.Index(mix_hash64(left) + right.view(np.uint64)).duplicated(
        keep=False
    )
    candidates = np.flatnonzero(has_duplicate_hash & (text_ids[:-2] == text_ids[2:]))
    trigrams = pd.DataFrame({"left": left[candidates], "right": right[candidates]})
    repeated = candidates[trigrams.duplicated(keep=False).to_numpy()]
    covered = np.zeros(len(word_ids), bool)
    covered[repeated[:, None] + np.arange(3)] = True
    return run_sums(covered, words.bounds)


def _count_duplicate_lines(words: Words, text_bounds: np.ndarray) -> np.ndarray:
    """Count the non-blank lines in each text that duplicate an earlier line."""
    lines = Words.split(words.data, text_bounds, gaps=words.data == ord("\n"))
    has_word = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    is_duplicate = pd.Index(
        bounds_to_run_ids(lines.bounds) << 32 | lines.encoded()[0]
    ).duplicated()
    return run_sums(has_word & is_duplicate, lines.bounds)


def _exclude_cross_text_grams(
    indices: np.ndarray, bounds: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    for offset in range(1, order):
        indices[bounds[bounds >= offset] - offset] = _NO_FEATURE
    return indices, bounds


def _feature_slots(
    words: Words, text_bounds: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield hashed feature indices and per-text bounds for word 1- and 2-grams and character 2- and 3-grams."""
    word_hashes = SpanHasher(words.data)(words.starts, words.ends)
    for order, hashes in enumerate(
        (word_hashes, mix_hash64(word_hashes) + np.roll(word_hashes, -1)), 1
    ):
        yield _exclude_cross_text_grams(
            (hashes >> np.uint64(64 - _FEATURE_BITS)).view(np.int64),
            words.bounds,
            order,
        )
    ngrams = words.data.astype(np.uint32)
    for order in (2, 3):
        ngrams = ngrams << 8 | np.roll(words.data, 1 - order)
        yield _exclude_cross_text_grams(
            ngrams * np.uint32(0x9E3779B1) >> 32 - _FEATURE_BITS, text_bounds, order
        )


def _feature_cells(
    words: Words, text_bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build sparse rows of each feature's relative frequency among the text's n-grams of the same type."""
    keys, frequencies = [], []
    for indices, bounds in _feature_slots(words, text_bounds):
        key, count = np.unique(
            (bounds_to_run_ids(bounds) << 32 | indices)[indices != _NO_FEATURE],
            return_counts=True,
        )
        keys.append(key)
        frequencies.append(count / np.diff(bounds)[key >> 32])
    keys = np.concatenate(keys)
    frequencies = np.concatenate(frequencies)
    order = np.argsort(keys, kind="stable")
    lengths = np.bincount(keys >> 32, minlength=len(text_bounds) - 1)
    return lengths, keys[order].astype(np.int32), frequencies[order].astype(np.float32)


@dataclass(frozen=True)
class QualityModel:
    """Calibrated weights for hashed n-gram features, and the thresholds used to filter documents."""

    weights: np.ndarray
    bias: float
    thresholds: QualityThresholds

    def judge(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Compute the :func:`with_quality` columns for a batch of texts."""
        data, bounds = to_flat_bytes(texts)
        words = Words.split(data, bounds)
        margins = np.full(len(texts), self.bias, np.float64)
        for indices, feature_bounds in _feature_slots(words, bounds):
            sums = run_sums(self.weights.take(indices), feature_bounds, np.float64)
            margins += sums / np.maximum(np.diff(feature_bounds), 1)
        n_words = np.diff(words.bounds)
        n_repeat_words = _count_repeated_words(words)
        quality = sigmoid(margins)
        base_failed = self.thresholds.fail_rules(n_words, n_repeat_words)
        return {
            "n_words": n_words,
            "word_chars": run_sums(~is_blank(data) & (data & 0xC0 != 0x80), bounds),
            "n_symbols": run_sums(_SYMBOLS.take(data), bounds),
            "n_dup_lines": _count_duplicate_lines(words, bounds),
            "n_repeat_words": n_repeat_words,
            "base_failed": base_failed,
            "quality": quality,
            "kept": ~base_failed & (quality >= self.thresholds.min_probability),
        }


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    max_training_rows: int = 4_000,
    max_training_bytes: int = 8 << 20,
    penalty: float = 1e-5,
    n_folds: int = 3,
) -> QualityModel:
    """Fit a logistic regression to ``labels.quality`` and calibrate it on out-of-fold margins.

    Training uses a sample of whole labelled texts capped by ``max_training_rows`` and
    ``max_training_bytes``. Texts that fail the heuristic rules are excluded, since they are rejected
    regardless of score. Null labels and ids are ignored. If either class is missing, every text gets
    the smoothed positive rate, which is 0.5 when there are no labels.
    """
    sample = sample_labelled_texts(
        docs, labels, "quality", max_training_rows, max_training_bytes
    )
    sample = sample.toArrow().sort_by("rank")
    texts = sample["text"].combine_chunks()
    weights = np.zeros(_NO_FEATURE + 1, np.float32)
    parts = []
    for chunk in chunk_slices(texts):
        data, bounds = to_flat_bytes(texts[chunk])
        words = Words.split(data, bounds)
        passes_rules = ~thresholds.fail_rules(
            np.diff(words.bounds), _count_repeated_words(words)
        )
        parts.append((passes_rules, *_feature_cells(words, bounds)))
    if not parts:
        return QualityModel(weights, 0.0, thresholds)
    passes_rules, *feature_arrays = map(np.concatenate, zip(*parts))
    features = SparseRows(*feature_arrays, width=_NO_FEATURE).where(passes_rules)
    weights[:-1], bias = fit_calibrated(
        features, sample["label"].to_numpy()[passes_rules], penalty, n_folds
    )
    return QualityModel(weights, bias, thresholds)


def with_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add text metrics, the probability of high quality (``quality``) and the filter result (``kept``).

    The metrics are ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (count of
    ``#*$%&|<>``), ``n_dup_lines`` (non-blank lines that duplicate an earlier one) and
    ``n_repeat_words`` (words in trigrams that occur more than once). ``base_failed``
    flags texts that are too short or too repetitive; the others are ``kept`` if their probability
    is at or above the threshold.

    Whole texts are scored in Arrow batches without a shuffle, and only ``text`` is read. Duplicate
    rows get identical results; null or empty text has no words and fails. Existing columns with these
    names are replaced, and empty input returns an empty DataFrame.
    """
    return with_text_columns(docs, model.judge, _SCHEMA)


def drop_low_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Filter to the rows that :func:`with_quality` marks as ``kept``, leaving the input columns unchanged."""
    keep_col = temp_column_name("kept")
    flagged = with_text_columns(
        docs,
        lambda texts: {keep_col: model.judge(texts)["kept"]},
        f"{keep_col} boolean",
    )
    return flagged.where(F.col(keep_col)).drop(keep_col)
