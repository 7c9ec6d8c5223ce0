"""Score documents for toxicity after restoring obfuscated words."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreflow.llm.frames import with_text_columns
from scoreflow.llm.labelled import sample_labelled_texts
from scoreflow.llm.logistic import SparseRows
from scoreflow.llm.noisy_channel import IS_WORD_SEPARATOR, CharacterModel
from scoreflow.llm.texts import (
    SpanHasher,
    Words,
    chunk_slices,
    to_flat_bytes,
    bounds_to_run_ids,
    run_starts,
    run_sums,
)
from scoreflow.session import reliable_checkpoint

# A feature (cue) is a whole word or a prefix of one of these byte lengths, so a stem covers its inflections.
_STEM_BYTES = range(4, 9)
_FEATURE_BITS = 44
_FILTER_SIZE = 1 << 20
# Distinct words are decoded once per chunk, so chunks larger than the default are more efficient.
_CHUNK_BYTES = 2 << 20


def _extract_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield text indices and feature hashes of all occurrences, for whole words and then each stem length."""
    data, bounds = to_flat_bytes(texts)
    words = Words.split(data, bounds, IS_WORD_SEPARATOR.take(data))
    hasher = SpanHasher(data)
    text_ids = bounds_to_run_ids(words.bounds)
    starts = words.starts
    ends = words.ends
    yield text_ids, (~hasher(starts, ends) >> np.uint64(64 - _FEATURE_BITS)).view(
        np.int64
    )
    for length in _STEM_BYTES:
        longer_words = np.flatnonzero(ends - starts > length)
        text_ids = text_ids[longer_words]
        starts = starts[longer_words]
        ends = ends[longer_words]
        yield text_ids, (
            hasher(starts, starts + length) >> np.uint64(64 - _FEATURE_BITS)
        ).view(np.int64)


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[run_starts(values)]


def _match_lexicon_features(
    texts: pa.Array, lexicon: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct features as indices into the sorted ``lexicon``, with per-text offsets."""
    prefilter = np.zeros(_FILTER_SIZE, bool)
    matches = []
    prefilter[lexicon & _FILTER_SIZE - 1] = True
    for text_ids, features in _extract_features(texts):
        candidates = np.flatnonzero(prefilter.take(features & _FILTER_SIZE - 1))
        indices = np.searchsorted(lexicon, features[candidates])
        matches.append(
            (text_ids[candidates] << 32 | indices)[
                lexicon.take(indices, mode="clip") == features[candidates]
            ]
        )
    pairs = _distinct(np.concatenate(matches))
    return pairs.astype(np.int32), np.searchsorted(
        pairs >> 32, np.arange(len(texts) + 1)
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each feature's partial document frequency, overall and toxic, from batches of distinct texts."""
    for batch in batches:
        buffer = [np.zeros(0, np.int64)]
        for chunk in chunk_slices(batch["text"]):
            pairs = _distinct(
                np.concatenate(
                    [
                        text_ids << _FEATURE_BITS | features
                        for text_ids, features in _extract_features(
                            batch["text"][chunk]
                        )
                    ]
                )
            )
            buffer.append(
                (pairs & (1 << _FEATURE_BITS) - 1) << 1
                | batch["label"][chunk].to_numpy()[pairs >> _FEATURE_BITS]
            )
            if len(buffer) > 16 or chunk.stop == len(batch):
                labelled_features = np.sort(np.concatenate(buffer))
                buffer = buffer[:1]
                bounds = np.append(
                    np.flatnonzero(run_starts(labelled_features >> 1)),
                    len(labelled_features),
                )
                counts = {
                    "texts": np.diff(bounds),
                    "toxic": run_sums(labelled_features & 1, bounds),
                }
                yield pa.RecordBatch.from_pydict(
                    {"cue": labelled_features[bounds[:-1]] >> 1, **counts}
                )


def _log_likelihood_ratio(toxic_rate: float) -> Column:
    """Return the log-likelihood ratio, in nats, of a feature's toxic rate against the overall rate."""
    outcomes = (F.col("toxic"), toxic_rate), (
        F.col("texts") - F.col("toxic"),
        1 - toxic_rate,
    )
    return sum(
        observed * F.log(F.greatest(observed, F.lit(1)) / F.col("texts") / rate)
        for observed, rate in outcomes
    )


def _select_candidate_features(
    sample: DataFrame, toxic_rate: float, min_evidence: float, max_features: int
) -> np.ndarray:
    """Return sorted hashes of the top features whose toxic rate is at least halfway from the overall rate to 1."""
    counts = sample.mapInArrow(_count_features, "cue long, texts long, toxic long")
    counts = counts.groupBy("cue").agg(
        F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic")
    )
    candidates = counts.where(F.col("toxic") >= F.col("texts") * (1 + toxic_rate) / 2)
    candidates = candidates.withColumn(
        "evidence", _log_likelihood_ratio(toxic_rate)
    ).where(F.col("evidence") >= min_evidence)
    return np.sort(
        candidates.orderBy(F.desc("evidence"), "cue")
        .limit(max_features)
        .toArrow()["cue"]
        .to_numpy()
    )


def _fit_noisy_or(
    feature_matrix: SparseRows,
    labels: np.ndarray,
    discount: float,
    num_steps: int = 100,
) -> tuple[np.ndarray, float]:
    """Fit a noisy-OR model by EM and return the per-feature probabilities and the leak probability.

    The leak is the probability that a text with no features is toxic. ``discount`` is subtracted
    from each feature's expected count, which zeroes out features that only co-occur with stronger
    ones, such as the other words of a heavily duplicated toxic text.
    """
    occurrences = feature_matrix.transposed_times(np.ones(len(labels)))
    probs = np.full(feature_matrix.width, 0.5)
    leak = 0.5
    for step in range(num_steps):
        posterior_scale = labels / -np.expm1(
            np.log1p(-leak) + feature_matrix.times(np.log1p(-probs))
        )
        # Ramp up the discount so that co-occurring features don't all drop to zero at once.
        expected_counts = probs * feature_matrix.transposed_times(
            posterior_scale
        ) - discount * min(2 * step / num_steps, 1)
        probs = np.maximum(expected_counts, 0) / (occurrences + 0.01)
        leak = (leak * posterior_scale.sum() + 1) / (len(labels) + 3)
    return probs, float(leak)


def _fit_bagged(
    feature_matrix: SparseRows, labels: np.ndarray, discount: float, num_bags: int = 8
) -> tuple[np.ndarray, float]:
    """Average probabilities over fits to random halves of the features; take the leak from a full fit.

    Feature bagging lets an insult keep a nonzero probability even if the sample only contains it
    alongside others. Features that occur in exactly the same texts, such as a word and its stems,
    are deduplicated, keeping the first.
    """
    rng = np.random.default_rng(0)
    is_representative = np.zeros(feature_matrix.width, bool)
    is_representative[
        np.unique(
            feature_matrix.transposed_times(rng.random(len(labels))), return_index=True
        )[1]
    ] = True

    def fit_subset(feature_mask: np.ndarray) -> tuple[np.ndarray, float]:
        return _fit_noisy_or(
            replace(
                feature_matrix,
                values=(feature_mask & is_representative)[feature_matrix.columns],
            ),
            labels,
            discount,
        )

    bag_masks = rng.random((num_bags, feature_matrix.width)) < 0.5
    return (
        sum(fit_subset(mask)[0] for mask in [*bag_masks, *~bag_masks]) / num_bags,
        fit_subset(is_representative)[1],
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A character decoder and a noisy-OR model over ``lexicon``, with probabilities ``chances`` and ``leak``."""

    characters: CharacterModel
    lexicon: np.ndarray
    chances: np.ndarray
    leak: float

    def judge(self, texts: pa.Array) -> dict[str, pa.Array | np.ndarray]:
        """Restore and score a batch of texts, returning the columns added by :func:`with_toxicity`."""
        restored = self.characters.restore(texts)
        log_prob_nontoxic = np.full(len(texts), np.log1p(-self.leak))
        for chunk in chunk_slices(restored):
            indices, bounds = _match_lexicon_features(restored[chunk], self.lexicon)
            log_prob_nontoxic[chunk] += run_sums(
                np.log1p(-self.chances[indices]), bounds, np.float64
            )
        return {"restored_text": restored, "toxicity": -np.expm1(log_prob_nontoxic)}


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 40_000,
    max_training_bytes: int = 128 << 20,
    max_features: int = 20_000,
    min_evidence: float = 4.0,
    discount: float = 1.0,
) -> ToxicityModel:
    """Fit the character model on all texts and the classifier on restored texts labelled by ``labels.toxic``.

    A few words make a text toxic regardless of its length, so a noisy-OR fits better than a sum over
    all words. Training uses a sample of whole labelled texts capped by ``max_training_rows`` and
    ``max_training_bytes``. Only each text's matches among at most ``max_features`` candidates are
    collected to the driver. Null labels and ids are ignored. With no labels the lexicon is empty
    and every text scores 1/3.
    """
    character_model = CharacterModel.fit(docs)
    sample = sample_labelled_texts(
        docs, labels, "toxic", max_training_rows, max_training_bytes
    )
    sample = with_text_columns(
        sample,
        lambda texts: {"text": character_model.restore(texts)},
        "text string",
        _CHUNK_BYTES,
    )
    sample = reliable_checkpoint(sample)
    sample_size, toxic_count = sample.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    lexicon = _select_candidate_features(
        sample, (toxic_count + 1) / (sample_size + 2), min_evidence, max_features
    )

    def featurize(texts: pa.Array) -> dict[str, pa.Array]:
        indices, bounds = _match_lexicon_features(texts, lexicon)
        return {"cues": pa.ListArray.from_arrays(bounds, indices)}

    featurized = (
        with_text_columns(sample, featurize, "cues array<int>")
        .drop("text")
        .toArrow()
        .sort_by("rank")
    )
    indices = pc.list_flatten(featurized["cues"]).to_numpy()
    feature_matrix = SparseRows(
        pc.list_value_length(featurized["cues"]).to_numpy(),
        indices,
        np.ones(len(indices)),
        len(lexicon),
    )
    probs, leak = _fit_bagged(feature_matrix, featurized["label"].to_numpy(), discount)
    return ToxicityModel(character_model, lexicon[probs > 0], probs[probs > 0], leak)


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, keep_restored: bool = True
) -> DataFrame:
    """Add a ``toxicity`` probability from 0 to 1 and, optionally, the ``restored_text`` that was scored.

    Whole texts are decoded and scored without a shuffle, reading only the ``text`` column.
    Duplicate rows get identical results, and decoding ties are broken deterministically. A null or
    empty text is restored as empty and scores the leak probability. Existing columns with these
    names are replaced, and an empty input produces an empty output.
    """
    schema = (
        "toxicity double, restored_text string" if keep_restored else "toxicity double"
    )
    return with_text_columns(docs, model.judge, schema, _CHUNK_BYTES)
