import math
import random
from collections import Counter
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest

from scoreflow.llm.language_model import (
    TreeSettings,
    fit_language_model,
    score_documents,
)
from scoreflow.llm.queries import language_model_scores
from scoreflow.llm.suffix_tree import SYMBOL_COLUMNS
from scoreflow.session import reliable_checkpoint
from tests.compare import assert_same_rows, rows_of
from tests.llm.brute_force import tokens, unigram_scores
from tests.llm.made_up import documents, create_documents_df, read_table_rows

SETTINGS = TreeSettings(broadcast_words=7, prior_weight=10)


def _make_phrases(seed: int) -> str:
    """Generate text where the word after "of" depends on the word before it, with occasional rare words."""
    rng = random.Random(seed)
    return " ".join(
        rng.choices(
            ["cup of tea", "glass of wine", "and", "or", f"rare{seed % 40}"], k=12
        )
    )


@pytest.fixture(scope="module")
def training_texts() -> list[str]:
    """Return 300 texts sharing 40 recurring rare words, then 60 whose rare words mostly fall below min_count."""
    return [
        (
            _make_phrases(seed)
            if seed < 300
            else _make_phrases(seed).replace("rare", f"rare{seed}_")
        )
        for seed in range(360)
    ]


@pytest.fixture(scope="module")
def model(spark, training_texts):
    return fit_language_model(
        create_documents_df(spark, documents(*training_texts)), SETTINGS
    )


class ReferenceContextTree:
    """Pure-Python reference implementation of the language model, using dictionaries keyed by word tuples."""

    def __init__(self, texts: list[str]) -> None:
        self.unigrams = Counter(token for text in texts for token in tokens(text))
        steps = [step for text in texts for step in self.steps(text)]
        self.grams = Counter(
            (*history[start:], symbol)
            for history, symbol in steps
            for start in range(4)
        )
        self.symbols = [ngram[0] for ngram in self.grams if len(ngram) == 1]
        self.totals = Counter()
        for ngram, count in self.grams.items():
            self.totals[ngram[:-1]] += count
        candidates = [
            context for context in self.totals if context and None not in context[1:]
        ]
        self.nodes = {
            c[start:]
            for c in candidates
            if self.diverges(c)
            for start in range(len(c) + 1)
        } | {()}

    def steps(self, text: str):
        symbols = [None] * 3 + [
            "rare" if t and self.unigrams[t] < SETTINGS.min_count else t
            for t in tokens(text)
        ]
        return [(tuple(symbols[i - 3 : i]), symbols[i]) for i in range(3, len(symbols))]

    def base(self, token) -> float:
        return (self.unigrams[token] + 1) / (
            self.unigrams.total() + len(self.unigrams) + 1
        )

    def listed(self, context) -> list:
        return [
            symbol
            for symbol in self.symbols
            if self.grams[(*context, symbol)] >= SETTINGS.min_count
        ]

    def distribution(self, context) -> dict:
        if not context:
            vocab_probs = {
                symbol: self.base(symbol) for symbol in self.symbols if symbol != "rare"
            }
            return {**vocab_probs, "rare": 1 - sum(vocab_probs.values())}
        parent_probs = self.distribution(context[1:])
        weight = SETTINGS.prior_weight
        probs = {
            symbol: (self.grams[(*context, symbol)] + weight * parent_probs[symbol])
            / (self.totals[context] + weight)
            for symbol in self.listed(context)
        }
        backoff_probs = {
            symbol: prob for symbol, prob in parent_probs.items() if symbol not in probs
        }
        return probs | {
            s: prob * (1 - sum(probs.values())) / sum(backoff_probs.values())
            for s, prob in backoff_probs.items()
        }

    def diverges(self, context) -> bool:
        probs = self.distribution(context)
        parent_probs = self.distribution(context[1:])
        gain = self.totals[context] * sum(
            probs[s] * math.log(probs[s] / parent_probs[s]) for s in probs
        )
        return 0 < SETTINGS.min_gain * len(self.listed(context)) <= gain

    def score(self, text: str) -> float:
        log_prob = 0.0
        for token, (history, symbol) in zip(tokens(text), self.steps(text)):
            context = next(
                history[start:] for start in range(4) if history[start:] in self.nodes
            )
            log_prob += math.log10(
                self.distribution(context)[symbol]
                * self.base(token)
                / self.distribution(())[symbol]
            )
        return log_prob


def test_scores_match_reference_context_tree(spark, model, training_texts):
    texts = [
        "",
        "CUP of wine",
        "of of rare_unseen tea",
        *map(_make_phrases, range(1000, 1010)),
    ]
    rows = (
        score_documents(create_documents_df(spark, documents(*texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.score for row in rows] == pytest.approx(
        list(map(ReferenceContextTree(training_texts).score, texts))
    )


def _retained_contexts(model, depth: int) -> list[tuple]:
    """Return the retained contexts at the given depth, each with its most recent symbol first."""
    return [
        tuple(row)
        for row in model.tree.levels[depth - 1]
        .nodes.select(SYMBOL_COLUMNS[1 : depth + 1])
        .collect()
    ]


def _score_texts(spark, model, texts: list[str]) -> list:
    return (
        score_documents(create_documents_df(spark, documents(*texts)), model)
        .orderBy("doc_id")
        .collect()
    )


def test_retains_only_contexts_with_information_gain_over_their_suffix(model):
    word_by_symbol = dict(
        zip(
            model.frequent.symbols,
            (word.decode() for word in model.frequent.words.to_pylist()),
        )
    )
    bigrams = {
        (word_by_symbol[older], word_by_symbol[latest])
        for latest, older in _retained_contexts(model, 2)
    }
    assert bigrams == {("cup", "of"), ("glass", "of")} and not _retained_contexts(
        model, 3
    )


def test_node_probabilities_are_positive_and_sum_to_one(model):
    root = dict(model.tree.root.select("s0", "probability").collect())
    nodes = {(): root}
    for depth, level in enumerate(model.tree.levels, 1):
        ngram_probs = {
            row[:-1]: row[-1]
            for row in level.grams.select(
                *SYMBOL_COLUMNS[: depth + 1], "probability"
            ).collect()
        }
        for *context, backoff in level.nodes.select(
            *SYMBOL_COLUMNS[1 : depth + 1], "backoff"
        ).collect():
            parent = nodes[tuple(context[:-1])]
            nodes[tuple(context)] = {
                s: ngram_probs.get((s, *context), prob * backoff)
                for s, prob in parent.items()
            }
    assert len(nodes) > 1
    for node in nodes.values():
        probs = np.array(list(node.values()))
        assert probs.min() > 0 and probs.sum() == pytest.approx(1)


def test_learns_rare_phrase_in_large_corpus(spark):
    filler_df = spark.range(1_210).selectExpr("repeat('a ', 10000) AS text")
    model = fit_language_model(
        filler_df.union(spark.range(6).selectExpr("'green tea' AS text"))
    )
    fluent, scrambled = _score_texts(spark, model, ["a green tea a", "a tea green a"])
    assert model.train_tokens > 12_000_000 and fluent.score > scrambled.score + 3


def test_words_meeting_min_count_have_contexts_with_or_without_broadcast(spark):
    train_df = create_documents_df(
        spark, documents(*[" ".join(f"left{n} right{n}" for n in range(5_000))] * 12)
    )
    texts = ["left998 right998 left999 right999", "left998 right999 left999 right998"]
    fluent, scrambled = _score_texts(spark, fit_language_model(train_df), texts)
    assert fluent.score > scrambled.score + 3
    joined_scores = _score_texts(
        spark, fit_language_model(train_df, TreeSettings(broadcast_words=0)), texts
    )
    assert joined_scores == [fluent, scrambled]


@pytest.mark.parametrize("broadcast_grams", [0, 12])
def test_scores_are_independent_of_ngram_broadcast_threshold(
    spark, training_texts, broadcast_grams
):
    corpus = [*training_texts, *["and cup of or", "or cup of and", ""] * 60]
    model = fit_language_model(
        create_documents_df(spark, documents(*corpus)),
        replace(SETTINGS, broadcast_grams=broadcast_grams),
    )
    texts = ["", "and cup of or", "or cup of or rare_unseen", *training_texts[:10]]
    assert _retained_contexts(model, 3)
    expected = list(map(ReferenceContextTree(corpus).score, texts))
    assert [row.score for row in _score_texts(spark, model, texts)] == pytest.approx(
        expected
    )


def test_scoring_leaves_no_ngram_shuffle_files(spark, model, training_texts):
    def list_shuffle_files() -> set[Path]:
        local_dirs = (
            spark._jvm.org.apache.spark.SparkEnv.get()
            .blockManager()
            .diskBlockManager()
            .localDirsString()
        )
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        }

    docs = reliable_checkpoint(create_documents_df(spark, documents(*training_texts)))
    existing_files = list_shuffle_files()
    scores_df = score_documents(docs, model)
    # The only shuffle output allowed to remain is one row per task from the token count aggregation.
    assert (
        sum(path.stat().st_size for path in list_shuffle_files() - existing_files)
        < 2_000
    )
    assert scores_df.count() == len(training_texts)


def test_report_matches_reference_unigram_scores(spark, any_source):
    rows = rows_of(language_model_scores(spark, any_source))
    assert all(-math.inf < row.pop("score") < 0 for row in rows)
    assert_same_rows(rows, unigram_scores(read_table_rows(any_source)))


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, medium):
    gain_df = (
        language_model_scores(spark, medium)
        .where("held_out")
        .selectExpr("sum(score - base_score) / sum(n_tokens)")
    )
    assert gain_df.first()[0] > 0.05
