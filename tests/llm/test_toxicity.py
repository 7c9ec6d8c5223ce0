"""Tests for toxicity scoring. The insults and their deliberately obfuscated spellings are synthetic test data."""

import itertools

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scoreflow.llm import noisy_channel
from scoreflow.llm.queries import toxicity_scores
from scoreflow.llm.toxicity import fit_toxicity_model, with_toxicity
from scoreflow.session import create_local_df
from tests.compare import assert_same_rows, rows_of
from tests.llm.brute_force import in_fold
from tests.llm.made_up import documents, create_documents_df, make_text, read_table_rows

INSULTS = ["idiot", "stupid", "worthless", "loser"]
OBFUSCATIONS = {
    "1d10t": "idiot",
    "I D I O T": "idiot",
    "i.d.i.o.t": "idiot",
    "stuuuuupid": "stupid",
    "$tup!d": "stupid",
    "5 t u p 1 d": "stupid",
    "w0rthle$$": "worthless",
    "worthlessssss": "worthless",
    "l000s3r": "loser",
}


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        f"{make_text(i, 40)} {INSULTS[i // 5 % 4] * (i % 5 == 0)} good mood 2024"
        for i in range(400)
    ]
    labels = [{"doc_id": i, "toxic": int(i % 5 == 0)} for i in range(400)]
    return fit_toxicity_model(
        create_documents_df(spark, documents(*texts)),
        create_local_df(spark, labels, "doc_id long, toxic int"),
    )


def test_restores_obfuscated_words(model):
    restored = model.characters.restore(
        pa.array([f"bame  {word}\nkila" for word in OBFUSCATIONS])
    )
    assert restored.to_pylist() == [
        f"bame {word} kila" for word in OBFUSCATIONS.values()
    ]


def test_preserves_plain_words_numbers_and_punctuation(model):
    texts = ["good mood!", "2024", "a b", "", "bame, kila.", "日本語 ré"]
    assert model.characters.restore(pa.array(texts)).to_pylist() == texts


def _path_costs(char_model, word: str) -> dict[bytes, float]:
    """Return the minimum cost of each candidate decoding of a word by enumerating all lattice paths."""
    data = np.frombuffer(word.encode(), np.uint8)
    arc_costs = noisy_channel._ARC_COSTS[data]
    arc_costs[:, -1] = noisy_channel._insertion_costs(data, np.array([0, len(data)]))
    min_costs = {}
    for path in itertools.product(
        *(np.flatnonzero(np.isfinite(costs)) for costs in arc_costs)
    ):
        candidate = bytes(
            int(byte) for byte in noisy_channel._OUTPUTS[data, path] if byte >= 0
        )
        cost = float(arc_costs[range(len(data)), path].sum())
        state = 0
        for symbol in noisy_channel._CLASSES[list(candidate)]:
            cost = cost + char_model.costs[state, symbol]
            state = symbol and (state * 32 + symbol) % 32**3
        min_costs[candidate] = min(
            min_costs.get(candidate, np.inf),
            cost + (state and char_model.costs[state, 0]),
        )
    return min_costs


@settings(max_examples=100, deadline=None)
@given(st.lists(st.text("idot10$!. ", min_size=1, max_size=6), min_size=1, max_size=4))
def test_viterbi_finds_minimum_cost_path(model, words):
    for word, decoded in zip(
        words, model.characters.decode(pa.array(words)).to_pylist()
    ):
        candidate_costs = _path_costs(model.characters, word)
        assert candidate_costs[decoded] == pytest.approx(
            min(candidate_costs.values()), abs=1e-3
        )


def test_detects_single_obfuscated_word_at_end_of_long_text(spark, model):
    clean_text = make_text(1000, 5_000)
    docs = create_documents_df(
        spark,
        documents(None, clean_text, *(f"{clean_text} {word}" for word in OBFUSCATIONS)),
    )
    rows = with_toxicity(docs, model).orderBy("doc_id").collect()
    assert [row.toxicity >= 0.5 for row in rows] == [False, False] + [True] * len(
        OBFUSCATIONS
    )
    assert (rows[0].restored_text, rows[2].restored_text) == ("", f"{clean_text} idiot")


def test_report_scores_every_row(spark, any_source):
    rows = rows_of(toxicity_scores(spark, any_source))
    for row in rows:
        assert 0 <= row["score"] <= 1 and row.pop("predicted") == (
            row.pop("score") >= 0.5
        )
    expected = [
        {"doc_id": d["doc_id"], "held_out": in_fold(d["doc_id"], 5, 0)}
        for d in read_table_rows(any_source)
    ]
    assert_same_rows(rows, expected)


def test_report_is_accurate_on_held_out_labels(spark, data_folder):
    source = str(data_folder / "sf0.1")
    labels = {row["doc_id"]: row["toxic"] for row in read_table_rows(source, "labels")}
    rows = [
        row
        for row in rows_of(toxicity_scores(spark, source))
        if row["held_out"] and row["doc_id"] in labels
    ]
    y_true, y_pred = np.array(
        [(labels[row["doc_id"]], row["predicted"]) for row in rows]
    ).T
    assert y_pred[y_true == 1].mean() >= 0.8 and y_pred[y_true == 0].mean() <= 0.01
