"""Tests for GRU language identification, including gradient checks and held-out accuracy."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    collect_sorted_by_id,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import make_df, to_pandas, values
from touchline.llm import language_id, queries
from touchline.llm.byte_gru import PAD, ByteGru

WINDOWS = np.array([[1, 2, 3, 1, 2], [3, 3, 1, PAD, PAD], [2, PAD, PAD, PAD, PAD]]).T


@pytest.fixture
def network():
    return ByteGru.initial(
        hidden=3, classes=2, random=np.random.default_rng(0), dtype=np.float64
    )


def test_backpropagation_matches_numerical_gradients(network):
    labels = np.array([0, 1, 1])

    def compute_loss() -> float:
        label_probs = network.probabilities(WINDOWS)[labels, :, np.arange(3)].T
        return -np.log(label_probs[WINDOWS != PAD]).mean()

    for weights, gradient in zip(network.weights(), network.gradients(WINDOWS, labels)):
        for index in np.ndindex(weights.shape):
            if weights is not network.inputs or index[2] in (0, 1, 3, PAD):
                base_loss = compute_loss()
                weights[index] += 1e-7
                assert gradient[index] == pytest.approx(
                    (compute_loss() - base_loss) / 1e-7, abs=1e-5
                )


def test_probabilities_match_unbatched_reference_gru(network):
    def compute_hidden_states(direction: int, text: list[int]) -> list[np.ndarray]:
        state, hidden_states = np.zeros(3), []
        for byte in text:
            input_proj, hidden_proj = network.inputs[direction, :, byte], [
                state @ weights for weights in network.recurrent[direction]
            ]
            update, reset = (
                1 / (1 + np.exp(-2 * (input_proj[gate] + hidden_proj[gate])))
                for gate in (0, 1)
            )
            hidden_states.append(
                state := (1 - update) * state
                + update * np.tanh(input_proj[2] + reset * hidden_proj[2])
            )
        return hidden_states

    for window_index, window in enumerate(WINDOWS.T):
        text = window[window != PAD].tolist()
        for pos, (forward, backward) in enumerate(
            zip(
                compute_hidden_states(0, text),
                compute_hidden_states(1, text[::-1])[::-1],
            )
        ):
            exp_logits = np.exp(
                network.outputs[0] @ forward
                + network.outputs[1] @ backward
                + network.bias
            )
            assert network.probabilities(WINDOWS)[
                :, pos, window_index
            ] == pytest.approx(exp_logits / exp_logits.sum())


def test_ties_resolve_to_first_language(network):
    network.outputs[:] = 0
    predictions = language_id.LanguageModel(("de", "en"), network, 8).predict(
        pa.array(["either will do"])
    )
    assert predictions.to_pylist() == [{"lang_pred": "de", "score": 0.5}]


def test_network_ignores_padding_and_uses_bidirectional_context(network):
    full_probs = network.probabilities(WINDOWS)
    assert network.probabilities(WINDOWS[:3, 1:2])[..., 0] == pytest.approx(
        full_probs[:, :3, 1]
    )
    assert network.probabilities(WINDOWS[:4, :1])[0, 2, 0] != full_probs[0, 2, 0]
    assert network.probabilities(WINDOWS[1:, :1])[0, 1, 0] != full_probs[0, 2, 0]


def test_model_learns_byte_order_and_scores_full_text(spark):
    # The first two languages have identical letter frequencies, so only byte order distinguishes them.
    train_texts = {
        "up": "abc " * 40,
        "down": "cba " * 40,
        "greek": generate_text(0, 60, "αβγδ"),
        None: "abc",
        "digits": "123",
    }
    train_df = make_df(
        spark,
        "lang string, text string",
        [*train_texts.items(), ("up", None), ("up", train_texts["up"])],
    )
    model = language_id.fit(
        add_conflicting_columns(train_df, "windows", "bytes"),
        language_id.LanguageSettings(16, steps=120),
    )
    assert model.languages == ("down", "greek", "up")

    test_texts = [
        *EDGE_CASE_TEXTS,
        "abc abc",
        "cba cba",
        "βγ α",
        "abc " * 10_000 + "cba " * 30_000,
    ]
    rows = collect_sorted_by_id(
        language_id.identify_languages(
            add_conflicting_columns(documents(spark, test_texts), "score"), model
        )
    )
    assert [(row["lang_pred"], row["score"]) for row in rows[:4]] == [("und", 0)] * 4
    assert [row["lang_pred"] for row in rows[-4:]] == ["up", "down", "greek", "down"]
    assert rows[-1]["score"] == pytest.approx(0.75, abs=0.02)
    assert all(
        row["lang_pred"] in model.languages and 0 < row["score"] <= 1
        for row in rows[4:]
    )
    assert model.predict(pa.array(["cba cba"]))[0]["score"].as_py() == pytest.approx(
        rows[-3]["score"], abs=1e-5
    )
    assert_conflicting_columns_preserved(rows)


def test_predicts_undetermined_without_training_data(spark):
    model = language_id.fit(documents(spark, []))
    assert values(
        language_id.identify_languages(documents(spark, ["abc"]), model),
        "lang_pred",
        "score",
    ) == [("und", 0)]
    assert language_id.identify_languages(documents(spark, []), model).collect() == []


def test_held_out_accuracy_on_sample_data(spark, small):
    predictions_df = queries.document_languages(spark, small).join(
        queries.read_table(spark, small, "documents"), "doc_id"
    )
    held_out = to_pandas(predictions_df).query("held_out")
    assert len(held_out) > 200
    assert (held_out.lang == held_out.lang_pred).mean() > 0.98
