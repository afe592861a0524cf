from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when

from tests.llm.corpus import (
    SYLLABLES,
    documents,
    make_edge_case_rows,
    generate_text,
    assert_rows_equal,
)
from tillhouse.llm import gru
from tillhouse.llm.gru import PADDING, BidirectionalGRU
from tillhouse.llm.jobs import document_languages
from tillhouse.llm.language import (
    LanguageModel,
    identify_languages,
    pooled_probabilities,
    train_language_model,
)
from tillhouse.sources.exports import ExportCatalog

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 40, lang), lang)
        for lang, count in zip(SYLLABLES, (60, 20, 4))
        for n in range(count)
    ]
    rows += [(1, None, "none"), (2, "123", "digits"), (3, generate_text(3, 40), None)]
    return train_language_model(
        documents(spark, rows, LABELLED_SCHEMA), sample_size=50, steps=80
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    network = BidirectionalGRU(
        *(5 * weights for weights in BidirectionalGRU.random(3, 2, rng, np.float64))
    )
    windows = np.array([[1, 2, 3], [2, 2, 1], [3, PADDING, 1], [1, PADDING, 2]])
    labels = np.array([0, 1, 1])
    for weights, gradient in zip(network, network.gradients(windows, labels)[1]):
        delta = 1e-6 * rng.normal(size=weights.shape)
        weights += delta
        loss_plus = network.gradients(windows, labels)[0]
        weights -= 2 * delta
        loss_minus = network.gradients(windows, labels)[0]
        weights += delta
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * delta).sum(), rel=1e-4
        )


def softsign(values: np.ndarray) -> np.ndarray:
    return values / (1 + abs(values))


def reference_pooled_probabilities(network: BidirectionalGRU, text: str) -> np.ndarray:
    """Compute mean-pooled probabilities for one text with a sequential GRU pass in each direction."""
    logits = network.bias.T
    for direction, step in enumerate((1, -1)):
        state = np.zeros(network.recurrent.shape[2])
        states = []
        for byte in text.encode()[::step]:
            input_proj = network.inputs[direction, :, byte].reshape(3, -1)
            hidden_proj = network.recurrent[direction] @ state
            update, reset, _ = (
                1 + softsign(input_proj + hidden_proj.reshape(3, -1))
            ) / 2
            state = update * state + (1 - update) * softsign(
                input_proj[2] + reset * hidden_proj.reshape(3, -1)[2]
            )
            states.append(state)
        logits = logits + np.array(states[::step]) @ network.output[direction].T
    return (np.exp(logits) / np.exp(logits).sum(axis=1, keepdims=True)).mean(axis=0)


@pytest.mark.parametrize("memory", [0, 3])
def test_hidden_state_carries_across_windows_and_segments_but_not_texts(
    model, monkeypatch, memory
):
    for name, value in {"SEGMENT_BYTES": 256, "LANES": 16, "SHORTEST_LANE": 4}.items():
        monkeypatch.setattr(gru, name, value)
    update_biased_inputs = model.network.inputs + memory * (np.arange(24) < 8)[
        :, None
    ].astype(np.float32)
    network = model.network._replace(inputs=update_biased_inputs)
    texts = ["é", generate_text(1, 150), "a", generate_text(2, 30, "de")]
    expected = np.array(
        [reference_pooled_probabilities(network, text) for text in texts]
    )
    assert pooled_probabilities(network, pa.array(texts)) == pytest.approx(
        expected, abs=1e-3
    )


def test_sample_is_capped_only_by_sample_size_and_ignores_duplicates_and_nulls(spark):
    rows = [
        (n, f"{n} {generate_text(n, 3, lang)}", lang)
        for lang, count in (("de", 50), ("en", 3_000))
        for n in range(count)
    ]
    skewed_df = spark.range(200_000).select(
        "id", when(col("id") % 2 == 0, "immer gleich"), lit("de")
    )
    docs = (
        documents(spark, rows, LABELLED_SCHEMA)
        .select("doc_id", "text", "lang")
        .union(skewed_df)
    )
    assert [
        train_language_model(docs, size, steps=1).sampled for size in (2_000, 10**6)
    ] == [(51, 1_949), (51, 3_000)]


def test_training_uses_all_parts_of_long_texts(spark):
    rows = [(1, "a" * 5_000 + "b" * 5_000, "ab"), (2, "c" * 5_000 + "d" * 5_000, "cd")]
    model = train_language_model(documents(spark, rows, LABELLED_SCHEMA), steps=30)
    assert (
        pooled_probabilities(model.network, pa.array(["aaa", "bbb", "ccc", "ddd"]))[
            :, 0
        ]
        > 0.5
    ).tolist() == [True, True, False, False]


def test_probabilities_cover_full_text_and_are_independent_of_batch(model):
    mixed_text = f"{generate_text(1, 300)} {generate_text(1, 900, 'de')}"
    unbatched_probs = pooled_probabilities(model.network, pa.array([mixed_text]))
    assert (
        model.languages == ("de", "en", "fr")
        and 0.6 < unbatched_probs[0, 0] < 0.85
        and unbatched_probs.sum() == pytest.approx(1)
    )
    assert pooled_probabilities(model.network, pa.array(["é", mixed_text, ""]))[
        1
    ] == pytest.approx(unbatched_probs[0], abs=1e-5)


def test_handles_unseen_texts_and_edge_cases(spark, model):
    rows = [
        *((10 + n, generate_text("new", 30, lang)) for n, lang in enumerate(SYLLABLES)),
        (20, "12 ?! 😀"),
        *make_edge_case_rows(),
    ]
    actual = identify_languages(documents(spark, rows), model).collect()
    assert len(actual) == len(rows) and all(0 <= row.score <= 1 for row in actual)
    assert {(10, "en"), (11, "de"), (12, "fr"), (-5, "en"), (None, "en")} < {
        row[:2] for row in actual
    }
    assert_rows_equal(
        [row for row in actual if row.lang_pred == "und"],
        [(doc_id, "und", 0.0) for doc_id in (20, -1, -2, -3, None)],
    )


def test_model_without_training_data_predicts_undetermined(spark):
    docs = documents(spark, [(1, "text", None)], LABELLED_SCHEMA)
    assert train_language_model(docs) == LanguageModel()
    assert_rows_equal(identify_languages(docs, LanguageModel()), [(1, "und", 0.0)])


def test_accuracy_on_held_out_split(spark, data_root):
    sf_dir = str(data_root / "sf0.01")
    rows = (
        document_languages(spark, sf_dir)
        .join(ExportCatalog(spark, sf_dir).read("documents").drop("text"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) >= 0.97
