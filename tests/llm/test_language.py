"""Test the byte-level GRU against numerical gradients, and language identification on held-out texts."""

import zlib
from collections import Counter

import numpy as np
import pytest

from itemlens.llm import jobs
from itemlens.llm.byte_gru import PADDING, ByteGru
from itemlens.llm.language import (
    LanguageModel,
    TrainingConfig,
    identify_languages,
    filter_by_language_score,
)
from tests.llm.corpora import (
    row_counts,
    documents,
    check_filtered_rows,
    edge_case_rows,
    generate_text,
)
from tests.support import get_executed_plan, runs

# Synthetic languages. The first two have identical letter frequencies and differ only in letter order.
SYLLABLES = {
    "up": ("abc", "def", "ghi"),
    "down": ("cba", "fed", "ihg"),
    "greek": ("κα", "λο", "μι"),
}
FAST_TRAINING = TrainingConfig(rows_per_language=20, steps=80, unrolled_bytes=24)


def labelled_documents(spark):
    rows = [
        (seed, generate_text(seed, 60, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in range(60)
    ]
    return documents(
        spark,
        [*rows, (1, None, "void"), (2, "123", "digits"), (None, "abc", None)],
        "lang string",
    )


@pytest.fixture(scope="module")
def model(spark):
    return LanguageModel.fit(labelled_documents(spark), training=FAST_TRAINING)


def test_backpropagation_matches_numerical_gradients():
    rng = np.random.default_rng(0)
    network = ByteGru(*(weights.astype(float) for weights in ByteGru.random(3, 4, rng)))
    symbols = rng.integers(0, 5, (7, 4))
    labels = np.array([0, 1, 2, 1])
    symbols[4:, 2] = PADDING

    def compute_loss(weights: ByteGru) -> float:
        label_probs = weights.probabilities(symbols)[labels, :, np.arange(4)].T
        return -np.log(label_probs[symbols != PADDING]).mean()

    for name, gradient in network.gradients(symbols, labels)._asdict().items():
        step = 1e-6 * rng.normal(size=gradient.shape)
        loss_plus, loss_minus = (
            compute_loss(
                network._replace(**{name: getattr(network, name) + sign * step})
            )
            for sign in (1, -1)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-4
        )


def reference_probabilities(network: ByteGru, segment: bytes) -> np.ndarray:
    """Evaluate the standard GRU equations in double precision, one byte and one direction at a time."""
    logits = np.tile(network.bias.astype(float), (len(segment), 1))
    for direction, positions in enumerate(
        (range(len(segment)), reversed(range(len(segment))))
    ):
        state = np.zeros(network.inputs.shape[-1])
        for position in positions:
            input_proj = network.inputs[
                :, segment[position] + direction * (PADDING + 1)
            ]
            hidden_proj = state @ network.recurrent[:, direction]
            update, reset = 1 / (1 + np.exp(-input_proj[:2] - hidden_proj[:2]))
            state = (1 - update) * state + update * np.tanh(
                input_proj[2] + reset * hidden_proj[2]
            )
            logits[position] += network.outputs[direction] @ state
    return np.exp(logits) / np.exp(logits).sum(axis=1, keepdims=True)


def test_probabilities_and_pooling_match_reference_across_segment_boundaries(
    spark, model
):
    mixed_text = " ".join(
        generate_text(seed, 9, syllables)
        for seed in range(4)
        for syllables in SYLLABLES.values()
    )
    texts = [
        "A",
        "Abc cba",
        *(
            mixed_text.encode()[:size].decode(errors="ignore")
            for size in (255, 256, 257, 513)
        ),
        mixed_text,
    ]
    predictions = {
        row.doc_id: row
        for row in identify_languages(
            documents(spark, enumerate(texts)), model
        ).collect()
    }
    for doc_id, data in enumerate(text.encode().lower() for text in texts):
        byte_probs = np.vstack(
            [
                reference_probabilities(model.network, data[i : i + 256])
                for i in range(0, len(data), 256)
            ]
        )
        actual_probs = model.network.probabilities(np.array([list(data[:256])]).T)[
            :, :, 0
        ].T
        np.testing.assert_allclose(actual_probs, byte_probs[:256], atol=1e-4)
        top_label, row = byte_probs.mean(axis=0).argmax(), predictions[doc_id]
        expected = byte_probs[:, top_label].mean(), np.mean(
            byte_probs.argmax(axis=1) == top_label
        )
        assert row.lang_pred == model.languages[top_label]
        assert (row.score, row.byte_share) == pytest.approx(expected, abs=1e-4)


def test_training_samples_from_full_text_of_selected_documents(spark):
    parts = [generate_text(1, 4_000, syllables) for syllables in SYLLABLES.values()]
    rows = [(1, f"{parts[0]} {parts[2]}", "two halves"), (2, parts[1], "down")]
    fitted_model = LanguageModel.fit(
        documents(spark, rows, "lang string"), training=FAST_TRAINING
    )
    docs = documents(
        spark,
        enumerate(generate_text(2, 20, syllables) for syllables in SYLLABLES.values()),
    )
    predictions = row_counts(
        identify_languages(docs, fitted_model), "doc_id", "lang_pred"
    )
    assert predictions == Counter(enumerate(["two halves", "down", "two halves"]))


def test_network_uses_bidirectional_context_and_ignores_padding():
    network = ByteGru.random(2, 4, np.random.default_rng(0))
    baseline, left_changed, right_changed = (
        network.probabilities(np.array([text]).T)
        for text in ([1, 2, 3], [9, 2, 3], [1, 2, 9])
    )
    assert not np.allclose(baseline[:, 1], left_changed[:, 1]) and not np.allclose(
        baseline[:, 1], right_changed[:, 1]
    )
    assert np.allclose(
        network.probabilities(np.array([[1, 2, 3, PADDING, PADDING]]).T)[:, :3],
        baseline,
    )


def test_classifies_unseen_texts_by_byte_sequence(spark, model):
    langs = [*SYLLABLES] * 20
    rows = [
        (doc_id, generate_text(1000 + doc_id, 8, SYLLABLES[lang]), "up")
        for doc_id, lang in enumerate(langs)
    ]
    assert model.languages == ("down", "greek", "up")
    predictions = row_counts(
        identify_languages(documents(spark, rows, "lang string"), model),
        "doc_id",
        "lang_pred",
    )
    assert predictions == Counter(enumerate(langs))


def test_scores_long_text_without_truncation(spark, model):
    text = f"{generate_text(1, 10_000, SYLLABLES['up'])} {generate_text(2, 30_000, SYLLABLES['down'])}"
    row = identify_languages(documents(spark, [(1, text)]), model).first()
    assert row.lang_pred == "down" and (row.byte_share, row.score) == pytest.approx(
        (0.75, 0.75), abs=0.03
    )


def test_model_is_independent_of_partitioning(spark, model):
    refitted_model = LanguageModel.fit(
        labelled_documents(spark).repartition(5), training=FAST_TRAINING
    )
    assert all(map(np.array_equal, refitted_model.network, model.network))


def test_edge_case_rows(spark, model):
    docs = documents(spark, edge_case_rows())
    rows_with_letters = [
        row for row in edge_case_rows() if any(map(str.isalpha, row[1] or ""))
    ]
    predictions = identify_languages(docs, model).collect()
    assert Counter(row.doc_id for row in predictions) == Counter(
        doc_id for doc_id, _ in edge_case_rows()
    )
    assert Counter(
        row.doc_id for row in predictions if row.lang_pred != "und"
    ) == Counter(doc_id for doc_id, _ in rows_with_letters)
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.33 <= row.score <= 1
        for row in predictions
    )
    assert check_filtered_rows(
        filter_by_language_score(docs, model, min_score=0), docs
    ) == Counter(rows_with_letters)


def test_rejects_mixed_language_texts(spark, model):
    monolingual_row = (1, generate_text(1, 50, SYLLABLES["up"]))
    docs = documents(
        spark,
        [
            monolingual_row,
            (
                2,
                " ".join(
                    generate_text(2, 200, syllables) for syllables in SYLLABLES.values()
                ),
            ),
        ],
    )
    assert check_filtered_rows(filter_by_language_score(docs, model), docs) == Counter(
        [monolingual_row]
    )


def test_rejects_texts_in_unseen_scripts(spark, model):
    text_with_quote = f"{generate_text(1, 50, SYLLABLES['up'])} 日本語 😀"
    known_rows = [(1, text_with_quote), (2, generate_text(2, 50, SYLLABLES["greek"]))]
    scripts = [("при", "вет"), ("日本", "語"), ("سل", "ام"), ("नम", "त")]
    foreign_rows = [
        (doc_id, f"abc {generate_text(doc_id, 30, syllables)}")
        for doc_id, syllables in enumerate(scripts, 3)
    ]
    docs = documents(spark, [*known_rows, *foreign_rows])

    foreign_shares = {
        row.doc_id: row.foreign_share
        for row in identify_languages(docs, model).collect()
    }
    assert foreign_shares.pop(2) == 0
    expected = {
        n: 1 - len(text.encode("ascii", "ignore")) / len(text.encode())
        for n, text in [known_rows[0], *foreign_rows]
    }
    assert foreign_shares == pytest.approx(expected, abs=1e-4)
    assert check_filtered_rows(filter_by_language_score(docs, model), docs) == Counter(
        known_rows
    )


def test_filter_runs_inference_once_without_shuffle(spark, model):
    plan = get_executed_plan(
        filter_by_language_score(documents(spark, [(1, "abc")]), model)
    )
    assert plan.count("pooled(") == 1 and "Exchange" not in plan


def test_untrained_model_predicts_undetermined_and_drops_only_texts_without_letters(
    spark,
):
    model = LanguageModel.fit(documents(spark, [], "lang string"))
    docs = documents(spark, [(1, "abc"), (2, "123")])
    assert row_counts(identify_languages(docs, model)) == Counter(
        [(1, "und", 0, 0, 0), (2, "und", 0, 0, 0)]
    )
    assert check_filtered_rows(filter_by_language_score(docs, model), docs) == Counter(
        [(1, "abc")]
    )
    assert identify_languages(documents(spark, []), model).isEmpty()


@runs(jobs.document_languages)
def test_job_is_accurate_on_held_out_documents(result, data):
    labels = {
        row["doc_id"]: row["lang"] if row["text"] else "und"
        for row in data.rows("documents")
    }
    rows = result.to_pylist()
    assert sorted(row["doc_id"] for row in rows) == sorted(labels)
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 3 == 1) for row in rows
    )
    is_correct = [
        row["lang_pred"] == labels[row["doc_id"]]
        for row in rows
        if row["held_out"] and labels[row["doc_id"]]
    ]
    assert np.mean(is_correct) >= 0.98
