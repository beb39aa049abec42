"""Tests for vocabulary pruning bounds, encoders, and the stored vector run."""

import json
import sys

import numpy as np
import pytest

from itemlens import models
from itemlens.errors import InvalidInputError, SetupError
from itemlens.operators.encoders import HashedEncoder, ModelEncoder, WordVectorEncoder
from itemlens.operators.term_vectors import Pruning, TermVectors, choose_text_column
from tests.support import assert_same_rows, frame, pad_vector, to_sorted_rows

TEXTS_SCHEMA = "id bigint, text string"


def test_pruning_bounds_are_inclusive_and_blank_texts_count_as_documents(spark):
    def fit_vocabulary(texts, pruning=Pruning()):
        model = TermVectors.fit(
            frame(spark, enumerate(texts), TEXTS_SCHEMA), pruning
        ).require_terms()
        return to_sorted_rows(model.vocabulary.frame.select("term", "df", "idf"))

    assert_same_rows(
        fit_vocabulary(["aa once", *["aa"] * 18, ""]), [("aa", 19, np.log(21 / 20) + 1)]
    )
    assert fit_vocabulary(["aa", "aa"], Pruning(max_share=1.0)) == [("aa", 2, 1.0)]
    with pytest.raises(InvalidInputError, match="No term is kept"):
        fit_vocabulary(["aa bb", "aa cc"])


def test_text_column_fallbacks(spark):
    df = frame(spark, [], "notes string, lemmas string, texto_normalizado string")
    assert choose_text_column(df, "notes") == "notes"
    assert choose_text_column(df, "absent") == "lemmas"
    assert choose_text_column(df.drop("lemmas"), None) == "texto_normalizado"
    with pytest.raises(InvalidInputError, match="text columns"):
        choose_text_column(df.select("notes"), "absent")


def test_word_vectors_are_summed_and_normalized(either):
    word_vectors = [
        ("sol", pad_vector(3)),
        ("lua", pad_vector(0, 2)),
        ("nada", pad_vector(-3)),
        ("curto", [1.0]),
        ("nulo", None),
    ]
    word_vectors += [
        ("nan", pad_vector(float("nan"))),
        ("inf", pad_vector(float("-inf"))),
        ("falta", [None, *pad_vector(1)[1:]]),
    ]
    encoder = WordVectorEncoder(
        frame(either, word_vectors, "word string, word_vector array<float>")
    )
    texts_df = frame(
        either,
        enumerate(["LUA_sol-lua curto nulo nan inf falta", "sol nada", ""]),
        TEXTS_SCHEMA,
    )
    assert to_sorted_rows(encoder.encode(texts_df)) == [
        (0, 3, pad_vector(0.6, 0.8)),
        (1, 2, pad_vector()),
        (2, 0, pad_vector()),
    ]


def test_model_encoder_encodes_full_texts_in_bounded_batches(spark):
    def fake_model(passages):
        assert len(passages) <= 2 and all(
            len(passage.split()) <= 3 for passage in passages
        )
        return [
            [passage.count("a") / max(len(passage.split()), 1), "b" in passage]
            for passage in passages
        ]

    encoder = ModelEncoder(lambda: fake_model, "letters", batch_size=2, passage_words=3)
    encoded_df = encoder.encode(
        frame(spark, enumerate(["a " * 9 + "b " * 12, "b", None]), TEXTS_SCHEMA)
    )
    assert to_sorted_rows(encoded_df) == [
        (0, [0.6, 0.8]),
        (1, [0.0, 1.0]),
        (2, [0.0, 0.0]),
    ]


def test_hashed_encoder_encodes_seen_and_unseen_texts_consistently(spark):
    encoder = HashedEncoder(
        TermVectors.fit(frame(spark, enumerate(["aa bb", "aa bb", "cc"]), TEXTS_SCHEMA))
    )
    encoded_df = encoder.encode(
        frame(spark, enumerate(["aa bb", "zz BB aa", "cc"]), TEXTS_SCHEMA)
    )
    seen_vector, unseen_vector, out_of_vocab_vector = (
        vector for _, vector in to_sorted_rows(encoded_df)
    )
    assert seen_vector == unseen_vector and np.linalg.norm(
        seen_vector
    ) == pytest.approx(1)
    assert out_of_vocab_vector == [0.0] * 256


def test_missing_model_package_raises_error_with_package_name(monkeypatch):
    monkeypatch.setitem(sys.modules, "sentence_transformers", None)
    with pytest.raises(SetupError, match="sentence_transformers"):
        models.sentence_transformer()
