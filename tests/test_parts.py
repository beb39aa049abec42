"""Tests that large lookup tables are applied per partition, without exploding and shuffling the input rows."""

import numpy as np
import pytest

from itemlens.operators import parts
from itemlens.operators.directions import DistributedDirections
from itemlens.operators.matrix import ItemMatrix
from itemlens.operators.tagging import lemmas_in_context
from itemlens.operators.text_preparation import Lexicon
from itemlens.staging import stage
from tests.support import (
    assert_same_rows,
    timestamp_for_day,
    frame,
    get_executed_plan,
    to_sorted_rows,
)
from tests.test_search import sparse_points

LEXICON_SCHEMA = "word string, is_stopword boolean, lemma string"


@pytest.fixture(autouse=True)
def small_parts(monkeypatch):
    monkeypatch.setattr(parts, "_PART_BYTES", 16 << 10)


def to_item_matrix(spark, points: np.ndarray) -> ItemMatrix:
    rows = [
        (n, np.flatnonzero(row).tolist(), row[row > 0].tolist(), row @ row)
        for n, row in enumerate(points)
    ]
    vectors_df = frame(
        spark,
        rows,
        "id bigint, terms array<bigint>, vector array<double>, squared_length double",
    )
    return ItemMatrix(stage(vectors_df, energy="sum(squared_length)"), points.shape[1])


def test_large_model_is_applied_without_shuffling_rows(spark):
    points = sparse_points()
    weights = np.random.default_rng(0).normal(size=(2, 90))
    matrix = to_item_matrix(spark, points)
    directions = DistributedDirections.of(spark, 90, lambda keys: weights[:, keys])
    projected_df = matrix.place(
        directions, lambda dots, _: {"dot": dots[:, 1]}, "dot double"
    )
    assert "Generate" not in get_executed_plan(
        projected_df
    ) and "Bucketed: true" in get_executed_plan(projected_df)
    assert_same_rows(projected_df, enumerate(points @ weights[1]))

    sums, totals = matrix.mix(directions, lambda dots, _: dots, 2)
    keys, actual_sums = map(list, zip(*to_sorted_rows(sums.frame)))
    assert keys == np.flatnonzero(points.any(axis=0)).tolist()
    assert np.allclose(
        actual_sums, (points.T @ points @ weights.T)[keys]
    ) and np.allclose(totals, points.sum(axis=0) @ weights.T)


def test_tokens_are_tagged_in_context_without_regrouping(spark):
    roots = [consonant + vowel for consonant in "bcdfglmn" for vowel in "aeiou"]
    words = [
        ("os", True, None),
        ("tu", True, None),
        *((f"{root}ntes", False, f"{root}nte") for root in roots),
    ]
    words += [(f"{root}rtes", False, f"{root}rtir") for root in roots]
    cases = [
        (f"{'os' if word.endswith('ntes') else 'tu'} {word}", lemma)
        for word, _, lemma in words[2:]
    ]
    cases = [
        *cases,
        ("os zaltes", "zalte"),
        ("tu zaltes", "zaltir"),
        ("os tu", ""),
        ("", ""),
        (None, ""),
    ] * 8
    texts_df = frame(
        spark, enumerate(text for text, _ in cases), "id bigint, text string"
    )
    tagged_df = lemmas_in_context(
        texts_df, Lexicon(frame(spark, words, LEXICON_SCHEMA))
    )
    assert "collect_list" not in get_executed_plan(tagged_df)
    assert to_sorted_rows(tagged_df) == [
        (row_id, *case) for row_id, case in enumerate(cases)
    ]


def test_snowball_stemming_adds_stems_and_preserves_other_columns(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    lexicon = Lexicon(
        frame(
            session, [("de", True, None), ("espadas", False, "Espada")], LEXICON_SCHEMA
        )
    )
    cases = [
        ("Espadas de fogo", "espadas fogo", "espada fogo", "espad fog"),
        ("de", "", "", ""),
        (None, "", "", ""),
    ]
    rows = [(n, timestamp_for_day(n), [n], cases[n % 3][0]) for n in range(600)]
    items_df = frame(
        session,
        rows,
        "id bigint, `seen.at` timestamp, row array<int>, texto_unificado string",
    )
    prepared_df = lexicon.prepare(items_df, ["id"]).drop("texto_normalizado", "tokens")
    assert "collect_list" not in get_executed_plan(prepared_df)
    assert to_sorted_rows(prepared_df) == [
        (*row, *cases[row[0] % 3][1:]) for row in rows
    ]


def test_partitioning_colocates_rare_terms_without_skew_from_common_terms(spark):
    points = np.zeros((1_200, 201))
    points[:, 0], points[np.arange(600), 1 + np.arange(600) % 200] = 1, 2
    partitioned, used_keys_df = to_item_matrix(spark, points)._parts
    sizes = [
        count
        for _, count in to_sorted_rows(
            partitioned.frame.groupBy(parts.PART_COLUMN).count()
        )
    ]
    assert used_keys_df.where("key > 0").count() == 200
    assert sum(sizes) == 1_200 and len(sizes) > 2 and max(sizes) < 1.5 * min(sizes)
