"""Tests for externally supplied vectors: semicolon-delimited matrices and embeddings of a different dimension."""

import numpy as np
import pytest
from itemlens.plans.analysis import analyze_embeddings
from itemlens.sources.tables import Outputs
from tests import brute_force
from tests.support import assert_same_rows, frame, to_sorted_rows

REQUESTS_SCHEMA = "request_id bigint, kind string, phrase string, vector_method string, top_k int, lvl_tolerance int"


@pytest.fixture
def items(spark):
    return frame(
        spark, [(30, "Anel"), (10, "Elmo"), (20, "Capa")], "item_id bigint, nome string"
    )


def test_infers_dimension_of_stored_embeddings(spark, tmp_path):
    points = np.random.default_rng(0).normal(size=(20, 384))
    embeddings_df = frame(
        spark,
        enumerate([*points.tolist(), [1.0] * 64]),
        "item_id bigint, embedding array<double>",
    )
    outputs = Outputs(spark, tmp_path)
    result_df = analyze_embeddings(
        spark.range(21).selectExpr("id AS item_id", "'Item' AS nome"),
        embeddings_df,
        outputs,
    )
    projected = (points - points.mean(axis=0)) @ brute_force.principal_axes(points)[1].T
    nearest = brute_force.top_k(brute_force.cosine_similarities(points, points), 1)
    expected = [
        (item_id, "Item", 384, *projected[item_id], 0, other_id, cosine)
        for item_id, _, other_id, cosine in nearest
    ]
    assert_same_rows(result_df.drop("cluster"), expected)
    assert to_sorted_rows(outputs.table("items_without_vector").read()) == [
        (20, "Item", "wrong_size")
    ]
