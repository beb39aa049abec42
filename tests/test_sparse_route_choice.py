"""Tests that large sparse query batches use term cells only when their top-k candidates can be found without frequent terms."""

import numpy as np
import pytest

from itemlens.operators import search
from itemlens.operators.search import SPARSE, find_nearest
from itemlens.settings import TILE_ROWS
from itemlens.staging import stage
from tests.brute_force import cosine_similarities, top_k
from tests.support import assert_same_rows, frame


@pytest.mark.parametrize("k, costlier", [(6, "score_cells"), (1, "score_blocks")])
def test_term_cells_are_skipped_when_top_k_requires_a_frequent_term(
    spark, monkeypatch, k, costlier
):
    monkeypatch.delattr(search, costlier)
    session = spark.newSession()
    session.conf.set(TILE_ROWS.key, "32")
    # Each group of three items shares a high-weight rare term, and all items share one low-weight term.
    points = np.column_stack(
        [
            np.repeat(np.eye(90), 3, axis=0),
            np.random.default_rng(0).uniform(0.2, 0.5, 270),
        ]
    )
    rows = [
        (item_id, [16 * (item_id // 3), 16 * 90], point[point > 0].tolist())
        for item_id, point in enumerate(points)
    ]
    vectors_df = frame(
        session, rows, "id bigint, terms array<bigint>, vector array<double>"
    )
    hits_df = find_nearest(
        stage(vectors_df.selectExpr("*", f"{k} AS k"), longest="max(k)"),
        vectors_df,
        SPARSE,
    )
    assert_same_rows(hits_df, top_k(cosine_similarities(points, points), k))
