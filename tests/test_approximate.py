"""Tests that approximate jobs stay within their documented error bounds, measured against exact results."""

import re
from collections import defaultdict

import numpy as np
import pytest
from itemlens.operators.cells import hash_sample
from itemlens.plans import similarity_sql, vectors, vectors_sql
from itemlens.settings import TILE_ROWS
from itemlens.staging import stage
from tests import brute_force
from tests.support import frame, to_sorted_rows, runs_on_both_datasets


def group_hits_by(table, key_col):
    hits_by_key = defaultdict(list)
    for hit in table.sort_by("rank").to_pylist():
        hits_by_key[hit[key_col]].append(hit)
    return hits_by_key


def recall(approximate, exact, key_col, min_similarity=-1.0):
    """Validate the ranks and return the fraction of exact hits matched by an equally good approximate hit."""
    approximate, exact, matched = (
        group_hits_by(approximate, key_col),
        group_hits_by(exact, key_col),
        0,
    )
    for key, hits in approximate.items():
        scores = [round(hit["similarity"], 9) for hit in hits]
        assert len(hits) <= len(exact[key])
        assert [hit["rank"] for hit in hits] == list(range(1, len(hits) + 1))
        assert scores == sorted(scores, reverse=True)
        matched += sum(
            score >= max(round(exact[key][-1]["similarity"], 9), min_similarity)
            for score in scores
        )
    return matched / sum(
        round(hit["similarity"], 9) >= min_similarity
        for hits in exact.values()
        for hit in hits
    )


@pytest.fixture(scope="module")
def all_cosines(data):
    ids, points = brute_force.dense_items(data)
    return ids, brute_force.cosine_similarities(points, points)


def assert_true_cosines(result, all_cosines):
    ids, cosines = all_cosines
    pair_indices = (
        np.searchsorted(ids, result[id_col].to_numpy())
        for id_col in ("item_id", "other_id")
    )
    np.testing.assert_allclose(
        result["similarity"].to_numpy(), cosines[*pair_indices], atol=1e-12
    )


@runs_on_both_datasets(vectors.learned_item_vectors)
def test_learned_vectors_preserve_text_similarity(result, sql):
    ids, token_counts, embeddings = zip(*to_sorted_rows(result))
    expected_counts = defaultdict(int)
    for item_id, *_, count in to_sorted_rows(sql(vectors_sql.TERM_COUNTS)):
        expected_counts[item_id] += count
    assert token_counts == tuple(expected_counts[item_id] for item_id in ids)
    np.testing.assert_allclose(
        np.linalg.norm(embeddings, axis=1), np.array(token_counts) > 0, atol=1e-12
    )

    cosines = np.inner(embeddings, embeddings)
    row_by_id = {item_id: row for row, item_id in enumerate(ids)}
    relative_ranks = [
        np.mean(
            cosines[row_by_id[item_id]]
            > cosines[row_by_id[item_id], row_by_id[other_id]] + 1e-9
        )
        for item_id, rank, other_id, similarity in to_sorted_rows(
            sql(similarity_sql.TFIDF_NEIGHBOURS)
        )
        if rank == 1 and similarity >= 0.5
    ]
    assert np.mean(np.array(relative_ranks) < 0.1) >= 0.9


def test_tuning_sample_includes_frequent_query_with_proportional_weight(spark):
    queries = stage(
        spark.range(20_000).selectExpr("id", "if(id = 7, 10000, 1) AS uses"),
        uses="sum(uses)",
    )
    weights = dict(to_sorted_rows(hash_sample(queries, 600).select("id", "weight")))
    assert len(weights) < 600
    assert weights[7] / sum(weights.values()) == pytest.approx(1 / 3, abs=0.04)
