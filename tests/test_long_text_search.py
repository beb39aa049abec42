"""Tests that the posting index matches brute-force search with far less scoring and shuffling."""

import json
import os

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from itemlens.kernels.postings import BlockMaxIndex
from itemlens.kernels.rows import SparseRows
from itemlens.operators.postings import PostingIndex
from itemlens.operators.search import (
    SPARSE,
    find_nearest,
    neighbours,
    find_similar_pairs,
)
from itemlens.plans import vector_run_sql
from itemlens.settings import TILE_ROWS
from itemlens.staging import stage
from tests.brute_force import close_pairs, cosine_similarities, top_k
from tests.support import Dataset, assert_same_rows, frame, to_sorted_rows


def make_topic_term_counts(
    num_docs: int, words_per_doc: int, topics: int = 8, seed: int = 0
) -> np.ndarray:
    """Generate a term count matrix, rare terms first. Each document samples topic-specific and common terms."""
    rng = np.random.default_rng(seed)
    points = np.zeros((num_docs, 300 * topics + 60))
    weights = np.append(np.full(300, 1 / 300), 0.02 / np.arange(60, 0, -1))
    for row, topic in zip(points, rng.integers(topics, size=num_docs)):
        row[np.r_[300 * topic : 300 * topic + 300, -60:0]] = rng.multinomial(
            words_per_doc, weights / weights.sum()
        )
        row[-1] += 1
    return points


def add_edge_cases(points: np.ndarray) -> np.ndarray:
    """Make a third of the rows duplicates, zero out some rows, and give the last two an exclusive term, in place."""
    points[::3], points[1::40], points[:, 0] = points[0], 0, 0
    points[[-1, -2]] = np.eye(1, points.shape[1])
    return points


def make_mixed_length_corpus() -> np.ndarray:
    points = make_topic_term_counts(400, 6)
    points[2::8] = make_topic_term_counts(50, 260, seed=1)
    points[5::16] = points[2::16] * (
        np.random.default_rng(0).random(points.shape[1]) < 0.7
    )
    return add_edge_cases(points)


def sparse(points: np.ndarray) -> SparseRows:
    rows, columns = np.nonzero(points)
    return SparseRows(rows, columns, points[rows, columns], len(points), -1).unit()


def to_vector_df(spark, points: np.ndarray):
    rows = [
        (i, (4 * np.flatnonzero(row)).tolist(), row[row > 0].tolist())
        for i, row in enumerate(points)
    ]
    return frame(spark, rows, "id bigint, terms array<bigint>, vector array<double>")


def shortlist_scores(
    index: BlockMaxIndex,
    queries: np.ndarray,
    num_targets: int,
    k: int | None,
    min_score: float,
) -> np.ndarray:
    scores = np.full((len(queries), num_targets), np.nan)
    k_per_query = k and np.full(len(queries), k)
    for rows, columns, batch_scores in index.search(
        sparse(queries), k_per_query, np.full(len(queries), min_score)
    ):
        assert len(set(zip(rows, columns))) == len(rows)
        scores[rows, columns] = batch_scores
    return scores


parametrize_corpora = pytest.mark.parametrize(
    "points",
    [add_edge_cases(make_topic_term_counts(240, 260)), make_mixed_length_corpus()],
    ids=["long", "mixed"],
)


@settings(deadline=None, database=None, max_examples=60)
@given(
    st.integers(0, 999),
    st.integers(1, 150),
    st.integers(1, 9),
    st.sampled_from([0.01, 0.1, 1.5]),
)
def test_shortlists_have_full_recall(seed, num_targets, k, density):
    points = (
        np.random.default_rng(seed)
        .poisson(np.geomspace(0.01, density, 40), (20 + num_targets, 40))
        .astype(float)
    )
    queries, targets = points[:20], points[20:]
    index = BlockMaxIndex(sparse(targets))
    scores = cosine_similarities(queries, targets)
    assert_same_rows(
        top_k(shortlist_scores(index, queries, num_targets, k, -2), k, False),
        top_k(scores, k, False),
    )
    assert np.array_equal(
        shortlist_scores(index, queries, num_targets, None, 0.5).round(9) >= 0.5,
        scores.round(9) >= 0.5,
    )


def test_index_prunes_most_sample_document_pairs():
    with duckdb.connect() as connection:
        Dataset(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")).register(
            connection
        )
        weights = connection.sql(vector_run_sql.DOCUMENT_WEIGHTS).to_arrow_table()
    rows, columns = (
        np.unique(weights[name].to_numpy(), return_inverse=True)[1]
        for name in ("doc_id", "term")
    )
    points = np.zeros((rows.max() + 1, columns.max() + 1))
    points[rows, columns] = weights["weight"].to_numpy()
    index = BlockMaxIndex(sparse(points))
    assert_same_rows(
        top_k(shortlist_scores(index, points, len(points), 6, -2), 5),
        top_k(cosine_similarities(points, points), 5),
    )
    assert index.pairs_scored < len(points) ** 2 / 5


@parametrize_corpora
def test_neighbours_across_shards(tight, points):
    assert_same_rows(
        neighbours(to_vector_df(tight, points), SPARSE, 4),
        top_k(cosine_similarities(points, points), 4),
    )


@parametrize_corpora
def test_similar_pairs_across_shards(tight, points):
    assert_same_rows(
        find_similar_pairs(to_vector_df(tight, points), SPARSE, 0.5),
        close_pairs(cosine_similarities(points, points), 0.5),
    )


def test_external_queries_across_shards(tight):
    queries = add_edge_cases(make_topic_term_counts(12, 40, seed=2))
    targets = make_topic_term_counts(150, 260)
    staged_queries = stage(
        to_vector_df(tight, queries).selectExpr("*", "3 AS k"), longest="max(k)"
    )
    result_df = find_nearest(
        staged_queries,
        to_vector_df(tight, targets),
        SPARSE,
        skip_self=False,
        high_ids_first=True,
    )
    assert_same_rows(
        result_df,
        top_k(
            cosine_similarities(queries, targets),
            3,
            skip_self=False,
            high_ids_first=True,
        ),
    )


def test_prunes_off_topic_shards_with_more_than_64_shards(spark):
    session = spark.newSession()
    points = make_topic_term_counts(600, 260, topics=12)
    session.conf.set(TILE_ROWS.key, "20")
    # Add a few off-topic terms so that every query shares a term with every shard.
    points[:, :-60] += np.random.default_rng(0).random((600, 3_600)) < 0.001
    staged_vectors = stage(to_vector_df(session, points))
    index = PostingIndex.build(staged_vectors)
    shard_ids = np.array(
        [cells[0] for _, cells in to_sorted_rows(index.shards.select("id", "cells"))]
    )
    probed_shards = [
        set(cells)
        for _, cells in to_sorted_rows(
            index.within_reach(staged_vectors.frame, "0.5D").select("id", "cells")
        )
    ]
    assert all(
        set(shard_ids[scores >= 0.5]) <= probed
        for scores, probed in zip(cosine_similarities(points, points), probed_shards)
    )
    assert (
        shard_ids.max() > 64
        and np.mean([*map(len, probed_shards)]) < shard_ids.max() / 5
    )
