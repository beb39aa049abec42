"""Tests that large searches stay exact, avoid replicating vectors and keep task sizes bounded."""

import numpy as np
import pyarrow as pa
import pytest

from itemlens.kernels import blocks as kernels
from itemlens.kernels.scoring import Scorer, dense_kernel, sparse_kernel
from itemlens.operators import blocks, search
from itemlens.operators.search import (
    DENSE,
    SPARSE,
    find_hits_above_threshold,
    deduplicate_pairs,
    find_nearest,
    neighbours,
)
from itemlens.settings import TILE_ROWS
from itemlens.staging import stage
from tests import test_long_text_search as long_texts
from tests.brute_force import close_pairs, cosine_similarities, top_k
from tests.support import assert_same_rows, get_executed_plan, to_sorted_rows
from tests.test_search import as_rows, sparse_points


@pytest.fixture
def without_cells(monkeypatch):
    """Fail any search that replicates vectors across cells or computes a top-k in every partition."""
    monkeypatch.delattr(search, "score_cells")
    monkeypatch.delattr(search, "score_in_place")


def scored_blocks(spark, count: int):
    points = np.random.default_rng(0).normal(size=(count, 16))
    staged = stage(
        as_rows(spark, points, DENSE).selectExpr(
            "*", "3 AS k", "-2D AS floor", "array(0L) AS cells"
        )
    )
    packed_blocks = blocks.Blocks.pack(
        staged, Scorer(dense_kernel), DENSE.routing, is_offering=True
    )
    return packed_blocks, blocks.score_blocks(
        packed_blocks, packed_blocks, Scorer(dense_kernel)
    )


def test_block_scoring_avoids_shuffle(tight):
    assert "Exchange" not in get_executed_plan(scored_blocks(tight, 200)[1])


def test_high_dimensional_vectors_are_not_replicated_to_adjacent_cells(tight):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(130, 1_536))
    points[:20] = points[20:40] + 0.3 * rng.normal(size=(20, 1_536))
    hits_df = find_hits_above_threshold(
        stage(as_rows(tight, points, DENSE)), DENSE, 0.5
    )
    assert "Exchange" not in get_executed_plan(hits_df)
    assert_same_rows(
        deduplicate_pairs(hits_df),
        close_pairs(cosine_similarities(points, points), 0.5),
    )


@pytest.mark.parametrize("high_ids_first", [False, True])
@pytest.mark.parametrize("strip", [16, 256])
def test_one_matrix_product_updates_top_k_for_both_sparse_blocks(
    monkeypatch, strip, high_ids_first
):
    monkeypatch.setattr(kernels, "_ROWS_AT_ONCE", strip)
    points = sparse_points(500)
    scorer = Scorer(sparse_kernel, high_ids_first=high_ids_first)
    sparse_columns = {
        "terms": [*map(np.flatnonzero, points)],
        "vector": [point[point > 0] for point in points],
    }
    table = pa.table(
        {"id": np.arange(500), **sparse_columns, "k": [3] * 500, "floor": [-2.0] * 500}
    )
    table = table.take(np.random.default_rng(2).permutation(500))
    block_a, block_b = (
        kernels.build_block(part, scorer) for part in (table[:300], table[300:])
    )
    for left, right in ((block_a, block_a), (block_b, block_b), (block_a, block_b)):
        left.meet(right)
    hits = pa.Table.from_batches([block_a.hits(), block_b.hits()]).drop_columns("k")
    assert_same_rows(
        hits,
        top_k(cosine_similarities(points, points), 3, high_ids_first=high_ids_first),
    )


def test_texts_with_frequent_terms_are_not_replicated_to_term_cells(
    tight, without_cells, monkeypatch
):
    monkeypatch.setattr(search, "_FLOOR_STEP", 2)
    points = sparse_points()
    assert_same_rows(
        neighbours(as_rows(tight, points, SPARSE), SPARSE, 4),
        top_k(cosine_similarities(points, points), 4),
    )


def test_search_is_exact_with_skewed_term_cells(tight):
    queries = sparse_points(30, seed=1)
    targets = sparse_points()
    staged_queries = stage(
        as_rows(tight, queries, SPARSE).selectExpr("*", "7 AS k", search.NO_THRESHOLD)
    )
    scorer = Scorer(sparse_kernel, skip_self=False, high_ids_first=True)
    hits_df = search._search_terms(
        staged_queries, stage(as_rows(tight, targets, SPARSE)), scorer, 7
    )
    assert_same_rows(
        hits_df,
        top_k(
            cosine_similarities(queries, targets),
            7,
            skip_self=False,
            high_ids_first=True,
        ),
    )


def test_long_texts_are_not_replicated_to_every_shard(tight, without_cells):
    points = long_texts.add_edge_cases(
        long_texts.make_topic_term_counts(150, 260, topics=1)
    )
    assert_same_rows(
        neighbours(long_texts.to_vector_df(tight, points), SPARSE, 4),
        top_k(cosine_similarities(points, points), 4),
    )


def test_task_size_stays_bounded_as_vector_count_grows(tight, monkeypatch):
    monkeypatch.setattr(blocks, "_SHELF_ROWS", 128)
    for count in (1_000, 3_000):
        packed_blocks, _ = scored_blocks(tight, count)
        task_sizes_df = (
            blocks.plan_block_pairs(packed_blocks, packed_blocks)
            .frame.groupBy("home", "away")
            .count()
        )
        assert task_sizes_df.selectExpr("max(count)").first()[0] <= 6


def test_large_sparse_query_batch_avoids_per_partition_top_k(
    spark, without_cells, monkeypatch
):
    monkeypatch.setattr(search, "_FLOOR_STEP", 2)
    session = spark.newSession()
    queries = sparse_points(12, seed=1)
    targets = sparse_points()
    session.conf.set(TILE_ROWS.key, "64")
    queries_df = as_rows(session, queries, SPARSE).selectExpr(
        "*", "array(1, 7, 30)[int(id % 3)] AS k"
    )
    hits_df = find_nearest(
        stage(queries_df, longest="max(k)"),
        as_rows(session, targets, SPARSE),
        SPARSE,
        skip_self=False,
    )
    assert_same_rows(
        hits_df,
        top_k(cosine_similarities(queries, targets), [1, 7, 30] * 4, skip_self=False),
    )


def test_duplicate_sparse_rows_do_not_produce_duplicate_neighbours(tight):
    df = as_rows(tight, sparse_points(), SPARSE)
    # Each duplicate row gets its own top-k list, but a neighbour must not appear at two ranks in one list.
    ranked_df = (
        neighbours(df.union(df.where("id % 7 = 2")), SPARSE, 4)
        .drop("similarity")
        .distinct()
    )
    pairs = to_sorted_rows(ranked_df.drop("rank"))
    assert len(pairs) == len(set(pairs)) and len(dict(pairs)) == 300
