"""Tests that every exact search strategy matches brute force on data with duplicates, ties and zero vectors."""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from itemlens.errors import InvalidInputError
from itemlens.kernels.blocks import Block
from itemlens.kernels.scoring import Scorer, dense_kernel, links_only
from itemlens.operators.blocks import Blocks, plan_block_pairs
from itemlens.operators.cells import CentroidPartitioner
from itemlens.operators.search import (
    DENSE,
    SPARSE,
    find_families,
    find_nearest,
    neighbours,
    find_similar_pairs,
    find_sparse_hits,
)
from itemlens.operators.tiles import score_cells
from itemlens.settings import TILE_ROWS
from itemlens.staging import stage
from tests.brute_force import close_pairs, cosine_similarities, top_k
from tests.support import assert_same_rows, frame, to_sorted_rows


def dense_points(count=300, seed=0):
    """Generate clustered vectors where a third are identical, some are zero and some are scaled copies."""
    rng = np.random.default_rng(seed)
    points = rng.normal(size=(12, 8))[rng.integers(12, size=count)] + 0.4 * rng.normal(
        size=(count, 8)
    )
    points[::3], points[1::25], points[2::30] = points[0], 0, 4 * points[4]
    return points


def sparse_points(count=300, seed=0):
    """Generate term counts, rare terms first. A third of the rows are identical, some are empty and two match only each other."""
    rng = np.random.default_rng(seed)
    points = rng.poisson(np.geomspace(0.005, 0.8, 90), size=(count, 90)).astype(float)
    points[::3], points[1::25], points[:, 0] = points[0], 0, 0
    points[[-1, -2]] = np.eye(90)[0]
    return points


def as_rows(spark, points, space):
    if space is DENSE:
        return frame(
            spark, enumerate(points.tolist()), "id bigint, vector array<double>"
        )
    term_keys = np.cumsum(np.count_nonzero(sparse_points(), axis=0) + 1)
    rows = [
        (i, term_keys[point > 0].tolist(), point[point > 0].tolist())
        for i, point in enumerate(points)
    ]
    return frame(spark, rows, "id bigint, terms array<bigint>, vector array<double>")


parametrize_spaces = pytest.mark.parametrize(
    ("space", "make"),
    [(DENSE, dense_points), (SPARSE, sparse_points)],
    ids=["dense", "sparse"],
)


@parametrize_spaces
def test_neighbours_match_brute_force(either, space, make):
    points = make()
    assert_same_rows(
        neighbours(as_rows(either, points, space), space, 4),
        top_k(cosine_similarities(points, points), 4),
    )


def test_neighbours_of_unclustered_vectors(tight):
    points = np.random.default_rng(4).normal(size=(200, 32))
    assert_same_rows(
        neighbours(as_rows(tight, points, DENSE), DENSE, 4),
        top_k(cosine_similarities(points, points), 4),
    )


@parametrize_spaces
def test_similar_pairs_match_brute_force(either, space, make):
    points = make()
    pairs_df = find_similar_pairs(as_rows(either, points, space), space, 0.8)
    assert_same_rows(pairs_df, close_pairs(cosine_similarities(points, points), 0.8))


@parametrize_spaces
def test_external_queries_with_per_query_k_and_descending_id_tie_break(
    either, space, make
):
    queries, targets = make(12, seed=1), make()
    k = [1, 7, 1_000] * 4
    queries_df = as_rows(either, queries, space).selectExpr(
        "*", "array(1, 7, 1000)[int(id % 3)] AS k"
    )
    staged_queries = stage(queries_df, longest="max(k)")
    hits_df = find_nearest(
        staged_queries,
        as_rows(either, targets, space),
        space,
        skip_self=False,
        high_ids_first=True,
    )
    assert_same_rows(
        hits_df,
        top_k(
            cosine_similarities(queries, targets),
            k,
            skip_self=False,
            high_ids_first=True,
        ),
    )


def test_families_are_transitive_and_zero_vectors_are_singletons(spark):
    arc = [[np.cos(0.4 * step), np.sin(0.4 * step), 0] for step in range(8)]
    points = np.array([*arc, [0, 0, 1], [0, 0, 1], [0, 0, 0], [0, 0, 0]])
    expected = [
        *((item_id, 0, 8) for item_id in range(8)),
        (8, 8, 2),
        (9, 8, 2),
        (10, 10, 1),
        (11, 11, 1),
    ]
    assert (
        to_sorted_rows(find_families(as_rows(spark, points, DENSE), DENSE, 0.9))
        == expected
    )


def test_near_duplicate_families_match_connected_components(either):
    points = dense_points(150) + 0.01 * np.random.default_rng(5).normal(size=(150, 8))
    reachable = cosine_similarities(points, points).round(9) >= 0.9
    for _ in range(8):
        reachable = reachable @ reachable
    expected = [
        (item_id, family.argmax(), family.sum())
        for item_id, family in enumerate(reachable)
    ]
    assert (
        to_sorted_rows(find_families(as_rows(either, points, DENSE), DENSE, 0.9))
        == expected
    )


def test_near_duplicate_tile_emits_linear_number_of_edges():
    points = 1 + 0.01 * np.random.default_rng(6).normal(size=(2_000, 8))
    tile = pa.table(
        {
            "id": np.arange(2_000),
            "vector": points.tolist(),
            "floor": np.full(2_000, 0.9),
        }
    )
    assert (
        sum(map(len, Scorer(partial(links_only, dense_kernel)).hits(tile, [tile])))
        < 2 * 2_000
    )


def test_skewed_cell_is_split_into_bounded_tiles(tight):
    def tile_size_kernel(queries, targets, k, threshold):
        yield np.array([0]), np.array([0]), np.array(
            [len(queries) * len(targets) / 1e6]
        )

    df = tight.range(1_000).selectExpr(
        "id", "array(7L) AS cells", "0D AS floor", "1 AS k"
    )
    tiles = score_cells(df, df, Scorer(tile_size_kernel, skip_self=False)).toArrow()
    pair_counts = np.rint(tiles["similarity"].to_numpy() * 1e6)
    assert pair_counts.sum() == 1_000 * 1_000
    assert pair_counts.max() < 2 * TILE_ROWS.of(tight) ** 2


def test_pair_search_on_clustered_vectors_probes_few_cells(spark):
    rng = np.random.default_rng(3)
    points = np.repeat(rng.normal(size=(40, 32)), 25, axis=0) + 0.1 * rng.normal(
        size=(1_000, 32)
    )
    staged = stage(as_rows(spark, points, DENSE))
    queries_df, _ = CentroidPartitioner.fit(staged, 40).for_pairs(staged.frame, 0.9)
    assert queries_df.selectExpr("avg(size(cells))").first()[0] < 5


def test_one_matrix_product_updates_top_k_for_both_blocks():
    points = np.random.default_rng(7).normal(size=(3_000, 6)).round(1)
    table = pa.table(
        {
            "id": np.arange(3_000),
            "vector": points.tolist(),
            "k": [3] * 3_000,
            "floor": [-2.0] * 3_000,
        }
    )
    block_a, block_b = (
        Block(part, Scorer(dense_kernel)) for part in (table[:1_700], table[1_700:])
    )
    for left, right in ((block_a, block_a), (block_b, block_b), (block_a, block_b)):
        left.meet(right)
    hits = pa.Table.from_batches([block_a.hits(), block_b.hits()]).drop_columns("k")
    assert_same_rows(hits, top_k(cosine_similarities(points, points), 3))


def planned_meetings(spark, points, space, *attributes):
    """Return the block count, the block pairs to score and the number of block transfers to tasks."""
    staged = stage(
        as_rows(spark, points, DENSE).selectExpr(
            "*", "3 AS k", "-2D AS floor", *attributes
        )
    )
    partitioned = staged.derive(
        CentroidPartitioner.fit(staged, 10).promising(staged.frame)
    )
    blocks = Blocks.pack(
        partitioned,
        Scorer(dense_kernel, barring=space.barring),
        space.routing,
        is_offering=True,
    )
    plan = plan_block_pairs(blocks, blocks)
    pairs = [
        frozenset((row.block, other_block))
        for row in plan.frame.collect()
        for other_block in row.meets
    ]
    return len(blocks), pairs, plan.rows


def test_block_pairs_are_scored_once_with_bounded_transfers(tight):
    num_blocks, pairs, num_transfers = planned_meetings(
        tight, np.random.default_rng(8).normal(size=(2_000, 32)), DENSE
    )
    assert len(pairs) == len(set(pairs)) == num_blocks * (num_blocks - 1) // 2
    assert num_transfers < 3 * num_blocks * math.sqrt(
        tight.sparkContext.defaultParallelism
    )


@pytest.fixture(scope="module")
def with_long_texts():
    """Return term counts and sparse rows (one cell per term) for short texts plus two 4,000-term texts."""
    points = np.random.default_rng(10).poisson(0.002, size=(100, 4_000)).astype(float)
    points[:2] += 1
    return points, [
        (i, (16 * np.flatnonzero(row)).tolist(), row[row > 0].tolist())
        for i, row in enumerate(points)
    ]


def test_long_text_search_is_exact(tight, with_long_texts):
    points, rows = with_long_texts
    hits_df = neighbours(
        frame(tight, rows, "id bigint, terms array<bigint>, vector array<double>"),
        SPARSE,
        4,
    )
    assert_same_rows(hits_df, top_k(cosine_similarities(points, points), 4))


def test_long_text_is_not_replicated_per_term(spark, with_long_texts):
    def term_count_kernel(queries, targets, k, threshold):
        count = sum(
            len(terms) for side in (queries, targets) for terms in side["terms"]
        )
        yield np.array([0]), np.array([0]), np.array([count / 1e6])

    points, rows = with_long_texts
    rows = frame(spark, rows, "id bigint, terms array<bigint>, vector array<double>")
    targets = stage(rows)
    scorer = Scorer(term_count_kernel, skip_self=False)
    tiles_df = find_sparse_hits(
        targets.select("*", "0D AS floor"), targets, scorer, 0.01
    )
    assert 1e6 * sum(
        tiles_df.toArrow()["similarity"].to_pylist()
    ) < 4 * np.count_nonzero(points)


def test_zero_similarity_threshold_is_rejected(spark):
    with pytest.raises(InvalidInputError, match="threshold"):
        find_similar_pairs(as_rows(spark, dense_points(), DENSE), DENSE, 0)
