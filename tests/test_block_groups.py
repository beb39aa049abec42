"""Tests that dense search prunes groups in other blocks that cannot contain a hit, without losing any hits."""

import numpy as np
import pyarrow as pa
import pytest

from itemlens.kernels import blocks, groups
from itemlens.kernels.scoring import Scorer, dense_kernel
from itemlens.operators.blocks import Blocks
from itemlens.operators.grid import deserialise_table
from itemlens.operators.search import DENSE, NO_THRESHOLD, neighbours
from itemlens.settings import TILE_ROWS
from itemlens.staging import stage
from tests.brute_force import cosine_similarities, top_k
from tests.support import assert_same_rows
from tests.test_search import as_rows


def make_clustered_vectors(
    count: int, dim: int, num_clusters: int, noise: float
) -> np.ndarray:
    """Generate clustered vectors, including outliers, duplicates, a negated vector and zero vectors."""
    rng = np.random.default_rng(dim)
    points = rng.normal(size=(num_clusters, dim))[
        np.arange(count) % num_clusters
    ] + noise * rng.normal(size=(count, dim))
    points[::97] = rng.normal(size=points[::97].shape)
    points[5 :: count // 4], points[-1], points[7 :: count // 3] = (
        points[3],
        -points[3],
        0,
    )
    return points


@pytest.fixture
def small_groups(monkeypatch):
    monkeypatch.setattr(groups, "_GROUP_ROWS", 8)
    monkeypatch.setattr(groups, "_ROWS_PER_ANCHOR", 4)
    monkeypatch.setattr(groups, "_BOUNDS_AT_ONCE", 500)
    monkeypatch.setattr(blocks, "_ROWS_AT_ONCE", 16)
    monkeypatch.setattr(blocks, "_SCORES_IN_CACHE", 64)


def test_mixed_cluster_blocks_score_only_a_fraction_of_pairs(spark, monkeypatch):
    session = spark.newSession()
    scorer = Scorer(dense_kernel)
    session.conf.set(TILE_ROWS.key, "10000")
    vectors_df = as_rows(session, make_clustered_vectors(16_000, 16, 8, 0.5), DENSE)
    queries = stage(
        vectors_df.selectExpr("*", "3 AS k", NO_THRESHOLD, "array(0L) AS cells")
    )
    packed = (
        Blocks.pack(queries, scorer, DENSE.routing, is_offering=True)
        .frame.select("rows")
        .toArrow()
    )
    left, right = (
        blocks.build_block(deserialise_table(block), scorer)
        for block in packed["rows"].to_pylist()
    )
    pair_counts, matmul = [], np.matmul
    monkeypatch.setattr(
        np,
        "matmul",
        lambda *operands, out: pair_counts.append(out.size)
        or matmul(*operands, out=out),
    )
    left.meet(right)
    assert 0 < sum(pair_counts) < 0.7 * len(left.ids) * len(right.ids)


def test_neighbours_from_grouped_blocks_are_exact(spark):
    session = spark.newSession()
    points = make_clustered_vectors(4_000, 3, 2, 0.2)
    session.conf.set(TILE_ROWS.key, "3000")
    assert_same_rows(
        neighbours(as_rows(session, points, DENSE), DENSE, 5),
        top_k(cosine_similarities(points, points), 5),
    )


@pytest.mark.parametrize(
    "width, noise", [(1, 1), (2, 1), (16, 0), (16, 1e-6), (64, 0.5), (384, 3)]
)
def test_group_is_not_pruned_when_threshold_equals_its_max_cosine(
    small_groups, width, noise
):
    points = make_clustered_vectors(400, width, 5, noise)
    table = pa.table({"id": np.arange(400), "vector": list(points)})
    left, right = (
        blocks.build_block(groups.assign_groups(part), Scorer(dense_kernel))
        for part in (table[:150], table[150:])
    )
    scores = cosine_similarities(points[left.ids], points[right.ids])
    for group_index, members in enumerate(right._groups.members):
        assert left._groups.within_reach(right._groups, scores[:, members].max(axis=1))[
            group_index
        ].all()


@pytest.mark.parametrize("high_ids_first", [False, True])
@pytest.mark.parametrize("noise", [0, 0.3])
def test_group_search_alone_finds_top_k_for_both_blocks(
    small_groups, monkeypatch, noise, high_ids_first
):
    points = make_clustered_vectors(600, 12, 9, noise)
    scorer = Scorer(dense_kernel, high_ids_first=high_ids_first)
    k_values = [400] + [1, 7] * 299 + [3]
    table = pa.table(
        {
            "id": np.arange(600),
            "vector": list(points),
            "k": k_values,
            "floor": [-2.0] * 600,
        }
    )
    left, right = (
        blocks.build_block(groups.assign_groups(part), scorer)
        for part in (table[:330], table[330:])
    )
    for block in (left, right):
        block.meet(block)
    monkeypatch.delattr(blocks.Block, "_screens")
    left.meet(right)
    hits = pa.Table.from_batches([left.hits(), right.hits()]).drop_columns("k")
    assert_same_rows(
        hits,
        top_k(
            cosine_similarities(points, points), k_values, high_ids_first=high_ids_first
        ),
    )
