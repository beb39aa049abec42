"""Tests that k-means|| finds rare groups and produces the same clusters regardless of partitioning."""

import numpy as np
import pyarrow as pa
import pytest

from itemlens.kernels.rows import to_list_array
from itemlens.operators.matrix import ItemMatrix
from itemlens.plans.analysis import label_clusters
from itemlens.sources.tables import Outputs
from tests.brute_force import squared_distances

RARE_GROUPS = [[17, 29_000], [4_000], [9_999, 10_000, 21_345]]


def make_points_with_rare_groups(offsets: tuple[float, ...]) -> np.ndarray:
    """Generate a cluster far from the origin, with rare groups no further out so a large norm cannot identify them."""
    points = np.random.default_rng(0).normal(size=(30_000, 6)) + [20_000, 0, 0, 0, 0, 0]
    for members, offset in zip(RARE_GROUPS, offsets):
        points[members, 0] -= offset
    return points


def to_vector_df(spark, points: np.ndarray):
    return spark.createDataFrame(
        pa.table({"id": np.arange(len(points)), "vector": to_list_array(points)})
    )


def get_cluster_labels(vectors_df, outputs: Outputs) -> pa.Table:
    names_df = vectors_df.selectExpr("id", "'Item' AS nome")
    return (
        label_clusters(ItemMatrix.dense(vectors_df), names_df, outputs, 7)
        .toArrow()
        .sort_by("item_id")
    )


def test_each_rare_group_gets_a_cluster_regardless_of_partitioning(spark, tmp_path):
    points = make_points_with_rare_groups((2_000, 8_000, 30_000))
    vectors_df = to_vector_df(spark, points)
    outputs = Outputs(spark, tmp_path)
    coalesced = get_cluster_labels(vectors_df.coalesce(1), outputs)
    repartitioned = get_cluster_labels(vectors_df.repartition(11), outputs)
    labels = coalesced["cluster"].to_numpy()
    assert [
        np.flatnonzero(labels == labels[members[0]]).tolist() for members in RARE_GROUPS
    ] == RARE_GROUPS
    assert (
        coalesced["cluster"].to_pylist() == repartitioned["cluster"].to_pylist()
        and len(set(labels)) == 7
    )

    centroids = np.array([points[labels == label].mean(axis=0) for label in range(7)])
    np.testing.assert_allclose(
        coalesced["squared_distance"],
        np.square(points - centroids[labels]).sum(axis=1),
        atol=1e-8,
    )
    assert (
        next(tmp_path.glob("cluster_labels/*/*.csv"))
        .read_text()
        .startswith("item_id;nome;cluster\n")
    )


@pytest.mark.parametrize("count", [1, 3])
def test_fewer_distinct_vectors_than_clusters(spark, count):
    points = np.repeat(np.eye(count, 4), 700, axis=0)
    assignments = get_cluster_labels(to_vector_df(spark, points), Outputs(spark))
    assert (
        len(set(assignments["cluster"].to_pylist())) == count
        and max(assignments["squared_distance"].to_pylist()) < 1e-20
    )
