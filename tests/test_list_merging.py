"""Tests that tasks merging per-item neighbour lists stay bounded regardless of catalog size."""

import numpy as np

from itemlens.operators.search import DENSE, neighbours
from itemlens.settings import TASK_ROWS, TILE_ROWS
from itemlens.staging import checkpoint
from tests.brute_force import cosine_similarities, top_k
from tests.support import assert_same_rows
from tests.test_search import as_rows


def test_neighbour_list_merge_bounds_partition_size(spark):
    session = spark.newSession()
    points = np.random.default_rng(0).normal(size=(400, 8))
    session.conf.set(TILE_ROWS.key, "256")
    session.conf.set(TASK_ROWS.key, "600")
    neighbours_df = checkpoint(neighbours(as_rows(session, points, DENSE), DENSE, 30))
    assert_same_rows(neighbours_df, top_k(cosine_similarities(points, points), 30))
    partition_sizes_df = (
        neighbours_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert partition_sizes_df.selectExpr("max(count)").first()[0] <= 2 * 600
