"""Small sets of vectors over the columns of a matrix, such as cluster centroids or principal axes.

Low-dimensional directions are stored as the rows of a NumPy array. For a large vocabulary they are stored
as a DataFrame with one row per matrix column, and only dot products are collected to the driver.
These functions accept either representation, so K-Means and PCA each need only one implementation.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, expr

from itemlens.kernels.rows import to_list_array, flatten_list_array
from itemlens.staging import checkpoint


@dataclass(frozen=True)
class DistributedDirections:
    """``count`` directions stored as ``key, line`` rows: a column index and its component in each direction."""

    frame: DataFrame
    count: int

    # Make NumPy defer to ``__rmatmul__`` for ``array @ directions``.
    __array_ufunc__ = None

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        width: int,
        get_components: Callable[[np.ndarray], np.ndarray],
    ) -> DistributedDirections:
        """Build directions from a function that maps column indices to a (direction, column) component matrix."""

        @arrow_udf("array<double>")
        def components_udf(keys: pa.Array) -> pa.Array:
            return to_list_array(get_components(keys.to_numpy()).T)

        df = spark.range(width).select(
            col("id").alias("key"), components_udf("id").alias("line")
        )
        return cls(df, len(get_components(np.arange(1))))

    def __len__(self) -> int:
        return self.count

    def __rmatmul__(self, weights: np.ndarray) -> DistributedDirections:
        @arrow_udf("array<double>")
        def matmul_udf(components: pa.Array) -> pa.Array:
            return to_list_array(
                flatten_list_array(components)[0].reshape(-1, weights.shape[1])
                @ weights.T
            )

        return DistributedDirections(
            self.frame.withColumn("line", matmul_udf("line")), len(weights)
        )


Directions = np.ndarray | DistributedDirections


def stack_directions(*blocks: Directions) -> Directions:
    """Stack blocks of directions in order. Distributed results are checkpointed, with missing columns zero-filled."""
    if isinstance(blocks[0], np.ndarray):
        return np.vstack(blocks)
    indexed_dfs = (
        block.frame.selectExpr("key", "line", f"{index} AS part")
        for index, block in enumerate(blocks)
    )
    component_exprs = (
        f"coalesce(first(line) FILTER (WHERE part = {index}), array_repeat(0D, {len(block)}))"
        for index, block in enumerate(blocks)
    )
    stacked_df = (
        reduce(DataFrame.union, indexed_dfs)
        .groupBy("key")
        .agg(expr(f"concat({', '.join(component_exprs)}) AS line"))
    )
    return DistributedDirections(checkpoint(stacked_df), sum(map(len, blocks)))


def to_dataframe(spark: SparkSession, directions: Directions) -> DataFrame:
    """Return local or distributed directions as a ``key, line`` DataFrame."""
    if isinstance(directions, DistributedDirections):
        return directions.frame
    return spark.createDataFrame(
        pa.table(
            {"key": np.arange(directions.shape[1]), "line": to_list_array(directions.T)}
        )
    )


def gram_matrix(directions: Directions) -> np.ndarray:
    """Compute the pairwise dot products of the directions."""
    if isinstance(directions, np.ndarray):
        return directions @ directions.T
    count = len(directions)

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        blocks = (
            flatten_list_array(batch["line"])[0].reshape(-1, count) for batch in batches
        )
        partial_gram = sum(
            (block.T @ block for block in blocks), np.zeros((count, count))
        )
        yield pa.record_batch(
            {"cell": np.arange(partial_gram.size), "product": partial_gram.ravel()}
        )

    sums = (
        directions.frame.mapInArrow(compute_partial_gram, "cell bigint, product double")
        .groupBy("cell")
        .sum("product")
        .toArrow()
    )
    return np.bincount(sums[0].to_numpy(), sums[1].to_numpy(), count * count).reshape(
        count, count
    )


def peaks(directions: Directions) -> np.ndarray:
    """Return the component with the largest magnitude in each direction."""
    if isinstance(directions, np.ndarray):
        return directions[np.arange(len(directions)), np.abs(directions).argmax(axis=1)]
    peak_exprs = (
        f"max_by(line[{i}], struct(abs(line[{i}]), -key))"
        for i in range(len(directions))
    )
    return np.array(directions.frame.selectExpr(*peak_exprs).first())
