"""Partition vectors for similarity search. Each method adds ``cells``, the partitions a vector is compared in.

Pruning is exact: a query skips a cell only if no target in it can reach the query's minimum similarity.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import ArrayType, LongType, StructType

from itemlens.conventions import VECTOR_DIM
from itemlens.functions import vectors
from itemlens.kernels.centres import (
    find_bordering_cells,
    find_nearest_cells,
    fit_spherical_centres,
)
from itemlens.kernels.rows import DenseRows
from itemlens.settings import TILE_ROWS
from itemlens.staging import Staged, checkpoint


class CellPartitioner(Protocol):
    """Strategy for partitioning a vector space into cells."""

    def promising(self, df: DataFrame) -> DataFrame:
        """Assign each vector to the few cells most likely to contain its nearest neighbours."""

    def for_pairs(self, df: DataFrame, threshold: float) -> tuple[DataFrame, DataFrame]:
        """Return queries and targets where every pair reaching the threshold shares a cell in at least one direction."""


def hash_sample(staged: Staged, sample_size: int) -> DataFrame:
    """Deterministically sample about ``sample_size`` rows, adding a pseudorandom ``draw`` and a sampling ``weight``.

    If the input was staged with a ``uses`` total, rows are sampled in proportion to their ``uses``.
    """
    frequency_sql, total = (
        ("uses", staged.totals["uses"])
        if "uses" in staged.totals
        else ("1", staged.rows)
    )
    probability_sql = f"least({frequency_sql} * {sample_size / (total or 1)}D, 1D)"
    hashed_df = staged.frame.selectExpr(
        "*", "xxhash64(id, 'sample') / pow(2, 64) + 0.5 AS draw"
    )
    return hashed_df.where(f"draw <= {probability_sql}").selectExpr(
        "*", f"{frequency_sql} / {probability_sql} AS weight"
    )


@dataclass(frozen=True)
class CentroidPartitioner:
    """Partitions dense vectors by nearest centroid.

    A target in another cell lies beyond the hyperplane bisecting the two centroids, so a query's
    distance to that hyperplane bounds its cosine similarity to everything in that cell. The training
    sample only affects cell boundaries, not search results.
    """

    centres: np.ndarray

    CELLS_PER_TILE = 8
    MOST_CELLS = 32_768
    LARGEST_SAMPLE = 262_144

    @classmethod
    def fit(cls, targets: Staged, num_cells: int | None = None) -> CentroidPartitioner:
        """Fit ``num_cells`` centroids. The default is large enough for several cells to fit in one tile."""
        if not targets.rows:
            return cls(np.eye(1, VECTOR_DIM))
        num_tiles = math.ceil(targets.rows / TILE_ROWS.of(targets.spark))
        num_cells = min(num_cells or num_tiles * cls.CELLS_PER_TILE, cls.MOST_CELLS)
        sample_size = min(max(48 * num_cells, 2_048), cls.LARGEST_SAMPLE)
        sample = (
            hash_sample(targets.select("id", "vector"), sample_size)
            .toArrow()
            .sort_by("draw")
        )
        return cls(fit_spherical_centres(DenseRows.of(sample).values, num_cells))

    def closest(self, df: DataFrame, num_cells: int) -> DataFrame:
        """Assign each vector to the ``num_cells`` cells with the nearest centroids, nearest first."""
        centroids = self.centres
        return _with_cells(
            df, lambda batch: find_nearest_cells(batch, centroids, num_cells)
        )

    def promising(self, df: DataFrame) -> DataFrame:
        return checkpoint(self.closest(df, 1))

    def for_pairs(self, df: DataFrame, threshold: float) -> tuple[DataFrame, DataFrame]:
        # If a cell boundary separates a pair, one of its vectors is within half the pair's distance of that boundary.
        centroids = self.centres
        margin = math.sqrt(2 - 2 * (threshold - 1e-8)) / 2
        assigned_df = checkpoint(
            _with_cells(
                df, lambda batch: find_bordering_cells(batch, centroids, margin)
            )
        )
        return assigned_df, assigned_df.selectExpr(
            "* EXCEPT (cells)", "slice(cells, 1, 1) AS cells"
        )


def _with_cells(
    df: DataFrame, assign_cells: Callable[[pa.RecordBatch], pa.Array]
) -> DataFrame:
    def append_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            batch.append_column("cells", assign_cells(batch))
            for batch in batches
            if len(batch)
        )

    return df.mapInArrow(
        append_cells, StructType(list(df.schema)).add("cells", ArrayType(LongType()))
    )


@dataclass(frozen=True)
class TermPartitioner:
    """Partitions short sparse vectors by term. Expects ``terms`` to be sorted rarest first.

    The cosine similarity of two unit vectors is bounded by the norm of either one's suffix, starting
    at their first shared term. Once that norm falls below the minimum similarity, the remaining, more
    frequent terms can be skipped (prefix filtering: Bayardo, Ma and Srikant, "Scaling up all pairs
    similarity search"). Skipped terms still contribute fully to every score. Rare terms are grouped
    into cells of about ``postings`` rows, each identified by the first key in its range.
    """

    postings: int

    # The first pass finds every match with at least this similarity.
    PROMISING = 0.7

    @classmethod
    def fit(cls, targets: Staged) -> TermPartitioner:
        return cls(max(TILE_ROWS.of(targets.spark) // 32, 16))

    def promising(self, df: DataFrame) -> DataFrame:
        return self._with_cells(df, prefix_terms_sql(f"{self.PROMISING}D"))

    def crowding(self, df: DataFrame) -> float:
        """Estimate the number of first-pass candidate pairs from terms too frequent to share a cell."""
        cell_sizes_df = (
            self.promising(df)
            .selectExpr("explode(cells) AS cell")
            .groupBy("cell")
            .count()
        )
        return (
            cell_sizes_df.where(f"count > {self.postings}")
            .selectExpr("coalesce(sum(pow(count, 2)), 0)")
            .first()[0]
        )

    def within_reach(
        self, queries_df: DataFrame, targets_df: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Assign second-pass cells so each query covers all targets with a similarity above its ``floor`` and zero."""
        prefix_sql = f"if(floor < {self.PROMISING}, {prefix_terms_sql('greatest(floor, 0D)')}, array())"
        return self._with_cells(queries_df, prefix_sql), self._with_cells(
            targets_df, "terms"
        )

    def for_pairs(self, df: DataFrame, threshold: float) -> tuple[DataFrame, DataFrame]:
        assigned_df = self._with_cells(df, prefix_terms_sql(f"{threshold}D"))
        return assigned_df, assigned_df

    def _with_cells(self, df: DataFrame, terms_sql: str) -> DataFrame:
        cells_sql = f"array_distinct(transform({terms_sql}, key -> key - key % {self.postings}))"
        return df.withColumn("cells", expr(cells_sql))


def prefix_terms_sql(min_similarity: str) -> str:
    """Build SQL for the leading ``terms`` of a sparse vector whose suffix norm can still reach ``min_similarity``."""
    norm_budget_sql = f"(1 + 1e-8 - {min_similarity} * {min_similarity}) * {vectors.squared_length('vector')}"
    prefix_length_sql = f"""aggregate(vector, named_struct('spare', {norm_budget_sql}, 'taken', 0),
        (state, x) -> named_struct('spare', state.spare - x * x, 'taken', state.taken + int(state.spare >= 0)),
        state -> state.taken)"""
    return f"slice(terms, 1, {prefix_length_sql})"
