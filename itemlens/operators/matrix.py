"""A distributed matrix of a catalogue's vectors, for iterative algorithms."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from itemlens.conventions import VECTOR_DIM
from itemlens.functions import vectors
from itemlens.kernels.rows import (
    DenseRows,
    Rows,
    SparseRows,
    to_list_array,
    flatten_list_array,
)
from itemlens.operators.directions import Directions, DistributedDirections
from itemlens.operators.joins import lookup_join
from itemlens.operators.ordering import with_offsets
from itemlens.operators.parts import PartitionedRows, PartitionFunction
from itemlens.operators.term_vectors import TERM_VALUES, TermVectors
from itemlens.settings import BROADCAST_BYTES
from itemlens.staging import Staged, checkpoint, stage

# Computes per-row results from a batch's dot products with a set of directions and its squared lengths.
type FromDots[T] = Callable[[np.ndarray, np.ndarray], T]

# Sentinel key for aggregating the weight totals alongside the weighted column sums.
_TOTALS_KEY = -1

# Approximate number of directions a model sends to the tasks in one pass.
_DIRECTIONS_PER_PASS = 16

# If more rows than this share a rarest term, they are partitioned by row hash instead of by that term.
_MAX_ROWS_PER_BATCH = 256


@dataclass(frozen=True)
class ItemMatrix:
    """Checkpointed rows of ``id, squared_length`` and a dense or sparse vector of ``width`` columns.

    Tasks process batches of rows and their squared lengths. Only sums over rows are collected to the
    driver, so the result size depends on the width, not the row count. If even those sums would be too
    large, as with a large vocabulary, models stay distributed and each partition receives only
    the columns it uses.
    """

    points: Staged
    width: int

    @classmethod
    def dense(cls, df: DataFrame) -> ItemMatrix:
        """Build a dense matrix from ``id, vector`` rows, without normalising the vectors."""
        with_lengths = df.selectExpr(
            "id", "vector", f"{vectors.squared_length('vector')} AS squared_length"
        )
        points = stage(
            with_lengths, energy="sum(squared_length)", width="max(size(vector))"
        )
        return cls(points, points.totals["width"] or VECTOR_DIM)

    @classmethod
    def sparse(cls, model: TermVectors, method: str) -> ItemMatrix:
        """Build a matrix of raw counts (``bow``) or L2-normalised weights (``tfidf``), one column per vocabulary term."""
        indexed_vocabulary = with_offsets(model.vocabulary, ["-df", "term"], "key")
        raw_vectors = model.packed(indexed_vocabulary, raw=TERM_VALUES[method])
        scaled = raw_vectors.selectExpr(
            "id",
            "terms",
            f"{vectors.unit('raw') if method == 'tfidf' else 'raw'} AS vector",
        )
        with_lengths = scaled.selectExpr(
            "*", f"{vectors.squared_length('vector')} AS squared_length"
        )
        return cls(
            stage(with_lengths, energy="sum(squared_length)"),
            max(model.vocabulary.rows, 2),
        )

    @property
    def height(self) -> int:
        return self.points.rows

    @property
    def is_sparse(self) -> bool:
        return "terms" in self.points.frame.columns

    @property
    def read(self) -> Callable[[pa.RecordBatch | pa.Table], tuple[Rows, np.ndarray]]:
        """A serialisable function that extracts the vectors and squared lengths from a batch of points."""
        rows_class = SparseRows if self.is_sparse else DenseRows
        width = self.width
        return lambda batch: (
            rows_class.of(batch, width),
            batch["squared_length"].to_numpy(),
        )

    @cached_property
    def _partitions(self) -> int:
        return self.points.frame.rdd.getNumPartitions()

    def map(
        self,
        compute: Callable[[Rows, np.ndarray], Mapping[str, np.ndarray]],
        schema: str,
    ) -> DataFrame:
        """Return ``id`` and the columns ``compute`` produces for each row; a 2-D result becomes an array column."""
        read = self.read

        def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (
                pa.record_batch(_with_ids(batch, compute(*read(batch))))
                for batch in batches
            )

        return self.points.frame.mapInArrow(map_batches, f"id bigint, {schema}")

    def total(
        self, summarise: Callable[[Rows, np.ndarray], np.ndarray], shape: Sequence[int]
    ) -> np.ndarray:
        """Sum the results of ``summarise`` over all batches, using tree aggregation when there are many partitions."""
        read = self.read
        sums = self.points.frame.mapInArrow(
            _make_batch_aggregator(lambda batch: summarise(*read(batch))),
            "total binary",
        )
        fan_in = max(BROADCAST_BYTES.of(self.points.spark) // (8 * math.prod(shape)), 4)
        partition_count = self._partitions
        while partition_count > fan_in:
            partition_count = math.ceil(partition_count / fan_in)
            sums = sums.repartition(partition_count).mapInArrow(
                _make_batch_aggregator(_sum_totals), "total binary"
            )
        return sum(
            (np.frombuffer(total).reshape(shape) for (total,) in sums.collect()),
            np.zeros(shape),
        )

    def directions(
        self, get_components: Callable[[np.ndarray], np.ndarray]
    ) -> Directions:
        """Build directions from a function that maps column indices to a (direction, column) array.

        The result is held in memory unless the matrix is sparse and the directions are too large to broadcast.
        """
        spark = self.points.spark
        if (
            self.is_sparse
            and 8 * self.width * _DIRECTIONS_PER_PASS > BROADCAST_BYTES.of(spark)
        ):
            return DistributedDirections.of(spark, self.width, get_components)
        return get_components(np.arange(self.width))

    def directions_from(
        self, points: pa.Table, compute: Callable[[Rows, np.ndarray], np.ndarray]
    ) -> Directions:
        """Build directions by applying ``compute`` to a few points, allocating only the columns they use."""
        rows, squared_lengths = self.read(points)
        if not self.is_sparse:
            return self.directions(partial(compute(rows, squared_lengths).take, axis=1))
        # The sentinel column stays zero and represents every column the points do not use.
        used_keys, columns = np.unique(
            np.append(rows.columns, np.iinfo(np.int64).max), return_inverse=True
        )
        components = compute(
            replace(rows, columns=columns[:-1], width=len(used_keys)), squared_lengths
        )
        return self.directions(
            lambda keys: components[
                :,
                np.where(
                    np.isin(keys, used_keys), np.searchsorted(used_keys, keys), -1
                ),
            ]
        )

    def place(
        self,
        directions: Directions,
        compute: FromDots[Mapping[str, np.ndarray]],
        schema: str,
    ) -> DataFrame:
        """Return ``id`` and the columns ``compute`` derives from each row's dot products with the directions."""
        if isinstance(directions, np.ndarray):
            return self.map(
                lambda rows, squared_lengths: compute(
                    rows.dots(directions), squared_lengths
                ),
                schema,
            )
        direction_count = len(directions)

        def project_partition(points: pa.Table, components: pa.Table) -> pa.Table:
            _, rows, local_directions = _compact_columns(
                points, components, direction_count
            )
            return pa.table(
                _with_ids(
                    points,
                    compute(
                        rows.dots(local_directions), points["squared_length"].to_numpy()
                    ),
                )
            )

        return self._apply(directions, project_partition, f"id bigint, {schema}")

    def mix(
        self,
        directions: Directions,
        compute_weights: FromDots[np.ndarray],
        weight_count: int,
    ) -> tuple[Directions, np.ndarray]:
        """Return the weighted sum of all rows and the total weight, for each of the ``weight_count`` per-row weights."""
        if isinstance(directions, np.ndarray):

            def summarise(rows: Rows, squared_lengths: np.ndarray) -> np.ndarray:
                weights = compute_weights(rows.dots(directions), squared_lengths)
                return np.column_stack([rows.mixtures(weights), weights.sum(axis=0)])

            totals = self.total(summarise, (weight_count, self.width + 1))
            return totals[:, :-1], totals[:, -1]

        direction_count = len(directions)

        def sum_partition(points: pa.Table, components: pa.Table) -> pa.Table:
            keys, rows, local_directions = _compact_columns(
                points, components, direction_count
            )
            weights = compute_weights(
                rows.dots(local_directions), points["squared_length"].to_numpy()
            )
            sums = np.vstack([rows.mixtures(weights).T, weights.sum(axis=0)])
            return pa.table(
                {"key": np.append(keys, _TOTALS_KEY), "line": to_list_array(sums)}
            )

        partial_sums = self._apply(
            directions, sum_partition, "key bigint, line array<double>"
        )
        column_sums = partial_sums.groupBy("key").agg(
            expr(f"{vectors.weighted_sum('line', '1', weight_count)} AS line")
        )
        column_sums = stage(
            column_sums, weights=f"max(if(key = {_TOTALS_KEY}, line, NULL))"
        )
        totals = np.array(column_sums.totals["weights"] or [0.0] * weight_count)
        return (
            DistributedDirections(
                column_sums.frame.where(f"key != {_TOTALS_KEY}"), weight_count
            ),
            totals,
        )

    @cached_property
    def _parts(self) -> tuple[PartitionedRows, DataFrame]:
        """The sparse rows, bucketed for repeated passes, and the ``key`` of every column each partition uses.

        Each pass shuffles a column once per partition that uses it. To reduce this, rows with the same last
        column (their rarest term) are co-located, unless there are enough of them to cause skew.
        """
        with_rarest_term = self.points.frame.selectExpr(
            "*", "coalesce(array_max(terms), -1) AS _rarest"
        )
        skew_threshold = max(
            min(_MAX_ROWS_PER_BATCH, self.height // (16 * self.points.tasks)), 1
        )
        hot_terms = stage(
            with_rarest_term.groupBy("_rarest")
            .count()
            .where(f"count > {skew_threshold}")
        )
        flagged = lookup_join(
            with_rarest_term,
            hot_terms.select("_rarest", "true AS _is_crowd"),
            ["_rarest"],
            "left",
        )
        with_partition_key = flagged.selectExpr(
            *self.points.frame.columns,
            "if(_is_crowd, xxhash64(id, terms), _rarest) AS _kin",
        )
        partitioned = PartitionedRows.of(
            self.points.derive(with_partition_key), "_kin"
        ).stored()
        return partitioned, checkpoint(partitioned.needs("terms", "key"))

    def _apply(
        self, directions: DistributedDirections, func: PartitionFunction, schema: str
    ) -> DataFrame:
        partitioned, used_keys = self._parts
        return partitioned.apply(
            used_keys.join(directions.frame.hint("merge"), "key"), func, schema
        )


def _with_ids(
    points: pa.RecordBatch | pa.Table, columns: Mapping[str, np.ndarray]
) -> dict:
    arrays = {
        name: to_list_array(values) if values.ndim > 1 else values
        for name, values in columns.items()
    }
    return {"id": points["id"], **arrays}


def _compact_columns(
    points: pa.Table, components: pa.Table, direction_count: int
) -> tuple[np.ndarray, SparseRows, np.ndarray]:
    """Return the column keys used by the sparse points, plus the points and directions reindexed to those columns."""
    rows = SparseRows.of(points)
    keys, columns = np.unique(rows.columns, return_inverse=True)
    directions = np.zeros((direction_count, len(keys)))
    if len(components):
        directions[:, keys.searchsorted(components["key"].to_numpy())] = (
            flatten_list_array(components["line"])[0].reshape(-1, direction_count).T
        )
    return keys, replace(rows, columns=columns, width=len(keys)), directions


def _make_batch_aggregator(
    summarise: Callable[[pa.RecordBatch], np.ndarray],
) -> Callable:
    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = sum(map(summarise, batches))
        if isinstance(total, np.ndarray):
            yield pa.record_batch({"total": [total.astype(np.float64).tobytes()]})

    return aggregate_batches


def _sum_totals(batch: pa.RecordBatch) -> np.ndarray:
    return sum(map(np.frombuffer, batch["total"].to_pylist()))
