"""Checkpoint intermediate results to the cluster's shared folder, collecting statistics in the same pass.

A staged result survives the loss of any executor, and downstream steps use its measured size
to decide whether to broadcast it.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from itemlens.errors import SetupError
from itemlens.functions.sql import quoted
from itemlens.settings import BROADCAST_BYTES
from itemlens.sources.filesystem import get_file_sizes_if_small

# Partition size bounds: smaller partitions are not worth the task overhead, and larger ones overload a task.
MIN_TASK_BYTES = 96 << 10
MAX_TASK_BYTES = 128 << 20


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, or else one in the warehouse if all executors can reach that."""
    context = spark.sparkContext
    current_checkpoint_dir = context.getCheckpointDir()
    folder = spark.conf.get("spark.checkpoint.dir", None) or current_checkpoint_dir
    if not folder:
        folder = f"{spark.conf.get('spark.sql.warehouse.dir')}/checkpoints"
        if folder.startswith("file:") and not re.fullmatch(
            r"local(\[.*\])?", context.master
        ):
            raise SetupError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
    if current_checkpoint_dir is None:
        context.setCheckpointDir(folder)
    return folder


@dataclass(frozen=True)
class Staged:
    """A checkpointed DataFrame with its row count, size in bytes and any requested aggregates."""

    frame: DataFrame
    rows: int
    size: int
    totals: Mapping[str, Any] = field(default_factory=dict)

    @property
    def spark(self) -> SparkSession:
        return self.frame.sparkSession

    @property
    def is_small(self) -> bool:
        """Whether the measured size is within the broadcast threshold."""
        return self.size <= BROADCAST_BYTES.of(self.spark)

    @property
    def tasks(self) -> int:
        """The target partition count for the measured size."""
        return _estimate_task_count(self.spark, self.size)

    def for_join(self) -> DataFrame:
        """Return the DataFrame with a broadcast hint if small, else a sort-merge hint, overriding Spark's estimate."""
        return broadcast(self.frame) if self.is_small else self.frame.hint("merge")

    def balance(self, exploded_df: DataFrame, *keys: str) -> DataFrame:
        """Repartition rows exploded from this DataFrame if it is small enough for one large row to cause skew."""
        if self.tasks > self.spark.sparkContext.defaultParallelism:
            return exploded_df
        return exploded_df.repartition(self.tasks, *map(F.expr, keys))

    def derive(self, frame: DataFrame) -> Staged:
        """Wrap a filter or projection of this DataFrame, reusing the statistics as upper bounds."""
        return replace(self, frame=frame)

    def select(self, *expressions: str) -> Staged:
        """Project the DataFrame, keeping the statistics."""
        return self.derive(self.frame.selectExpr(*expressions))

    def where(self, condition: str) -> Staged:
        """Filter the DataFrame, keeping the statistics as upper bounds."""
        return self.derive(self.frame.where(condition))


def checkpoint(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` in the shared folder and truncate its lineage."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def stage(frame: DataFrame, **totals: str) -> Staged:
    """Checkpoint ``frame``, computing its row count, size and the SQL aggregates in ``totals`` in the same pass."""
    row_size_sql = " + ".join(
        _size_in_bytes_sql(quoted(column.name), column.dataType)
        for column in frame.schema
    )
    aggregates = {"_rows": "count(1)", "_size": f"sum({row_size_sql})", **totals}
    observation = Observation()
    observed_df = frame.observe(
        observation, *(F.expr(f"{sql} AS {name}") for name, sql in aggregates.items())
    )
    checkpointed_df = checkpoint(observed_df)
    metrics = observation.get
    return Staged(
        checkpointed_df, metrics.pop("_rows"), metrics.pop("_size") or 0, metrics
    )


def collect_at_most(frame: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect ``frame`` as an Arrow table, or return None if it has more than ``max_rows`` rows."""
    table = frame.limit(max_rows + 1).toArrow()
    return table if table.num_rows <= max_rows else None


def spread(
    frame: DataFrame, partition_key: str, like: DataFrame | None = None
) -> DataFrame:
    """Repartition an input of a few small files to increase parallelism before expensive per-row work.

    Inputs that are already large enough to saturate the cluster are not shuffled. For a stream, pass
    a batch DataFrame as ``like`` to estimate the size from its files.
    """
    spark = frame.sparkSession
    cores = spark.sparkContext.defaultParallelism
    sizes = get_file_sizes_if_small(
        frame if like is None else like, cores * MAX_TASK_BYTES // 4, cores - 1
    )
    num_partitions = _estimate_task_count(spark, sum(sizes or ()))
    return (
        frame.repartition(num_partitions, F.expr(quoted(partition_key)))
        if sizes and num_partitions > len(sizes)
        else frame
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def _estimate_task_count(spark: SparkSession, size_bytes: int) -> int:
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(size_bytes / MIN_TASK_BYTES)
    )
    return max(parallelism, math.ceil(size_bytes / MAX_TASK_BYTES), 1)


def _size_in_bytes_sql(expr: str, data_type: DataType) -> str:
    """Build SQL that estimates a value's in-memory size: 8 bytes per scalar, plus any string or binary length."""
    if isinstance(data_type, (StringType, BinaryType)):
        return f"8L + coalesce(octet_length({expr}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            _size_in_bytes_sql(f"{expr}.{quoted(subfield.name)}", subfield.dataType)
            for subfield in data_type
        )
    if isinstance(data_type, MapType):
        keys_size_sql = _size_in_bytes_sql(
            f"map_keys({expr})", ArrayType(data_type.keyType)
        )
        return f"{keys_size_sql} + {_size_in_bytes_sql(f'map_values({expr})', ArrayType(data_type.valueType))}"
    if isinstance(data_type, ArrayType):
        if isinstance(data_type.elementType, NumericType):
            return f"8L + 8L * coalesce(array_size({expr}), 0)"
        element_size_sql = _size_in_bytes_sql("element", data_type.elementType)
        return f"coalesce(aggregate({expr}, 8L, (total, element) -> total + {element_size_sql}), 8L)"
    return "8L"
