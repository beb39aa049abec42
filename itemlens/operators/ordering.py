"""Sorting, numbering and ranking without moving a whole table or a skewed group into a single partition."""

import math
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from itemlens.settings import TASK_ROWS
from itemlens.staging import MAX_TASK_BYTES, Staged, checkpoint

MAX_RANGE_PARTITIONS = 100_000
MIN_FILE_BYTES = 1 << 20


def _range_partition_count(staged: Staged) -> int:
    required_partitions = max(
        staged.rows / TASK_ROWS.of(staged.spark), staged.size / MAX_TASK_BYTES
    )
    return min(max(math.ceil(required_partitions), 1), MAX_RANGE_PARTITIONS)


def _repartition_by_range(
    df: DataFrame, order_by: Sequence[str], partition_count: int
) -> DataFrame:
    return (
        df.repartitionByRange(partition_count, *map(expr, order_by))
        if partition_count > 1
        else df.coalesce(1)
    )


def sort_for_write(staged: Staged, order_by: Sequence[str]) -> DataFrame:
    """Sort rows into task-sized range partitions so that the output files are globally ordered."""
    partition_count = max(
        _range_partition_count(staged), min(staged.tasks, staged.size // MIN_FILE_BYTES)
    )
    return _repartition_by_range(
        staged.frame, order_by, partition_count
    ).sortWithinPartitions(*map(expr, order_by))


def with_offsets(
    staged: Staged, order_by: Sequence[str], offset_column: str, weight: str = "1"
) -> Staged:
    """Add ``offset_column``: the cumulative ``weight`` of all preceding rows, by default a zero-based row index.

    ``order_by`` lists ascending expressions that must uniquely identify each row. Rows are range-partitioned;
    each partition computes its own running sum, offset by the totals of the preceding partitions.
    """
    partition_count = _range_partition_count(staged)
    partitioned = _repartition_by_range(
        staged.frame, order_by, partition_count
    ).selectExpr("*", "spark_partition_id() AS _range")
    offsets = [0]
    if partition_count > 1:
        # Range boundaries are sampled, so both passes must read the same checkpoint.
        partitioned = checkpoint(partitioned)
        totals = dict(
            partitioned.groupBy("_range").agg(expr(f"sum({weight})")).collect()
        )
        for partition_id in range(max(totals, default=0)):
            offsets.append(offsets[-1] + totals.get(partition_id, 0))
    offset_sql = f"from_json('{offsets}', 'array<bigint>')[_range]"
    running_sum_sql = f"sum({weight}) OVER (PARTITION BY _range ORDER BY {', '.join(order_by)} ROWS UNBOUNDED PRECEDING)"
    numbered = partitioned.selectExpr(
        "* EXCEPT (_range)",
        f"{offset_sql} + {running_sum_sql} - ({weight}) AS {offset_column}",
    )
    return replace(staged, frame=numbered, size=staged.size + 8 * staged.rows)


def top_per_group(
    df: DataFrame, group_by: str, order_by: str, limit: int, rank_column: str = "rank"
) -> DataFrame:
    """Return the first ``limit`` rows of each group, ranked from 1.

    Spark applies the window group limit in each map task, so a skewed group is reduced before the shuffle.
    """
    ranked = df.selectExpr(
        "*",
        f"row_number() OVER (PARTITION BY {group_by} ORDER BY {order_by}) AS {rank_column}",
    )
    return ranked.where(f"{rank_column} <= {limit}")


def latest_per_key(
    df: DataFrame, key: str, version_columns: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``key``, keeping the row with the highest ``version_columns``."""
    newest_first = ", ".join(f"{column} DESC" for column in version_columns)
    return top_per_group(df, key, newest_first, 1, "_recency").drop("_recency")
