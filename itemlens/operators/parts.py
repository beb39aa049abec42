"""Cogrouped lookups for rows that each reference many keys of a table too large to broadcast.

Exploding, joining and re-aggregating the rows would shuffle every key occurrence several times. Instead, rows are
hashed into logical partitions of bounded size, and each receives the lookup entries for its distinct keys once.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from itemlens.functions.sql import quoted
from itemlens.sources.bucketed import Bucketed
from itemlens.sources.scratch import new_scratch_path
from itemlens.staging import Staged

PartitionFunction = Callable[[pa.Table, pa.Table], pa.Table]

PART_COLUMN = "_part"

_PART_BYTES = 32 << 20
# Logical partitions are hashed to Spark partitions, so extra Spark partitions reduce collisions.
_PARTITIONS_PER_PART = 3


@dataclass(frozen=True)
class PartitionedRows:
    """Rows tagged with a logical partition ID in ``PART_COLUMN``.

    ``gathered`` holds the same rows, repartitioned by that column into ``partitions`` Spark partitions.
    """

    frame: DataFrame
    gathered: DataFrame
    partitions: int

    @classmethod
    def of(cls, rows: Staged, *columns: str) -> PartitionedRows:
        """Hash-partition the rows by ``columns``."""
        logical_count = max(rows.tasks, math.ceil(rows.size / _PART_BYTES))
        df = rows.frame.selectExpr(
            "*",
            f"pmod(xxhash64({', '.join(map(quoted, columns))}), {logical_count}) AS {PART_COLUMN}",
        )
        partition_count = min(
            _PARTITIONS_PER_PART * logical_count, Bucketed.MOST_BUCKETS
        )
        return cls(df, df.repartition(partition_count, PART_COLUMN), partition_count)

    def stored(self) -> PartitionedRows:
        """Persist the rows as a bucketed table in shared storage, so repeated passes do not shuffle them."""
        spark = self.frame.sparkSession
        layout = Bucketed(PART_COLUMN, self.partitions)
        path = new_scratch_path(spark, "parts")
        layout.write(self.frame, path)
        bucketed_df = layout.read(spark, [path], self.frame.schema.toNullable().toDDL())
        return replace(self, frame=bucketed_df, gathered=bucketed_df)

    def needs(self, keys: str, name: str) -> DataFrame:
        """Return each logical partition's distinct elements of the SQL array ``keys``, as ``PART_COLUMN`` and ``name``."""
        return self.frame.selectExpr(
            PART_COLUMN, f"explode({keys}) AS {name}"
        ).distinct()

    def apply(
        self, lookup: DataFrame, func: PartitionFunction, schema: StructType | str
    ) -> DataFrame:
        """Cogroup the rows with ``lookup`` on ``PART_COLUMN`` and apply ``func`` to each group."""
        spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        arrow_schema = to_arrow_schema(spark_schema)
        # Both sides share lineage, so re-alias their columns to avoid ambiguous references.
        sides = self.gathered, lookup.repartition(self.partitions, PART_COLUMN)
        grouped_rows, grouped_lookup = (
            side.toDF(*side.columns).groupBy(PART_COLUMN) for side in sides
        )
        return grouped_rows.cogroup(grouped_lookup).applyInArrow(
            lambda left, right: func(left, right).cast(arrow_schema), spark_schema
        )
