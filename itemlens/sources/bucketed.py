"""Parquet bucketed and sorted by a key, so that tables with the same bucketing join without a shuffle.

Spark reads bucketing metadata only from its catalog. A directory is registered as an external table only while
it is being written or opened, so no persistent metastore is needed and no catalog entry is left behind.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from itemlens.functions.sql import literal, quoted
from itemlens.sources import filesystem
from itemlens.sources.formats import SUCCESS_MARKER_OPTIONS


@dataclass(frozen=True)
class Bucketed:
    """A format for tables that are always fully overwritten. Readers must use the same bucket spec as the writer."""

    key: str
    buckets: int

    # Spark's default limit on the number of buckets.
    MOST_BUCKETS = 100_000

    def write(self, df: DataFrame, path: str) -> None:
        """Write one sorted file per bucket to a directory that must not already exist."""
        repartitioned_df = df.repartition(self.buckets, quoted(self.key))
        writer = repartitioned_df.write.bucketBy(self.buckets, self.key).sortBy(
            self.key
        )
        with _temporary_catalog_table(df.sparkSession) as name:
            writer.saveAsTable(
                name,
                "parquet",
                path=filesystem.qualify_path(df.sparkSession, path),
                **SUCCESS_MARKER_OPTIONS,
            )

    def read(self, spark: SparkSession, paths: list[str], schema: str) -> DataFrame:
        """Read a single bucketed directory. Filters on the key benefit from bucket pruning."""
        [path], key = paths, quoted(self.key)
        bucket_spec = (
            f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {self.buckets} BUCKETS"
        )
        location = literal(filesystem.qualify_path(spark, path))
        with _temporary_catalog_table(spark) as name:
            spark.sql(
                f"CREATE EXTERNAL TABLE {name} ({schema}) USING parquet {bucket_spec} LOCATION {location}"
            )
            return spark.table(name)


@contextmanager
def _temporary_catalog_table(spark: SparkSession) -> Iterator[str]:
    name = f"itemlens_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        # The table is external, so dropping it does not delete its data files.
        spark.sql(f"DROP TABLE IF EXISTS {name}")
