"""Temporary Parquet tables in the shared folder, for large results whose row checkpoint would be several times bigger."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from itemlens.staging import get_shared_folder


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the cluster's shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


class Scratch:
    """Context manager for temporary tables, stored in a dedicated folder that is deleted on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_scratch_path(spark, "scratch")

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        hadoop_path = getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(
            self._folder
        )
        hadoop_path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )

    def table(self, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Materialize ``df`` as Parquet and read it back. Filters on ``partition_by`` can then prune partitions."""
        path = f"{self._folder}/{uuid.uuid4().hex}"
        df.write.option("parquet.block.size", 16 << 20).parquet(
            path, partitionBy=partition_by, compression="zstd"
        )
        return self._spark.read.schema(df.schema).parquet(path)
