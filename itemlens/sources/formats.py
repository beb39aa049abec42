"""File formats shared between jobs, with options that round-trip field values losslessly."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

Schema = StructType | str | None

SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


@dataclass(frozen=True)
class Format:
    """A Spark data source and the options used for both reads and writes."""

    source: str
    options: Mapping[str, str] = field(default_factory=dict)

    def write(self, df: DataFrame, path: str) -> None:
        """Write to a folder that must not exist yet, adding a ``_SUCCESS`` marker on completion."""
        df.write.save(path, self.source, **SUCCESS_MARKER_OPTIONS, **self.options)

    def read(
        self, spark: SparkSession, paths: str | list[str], schema: Schema
    ) -> DataFrame:
        """Read files or folders, inferring the schema if none is given."""
        return spark.read.load(paths, self.source, schema, **self.options)


_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

PARQUET = Format("parquet")
JSON = Format("json", {"ignoreNullFields": "false"})
CSV = Format("csv", _CSV_OPTIONS)
SEMICOLON_CSV = Format("csv", {**_CSV_OPTIONS, "sep": ";"})
