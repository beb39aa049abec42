"""Path utilities backed by the Hadoop FileSystem API."""

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from itemlens.errors import MissingInputError


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def mark_complete(spark: SparkSession, path: str) -> None:
    """Create a ``_SUCCESS`` marker in a folder, as Spark does when it commits a write."""
    fs, marker_path = _get_filesystem_and_path(spark, f"{path}/_SUCCESS")
    fs.createNewFile(marker_path)


def require_path(spark: SparkSession, path: str) -> str:
    """Return ``path``, or raise ``MissingInputError`` if it does not exist."""
    if not exists(spark, path):
        raise MissingInputError(f"Input not found: {path}")
    return path


def children(spark: SparkSession, path: str) -> list[str]:
    """List the entry names in a folder, or return an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def get_file_sizes_if_small(
    df: DataFrame, max_bytes: int, max_files: int = 256
) -> list[int] | None:
    """Return the sizes of a DataFrame's input files, or None if their total size or count exceeds its limit."""
    uris = df._jdf.inputFiles()
    if len(uris) > max_files:
        return None
    resolved_paths = (
        _get_filesystem_and_path(df.sparkSession, unquote(uri)) for uri in uris
    )
    sizes = [fs.getFileStatus(path).getLen() for fs, path in resolved_paths]
    return sizes if sum(sizes) <= max_bytes else None
