"""Versioned output tables that stay consistent across interrupted or repeated runs.

Every write goes to a new numbered folder and is committed only once Spark adds the ``_SUCCESS`` marker.
Readers therefore see the last committed state, a rerun supersedes it, and nothing is ever
overwritten or deleted. Each table supports a single writer at a time.

Tiered compaction merges small writes, so readers open few folders and write amplification stays low.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from itemlens.errors import MissingInputError
from itemlens.settings import COMPACT_AFTER
from itemlens.sources import filesystem
from itemlens.sources.formats import PARQUET, Format, Schema
from itemlens.staging import get_shared_folder

_VERSION_NAME_PATTERN = re.compile(
    r"(\d+)-(full|part)(?:-batch(\d+))?(?:-tier(\d+)-since(\d+))?"
)


class Version(NamedTuple):
    """A single write: a full snapshot or an appended part, with its micro-batch id, if any.

    A part with ``tier`` above 0 is a compaction that replaces the earlier parts from version ``since`` onwards.
    """

    number: int
    is_full: bool
    batch: int | None
    tier: int
    since: int
    path: str


class Table:
    """A versioned table made up of its latest full snapshot and the parts appended since."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema = None,
        file_format: Format = PARQUET,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.file_format = file_format

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(self.versions())

    def versions(self, as_of: int | None = None) -> list[Version]:
        """Return the committed versions that make up the table, oldest first, optionally as of an earlier version."""
        active_versions = []
        for version in reversed(self._attempts()):
            if (as_of is None or version.number <= as_of) and self._is_complete(
                version
            ):
                active_versions.append(version)
                as_of = version.since - 1
                if version.is_full:
                    break
        return active_versions[::-1]

    def first_version(self) -> int:
        """Return the number of the first committed version."""
        return next(
            version.number for version in self._attempts() if self._is_complete(version)
        )

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the table with its declared schema."""
        return self._read_parts(self._required(as_of))

    def replace(self, rows: DataFrame) -> Table:
        """Replace the table's contents by writing ``rows`` as a new full snapshot."""
        self.file_format.write(rows, self._next_path("full"))
        return self

    def append(self, rows: DataFrame, batch: int | None = None) -> Table:
        """Append ``rows``. Idempotent per ``batch``, so a micro-batch replayed after a restart is written only once."""
        batch_attempts = (
            version for version in self._attempts() if version.batch == batch
        )
        if batch is None or not any(map(self._is_complete, batch_attempts)):
            self.file_format.write(rows, self._next_path("part", batch))
        self._compact(batch)
        return self

    def read_or_empty(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it has no committed version."""
        return (
            self.read()
            if self.exists()
            else self.spark.createDataFrame([], self.schema).limit(0)
        )

    def _compact(self, batch: int | None) -> None:
        """Merge the latest parts whenever their tier reaches the compaction threshold."""
        while True:
            active_versions = self.versions()
            parts = [
                version
                for version in active_versions
                if not version.is_full and version.tier == active_versions[-1].tier
            ]
            if len(parts) < max(COMPACT_AFTER.of(self.spark), 2):
                return
            self._merge(parts, batch)

    def _merge(self, parts: Sequence[Version], batch: int | None) -> None:
        # The compacted version keeps the batch id, so a replay is detected even without the older parts.
        path = f"{self._next_path('part', batch)}-tier{parts[0].tier + 1}-since{parts[0].since}"
        self.file_format.write(self._read_parts(parts), path)

    def _read_parts(self, parts: Sequence[Version]) -> DataFrame:
        return self.file_format.read(
            self.spark, [part.path for part in parts], self.schema
        )

    def _required(self, as_of: int | None) -> list[Version]:
        versions = self.versions(as_of)
        if not versions:
            raise MissingInputError(f"No complete output in {self.path}")
        return versions

    def _attempts(self) -> list[Version]:
        matches = (
            _VERSION_NAME_PATTERN.fullmatch(name)
            for name in filesystem.children(self.spark, self.path)
        )
        attempts = []
        for match in filter(None, matches):
            number, kind, batch, tier, since = match.groups()
            numeric_fields = batch and int(batch), int(tier or 0), int(since or number)
            attempts.append(
                Version(
                    int(number),
                    kind == "full",
                    *numeric_fields,
                    f"{self.path}/{match[0]}",
                )
            )
        return sorted(attempts, key=lambda version: version.number)

    def _is_complete(self, version: Version) -> bool:
        return filesystem.exists(self.spark, f"{version.path}/_SUCCESS")

    def _next_path(self, kind: str, batch: int | None = None) -> str:
        number = max((version.number for version in self._attempts()), default=0) + 1
        return f"{self.path}/{number:06d}-{kind}" + (
            "" if batch is None else f"-batch{batch}"
        )


class KeyedTable(Table):
    """A merge-on-read Parquet table that supports upserts: the latest write of a key replaces all of its rows.

    An upsert writes only the changed rows. Reads exclude the changed keys from the base snapshot with an
    anti join, so the bulk of the table is scanned but never sorted.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, key: Sequence[str]):
        super().__init__(spark, path, schema)
        self.key = list(key)

    def read(self, as_of: int | None = None) -> DataFrame:
        versions = self._required(as_of)
        base_df = (
            PARQUET.read(self.spark, versions[0].path, self.schema)
            if versions[0].is_full
            else None
        )
        parts = [version for version in versions if not version.is_full]
        if not parts:
            return base_df
        changes = reduce(DataFrame.union, map(self._read_part, parts))
        upserted_df = self._read_parts(parts).where("_deleted IS NULL").drop("_deleted")
        return (
            upserted_df
            if base_df is None
            else upserted_df.unionByName(base_df.join(changes, self.key, "left_anti"))
        )

    def upsert(
        self, rows: DataFrame, delete: DataFrame | None = None, batch: int | None = None
    ) -> KeyedTable:
        """Atomically upsert ``rows`` by key and delete the keys in ``delete`` that are not also in ``rows``."""
        if delete is not None:
            rows = rows.unionByName(
                delete.selectExpr(*self.key, "true AS _deleted"),
                allowMissingColumns=True,
            )
        return self.append(rows, batch)

    def _merge(self, parts: Sequence[Version], batch: int | None) -> None:
        """Compact the parts, or rewrite the whole table once the changes reach a quarter of the base size."""
        base_size, *delta_sizes = (
            filesystem.total_bytes(self.spark, version.path)
            for version in self.versions()
        )
        if sum(delta_sizes) < base_size / 4:
            super()._merge(parts, batch)
        else:
            PARQUET.write(self.read(), self._next_path("full", batch))

    def _read_parts(self, parts: Sequence[Version]) -> DataFrame:
        """Return the rows from the latest write of each key in these parts, including tombstones."""
        changes = reduce(DataFrame.union, map(self._read_part, parts))
        if len(parts) > 1:
            rank_sql = f"rank() OVER (PARTITION BY {', '.join(self.key)} ORDER BY _version DESC)"
            changes = changes.selectExpr("*", f"{rank_sql} AS _age").where("_age = 1")
        return changes.drop("_version", "_age")

    def _read_part(self, version: Version) -> DataFrame:
        df = PARQUET.read(self.spark, version.path, f"{self.schema}, _deleted boolean")
        return df.selectExpr("*", f"{version.number} AS _version")


class Outputs:
    """A job's output folder. Defaults to a new, unique folder under the shared folder."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = (
            str(path)
            if path
            else f"{get_shared_folder(spark)}/itemlens-{uuid.uuid4().hex}"
        )

    def table(
        self, name: str, schema: Schema = None, file_format: Format = PARQUET
    ) -> Table:
        """Return the output table ``name``."""
        return Table(self.spark, f"{self.path}/{name}", schema, file_format)

    def keyed_table(self, name: str, schema: str, *key: str) -> KeyedTable:
        """Return the output table ``name``, with support for upserts by ``key``."""
        return KeyedTable(self.spark, f"{self.path}/{name}", schema, key)

    def folder(self, name: str) -> Outputs:
        """Return a subfolder for the outputs of one pipeline stage."""
        return Outputs(self.spark, f"{self.path}/{name}")
