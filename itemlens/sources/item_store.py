"""Persistent store for items and their vectors.

Both tables are bucketed and sorted by ``item_id``, so they join without a shuffle and an id lookup reads one
file of each. A name index holds ``nome, item_id`` sorted by name. Its per-file min/max names are stored
alongside it, and each file has Bloom filters, so a lookup skips data that cannot contain the name.

The manifest is written last and pins the version of every table, so an interrupted run leaves the store unchanged.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, expr, lit

from itemlens.errors import InvalidInputError
from itemlens.operators.joins import lookup_join
from itemlens.operators.ordering import sort_for_write, with_offsets
from itemlens.sources.bucketed import Bucketed
from itemlens.sources.formats import JSON, PARQUET, Format
from itemlens.sources.tables import Outputs, Table
from itemlens.staging import Staged, run_concurrently, stage

_MANIFEST_SCHEMA = (
    "buckets int, schemas map<string,string>, versions map<string,bigint>"
)
_NAME_INDEX_SCHEMA = "nome string, item_id bigint"
_FILE_RANGES_SCHEMA = "file string, first string, last string"

# Parquet does not write Bloom filters for dictionary-encoded columns.
_PARQUET_WITH_BLOOM_FILTERS = Format(
    "parquet",
    {
        "parquet.enable.dictionary": "false",
        "parquet.bloom.filter.enabled#nome": "true",
        "parquet.bloom.filter.adaptive.enabled": "true",
    },
)

_ITEMS_PER_BUCKET = 250_000

# Maximum number of names or ids to inline in an IN filter, which enables file skipping. Larger sets use a join.
_MOST_SPELT_OUT = 1_000


class ItemStore:
    """The latest store published in a folder. Raises ``MissingInputError`` if there is none."""

    def __init__(self, folder: Outputs):
        self.folder = folder
        self._manifest = folder.table("manifest", _MANIFEST_SCHEMA, JSON).read().first()
        layout = Bucketed("item_id", self._manifest.buckets)
        self.items, self.vectors = (
            folder.table(name, self._manifest.schemas[name], layout).read(
                self._manifest.versions[name]
            )
            for name in ("items", "vectors")
        )

    @classmethod
    def publish(
        cls,
        items: DataFrame,
        vectors: DataFrame,
        folder: Outputs,
        buckets: int | None = None,
    ) -> ItemStore:
        """Write all rows and columns of both tables, superseding any earlier store in the folder."""
        for label, df, required_columns in (
            ("catalogue", items, ("item_id", "nome")),
            ("vector table", vectors, ("item_id",)),
        ):
            if missing := set(required_columns) - {name.lower() for name in df.columns}:
                raise InvalidInputError(
                    f"The {label} has no {' or '.join(sorted(missing))} column: {df.columns}."
                )
        # Equal ids of different types would hash to different buckets.
        long_id = col("item_id").cast("bigint")
        table_dfs = {
            "items": items.withColumn("item_id", long_id),
            "vectors": vectors.withColumn("item_id", long_id),
        }
        names = stage(table_dfs["items"].selectExpr("string(nome) AS nome", "item_id"))
        default_buckets = min(
            max(names.tasks, names.rows // _ITEMS_PER_BUCKET), Bucketed.MOST_BUCKETS
        )
        layout = Bucketed("item_id", buckets or default_buckets)

        def write_table(name: str) -> Table:
            return folder.table(name, file_format=layout).replace(table_dfs[name])

        def write_name_index() -> Table:
            index = folder.table(
                "names", _NAME_INDEX_SCHEMA, _PARQUET_WITH_BLOOM_FILTERS
            )
            index_df = index.replace(
                sort_for_write(names.where("nome IS NOT NULL"), ["nome", "item_id"])
            ).read()
            ranges = index_df.groupBy(expr("_metadata.file_name")).agg(
                F.min("nome"), F.max("nome")
            )
            return folder.table("name_ranges").replace(
                ranges.toDF("file", "first", "last")
            )

        run_concurrently(
            folder.spark,
            lambda: write_table("items"),
            lambda: write_table("vectors"),
            write_name_index,
        )
        versions = {
            name: folder.table(name).versions()[-1].number
            for name in (*table_dfs, "names", "name_ranges")
        }
        schemas = {name: df.schema.toDDL() for name, df in table_dfs.items()}
        manifest = folder.spark.range(1, numPartitions=1).select(
            lit(layout.buckets), _map_literal(schemas), _map_literal(versions)
        )
        folder.table("manifest", file_format=JSON).replace(
            manifest.toDF("buckets", "schemas", "versions")
        )
        return cls(folder)

    def paired(self) -> DataFrame:
        """Left join items to their vectors without shuffling either table."""
        return self.items.join(self.vectors.hint("merge"), "item_id", "left")

    def named(self, name: str) -> DataFrame:
        """Return the items with exactly this name, with their vectors and a 1-based ``match_no`` ordered by id."""
        return self._matches(stage(self.index_entries([name])))

    def look_up(self, phrases: DataFrame) -> DataFrame:
        """Look up each distinct non-null ``phrase`` as in ``named``. Unmatched phrases get a row with ``match_no`` 0."""
        names, entries = self._entries_of(phrases)
        matched_df = self._matches(entries).selectExpr("string(nome) AS phrase", "*")
        unmatched_df = names.frame.join(
            entries.frame.select("nome").distinct(), "nome", "left_anti"
        ).toDF("phrase")
        return matched_df.unionByName(
            unmatched_df.selectExpr("phrase", "0L AS match_no"),
            allowMissingColumns=True,
        )

    def first_named(self, phrases: DataFrame) -> DataFrame:
        """Return the lowest-id item and its vector for each ``phrase`` matching a name. Other matches are not read."""
        _, entries = self._entries_of(phrases)
        min_ids = stage(
            entries.frame.groupBy("nome")
            .agg(expr("min(item_id) AS item_id"))
            .select("item_id")
        )
        return self._near(min_ids).join(min_ids.for_join(), "item_id", "left_semi")

    def index_entries(self, names: Sequence[str] | None) -> DataFrame:
        """Return ``nome, item_id`` for ``names``, pruning files by name range. Pass None for all entries."""
        files = self._files
        if names is not None:
            names = sorted(names)
            files = [
                file
                for file in files
                if bisect_left(names, file.first) < bisect_right(names, file.last)
            ]
        [version] = self.folder.table("names").versions(
            self._manifest.versions["names"]
        )
        entries = PARQUET.read(
            self.folder.spark,
            [f"{version.path}/{file.file}" for file in files],
            _NAME_INDEX_SCHEMA,
        )
        return entries if names is None else entries.where(col("nome").isin(names))

    @cached_property
    def _files(self) -> list[Row]:
        """The min/max name of each index file. Safe to collect, as ``sort_for_write`` bounds the file count."""
        return (
            self.folder.table("name_ranges", _FILE_RANGES_SCHEMA)
            .read(self._manifest.versions["name_ranges"])
            .collect()
        )

    def _entries_of(self, phrases: DataFrame) -> tuple[Staged, Staged]:
        """Return the distinct non-null phrases and their matching name index entries."""
        names = stage(
            phrases.selectExpr("phrase AS nome").where("nome IS NOT NULL").distinct()
        )
        if names.rows <= _MOST_SPELT_OUT:
            return names, stage(
                self.index_entries([name for (name,) in names.frame.collect()])
            )
        return names, stage(lookup_join(self.index_entries(None), names, ["nome"]))

    def _near(self, ids: Staged) -> DataFrame:
        """Return ``paired``, filtered on ``item_id`` for bucket pruning if there are few enough ids."""
        if ids.rows > _MOST_SPELT_OUT:
            return self.paired()
        return self.paired().where(
            col("item_id").isin(ids.frame.toArrow()["item_id"].to_pylist())
        )

    def _matches(self, entries: Staged) -> DataFrame:
        # Avoid skew: a window partitioned by name would send all items with a very common name to one task.
        offsets = with_offsets(entries, ["nome", "item_id"], "place").frame
        min_offsets = entries.derive(
            offsets.groupBy("nome").agg(expr("min(place) AS first"))
        )
        match_numbers = lookup_join(offsets, min_offsets, ["nome"]).selectExpr(
            "item_id", "place - first + 1 AS match_no"
        )
        matched_df = self._near(entries).join(
            entries.derive(match_numbers).for_join(), "item_id"
        )
        return matched_df.selectExpr("match_no", "* EXCEPT (match_no)")


def _map_literal(mapping: dict) -> Column:
    return create_map(
        *(lit(key_or_value) for entry in mapping.items() for key_or_value in entry)
    )
