"""Job input tables: one Parquet file or folder per table, all in one data folder."""

from pyspark.sql import DataFrame, SparkSession

from itemlens.functions import vectors
from itemlens.settings import BROADCAST_BYTES, STORED_VECTOR_WIDTH
from itemlens.sources import filesystem
from itemlens.sources.formats import PARQUET
from itemlens.staging import spread, stage

_FETCH_SCHEMA = "fetch_id bigint, url string, fetched_at timestamp, html string"
_ITEM_STATE_SCHEMA = (
    "url_origem string, nome string, voc string, lvl string, lemmas string"
)

# Tables not listed here, such as raw_items, have their schema inferred from their files.
SCHEMAS = {
    "index_pages": _FETCH_SCHEMA,
    "category_pages": _FETCH_SCHEMA,
    "category_names": "category string",
    "link_list": "link_id bigint, url string",
    "csv_exports": "file_id bigint, csv_text string",
    "prepared_items": f"item_id bigint, {_ITEM_STATE_SCHEMA}",
    "item_vectors": "item_id bigint, embedding array<float>",
    "item_updates": (
        f"update_id bigint, item_id bigint, changed_at timestamp, is_removed boolean, {_ITEM_STATE_SCHEMA}, "
        "embedding array<float>"
    ),
    "user_requests": (
        "request_id bigint, requested_at timestamp, kind string, phrase string, vector_method string, "
        "top_k int, lvl_tolerance int"
    ),
    "lexicon": "word string, is_stopword boolean, lemma string, word_vector array<float>",
    "suffix_rules": "suffix string, replacement string, min_stem int",
}


class Inputs:
    """Reader for the input tables in a data folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, name: str) -> str:
        """Return a table's path, or raise ``MissingInputError`` if it does not exist."""
        return filesystem.require_path(self.spark, f"{self.folder}/{name}.parquet")

    def table(self, name: str, spread_by: str | None = None) -> DataFrame:
        """Read a table. Set ``spread_by`` to a column to repartition small inputs before expensive per-row work."""
        df = PARQUET.read(self.spark, self.path(name), SCHEMAS.get(name))
        return spread(df, spread_by) if spread_by else df

    def as_stored(self, name: str) -> DataFrame:
        """Read a table with the schema inferred from its files instead of the declared one."""
        return PARQUET.read(self.spark, self.path(name), None)

    def stream(
        self,
        name: str,
        spread_by: str | None = None,
        files_per_batch: int | None = None,
    ) -> DataFrame:
        """Read a table as a streaming file source."""
        static_df = self.table(name)
        reader = self.spark.readStream.schema(static_df.schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file source rejects a path to a single file, but accepts a glob that matches it.
        stream_df = reader.parquet(
            f"{filesystem.escape_glob(self.folder)}/{{{name}.parquet}}"
        )
        return spread(stream_df, spread_by, like=static_df) if spread_by else stream_df

    def stored_vectors(self) -> DataFrame:
        """Return ``id, vector`` for every valid stored embedding, including those with no matching item."""
        return select_valid_vectors(self.table("item_vectors", spread_by="item_id"))

    def items(self, *columns: str) -> DataFrame:
        """Return ``id`` and the given columns for every item in the catalogue."""
        return self.table("prepared_items").selectExpr("item_id AS id", *columns)

    def item_vectors(self, *columns: str) -> DataFrame:
        """Return ``id, vector`` and the given catalogue columns for items with a valid stored embedding."""
        items = self.items(*columns)
        if columns or filesystem.get_file_sizes_if_small(
            items, BROADCAST_BYTES.of(self.spark)
        ):
            return self.stored_vectors().join(
                items, "id", "inner" if columns else "left_semi"
            )
        # Orphaned vectors are rare. Finding them shuffles only ids, which avoids shuffling the vectors.
        orphan_ids = stage(
            self.table("item_vectors")
            .selectExpr("item_id AS id")
            .join(items, "id", "left_anti")
        )
        return self.stored_vectors().join(orphan_ids.for_join(), "id", "left_anti")


def select_valid_vectors(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Select ``id, vector`` and ``extra_columns`` from the rows with a valid ``embedding``."""
    valid_df = df.where(
        vectors.is_valid_vector("embedding", STORED_VECTOR_WIDTH.of(df.sparkSession))
    )
    return valid_df.selectExpr("item_id AS id", "embedding AS vector", *extra_columns)
