"""Jobs that publish and query persistent stores: items with their vectors, the term index and the item history."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from itemlens.catalogue import PublishedCatalogue
from itemlens.functions import vectors
from itemlens.operators import page_tables, text_search
from itemlens.operators.encoders import WordVectorEncoder
from itemlens.operators.links import DEFAULT_SITE, Site
from itemlens.operators.max_score import search_index
from itemlens.operators.page_history import VERSION_SCHEMA, build_item_versions
from itemlens.operators.requests import (
    IS_ITEM_REQUEST,
    with_item_details,
    deduplicate_requests,
    select_item_details,
)
from itemlens.operators.term_vectors import select_texts
from itemlens.operators.text_preparation import Lexicon
from itemlens.plans.refresh import merge_item_updates
from itemlens.plans.reporting import quarantine_rows
from itemlens.plans.vectors import build_catalogue_term_vectors
from itemlens.settings import STORED_VECTOR_WIDTH
from itemlens.sources.inputs import Inputs
from itemlens.sources.item_store import ItemStore
from itemlens.sources.tables import Outputs, Table
from itemlens.sources.term_index import TermIndex
from itemlens.staging import run_concurrently, spread, stage


def publish_item_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store items and vectors so that they join without a shuffle, and look up every requested name in the store."""
    inputs = Inputs(spark, data_dir)
    items_df = inputs.as_stored("prepared_items")
    embeddings_df = inputs.table("item_vectors")
    store = ItemStore.publish(items_df, embeddings_df, Outputs(spark, output_dir))
    norm_sql = f"if({vectors.is_valid_vector('embedding', STORED_VECTOR_WIDTH.of(spark))}, {vectors.length('embedding')}, NULL)"
    matches_df = store.look_up(inputs.table("user_requests").where(IS_ITEM_REQUEST))
    return matches_df.selectExpr(
        "phrase",
        "match_no",
        "item_id",
        "voc",
        "lvl",
        "url_origem",
        f"{norm_sql} AS vector_length",
    )


def recommend_from_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the item store and serve all dense-vector request types from it, using its index for name lookups."""
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    store = ItemStore.publish(
        inputs.as_stored("prepared_items"), inputs.table("item_vectors"), outputs
    )
    catalogue = PublishedCatalogue(store, WordVectorEncoder(inputs.table("lexicon")))
    results_df = catalogue.answer(inputs.table("user_requests"), outputs.path)
    return results_df.select(
        "request_id", "kind", "rank", "item_id", "nome", "similarity"
    )


def search_term_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save an inverted index of the catalogue, and run exact free-text search over the relevant posting lists."""
    inputs = Inputs(spark, data_dir)
    index_dir = Outputs(spark, output_dir).folder("term_index")
    items_df = inputs.table("prepared_items")
    return _answer_from_index(
        inputs,
        items_df,
        lambda: TermIndex.build(build_catalogue_term_vectors(inputs), index_dir),
    )


def refresh_term_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally sync a stored term index with the updated catalogue, and serve free-text requests from it.

    If no index exists, one is first built from the prepared items. The vocabulary stays fixed, and only items that
    were added, removed or had their text changed are written.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    index_dir = outputs.folder("term_index")
    current_items_df, index = run_concurrently(
        spark,
        lambda: merge_item_updates(spark, data_dir, outputs.path),
        lambda: (
            TermIndex(index_dir)
            if TermIndex.exists(index_dir)
            else TermIndex.build(build_catalogue_term_vectors(inputs), index_dir)
        ),
    )
    return _answer_from_index(
        inputs,
        current_items_df,
        lambda: index.revised(select_texts(current_items_df, "item_id", "lemmas")),
    )


def _answer_from_index(
    inputs: Inputs, items_df: DataFrame, make_index: Callable[[], TermIndex]
) -> DataFrame:
    requests = deduplicate_requests(inputs.table("user_requests"), "kind = 'query'")
    phrases = text_search.distinct_phrases(requests.frame)
    index, queries = run_concurrently(
        inputs.spark,
        make_index,
        lambda: stage(
            text_search.lemmatize_phrases(phrases, Lexicon(inputs.table("lexicon")))
        ),
    )
    hits_df = (
        search_index(index, queries.frame)
        .join(queries.select("id", "phrase").for_join(), "id")
        .drop("id")
    )
    results_df = text_search.answer_queries(
        requests, with_item_details(hits_df, select_item_details(items_df))
    )
    return results_df.select(
        "request_id", "rank", "item_id", "nome", "similarity", "url_origem"
    )


def item_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Build and save the item version history (SCD Type 2) from all category page fetches, for ``items_as_of``."""
    fetches_df = Inputs(spark, data_dir).table("category_pages")
    outputs = Outputs(spark, output_dir)
    deduplicated_df = spread(
        page_tables.each_fetch_once(fetches_df), "fetch_id", like=fetches_df
    )
    item_tables = stage(
        page_tables.item_tables(deduplicated_df, site).drop("headers", "widths")
    )
    skipped_df = item_tables.frame.where("status != 'ok'").selectExpr(
        "fetch_id", "url", "status AS reason"
    )
    versions_table, _ = run_concurrently(
        spark,
        lambda: _versions(outputs).replace(
            build_item_versions(item_tables.where("status = 'ok'"))
        ),
        lambda: quarantine_rows(
            outputs.table("skipped_fetches"),
            skipped_df,
            "fetches have no usable item table",
        ),
    )
    return versions_table.read().selectExpr(
        "* EXCEPT (cells)", "cells['Voc'] AS voc", "cells['Lvl'] AS lvl"
    )


def items_as_of(
    spark: SparkSession, history_dir: str, timestamp: datetime | str
) -> DataFrame:
    """Return the item versions valid at ``timestamp``, with all their cells, from the output of ``item_history``."""
    as_of = lit(timestamp).cast("timestamp")
    not_expired = col("valid_to").isNull() | (col("valid_to") > as_of)
    return (
        _versions(Outputs(spark, history_dir))
        .read()
        .where((col("valid_from") <= as_of) & not_expired)
    )


def _versions(outputs: Outputs) -> Table:
    return outputs.table("item_versions", VERSION_SCHEMA)
