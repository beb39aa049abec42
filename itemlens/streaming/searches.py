"""Incrementally update saved search results as pages are refetched."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from itemlens.conventions import TOP_K
from itemlens.functions import text, vectors
from itemlens.functions.sql import once
from itemlens.operators import text_search
from itemlens.operators.encoders import WordVectorEncoder
from itemlens.operators.joins import lookup_join
from itemlens.operators.links import DEFAULT_SITE, Site
from itemlens.operators.ordering import with_offsets
from itemlens.operators.page_tables import FETCH_ORDER
from itemlens.operators.requests import SearchCatalogue
from itemlens.operators.search import DENSE
from itemlens.operators.text_preparation import Lexicon
from itemlens.settings import TILE_ROWS
from itemlens.sources.inputs import SCHEMAS, Inputs
from itemlens.sources.tables import Outputs
from itemlens.staging import Staged, stage
from itemlens.streaming.pages import stream_page_updates
from itemlens.streaming.runner import AVAILABLE_NOW, Schedule

_ITEMS_SCHEMA = "url string, fetched_at timestamp, fetch_id bigint, row_no int, nome string, lemmas string, vector array<double>"
_HITS_SCHEMA = "phrase string, rank int, url_origem string, row_no int, fetch_id bigint, nome string, similarity double"
_HIT_COLUMNS = [column.split()[0] for column in _HITS_SCHEMA.split(", ")]

# Stored hits are a prefix of a query's full ranking, up to this length. ``has_more`` means it may be truncated.
_MAX_STORED_HITS = 4 * TOP_K
_RANK_ORDER = f"{vectors.ranking_key('similarity')} DESC, url_origem DESC, row_no DESC"


def stream_pages_to_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schedule: Schedule = AVAILABLE_NOW,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Maintain the top five items for each saved query as pages are refetched.

    Each batch preprocesses and encodes only the changed pages, and scores existing queries against the new items
    only. Each hit list keeps a buffer of extra hits beyond the top five. The full item table is searched only when
    a query is new or its buffer is exhausted.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    items = outputs.keyed_table("page_items", _ITEMS_SCHEMA, "url")
    hits = outputs.keyed_table("hits", f"{_HITS_SCHEMA}, has_more boolean", "phrase")
    encoder = WordVectorEncoder(inputs.table("lexicon"))
    lemmatizer = Lexicon(
        inputs.table("lexicon"),
        spark.createDataFrame([], SCHEMAS["suffix_rules"]).limit(0),
    )
    phrases = text_search.distinct_phrases(
        inputs.table("user_requests").selectExpr("*", f"{_MAX_STORED_HITS} AS wanted")
    )
    queries = text_search.build_dense_queries(phrases, encoder)

    def apply_updates(updates: DataFrame, batch_id: int) -> None:
        texts = updates.selectExpr(
            *(
                "url",
                *FETCH_ORDER,
                "row_no",
                "cells['Nome'] AS nome",
                "concat_ws(':', fetch_id, row_no) AS id",
            ),
            once(texto_unificado=text.unified("map_values(cells)")),
        )
        prepared = lemmatizer.prepare(texts, ["id"]).selectExpr(
            *texts.columns[:-1], "lemmas", "lemmas AS text"
        )
        new_items = stage(encoder.encode(prepared).drop("id", "known_words"))
        changed_urls = stage(new_items.frame.select("url").distinct())
        stored_hits = hits.read_or_empty()
        candidates = _best_items(
            queries.frame.join(stored_hits, "phrase", "left_semi"), new_items.frame
        )
        merged_hits = stage(
            _merge_hit_lists(stored_hits, changed_urls, candidates)
        ).frame
        full_scan_queries = queries.frame.join(
            merged_hits.where("rank = 1"), "phrase", "left_anti"
        )
        all_items = (
            items.read_or_empty()
            .join(changed_urls.for_join(), "url", "left_anti")
            .unionByName(new_items.frame)
        )
        has_more = (
            f"max(rank) OVER (PARTITION BY phrase) = {_MAX_STORED_HITS} AS has_more"
        )
        # Write hits first: once the items are stored, a replay of this batch no longer sees their pages as changed.
        hits.upsert(
            merged_hits.union(
                _best_items(full_scan_queries, all_items).selectExpr("*", has_more)
            ),
            batch=batch_id,
        )
        items.upsert(new_items.frame, batch=batch_id)

    stream_page_updates(inputs, outputs, items, apply_updates, schedule, site)
    return hits.read_or_empty().where(f"rank <= {TOP_K}").select(_HIT_COLUMNS)


def _merge_hit_lists(
    stored_hits: DataFrame, changed_urls: Staged, offers: DataFrame
) -> DataFrame:
    """Drop hits from ``changed_urls``, merge in the candidates in ``offers`` and omit truncated lists left too short.

    The ranking past a truncated list's last stored hit is unknown, so candidates must rank at least as high as it.
    """
    flagged = lookup_join(
        stored_hits,
        changed_urls.select("url AS url_origem", "true AS is_gone"),
        ["url_origem"],
        "left",
    )
    combined = flagged.selectExpr("*", "true AS is_old").unionByName(
        offers, allowMissingColumns=True
    )
    over_phrase = "OVER (PARTITION BY phrase)"
    rank_window = f"PARTITION BY phrase ORDER BY {_RANK_ORDER}, is_old"
    annotated = combined.selectExpr(
        "* EXCEPT (has_more)",
        f"coalesce(max(has_more) {over_phrase}, true) AS has_more",
        f"count(is_old) OVER ({rank_window} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) > 0 AS is_certain",
    )
    reranked = annotated.where(
        "is_gone IS NULL AND (is_certain OR NOT has_more)"
    ).selectExpr(
        "* EXCEPT (rank)",
        f"row_number() OVER ({rank_window}) AS rank",
        f"count(1) {over_phrase} AS length",
    )
    top_hits = reranked.where(
        f"rank <= {_MAX_STORED_HITS} AND (length >= {TOP_K} OR NOT has_more)"
    )
    return top_hits.selectExpr(
        *_HIT_COLUMNS, f"has_more OR length >= {_MAX_STORED_HITS} AS has_more"
    )


def _best_items(queries: DataFrame, items: DataFrame) -> DataFrame:
    """Return each query's top hits among ``items``, breaking ties by descending URL and row number."""
    staged_queries = stage(queries, longest="max(k)")
    if not staged_queries.rows:
        return queries.sparkSession.createDataFrame([], _HITS_SCHEMA).limit(0)
    with_ids = _add_ordered_ids(items)
    catalogue = SearchCatalogue(
        with_ids.select("id", *_HIT_COLUMNS[2:-1]),
        with_ids.select("id", "vector"),
        DENSE,
    )
    return text_search.search_phrases(staged_queries, catalogue).frame.select(
        _HIT_COLUMNS
    )


def _add_ordered_ids(items: DataFrame) -> DataFrame:
    """Add an ``id`` ordered by URL and row number. If a shuffle is needed, each partition holds about one tile."""
    page_sizes = items.groupBy("url").agg(
        expr("max(row_no) AS rows"), expr("count(1) AS count")
    )
    pages = stage(page_sizes, items="sum(count)")
    offsets = stage(
        with_offsets(pages, ["url"], "first", "rows").frame.select("url", "first")
    )
    if not offsets.is_small:
        items = items.repartition(
            math.ceil(pages.totals["items"] / TILE_ROWS.of(pages.spark)), "url"
        )
    joined = lookup_join(items, offsets, ["url"], counts=pages.frame)
    return joined.selectExpr("first + row_no AS id", "url AS url_origem", "*")
