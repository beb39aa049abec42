"""Streaming jobs that process page fetches."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from itemlens.operators import page_tables
from itemlens.operators.links import DEFAULT_SITE, Site, extract_category_links
from itemlens.operators.ordering import latest_per_key
from itemlens.operators.page_tables import FETCH_ORDER
from itemlens.operators.updates import superseding
from itemlens.sources.inputs import Inputs
from itemlens.sources.tables import KeyedTable, Outputs
from itemlens.staging import Staged, run_concurrently, stage
from itemlens.streaming.runner import AVAILABLE_NOW, Schedule, run_stream


def stream_collect_links(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schedule: Schedule = AVAILABLE_NOW,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Upsert category links from incoming index pages, with first/last seen timestamps and fetch counts."""
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    table = outputs.keyed_table(
        "links",
        "url string, first_seen timestamp, last_seen timestamp, fetches bigint",
        "url",
    )
    fetches = inputs.stream("index_pages", "fetch_id", schedule.files_per_batch)
    links = extract_category_links(
        fetches, inputs.table("category_names"), site
    ).dropDuplicates(["fetch_id", "url"])
    link_stats = links.groupBy("url").agg(
        expr("min(fetched_at) AS first_seen"),
        expr("max(fetched_at) AS last_seen"),
        expr("count(1) AS fetches"),
    )
    run_stream(
        link_stats,
        outputs,
        schedule,
        lambda batch, batch_id: table.upsert(batch.frame, batch=batch_id),
        "update",
    )
    return table.read_or_empty()


def stream_upsert_page_items(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schedule: Schedule = AVAILABLE_NOW,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Replace each page's items with those from its latest successful fetch, recording failed fetches separately."""
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    schema = "url string, fetched_at timestamp, fetch_id bigint, row_no int, cells map<string,string>"
    items = outputs.keyed_table("page_items", schema, "url")
    stream_page_updates(
        inputs,
        outputs,
        items,
        lambda df, batch_id: items.upsert(df, batch=batch_id),
        schedule,
        site,
    )
    return items.read_or_empty().selectExpr(
        "url AS url_origem", "row_no", "fetch_id", *page_tables.ITEM_SUMMARY
    )


def stream_page_updates(
    inputs: Inputs,
    outputs: Outputs,
    items: KeyedTable,
    apply_updates: Callable[[DataFrame, int], object],
    schedule: Schedule,
    site: Site,
) -> None:
    """For each micro-batch, call ``apply_updates`` with the table rows of pages newer than those in ``items``."""
    failures = outputs.keyed_table(
        "failed_fetches", "fetch_id bigint, url string, reason string", "fetch_id"
    )

    def update_pages(batch: Staged, batch_id: int) -> None:
        latest_fetches = stage(
            latest_per_key(batch.frame.where("status = 'ok'"), "url", FETCH_ORDER)
        )
        updated_pages = superseding(
            latest_fetches, items.read_or_empty(), "url", FETCH_ORDER
        )
        apply_updates(
            page_tables.table_rows(
                updated_pages, ["url", *FETCH_ORDER], latest_fetches
            ),
            batch_id,
        )

    def process_batch(batch: Staged, batch_id: int) -> None:
        failed = (
            batch.frame.where("status != 'ok'")
            .selectExpr("fetch_id", "url", "status AS reason")
            .distinct()
        )
        run_concurrently(
            inputs.spark,
            lambda: update_pages(batch, batch_id),
            lambda: failures.upsert(failed, batch=batch_id),
        )

    fetches = inputs.stream("category_pages", "fetch_id", schedule.files_per_batch)
    run_stream(
        page_tables.item_tables(fetches, site).drop("headers", "widths"),
        outputs,
        schedule,
        process_batch,
    )
