"""Reports on the stored crawl: link coverage, table extraction and changes between fetches."""

from pyspark.sql import DataFrame, SparkSession

from itemlens.operators import links, page_tables
from itemlens.operators.graphs import compute_hop_distances
from itemlens.operators.joins import lookup_join
from itemlens.operators.links import DEFAULT_SITE, Site
from itemlens.plans.reporting import quarantine_rows
from itemlens.sources.inputs import Inputs
from itemlens.sources.tables import Outputs
from itemlens.staging import spread, stage


def _all_fetches(inputs: Inputs) -> DataFrame:
    return inputs.table("index_pages").union(inputs.table("category_pages"))


def _fetched_urls(fetches_df: DataFrame, url_alias: str) -> DataFrame:
    return fetches_df.selectExpr(f"url AS {url_alias}", "true AS is_fetched").distinct()


def _extract_all_item_tables(inputs: Inputs, site: Site) -> DataFrame:
    fetches_df = inputs.table("category_pages")
    return page_tables.item_tables(
        spread(page_tables.each_fetch_once(fetches_df), "fetch_id", like=fetches_df),
        site,
    )


def page_wiki_links(
    spark: SparkSession, data_dir: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """List the internal links of every stored page, and whether each target was ever fetched."""
    fetches_df = _all_fetches(Inputs(spark, data_dir))
    links_df = links.extract_page_links(spread(fetches_df, "fetch_id"), site)
    flagged_df = lookup_join(
        links_df,
        stage(_fetched_urls(fetches_df, "link_url")),
        ["link_url"],
        "left",
        costly=True,
    )
    return flagged_df.selectExpr(
        "page_url", "link_url", "is_fetched IS NOT NULL AS is_fetched"
    )


def report_unusable_urls(pages_df: DataFrame, outputs: Outputs) -> None:
    """Quarantine pages whose ``url`` is not a valid base URL for resolving links, omitting their HTML."""
    validated_df = pages_df.selectExpr(
        "* EXCEPT (html)", f"{links.URL_REJECT_REASON} AS reason"
    )
    quarantine_rows(
        outputs.table("pages_without_url"),
        validated_df.where("reason IS NOT NULL"),
        "pages have no usable url",
    )


def absolute_page_links(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resolve the links on all stored pages to absolute URLs, handling relative paths and ``base`` tags."""
    fetches_df = _all_fetches(Inputs(spark, data_dir))
    report_unusable_urls(fetches_df, Outputs(spark, output_dir))
    return links.resolve_hrefs(links.extract_page_hrefs(spread(fetches_df, "fetch_id")))


def crawl_depth(
    spark: SparkSession, data_dir: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Compute the depth of every URL reachable from the start page. Unfetched URLs form the crawl frontier."""
    fetches_df = _all_fetches(Inputs(spark, data_dir))
    edges = stage(
        links.extract_page_links(spread(fetches_df, "fetch_id"), site).toDF(
            "source", "target"
        )
    )
    reachable_df = compute_hop_distances(edges, site.start_url).join(
        _fetched_urls(fetches_df, "node"), "node", "left"
    )
    return reachable_df.selectExpr(
        "node AS url", "depth", "is_fetched IS NOT NULL AS is_fetched"
    )


def category_link_coverage(
    spark: SparkSession, data_dir: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Count each category's links, and how many were fetched or appear in the link list."""
    inputs = Inputs(spark, data_dir)
    categories_df = inputs.table("category_names")
    links_df = links.extract_category_links(
        inputs.table("index_pages", spread_by="fetch_id"), categories_df, site
    )
    fetched_df = inputs.table("category_pages").where("html IS NOT NULL")
    return links.link_coverage(
        links_df, categories_df, fetched_df, inputs.table("link_list")
    )


def page_table_cells(
    spark: SparkSession, data_dir: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Extract all cells from each fetch's item table, including the ragged tables dropped during ingestion."""
    rows_df = page_tables.table_rows(
        _extract_all_item_tables(Inputs(spark, data_dir), site), ["fetch_id"]
    )
    cells_df = rows_df.selectExpr(
        "fetch_id", "row_no", "posexplode(cells) AS (position, column_name, cell_text)"
    )
    return cells_df.selectExpr(
        "fetch_id", "row_no", "position + 1 AS col_no", "column_name", "cell_text"
    )


def extract_nested_rows(
    pages_df: DataFrame, outputs: Outputs, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Extract item table rows at any nesting depth from ``html`` and save them with the page's other columns.

    Pages without a valid table are also quarantined with a rejection reason.
    """
    extracted_df = page_tables.nested_rows(pages_df, site)
    rows_df = (
        outputs.table("nested_rows", extracted_df.schema).replace(extracted_df).read()
    )
    invalid_df = rows_df.where("status != 'ok'").select(
        *pages_df.drop("html").columns, rows_df.status.alias("reason")
    )
    quarantine_rows(
        outputs.table("pages_without_table"),
        invalid_df,
        "pages have no usable item table",
    )
    return rows_df


def page_extraction_report(
    spark: SparkSession, data_dir: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Report whether each fetch's item table is accepted, with the reason for any rejection."""
    fetches_df = Inputs(spark, data_dir).table("category_pages", spread_by="fetch_id")
    return page_tables.table_shapes(
        page_tables.item_tables(fetches_df, site)
    ).distinct()


def page_schema_drift(
    spark: SparkSession, data_dir: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Find the columns added or removed between consecutive successful fetches of each page."""
    fetches_df = Inputs(spark, data_dir).table("category_pages", spread_by="fetch_id")
    return page_tables.schema_drift(page_tables.item_tables(fetches_df, site))


def recrawl_item_changes(
    spark: SparkSession, data_dir: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Find the items added, removed or changed between the last two successful fetches of each page."""
    return page_tables.item_changes(
        _extract_all_item_tables(Inputs(spark, data_dir), site)
    )
