"""Tests for link and item table extraction, using the standard library's HTML parser as the reference."""

import csv
from collections import defaultdict
from itertools import pairwise
from pathlib import Path
from random import Random

import pytest

from itemlens.operators import links
from itemlens.plans import crawl
from itemlens.sources.inputs import SCHEMAS
from itemlens.streaming import pages as page_streams
from tests import brute_force
from tests.brute_force import BASE_URL
from tests.support import (
    assert_same_rows,
    timestamp_for_day,
    frame,
    make_item_page,
    to_sorted_rows,
    runs,
)


def fetched(spark, *pages):
    return frame(
        spark,
        [(i, f"page{i}", timestamp_for_day(0), html) for i, html in enumerate(pages)],
        SCHEMAS["category_pages"],
    )


def listed_items(data):
    sorted_links = sorted(data.rows("link_list"), key=lambda link: link["link_id"])
    return brute_force.extract_latest_items(
        data, [link["url"] for link in sorted_links]
    )


def all_links(data):
    fetches = brute_force.fetches(data.rows("index_pages")) + brute_force.fetches(
        data.rows("category_pages")
    )
    hrefs = {
        (fetch["url"], href.strip())
        for fetch in fetches
        for href, _ in fetch["page"].anchors
    }
    return {
        (url, BASE_URL + href) for url, href in hrefs if href.startswith("/wiki/")
    }, {f["url"] for f in fetches}


def read_csv_rows(table_path: Path) -> list[list[str]]:
    [part_file] = sorted(table_path.iterdir())[-1].glob("*.csv")
    return list(csv.reader(part_file.open(newline="", encoding="utf-8")))


@runs(crawl.page_wiki_links)
def test_extracts_wiki_links_from_every_page(result, data):
    edges, fetched_urls = all_links(data)
    assert_same_rows(
        result, [(page, link, link in fetched_urls) for page, link in edges]
    )


@runs(crawl.crawl_depth)
def test_computes_crawl_depth_from_start_page(result, data):
    edges, fetched_urls = all_links(data)
    depths, frontier = {}, {f"{BASE_URL}/wiki/Indice"}
    while frontier:
        depths |= dict.fromkeys(frontier, max(depths.values(), default=-1) + 1)
        frontier = {
            link for page, link in edges if page in frontier and link not in depths
        }
    assert_same_rows(
        result, [(url, depth, url in fetched_urls) for url, depth in depths.items()]
    )


@runs(crawl.category_link_coverage)
def test_reports_link_coverage_per_category(result, data):
    urls_by_category = {row["category"]: set() for row in data.rows("category_names")}
    for _, category, url in brute_force.category_links(data):
        urls_by_category[category].add(url)
    urls_with_html = {
        row["url"] for row in data.rows("category_pages") if row["html"] is not None
    }
    listed_urls = {row["url"] for row in data.rows("link_list")}
    assert_same_rows(
        result,
        [
            (name, len(urls), len(urls & urls_with_html), len(urls & listed_urls))
            for name, urls in urls_by_category.items()
        ],
    )


@runs(crawl.page_table_cells)
def test_extracts_table_cells_from_every_fetch(result, data):
    expected = [
        (fetch["fetch_id"], row_no, col_no, *cell)
        for fetch in brute_force.fetches(data.rows("category_pages"))
        for row_no, item in enumerate(fetch["page"].items, 1)
        for col_no, cell in enumerate(item.items(), 1)
    ]
    assert_same_rows(result, expected)


@runs(crawl.page_extraction_report)
def test_reports_extraction_status_per_fetch(result, data):
    pages = [
        (f["fetch_id"], f["url"], f["page"])
        for f in brute_force.fetches(data.rows("category_pages"))
    ]
    assert_same_rows(
        result,
        [
            (*key, p.status, len(p.headers), len(p.rows), p.widths[0], max(p.widths))
            for *key, p in pages
        ],
    )


@runs(crawl.page_schema_drift)
def test_detects_schema_drift(result, data):
    expected = [
        (
            url,
            new["fetch_id"],
            old["fetch_id"],
            name,
            "added" if name in new["page"].columns else "removed",
        )
        for url, valid_fetches in brute_force.valid_fetches_by_url(data).items()
        for old, new in pairwise(valid_fetches)
        for name in set(old["page"].columns) ^ set(new["page"].columns)
    ]
    assert_same_rows(result, expected)


@runs(crawl.recrawl_item_changes)
def test_detects_item_changes(result, data):
    def get_cells_by_item_name(fetch):
        named_items = [
            item for item in reversed(fetch["page"].items) if item.get("Nome")
        ]
        return {
            item["Nome"]: {cell for cell in item.items() if cell[1]}
            for item in named_items
        }

    expected = [
        (
            url,
            name,
            "added" if name not in old else "removed" if name not in new else "changed",
        )
        for url, valid_fetches in brute_force.valid_fetches_by_url(data).items()
        for old, new in pairwise(map(get_cells_by_item_name, valid_fetches[-2:]))
        for name in old | new
        if old.get(name) != new.get(name)
    ]
    assert_same_rows(result, expected)


@runs(page_streams.stream_collect_links)
def test_stream_aggregates_links_by_url(result, data):
    fetch_times = defaultdict(dict)
    for fetch, _, url in brute_force.category_links(data):
        fetch_times[url][fetch["fetch_id"]] = fetch["fetched_at"]
    assert_same_rows(
        result,
        [
            (url, min(times.values()), max(times.values()), len(times))
            for url, times in fetch_times.items()
        ],
    )


@runs(page_streams.stream_upsert_page_items)
def test_stream_upserts_items_from_latest_valid_fetch(result, data):
    expected = [
        (url, row_no, valid_fetches[-1]["fetch_id"], *brute_force.summarize_item(cells))
        for url, valid_fetches in brute_force.valid_fetches_by_url(data).items()
        for row_no, cells in enumerate(valid_fetches[-1]["page"].items, 1)
    ]
    assert_same_rows(result, expected)


def test_category_links_require_valid_anchor_and_exact_text(spark):
    # Synthetic, intentionally messy HTML.
    page = """<a href="/wiki/a">Botas</a> <A title='x > y' HREF = '/wiki/b'>\n <b>B</b>ot&#97;s&nbsp;</A>
        <a href=/wiki/c>Botas</a> <a href="/wiki/d%C3%A9?x=1&amp;y=2&copy=3#é">P&atilde;es &amp; Co</a>
        <a data-href="/wiki/no" title=' href="/wiki/no"' href="/wiki/it's">Botas</a> <a name="no">Botas</a>
        <a href="/wiki/no">botas</a> <a href="/wiki/no">Botas velhas</a> <a href=" /wiki/no">Botas</a>
        <a href="/w/no">Botas</a> <abbr href="/wiki/no">Botas</abbr> <!-- <a href="/wiki/no">Botas</a> -->
        <SCRIPT>'<a href="/wiki/no">Botas</a>'</script> <style><a href="/wiki/no">Botas</a></style>"""
    categories_df = frame(spark, [("Botas",), ("Pães & Co",)], "category string")
    result_df = links.extract_category_links(
        fetched(spark, page, None), categories_df
    ).select("url")
    paths = ["a", "b", "c", "d%C3%A9?x=1&y=2&copy=3#é", "it's"]
    assert to_sorted_rows(result_df) == [(f"{BASE_URL}/wiki/{path}",) for path in paths]


@pytest.fixture
def small_crawl(own_data):
    pages = [
        (
            1,
            "armour",
            timestamp_for_day(1),
            make_item_page(["Nome", "", "Arm"], [["Elmo", "", "3"], ['"A", B', ""]]),
        ),
        (
            2,
            "shields",
            timestamp_for_day(1),
            make_item_page(["nome", "Mod. de Defesa"], [["Broquel", "+1"]]),
        ),
        (
            3,
            "broken",
            timestamp_for_day(1),
            make_item_page(["Nome"], [["old but good"]]),
        ),
        (
            4,
            "broken",
            timestamp_for_day(1),
            make_item_page(["Nome"], [["new", "and ragged"]]),
        ),
    ]
    own_data.add("category_pages", pages + pages[:1])
    own_data.add(
        "link_list", enumerate(["armour", None, "broken", "shields", "dead", "armour"])
    )
    return own_data
