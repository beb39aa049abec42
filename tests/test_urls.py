"""Test link resolution against the RFC 3986 examples and the standard library."""

from itertools import product
from urllib.parse import urljoin

from itemlens.functions import urls
from itemlens.operators import links
from itemlens.plans import crawl
from itemlens.sources.tables import Outputs
from tests import brute_force
from tests.support import timestamp_for_day, frame, to_sorted_rows, runs

# Examples from section 5.4 of RFC 3986, all against the base http://a/b/c/d;p?q.
RFC_EXAMPLES = {
    "g:h": "g:h",
    "//g": "http://g",
    "?y": "http://a/b/c/d;p?y",
    "#s": "http://a/b/c/d;p?q#s",
    "g;x?y#s": "http://a/b/c/g;x?y#s",
    "": "http://a/b/c/d;p?q",
    ".": "http://a/b/c/",
    "../..": "http://a/",
    "../../../../g": "http://a/g",
    "/./g": "http://a/g",
    "..g": "http://a/b/c/..g",
    "./g/.": "http://a/b/c/g/",
    "g;x=1/../y": "http://a/b/c/y",
    "g?y/../x": "http://a/b/c/g?y/../x",
    "g#s/../x": "http://a/b/c/g#s/../x",
    "http:g": "http://a/b/c/g",
}


def resolved(spark, pairs) -> list[str]:
    hrefs_df = frame(
        spark,
        ((n, *pair) for n, pair in enumerate(pairs)),
        "n int, url string, href string",
    )
    return [
        link
        for _, link in to_sorted_rows(
            hrefs_df.selectExpr("n", f"{urls.resolved('url', 'href')} AS link")
        )
    ]


def test_resolves_rfc_3986_examples_and_edge_cases(spark):
    edge_cases = {
        "g//../h?": "http://a/b/c/g/h?",
        "//É/./%7e/..#": "http://É/#",
        "x:../a/../b": "x:/b",
        "//[": "http://[",
    }
    examples = (
        RFC_EXAMPLES | edge_cases | {"x/" * 30_000 + "../" * 30_000: "http://a/b/c/"}
    )
    assert resolved(spark, (("http://a/b/c/d;p?q", href) for href in examples)) == list(
        examples.values()
    )


def test_very_long_paths_preserve_segment_order(spark):
    hrefs = [
        "".join(f"{n}/x/../" for n in range(200_000)),
        "".join(f"{n}/" for n in range(5_000)) + "../" * 1_700,
    ]
    pairs = [("https://h/a/b", href) for href in hrefs]
    assert resolved(spark, pairs) == [urljoin(*pair) for pair in pairs]


def test_short_reference_resolution_matches_urljoin(spark):
    base_urls = [
        "https://Host.example",
        "https://h/",
        "http://u@h:80/a/b?q=/x#f",
        "https://h/a/b/",
        "https://h?q",
    ]
    paths = [
        "/".join(segments)
        for depth in (1, 2, 3)
        for segments in product([".", "..", "Ç%20", "...", "1:b"], repeat=depth)
    ]
    hrefs = [
        prefix + path + suffix
        for prefix in ("", "/")
        for path in paths
        for suffix in ("", "/", "?../a", "#./b")
    ]
    pairs = list(
        product(
            base_urls,
            [*hrefs, "?z", "#z", "//other/x", "mailto:a@b", "https://x/y?z#w"],
        )
    )
    assert resolved(spark, pairs) == [urljoin(*pair) for pair in pairs]


def test_links_resolve_against_first_base_tag_with_href(spark):
    base_tags = "<!-- <base href='/no/'> --><base target=x><BASE HREF=' ../b&amp;c/ '><base href='/later/'>"
    anchors = "<a href=' x '></a><a href=x></a><A HREF=''></A><a data-href=y></a><script><a href=z></script>"
    pages = [("https://h/a/p#top", anchors + base_tags), ("https://h/q#top", anchors)]
    pages += [("https://h/", None), ("h/", anchors)]
    links_df = links.resolve_hrefs(
        links.extract_page_hrefs(frame(spark, pages * 2, "url string, html string"))
    )
    assert [link for *_, link in to_sorted_rows(links_df)] == [
        "https://h/b&c/",
        "https://h/b&c/x",
        "https://h/q",
        "https://h/x",
    ]


def test_pages_without_a_usable_url_are_reported(spark, own_data, tmp_path):
    own_data.add(
        "index_pages",
        [
            (1, None, timestamp_for_day(0), "<a href=x>"),
            (2, "http://h", timestamp_for_day(0), "<a href=x>"),
        ],
    )
    own_data.add(
        "category_pages", [(3, "ftp://h/", timestamp_for_day(0), "<a href=x>")]
    )
    assert to_sorted_rows(
        crawl.absolute_page_links(spark, own_data.folder, tmp_path)
    ) == [("http://h", "x", "http://h/x")]
    rejected_df = (
        Outputs(spark, tmp_path)
        .table("pages_without_url")
        .read()
        .select("fetch_id", "reason")
    )
    assert to_sorted_rows(rejected_df) == [(1, "no_url"), (3, "not_http")]


@runs(crawl.absolute_page_links)
def test_absolute_page_links_matches_brute_force(result, data):
    all_fetches = brute_force.fetches(data.rows("index_pages")) + brute_force.fetches(
        data.rows("category_pages")
    )
    hrefs = {
        (fetch["url"], href.strip())
        for fetch in all_fetches
        for href, _ in fetch["page"].anchors
    }
    assert to_sorted_rows(result) == sorted(
        (url, href, urljoin(url.partition("#")[0], href)) for url, href in hrefs
    )
