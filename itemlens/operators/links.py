"""Link extraction from stored pages. A fetch is a row with ``fetch_id, url, fetched_at, html``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from itemlens.functions import html, text, urls
from itemlens.functions.sql import literal, once


@dataclass(frozen=True)
class Site:
    """Settings that identify a wiki's internal links and its item table."""

    base_url: str = "https://catalogo.example"
    link_prefix: str = "/wiki/"
    start_path: str = "/wiki/Indice"
    table_id: str = "tabelaDPL"

    @property
    def start_url(self) -> str:
        return self.base_url + self.start_path

    def is_internal(self, href: str) -> str:
        """Return a SQL predicate for whether an href points into the wiki."""
        return f"startswith({href}, {literal(self.link_prefix)})"

    def resolved(self, href: str) -> str:
        """Return SQL for the absolute URL of an internal href, preserving percent-encoding and fragments."""
        return (
            href
            if "://" in self.link_prefix
            else f"concat({literal(self.base_url)}, {href})"
        )


DEFAULT_SITE = Site()

# The reason a page's links cannot be resolved, or null if they can.
URL_REJECT_REASON = "CASE WHEN url IS NULL THEN 'no_url' WHEN NOT url RLIKE '^https?://' THEN 'not_http' END"


def extract_category_links(
    fetches: DataFrame, categories: DataFrame, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Return ``fetch_id, fetched_at, category, url`` for each internal anchor whose text is in ``categories``.

    The trimmed anchor text must match the category exactly; the href is not trimmed.
    """
    anchors = fetches.selectExpr(
        "fetch_id",
        "fetched_at",
        f"inline({html.anchors(html.strip_hidden_markup('html'))})",
    )
    stripped = anchors.selectExpr(
        "* EXCEPT (label)", f"{html.strip_tags('label')} AS label"
    )
    decoded = stripped.selectExpr(
        "*",
        once(
            category=text.strip_whitespace(html.decoded("label")),
            path=html.decoded("href"),
        ),
    )
    matched = decoded.where(site.is_internal("path")).join(
        categories, "category", "left_semi"
    )
    return matched.selectExpr(
        "fetch_id", "fetched_at", "category", f"{site.resolved('path')} AS url"
    )


def extract_page_links(fetches: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Return distinct ``page_url, link_url`` pairs for all internal anchors, regardless of anchor text."""
    raw_hrefs = fetches.selectExpr(
        "url AS page_url",
        f"explode({html.hrefs(html.strip_hidden_markup('html'))}) AS href",
    )
    paths = raw_hrefs.selectExpr(
        "page_url", once(path=text.strip_whitespace(html.decoded("href")))
    )
    internal = paths.where(site.is_internal("path"))
    return internal.selectExpr(
        "page_url", f"{site.resolved('path')} AS link_url"
    ).distinct()


def extract_page_hrefs(pages: DataFrame) -> DataFrame:
    """Return ``page_url, base_url, href`` for each anchor href, decoded and trimmed, on pages with an HTTP(S) URL.

    Relative hrefs resolve against ``base_url``: the URL in the page's ``base`` tag, or else the page URL.
    """
    visible_markup = pages.where(f"{URL_REJECT_REASON} IS NULL").selectExpr(
        "url AS page_url", once(markup=html.strip_hidden_markup("html"))
    )
    extracted = visible_markup.selectExpr(
        "page_url",
        once(written=html.extract_base_href("markup"), hrefs=html.hrefs("markup")),
    )
    clean_href_sql = text.strip_whitespace(html.decoded("written"))
    with_base_href = extracted.selectExpr(
        "page_url", "hrefs", once(tagged=clean_href_sql)
    )
    with_base_url = with_base_href.selectExpr(
        "page_url", "hrefs", once(base_url=urls.resolved("page_url", "tagged"))
    )
    anchors = with_base_url.selectExpr(
        "page_url", "base_url", "explode(array_distinct(hrefs)) AS written"
    )
    return anchors.selectExpr("page_url", "base_url", once(href=clean_href_sql))


def resolve_hrefs(hrefs: DataFrame) -> DataFrame:
    """Resolve ``extract_page_hrefs`` output to distinct ``page_url, href, link_url`` rows. Every href gets a result."""
    return hrefs.selectExpr(
        "page_url", "href", once(link_url=urls.resolved("base_url", "href"))
    ).distinct()


def link_coverage(
    links: DataFrame,
    categories: DataFrame,
    fetched_urls: DataFrame,
    listed_urls: DataFrame,
) -> DataFrame:
    """Count each category's distinct links, and how many appear in ``fetched_urls`` and in ``listed_urls``."""
    flagged = (
        links.select("category", "url")
        .distinct()
        .join(
            fetched_urls.selectExpr("url", "true AS is_fetched").distinct(),
            "url",
            "left",
        )
        .join(
            listed_urls.selectExpr("url", "true AS is_listed").distinct(), "url", "left"
        )
    )
    return (
        flagged.unionByName(categories, allowMissingColumns=True)
        .groupBy("category")
        .agg(
            expr("count(url) AS links"),
            expr("count(is_fetched) AS fetched_links"),
            expr("count(is_listed) AS listed_links"),
        )
    )
