"""Tests for tables nested in the item table, using a stack-based parser as the reference."""

from random import Random
from itemlens.plans.crawl import extract_nested_rows
from itemlens.sources.tables import Outputs
from tests.support import frame, make_item_page, to_sorted_rows

INNER_TABLE_HTML = "<table><tr><th>h</th></tr><tr><td>x</td><td>y</td></tr></table>"


def pages(spark, *html):
    return frame(spark, enumerate(html), "fetch_id bigint, html string")


def random_table(rng: Random, depth: int, attributes: str = "") -> str:
    fragments = [
        " ",
        "a",
        "É",
        "&amp;",
        "<br>",
        "<b>b</b>",
        "<!-- </table> -->",
        "<tablet>",
        " < ",
        "<i title='>'></i>",
    ]

    def make_cell() -> str:
        tag = rng.choice(["td", "td", "TD", "th"])
        parts = rng.choices(fragments, k=rng.randrange(4))
        while depth and rng.random() < 0.3:
            parts.insert(rng.randrange(len(parts) + 1), random_table(rng, depth - 1))
        return f"<{tag}>{''.join(parts)}</{tag}>"

    widths = [rng.randrange(4) for _ in range(rng.randrange(4))]
    rows = [
        f"<tr class='r'>{''.join(make_cell() for _ in range(width))}</tr>"
        for width in widths
    ]
    return f"<{rng.choice(['table', 'TABLE'])}{attributes}><tbody>{' '.join(rows)}</tbody></table >"


def test_invalid_pages_are_quarantined_with_reason(spark, tmp_path):
    html = [
        make_item_page([], [["a"]]),
        None,
        '<table id="tabelaDPL"><tr><td>a</table',
        make_item_page(["Nome"], []),
    ]
    outputs = Outputs(spark, tmp_path)
    assert extract_nested_rows(pages(spark, *html), outputs).count() == 4
    assert to_sorted_rows(outputs.table("pages_without_table").read()) == [
        (1, "no_table"),
        (2, "unclosed"),
        (3, "no_rows"),
    ]
