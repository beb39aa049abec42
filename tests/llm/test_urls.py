"""Test the Bloom filter cascade against exact set membership, and URL verdicts against brute-force rule matching."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import array

from itemlens.errors import InvalidInputError
from itemlens.llm import jobs, jobs_sql, urls
from itemlens.llm.bloom import Cascade, digest
from itemlens.llm.urls import drop_blocked, evaluate_url_rules
from tests.llm.corpora import row_counts, add_conflicting_columns
from tests.support import assert_same_rows, frame, get_executed_plan, runs

RULES = [
    *jobs.URL_RULES,
    ("Bad.example.net", None, "block"),
    ("good.bad.example.net", "", "allow"),
    ("bad.example.org", "", "block"),
    ("example.com", "/en/", "allow"),
    ("example.com", "/en/", "block"),
    (None, "/", "block"),
]


def reference_verdict(url: str | None, rule_rows=RULES) -> tuple:
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = host.encode().lower().decode()
    rules = [
        (rule_host.lower(), prefix or "", verdict)
        for rule_host, prefix, verdict in rule_rows
        if rule_host
    ]
    matching_rules = [
        rule
        for rule in rules
        if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
    ]
    best_match = max(
        matching_rules,
        key=lambda r: (r[1] != "", len(r[0] + r[1]), len(r[0]), r[2]),
        default=(None, None, "allow"),
    )
    return host, path, *best_match


def pages(spark, rows):
    return add_conflicting_columns(frame(spark, rows, "page_id bigint, url string"))


def rules(spark, rows=RULES):
    return frame(spark, rows, "host string, path string, verdict string")


def test_cascade_is_exact_despite_per_level_false_positives(spark):
    universe_df = (
        spark.range(60_000)
        .selectExpr("id % 30000 AS id")
        .selectExpr("id", f"{digest('id')} AS digest")
    )
    cascade = Cascade.build(universe_df.where("id % 10 = 0"), universe_df)
    first_level = Cascade(cascade.levels[:1])
    accepted_df, first_level_df = (
        universe_df.where(bloom.contains(array("digest"))[0])
        for bloom in (cascade, first_level)
    )
    assert len(cascade.levels) >= 3 and first_level_df.count() > 6_000
    assert row_counts(accepted_df, "id") == {
        (member_id,): 2 for member_id in range(0, 30_000, 10)
    }


def test_verdicts_match_brute_force(spark):
    rng = random.Random(0)
    url_parts = (
        ["http://", "HTTPS://", "://", "", "x?y=ftp://"],
        ["", "www.", "BAD.", "good.bad.", "notbad.", "É.", "a." * 500],
        [
            "example.org",
            "example.com",
            "example.net",
            "notexample.org",
            "org",
            "example.org:80",
            "example.org.",
            "",
        ],
        [
            "",
            "/",
            "/es/",
            "/es",
            "/ES/1",
            "/en/1",
            "/en/19",
            "/en/2",
            "/fr/x",
            "/de/é\n",
            "/" + "x" * 5000,
        ],
        ["", "?u=http://example.org/es/", "#/de/"],
    )
    rows = [
        *((n, "".join(map(rng.choice, url_parts))) for n in range(3000)),
        (1, None),
        (None, ""),
        (None, ""),
    ]
    assert row_counts(evaluate_url_rules(pages(spark, rows), rules(spark))) == Counter(
        (n, *reference_verdict(url)) for n, url in rows
    )

    allowed_df = drop_blocked(pages(spark, rows), rules(spark))
    assert allowed_df.dtypes == pages(spark, rows).dtypes and not re.search(
        "Join|Exchange", get_executed_plan(allowed_df)
    )
    assert row_counts(allowed_df, "page_id", "url") == Counter(
        row for row in rows if reference_verdict(row[1])[-1] == "allow"
    )


def test_lookup_key_count_is_bounded_by_url_length_for_large_varied_rule_set(
    spark, monkeypatch
):
    rng = random.Random(0)
    keyed_dfs = []
    original_rule_keys = urls.rule_keys

    def make_host_and_path(
        site: int, num_subdomains: int, path_length: int
    ) -> tuple[str, str]:
        return "w." * num_subdomains + f"site{site}.example", ("/ab" * 40)[:path_length]

    rules_by_site = [
        [
            (
                *make_host_and_path(site, rng.randrange(5), rng.randrange(100)),
                rng.choice(urls.VERDICTS),
            )
            for _ in range(5)
        ]
        for site in range(20_000)
    ]
    sites = [rng.randrange(40_000) for _ in range(3_000)]
    rows = [
        (
            site,
            "http://"
            + "".join(make_host_and_path(site, rng.randrange(7), rng.randrange(60))),
        )
        for site in sites
    ]
    monkeypatch.setattr(
        urls,
        "rule_keys",
        lambda *args: keyed_dfs.append(original_rule_keys(*args)) or keyed_dfs[0],
    )
    verdicts_df = evaluate_url_rules(
        pages(spark, rows),
        rules(spark, [rule for site_rules in rules_by_site for rule in site_rules]),
    )
    assert row_counts(verdicts_df) == Counter(
        (site, *reference_verdict(url, sum(rules_by_site[site : site + 1], [])))
        for site, url in rows
    )
    assert (
        keyed_dfs[0]
        .where("size(keys) > if(row.page_id < 20000, 5 * (length(path) + 1), 0)")
        .isEmpty()
    )


def test_job_reads_blocklist_from_data_folder(spark, own_data):
    page_urls = ["http://www.bad.com/", "http://bad.com/fr/", "http://notbad.com/"]
    own_data.add("pages", enumerate(page_urls), "page_id bigint, url string")
    own_data.add("blocked_sites", [("Bad.com",)], "host string")
    result = row_counts(
        jobs.url_verdicts(spark, own_data.folder), "page_id", "verdict", "listed_site"
    )
    assert set(result) == {
        (0, "block", "bad.com"),
        (1, "allow", None),
        (2, "allow", None),
    }


def test_empty_inputs_and_invalid_rules(spark):
    single_page_df = pages(spark, [(1, "http://a.org/")])
    assert evaluate_url_rules(pages(spark, []), rules(spark)).isEmpty()
    assert row_counts(
        evaluate_url_rules(single_page_df, rules(spark, []), default="block")
    ) == {(1, "a.org", "/", None, None, "block"): 1}
    with pytest.raises(InvalidInputError):
        evaluate_url_rules(single_page_df, rules(spark, [("a.org", "/", "deny")]))


@runs(jobs.url_verdicts)
def test_job(result, sql):
    assert_same_rows(result, sql(jobs_sql.URL_VERDICTS))
