"""Exact URL allowlist and blocklist filtering without joining pages to rules.

Three Bloom filter cascades are probed in sequence, each exact for every key the input pages can produce.
The first identifies which of a URL's host suffixes have rules. For those suffixes only, the second checks
the path prefixes, and the third determines whether the best matching rule blocks. The number of keys per URL
is therefore bounded by the URL's length, however varied the rules are. Pages are evaluated without a shuffle,
so a heavily skewed host is not a bottleneck.
"""

import string

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr

from itemlens.errors import InvalidInputError
from itemlens.functions.sql import literal, literals, once, quoted
from itemlens.llm.bloom import Cascade, digest
from itemlens.llm.rows import packed, text_or_empty
from itemlens.staging import Staged, run_concurrently, stage

VERDICTS = ("allow", "block")

_HOST_AND_PATH = literal(r"://([^/?#]*)([^?#]*)")


def evaluate_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Return ``page_id, host, path, rule_host, rule_path, verdict`` for every input row, regardless of its id.

    The host follows the first ``://``, with A-Z lowercased; the path follows the host up to ``?`` or
    ``#``. Both are empty if the URL is null or has no ``://``.

    ``rules`` has columns ``host, path, verdict``. A rule matches its host and all subdomains if its path is a
    prefix of the URL's path. The longest rule (host plus path) takes precedence, with ties going to the longer
    host. Rules without a path are site-wide and apply only if no rule with a path matches. If no rule matches,
    the verdict is ``default``. For otherwise identical rules, block overrides allow. Rules without a host are ignored.

    Long URLs are not truncated, and duplicate rows are preserved. Empty ``pages`` returns no rows, and with
    empty ``rules`` every verdict is ``default``. Other columns are ignored regardless of their names.
    """
    verdicts_df = _match_rules(pages, rules, default, url_col)
    return verdicts_df.selectExpr(f"row.{quoted(id_col)} AS page_id", "* EXCEPT (row)")


def drop_blocked(
    pages: DataFrame, rules: DataFrame, default: str = "allow", url_col: str = "url"
) -> DataFrame:
    """Return the rows allowed by ``evaluate_url_rules``, preserving all columns regardless of their names."""
    return (
        _match_rules(pages, rules, default, url_col)
        .where("verdict = 'allow'")
        .select("row.*")
    )


def _match_rules(
    pages: DataFrame, rules: DataFrame, default: str, url_col: str
) -> DataFrame:
    normalized_df = rules.where("host != ''").selectExpr(
        f"{_ascii_lower_sql('host')} AS host", "coalesce(path, '') AS path", "verdict"
    )
    staged_rules = stage(
        normalized_df.selectExpr("*", f"{digest('host, path')} AS digest"),
        labels=r"coalesce(max(size(split(host, '\\.'))), 1)",
        lengths="sort_array(collect_set(length(path)))",
        unclear=f"count_if(verdict IS NULL OR verdict NOT IN ({literals(VERDICTS)}))",
    )
    if staged_rules.totals["unclear"] or default not in VERDICTS:
        raise InvalidInputError(f"A verdict is one of {', '.join(VERDICTS)}.")

    keyed_df = rule_keys(
        packed(pages, text_or_empty(url_col).alias("url")), staged_rules
    )
    rule_filter, block_filter = run_concurrently(
        pages.sparkSession,
        lambda: Cascade.build(
            staged_rules.frame, keyed_df.selectExpr("explode(digests) AS digest")
        ),
        lambda: Cascade.build(
            staged_rules.frame.where("verdict = 'block'"), staged_rules.frame
        ),
    )

    probed_df = keyed_df.withColumns(
        {
            "fits": rule_filter.contains(keyed_df.digests),
            "blocks": block_filter.contains(keyed_df.digests),
        }
    )
    rank_sql = """named_struct(
        'has_path', key.path != '', 'length', length(key.host) + length(key.path), 'host_length', length(key.host),
        'host', key.host, 'path', key.path, 'verdict', if(blocks[i], 'block', 'allow'))"""
    best_match_df = probed_df.selectExpr(
        "*",
        once(
            best=f"array_max(transform(keys, (key, i) -> if(fits[i], {rank_sql}, NULL)))"
        ),
    )
    verdict_sql = f"coalesce(best.verdict, {literal(default)}) AS verdict"
    return best_match_df.selectExpr(
        "row",
        "host",
        "path",
        "best.host AS rule_host",
        "best.path AS rule_path",
        verdict_sql,
    )


def rule_keys(urls: DataFrame, rules: Staged) -> DataFrame:
    """Replace ``url`` with ``host, path``, its candidate rule ``keys``, and their ``digests``."""
    host_sql = _ascii_lower_sql(f"regexp_extract(url, {_HOST_AND_PATH}, 1)")
    label_counts_sql = (
        rf"sequence(1, least(size(split(host, '\\.')), {rules.totals['labels']}))"
    )
    parsed_df = urls.selectExpr(
        "* EXCEPT (url)",
        once(host=host_sql, path=f"regexp_extract(url, {_HOST_AND_PATH}, 2)"),
    )
    suffixes_df = parsed_df.selectExpr(
        "*",
        once(
            sites=f"transform({label_counts_sql}, count -> substring_index(host, '.', -count))"
        ),
    )
    suffix_digests = expr(f"transform(sites, site -> {digest('site')})")
    rule_hosts_df = rules.frame.selectExpr(f"{digest('host')} AS digest")
    has_rules = Cascade.build(
        rule_hosts_df, suffixes_df.select(explode(suffix_digests).alias("digest"))
    ).contains(suffix_digests)

    # The n-th smallest distinct length is at least n - 1, so slicing avoids scanning a long list for a short path.
    lengths_sql = f"slice(from_json('{rules.totals['lengths']}', 'array<int>'), 1, length(path) + 1)"
    prefixes_sql = f"transform(filter({lengths_sql}, n -> n <= length(path)), n -> struct(site AS host, left(path, n) AS path))"
    keys_sql = once(
        keys=f"flatten(transform(filter(sites, (_, i) -> has_rules[i]), site -> {prefixes_sql}))"
    )
    keyed_df = suffixes_df.withColumn("has_rules", has_rules).selectExpr(
        "* EXCEPT (sites, has_rules)", keys_sql
    )
    return keyed_df.selectExpr(
        "*", f"transform(keys, key -> {digest('key.host, key.path')}) AS digests"
    )


def _ascii_lower_sql(text: str) -> str:
    return f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
