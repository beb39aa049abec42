"""Validate requests and resolve them against the item catalogue.

Requests have ``request_id, kind, phrase, vector_method, top_k, lvl_tolerance``. Each distinct name or
phrase is searched only once, and the results are joined back to the matching requests.
Small request sets are broadcast, so the catalogue is scanned without being shuffled.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from itemlens.conventions import (
    LEVEL_TOLERANCE,
    REPRESENTATIONS,
    NUM_SUBSTITUTES,
    TOP_K,
)
from itemlens.errors import InvalidInputError
from itemlens.functions.sql import literal, literals, quoted
from itemlens.operators.joins import lookup_join, prefilter_by_keys
from itemlens.operators.search import VectorSpace
from itemlens.staging import Staged, stage

ANSWER_COLUMNS = ("rank", "item_id", "nome", "voc", "lvl", "similarity", "url_origem")

# Number of nearest neighbours to evaluate per requested substitute.
CANDIDATES_PER_SUBSTITUTE = 3

IS_ITEM_REQUEST = "kind IN ('name', 'substitutes')"

# Rejection reason for a request that is invalid regardless of the catalogue; null if well-formed.
MALFORMED_REASON = """CASE
    WHEN kind IS NULL OR kind NOT IN ('name', 'substitutes', 'query') THEN 'bad_kind'
    WHEN phrase IS NULL THEN 'no_phrase'
    WHEN wanted < 1 THEN 'bad_top_k' END"""


class SearchCatalogue(NamedTuple):
    """A catalogue's item details, the vectors of the items that have one, and their vector space."""

    details: DataFrame
    vectors: DataFrame
    space: VectorSpace

    def describe(self, hits: DataFrame) -> Staged:
        """Enrich hits with the ``item_id`` and details of the matched item."""
        return with_item_details(hits, self.details)


class ResolvedRequests(NamedTuple):
    """Requests with their ``status`` and base item, plus the available base item vectors staged for search."""

    requests: Staged
    bases: Staged

    def accepted(self) -> DataFrame:
        """Return the valid name and substitute requests."""
        return self.requests.frame.where(f"status = 'ok' AND {IS_ITEM_REQUEST}")

    def refused(self) -> DataFrame:
        """Return ``request_id, kind, phrase, reason`` for each rejected request."""
        rejected_df = self.requests.frame.where("status != 'ok'")
        return rejected_df.selectExpr(
            "request_id", "kind", "phrase", "status AS reason"
        )


def select_item_details(
    items: DataFrame,
    id_column: str = "item_id",
    fill_value: str | None = "N/A",
    name_required: bool = True,
) -> DataFrame:
    """Select ``id`` and the display columns (matched case-insensitively), using ``fill_value`` for missing columns."""
    columns_by_name = {name.lower(): quoted(name) for name in items.columns}
    if name_required and "nome" not in columns_by_name:
        raise InvalidInputError(
            f"The catalogue has no nome column; it has {items.columns}."
        )
    fill_sql = "NULL" if fill_value is None else literal(fill_value)
    detail_exprs = (
        f"string({columns_by_name.get(name, fill_sql)}) AS {name}"
        for name in ("nome", "voc", "lvl", "url_origem")
    )
    return items.selectExpr(f"bigint({quoted(id_column)}) AS id", *detail_exprs)


def with_item_details(hits: DataFrame, details: DataFrame) -> Staged:
    """Rename ``other_id`` to ``item_id`` and join the hits to the output of ``select_item_details``."""
    staged_hits = stage(hits.withColumnRenamed("other_id", "item_id"))
    details = details.withColumnRenamed("id", "item_id")
    if staged_hits.is_small:
        return stage(details.join(staged_hits.for_join(), "item_id"))
    return stage(lookup_join(staged_hits.frame, stage(details), ["item_id"]))


def deduplicate_requests(
    requests: DataFrame, condition: str = "true", *extra_columns: str
) -> Staged:
    """Return the distinct requests matching ``condition``, with defaults applied and any ``extra_columns``.

    ``wanted`` is the number of results requested and ``depth`` is the number of nearest neighbours to retrieve.
    """
    top_k_sql = f"bigint(coalesce(top_k, if(kind <=> 'substitutes', {NUM_SUBSTITUTES}, {TOP_K})))"
    with_defaults = requests.selectExpr(
        "request_id",
        "kind",
        "phrase",
        "lower(coalesce(vector_method, 'dense')) AS method",
        f"{top_k_sql} AS wanted",
        f"{top_k_sql} * if(kind <=> 'substitutes', {CANDIDATES_PER_SUBSTITUTE}, 1) AS depth",
        f"coalesce(lvl_tolerance, {LEVEL_TOLERANCE}) AS tolerance",
        *extra_columns,
    )
    return stage(
        with_defaults.where(condition).distinct(),
        substitutes="count_if(kind = 'substitutes')",
    )


def resolve_base_items(
    requests: Staged,
    catalogue: SearchCatalogue,
    methods: Sequence[str] = REPRESENTATIONS,
) -> ResolvedRequests:
    """Resolve each request to its base item (the exact name match with the lowest id) or a rejection reason."""
    is_supported = f"method IN ({literals(methods)})"
    requests_by_name = requests.frame.where(IS_ITEM_REQUEST).groupBy(
        expr("phrase AS nome")
    )
    names = requests.derive(
        requests_by_name.agg(expr(f"max(if({is_supported}, depth, 0)) AS k"))
    )
    base_item_sql = "min(struct(id, voc AS base_voc, lvl AS base_lvl)) AS base"
    items_by_name = prefilter_by_keys(catalogue.details, names, ["nome"]).groupBy(
        "nome"
    )
    base_items = items_by_name.agg(
        expr("count(1) AS name_matches"), expr(base_item_sql)
    ).join(names.for_join(), "nome")
    matches = stage(
        base_items.selectExpr("nome AS phrase", "name_matches", "k", "base.*")
    )
    base_vectors = stage(
        catalogue.vectors.join(
            matches.where("k > 0").select("id", "k").for_join(), "id"
        ),
        longest="max(k)",
    )

    with_base_item = lookup_join(
        requests.frame, matches.select("* EXCEPT (k)"), ["phrase"], "left"
    )
    status_sql = f"""coalesce({MALFORMED_REASON}, CASE
        WHEN kind = 'query' THEN 'ok'
        WHEN NOT {is_supported} THEN 'bad_method'
        WHEN id IS NULL THEN 'unknown_name'
        WHEN method = 'dense' AND has_vector IS NULL THEN 'no_vector'
        ELSE 'ok' END)"""
    validated_df = lookup_join(
        with_base_item, base_vectors.select("id", "true AS has_vector"), ["id"], "left"
    ).selectExpr(
        "* EXCEPT (id, name_matches, has_vector)",
        f"{status_sql} AS status",
        f"if({IS_ITEM_REQUEST}, id, NULL) AS base_item_id",
        f"if({IS_ITEM_REQUEST}, coalesce(name_matches, 0), NULL) AS name_matches",
    )
    return ResolvedRequests(requests.derive(validated_df), base_vectors)
