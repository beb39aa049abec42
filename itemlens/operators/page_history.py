"""Item version history (SCD Type 2), built from all fetches of each item's page.

Fetches are numbered across all URLs, and ``border`` n is the boundary just before fetch n. A single aggregation
compares an item's rows on either side of each boundary and keeps only the boundaries where they differ. These
changes are then numbered, and each version ends at the next change. This avoids processing a frequently
fetched page or a frequently changed item in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from itemlens.functions.sql import once
from itemlens.operators.joins import lookup_join
from itemlens.operators.ordering import with_offsets
from itemlens.operators.page_tables import FETCH_ORDER, ITEM_CONTENT, table_rows
from itemlens.staging import Staged, stage

VERSION_SCHEMA = (
    "url string, nome string, version_no int, fetch_id bigint, valid_from timestamp, valid_to timestamp, "
    "ended_by string, fetches bigint, cells map<string,string>"
)


def build_item_versions(tables: Staged) -> DataFrame:
    """Build ``VERSION_SCHEMA`` rows from valid ``item_tables``. Each fetch must appear only once.

    Items are keyed by URL and name; rows without a name are ignored, and duplicate names keep their first row. A
    version is a maximal run of the URL's fetches in which the item has the same non-empty cells. The next fetch
    sets ``ended_by`` to ``changed`` or ``removed``; if there is none, ``ended_by`` and ``valid_to`` are null.
    """
    order_by = ["url", *FETCH_ORDER]
    fetches = stage(
        with_offsets(stage(tables.frame.select(order_by)), order_by, "border").frame
    )
    changes = stage(
        lookup_join(
            _detect_changes(tables, fetches),
            fetches,
            ["url", "border"],
            "left",
            costly=True,
        )
    )
    numbered_changes = stage(
        with_offsets(
            changes, ["url", "nome", "border"], "version", weight="int(opens)"
        ).frame
    )

    version_ends = numbered_changes.where("closes").select(
        "version - 1 AS version",
        "border AS last_border",
        "fetched_at AS valid_to",
        "CASE WHEN opens THEN 'changed' WHEN fetch_id IS NOT NULL THEN 'removed' END AS ended_by",
    )
    first_versions = stage(
        numbered_changes.frame.groupBy("url", "nome").agg(
            expr("min(version) AS first_version")
        )
    )
    versions = lookup_join(
        numbered_changes.frame.where("opens"), first_versions, ["url", "nome"]
    ).join(version_ends.for_join(), "version")
    return versions.selectExpr(
        *(
            "url",
            "nome",
            "int(version - first_version + 1) AS version_no",
            "fetch_id",
            "fetched_at AS valid_from",
        ),
        *(
            "valid_to",
            "ended_by",
            "last_border - border AS fetches",
            "map_from_entries(content) AS cells",
        ),
    )


def _detect_changes(tables: Staged, fetches: Staged) -> DataFrame:
    """Return each ``url, nome, border`` at which a version ``closes``, a new one ``opens`` with ``content``, or both."""
    numbered_tables = tables.frame.join(
        fetches.select("fetch_id", "border").for_join(), "fetch_id"
    )
    named_rows = table_rows(numbered_tables, ["url", "border"], tables).where(
        "cells['Nome'] != ''"
    )
    items = named_rows.selectExpr(
        "url", "border", "row_no", "cells['Nome'] AS nome", once(content=ITEM_CONTENT)
    )
    boundary_rows = items.selectExpr(
        "*", once(digest="unhex(sha2(to_json(content), 256))")
    ).selectExpr(
        "url",
        "nome",
        "row_no",
        "digest",
        "stack(2, border, content, border + 1, NULL) AS (border, content)",
    )
    transitions = boundary_rows.groupBy("url", "nome", "border").agg(
        expr("min_by(digest, row_no) FILTER (WHERE content IS NULL) AS before"),
        expr(
            "min_by(struct(digest, content), row_no) FILTER (WHERE content IS NOT NULL) AS after"
        ),
    )
    return transitions.where("NOT before <=> after.digest").selectExpr(
        "url",
        "nome",
        "border",
        "before IS NOT NULL AS closes",
        "after IS NOT NULL AS opens",
        "after.content",
    )
