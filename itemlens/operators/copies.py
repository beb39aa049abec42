"""Deduplicate vectors before searching, so a large duplicate group costs no more than the output it produces."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from itemlens.functions import vectors
from itemlens.operators.joins import lookup_join
from itemlens.operators.ordering import top_per_group
from itemlens.operators.tiles import HIT_COLUMNS
from itemlens.settings import TILE_ROWS
from itemlens.staging import Staged, stage

Search = Callable[[Staged], DataFrame]

# Each row fans out to a whole duplicate group in the join, so keep the number of rows per task low.
_EXPANDED_ROWS_PER_TASK = 1_000


class CopyGroups(NamedTuple):
    """The first occurrence of each non-zero vector, and an ``id, first`` mapping for all occurrences, including it."""

    firsts: Staged
    members: Staged

    @classmethod
    def of(cls, points_df: DataFrame) -> "CopyGroups":
        nonzero_df = points_df.where(vectors.is_nonzero("vector"))
        representatives = get_first_duplicates(nonzero_df, 1)
        fingerprints_df = nonzero_df.selectExpr("id", _fingerprint_sql(points_df))
        members_df = lookup_join(
            fingerprints_df,
            representatives.select("fingerprint", "id AS first"),
            ["fingerprint"],
        )
        return cls(
            representatives.select(*points_df.columns),
            stage(members_df.select("id", "first")),
        )


def get_first_duplicates(
    rows: DataFrame, limit: int, high_ids_first: bool = False
) -> Staged:
    """Return the first ``limit`` occurrences of each vector by id, adding ``fingerprint`` and ``copy_no``."""
    order_by = "id DESC" if high_ids_first else "id"
    return stage(
        top_per_group(
            rows.selectExpr("*", _fingerprint_sql(rows)),
            "fingerprint",
            order_by,
            limit,
            "copy_no",
        )
    )


def drop_excess_duplicates(
    rows: DataFrame, limit: int, high_ids_first: bool = False
) -> Staged:
    """Keep the same rows as ``get_first_duplicates``. Only vectors with over ``limit`` occurrences need a shuffle."""
    return _cap_duplicates(stage(rows), limit, high_ids_first)[0]


def _cap_duplicates(
    points: Staged, limit: int, high_ids_first: bool = False
) -> tuple[Staged, Staged | None]:
    """Cap each duplicate group at ``limit`` rows.

    Return the retained points and a ``get_first_duplicates`` result covering all oversized groups,
    or ``None`` in its place if there are no such groups.
    """
    columns = points.frame.columns
    fingerprinted_df = points.frame.selectExpr("*", _fingerprint_sql(points.frame))
    group_sizes_df = fingerprinted_df.groupBy(expr("fingerprint.low AS _crowd")).count()
    oversized_groups = stage(
        group_sizes_df.where(f"count > {limit}"), members="sum(count)"
    )
    if not oversized_groups.rows:
        return points, None
    if (
        not oversized_groups.is_small
        or 2 * oversized_groups.totals["members"] > points.rows
    ):
        first_duplicates = get_first_duplicates(points.frame, limit, high_ids_first)
        return first_duplicates.select(*columns), first_duplicates
    within_limit_df, oversized_df = (
        fingerprinted_df.join(
            oversized_groups.select("_crowd").for_join(),
            expr("fingerprint.low = _crowd"),
            how,
        ).select(*columns)
        for how in ("left_anti", "left_semi")
    )
    first_duplicates = get_first_duplicates(oversized_df, limit, high_ids_first)
    retained_count = (
        points.rows - oversized_groups.totals["members"] + first_duplicates.rows
    )
    return (
        Staged(
            within_limit_df.union(first_duplicates.frame.select(*columns)),
            retained_count,
            points.size,
        ),
        first_duplicates,
    )


def search_top_k_with_dedup(rows: DataFrame, k: int, search: Search) -> DataFrame:
    """Run a top-k ``search`` of vectors against themselves, skipping excess duplicates.

    Only the first k + 1 occurrences of a vector can appear in any top-k result, and later duplicates have
    the same neighbours as the last of those. Only the first k + 1 are therefore searched, and the rest
    reuse that result. No other results are shuffled to do so.
    """
    points = _stage_with_distinct_count(rows)
    if not _should_deduplicate(points):
        return search(points)
    retained, first_duplicates = _cap_duplicates(points, k + 1)
    hits_df = search(retained)
    if retained.rows == points.rows:
        return hits_df
    last_retained = stage(
        first_duplicates.frame.where(f"copy_no = {k + 1}").selectExpr(
            "fingerprint", "id AS source"
        )
    )
    joined_df = lookup_join(
        points.frame.selectExpr("id", _fingerprint_sql(rows)),
        last_retained,
        ["fingerprint"],
        "left",
    )
    source_ids_df = joined_df.selectExpr("id", "least(id, source) AS source")
    source_hits = stage(hits_df.withColumnRenamed("id", "source"))
    if source_hits.is_small:
        return lookup_join(source_ids_df, source_hits, ["source"]).select(*HIT_COLUMNS)
    shared_hits = stage(
        source_hits.frame.join(
            last_retained.select("source").for_join(), "source", "left_semi"
        )
    )
    duplicate_hits_df = lookup_join(
        source_ids_df.where("id != source"), shared_hits, ["source"]
    ).select(*HIT_COLUMNS)
    return (
        source_hits.frame.withColumnRenamed("source", "id")
        .select(*HIT_COLUMNS)
        .union(duplicate_hits_df)
    )


def search_pairs_with_dedup(rows: DataFrame, search: Search) -> DataFrame:
    """Run a ``search`` for similar pairs on the distinct non-zero vectors, then expand the pairs to all duplicates."""
    points = _stage_with_distinct_count(rows.where(vectors.is_nonzero("vector")))
    if not _should_deduplicate(points):
        return search(points)
    representatives, members = CopyGroups.of(points.frame)
    self_pairs_df = members.frame.where("id != first").selectExpr(
        "first AS id", "first AS other_id", "1D AS similarity"
    )
    group_pairs = stage(search(representatives).unionByName(self_pairs_df.distinct()))

    left_members_df = members.frame.selectExpr("first AS id", "id AS one").repartition(
        points.tasks, "one"
    )
    right_members = members.select("first AS other_id", "id AS two")
    expanded_df = lookup_join(
        lookup_join(left_members_df, group_pairs, ["id"]),
        right_members,
        ["other_id"],
        share=_EXPANDED_ROWS_PER_TASK,
    )
    return expanded_df.where("id != other_id OR one < two").selectExpr(
        "least(one, two) AS id", "greatest(one, two) AS other_id", "similarity"
    )


def _content_columns_sql(rows: DataFrame) -> str:
    # Spark's hash functions skip nulls, so prefix each column with a null indicator.
    return ", ".join(f"isnull({name}), {name}" for name in rows.columns if name != "id")


def _fingerprint_sql(rows: DataFrame) -> str:
    """Build SQL for a 128-bit hash of all columns except ``id``."""
    return f"struct(xxhash64({_content_columns_sql(rows)}) AS low, xxhash64(1, {_content_columns_sql(rows)}) AS high) AS fingerprint"


def _stage_with_distinct_count(rows: DataFrame) -> Staged:
    return stage(
        rows,
        variety=f"approx_count_distinct(xxhash64({_content_columns_sql(rows)}), 0.03)",
    )


def _should_deduplicate(points: Staged) -> bool:
    """Return whether deduplication is worth its extra passes. It is not for one tile of mostly distinct vectors."""
    return (
        points.rows > TILE_ROWS.of(points.spark)
        or points.totals["variety"] < 0.85 * points.rows
    )
