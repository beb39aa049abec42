"""A Merkle tree over the ids and texts of a corpus, used to detect and locate changes between two corpora.

The leaves are ``id, text_digest``. Each bucket covers 100 consecutive ids, and each higher node covers
1,024 nodes of the level below. A node's checksum is the sum of its children's, so it is independent of
row order and partitioning, and computing only the root takes one scan and no shuffle. The checksums
detect accidental changes but are not secure against deliberate collisions. Rows with a null id share
a null node at each level.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from itemlens.operators.joins import prefilter_by_keys
from itemlens.staging import Staged, stage

IDS_PER_BUCKET = 100
BUCKET = f"id DIV {IDS_PER_BUCKET} - int(id % {IDS_PER_BUCKET} < 0)"
TEXT_DIGEST = "sha2(text, 256) AS text_digest"
NODE_KEY = ("level", "node")
NODE_SCHEMA = (
    "level int, node bigint, items bigint, low decimal(38,0), high decimal(38,0)"
)

_BRANCH_BITS = 10
# Enough levels to keep the top level small for ids anywhere in the 64-bit range.
_LEVELS = 6
_CHECKSUM_COLUMNS = ("items", "low", "high")


def build_leaves(texts_df: DataFrame) -> DataFrame:
    """Hash ``id, text`` rows into ``id, text_digest`` leaves."""
    return texts_df.selectExpr("id", TEXT_DIGEST)


def compute_root_hash(rows: DataFrame) -> str:
    """Hash all columns of ``rows``, independent of row order. For leaves, this is the root hash of their tree."""
    return (
        rows.selectExpr(*_checksum_exprs("*"))
        .selectExpr(_root_hash_sql("true"))
        .first()[0]
    )


def has_distinct_ids(rows: DataFrame) -> bool:
    """Return whether every ``id`` is unique and non-null. Consecutive ids are shuffled as bitmaps, one bit each."""
    distinct_count_sql = "bit_count(bit_or(shiftleft(1L, int(id & 63))))"
    bitmap_checks_df = rows.groupBy(F.expr("shiftright(id, 6)")).agg(
        F.expr(f"{distinct_count_sql} <=> count(1) AS is_distinct")
    )
    return bitmap_checks_df.where("NOT is_distinct").isEmpty()


def get_root_and_leaf_count(nodes_df: DataFrame) -> tuple[str, int]:
    """Return a tree's root hash and leaf count, using only its few top-level nodes."""
    return tuple(
        nodes_df.where(f"level = {_LEVELS - 1}")
        .selectExpr(_root_hash_sql("true"), "coalesce(sum(items), 0)")
        .first()
    )


@dataclass(frozen=True)
class ContentTree:
    """A Merkle tree: its leaves, nodes from the buckets (``level`` 0) up, root hash and a ``top`` level with few nodes."""

    leaves: DataFrame
    nodes: DataFrame
    root: str
    top: int = _LEVELS - 1

    @classmethod
    def build(cls, leaves_df: DataFrame) -> ContentTree:
        """Aggregate the leaves into buckets, then roll the buckets up to all ancestor levels in one pass."""
        top_level_sql = " + ".join(
            f"int(count_if(level = {level}) > {1 << _BRANCH_BITS})"
            for level in range(_LEVELS)
        )
        nodes = stage(
            _build_nodes(_bucket_leaves(leaves_df)),
            root=_root_hash_sql("level = 0"),
            top=top_level_sql,
        )
        return cls(leaves_df, nodes.frame, **nodes.totals)

    def revised_nodes(self, updates: Staged) -> DataFrame:
        """Return the affected nodes after upserting ``id, text_digest`` leaves. A null digest deletes the leaf.

        Only deltas are aggregated, so other leaves are not rehashed. A node left empty has zero ``items``.
        """
        replaced_df = self.leaves.join(
            updates.select("id").for_join(), "id", "left_semi"
        )
        retractions_df = _negate_checksums(_bucket_leaves(replaced_df))
        deltas = stage(
            _build_nodes(
                retractions_df.union(
                    _bucket_leaves(updates.frame.where("text_digest IS NOT NULL"))
                )
            )
        )
        affected_df = self.nodes.join(
            deltas.select(*NODE_KEY).for_join(), list(NODE_KEY), "left_semi"
        )
        return _sum_checksums(affected_df.unionByName(deltas.frame), *NODE_KEY)

    def differing_buckets(self, other: ContentTree) -> Staged:
        """Return the ``node`` of each bucket whose content differs. Only children of differing nodes are compared."""
        changed_nodes, range_metrics = None, {
            "first": "min(node)",
            "last": "max(node)",
            "unnamed": "count_if(node IS NULL)",
        }
        for level in range(min(self.top, other.top), -1, -1):
            level_dfs = (tree.nodes.where(f"level = {level}") for tree in (self, other))
            left_df, right_df = (
                _filter_by_parents(df, changed_nodes, "node", 1 << _BRANCH_BITS)
                for df in level_dfs
            )
            checksum_counts_df = (
                left_df.union(right_df).groupBy("node", *_CHECKSUM_COLUMNS).count()
            )
            changed_nodes = stage(
                checksum_counts_df.where("count = 1").select("node").distinct(),
                **range_metrics,
            )
        return changed_nodes

    def changes(self, new_tree: ContentTree) -> DataFrame:
        """Return ``id, bucket, change`` for each id that was ``added``, ``removed`` or ``changed`` in ``new_tree``.

        Rows with the same id, or with a null id, are compared as one multiset of texts and reported once.
        """
        if self.root == new_tree.root:
            old_df = new_df = self.leaves.limit(0)
        else:
            buckets = self.differing_buckets(new_tree)
            old_df, new_df = (
                _filter_by_parents(tree.leaves, buckets, "id", IDS_PER_BUCKET)
                for tree in (self, new_tree)
            )
        old_checksums_df, new_checksums_df = (
            df.selectExpr("id", *_checksum_exprs("id, text_digest"))
            for df in (old_df, new_df)
        )
        differs_sql = " OR ".join(f"sum({column}) != 0" for column in _CHECKSUM_COLUMNS)
        change_type_sql = "CASE WHEN min(items) > 0 THEN 'added' WHEN max(items) < 0 THEN 'removed' ELSE 'changed' END"
        diff_df = (
            new_checksums_df.union(_negate_checksums(old_checksums_df))
            .groupBy("id")
            .agg(F.expr(f"if({differs_sql}, {change_type_sql}, NULL) AS change"))
        )
        return diff_df.where("change IS NOT NULL").selectExpr(
            "id", f"{BUCKET} AS bucket", "change"
        )


def _filter_by_parents(
    children_df: DataFrame, parents: Staged | None, key_column: str, fanout: int
) -> DataFrame:
    """Drop children whose parent is not in ``parents``. The key range filter also enables file skipping."""
    if parents is None:
        return children_df
    null_key_df = (
        children_df.where(f"{key_column} IS NULL")
        if parents.totals["unnamed"]
        else children_df.limit(0)
    )
    if parents.totals["first"] is None:
        return null_key_df
    min_key = parents.totals["first"] * fanout
    max_key = (parents.totals["last"] + 1) * fanout - 1
    in_range_df = children_df.where(
        col(key_column).between(max(min_key, -(2**63)), min(max_key, 2**63 - 1))
    )
    with_parent_df = in_range_df.selectExpr(
        "*", f"{key_column} DIV {fanout} - int({key_column} % {fanout} < 0) AS parent"
    )
    return (
        prefilter_by_keys(with_parent_df, parents.select("node AS parent"), ["parent"])
        .select(children_df.columns)
        .union(null_key_df)
    )


def _bucket_leaves(leaves_df: DataFrame) -> DataFrame:
    return leaves_df.selectExpr(
        f"{BUCKET} AS node", *_checksum_exprs("id, text_digest")
    )


def _build_nodes(checksums_df: DataFrame) -> DataFrame:
    exploded_df = _sum_checksums(checksums_df, "node").selectExpr(
        "*", f"explode(sequence(0, {_LEVELS - 1})) AS level"
    )
    return _sum_checksums(
        exploded_df.withColumn(
            "node", F.expr(f"shiftright(node, level * {_BRANCH_BITS})")
        ),
        *NODE_KEY,
    )


def _sum_checksums(rows: DataFrame, *group_columns: str) -> DataFrame:
    return rows.groupBy(*group_columns).agg(
        *(F.sum(column).alias(column) for column in _CHECKSUM_COLUMNS)
    )


def _negate_checksums(checksums_df: DataFrame) -> DataFrame:
    return checksums_df.withColumns(
        {column: -col(column) for column in _CHECKSUM_COLUMNS}
    )


def _checksum_exprs(columns: str) -> list[str]:
    hash_exprs = {"low": f"xxhash64({columns})", "high": f"xxhash64(1, {columns})"}
    return [
        "1L AS items",
        *(
            f"CAST({expr} AS decimal(28,0)) AS {name}"
            for name, expr in hash_exprs.items()
        ),
    ]


def _root_hash_sql(condition: str) -> str:
    sum_exprs = (
        f"string(coalesce(sum(if({condition}, {column}, NULL)), 0))"
        for column in _CHECKSUM_COLUMNS
    )
    return f"sha2(concat_ws(' ', {', '.join(sum_exprs)}), 256)"
