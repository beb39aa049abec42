"""A document-sharded inverted index for long texts, with query routing to its shards.

Term cells (see ``cells``) replicate a vector once per prefix term, which is too expensive for long documents.
Here each target is stored in one shard with similar targets, and a directory records each term's maximum weight
per shard. A query looks up only its *essential* terms: the rarest ones, until the norm of the remainder is too
small to contribute half of its score threshold (MaxScore; Turtle and Flood, 1995). Shards whose maximum weights
cannot contribute the other half are pruned. Within a shard, ``kernels.postings`` prunes blocks of targets.

Pruning effectiveness depends on the data. Documents whose nearest neighbours match only on common words
have low thresholds and are routed to every shard of their language.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, expr

from itemlens.functions import vectors
from itemlens.functions.sql import once
from itemlens.operators.cells import prefix_terms_sql
from itemlens.operators.joins import lookup_join
from itemlens.operators.ordering import with_offsets
from itemlens.operators.tiles import SPARSE_LOAD, IS_WHOLE_COLUMN
from itemlens.settings import TILE_ROWS
from itemlens.staging import Staged, stage

# Fraction of a query's score threshold reserved for the non-essential terms, which are not looked up.
_COMMON_TERMS_SHARE = 0.5
# Large enough to cover ties and the rounding error of single-precision maximum weights.
_ROUNDING_TOLERANCE = 1e-6


@dataclass(frozen=True)
class PostingIndex:
    """Sharded targets, each with its shard ID in ``cells``, and a term-to-shard directory.

    The directory has one row per term ``key`` and ``group`` of 64 shards containing it. ``members`` lists the
    group's shards that contain the term, and ``peaks`` holds the term's maximum weight in each.
    """

    shards: DataFrame
    directory: Staged

    @classmethod
    def build(cls, targets: Staged) -> PostingIndex:
        """Index ``id, terms, vector`` rows into shards that each fit in one tile."""
        features = targets.frame.selectExpr(
            "id", f"inline(array({topic_sort_key_sql()}))", f"{SPARSE_LOAD} AS load"
        )
        staged_features = stage(features, load="coalesce(sum(load), 1)")
        shard_load = math.ceil(
            min(
                staged_features.totals["load"] / targets.tasks,
                0.9 * TILE_ROWS.of(targets.spark),
            )
        )
        ordered = with_offsets(
            staged_features, ["language", "topic", "id"], "start", weight="load"
        )
        assignments = stage(
            ordered.frame.selectExpr("id", f"start DIV {shard_load} AS shard")
        )
        sharded = targets.frame.select("id", "terms", "vector").join(
            assignments.for_join(), "id"
        )

        max_weights = (
            _explode_postings(sharded, "terms", "shard")
            .groupBy("key", "shard")
            .agg(expr("float(max(weight)) AS peak"))
        )
        grouped = max_weights.groupBy("key", expr("shard DIV 64 AS group"))
        shard_lists = grouped.agg(
            expr("collect_list(struct(tinyint(shard % 64) AS member, peak)) AS held")
        )
        directory = shard_lists.selectExpr(
            "key", "group", "held.member AS members", "held.peak AS peaks"
        )
        return cls(
            sharded.selectExpr(
                "* EXCEPT (shard)",
                "array(shard) AS cells",
                f"true AS {IS_WHOLE_COLUMN}",
            ),
            stage(directory),
        )

    def within_reach(
        self, queries: DataFrame, threshold_sql: str = "floor"
    ) -> DataFrame:
        """Add ``cells``: the shards that may contain a target with a positive cosine of at least ``threshold_sql``."""
        with_threshold = queries.selectExpr(
            "id", "terms", "vector", f"greatest({threshold_sql}, 0D) AS bar"
        )
        essential_terms = _explode_postings(
            with_threshold,
            prefix_terms_sql(f"({_COMMON_TERMS_SHARE}D * bar)"),
            "id",
            "bar",
        )
        matches = lookup_join(essential_terms, self.directory, ["key"])
        # If the join shuffled by term, repartition by query before exploding, while the rows are still compact.
        by_shard = _explode_shards(
            matches if self.directory.is_small else matches.repartition("id")
        ).groupBy("id", "bar", "shard")
        sums = by_shard.agg(
            expr("sum(weight * peak) AS by_peaks"),
            expr("sum(weight * weight) AS shared"),
        )
        residual_bound_sql = f"{_COMMON_TERMS_SHARE}D * bar"
        candidate_shards = sums.where(
            f"least(by_peaks + {residual_bound_sql}, hypot(sqrt(shared), {residual_bound_sql})) + {_ROUNDING_TOLERANCE}D >= bar"
        )
        return _with_cells(
            queries,
            candidate_shards.groupBy("id").agg(collect_list("shard").alias("cells")),
        )


def topic_sort_key_sql() -> str:
    """Return SQL for a ``language, topic`` sort key that clusters similar documents."""
    # The highest-weighted common term is a proxy for language, and the highest-weighted rare term for topic.
    return (
        f"struct({_top_term_sql(0.9, 1)} AS language, {_top_term_sql(0, 0.5)} AS topic)"
    )


def _top_term_sql(start: float, end: float) -> str:
    """Return SQL for the highest-weighted term between two fractional positions in a vector's rarest-first terms."""
    offset_sql = f"int({start} * size(terms))"
    slice_sql = f"slice(vector, {offset_sql} + 1, int(ceil({end} * size(terms))) - {offset_sql})"
    return f"get(terms, {offset_sql} + int(array_position({slice_sql}, array_max({slice_sql}))) - 1)"


def _explode_postings(df: DataFrame, terms_sql: str, *passthrough: str) -> DataFrame:
    """Explode the prefix ``terms_sql`` of each L2-normalised vector into ``key, weight``, plus ``passthrough`` columns."""
    with_lengths = df.selectExpr(
        *passthrough, "vector", once(keys=terms_sql, length=vectors.length("vector"))
    )
    entries_sql = (
        "inline(arrays_zip(keys, slice(vector, 1, size(keys)))) AS (key, value)"
    )
    return with_lengths.selectExpr(*passthrough, "length", entries_sql).selectExpr(
        *passthrough, "key", "try_divide(value, length) AS weight"
    )


def _explode_shards(directory_entries: DataFrame) -> DataFrame:
    exploded = directory_entries.selectExpr(
        "* EXCEPT (members, peaks)",
        "inline(arrays_zip(members, peaks)) AS (member, peak)",
    )
    return exploded.selectExpr("*", "64 * group + member AS shard")


def _with_cells(queries: DataFrame, routes: DataFrame) -> DataFrame:
    routed = queries.join(stage(routes).for_join(), "id", "left")
    return routed.withColumn("cells", expr("coalesce(cells, array())"))
