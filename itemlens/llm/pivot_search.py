"""Exact top-k search by inner product over a pivot-distance index (iDistance; Jagadish et al., 2005).

Every vector is keyed by its nearest pivot and its distance to it. Ranges of that key are *annuli*
around the pivots. By the triangle inequality, a query at distance d from a pivot is at least
``max(d - outer, inner - d)`` from any vector in an annulus, which gives an upper bound on its score.
Each query probes annuli in descending order of that bound, in growing steps, and stops at the first
whose bound is below its k-th score. How much is pruned depends on how clustered the vectors are.

The vectors are shuffled once, into tiles stored in a bucketed table. Searches never reshuffle them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from itemlens.errors import InvalidInputError
from itemlens.functions.vectors import all_finite
from itemlens.llm.buffers import expand_group_indices
from itemlens.llm.rows import column
from itemlens.operators.ordering import top_per_group
from itemlens.sources.bucketed import Bucketed
from itemlens.sources.scratch import new_scratch_path
from itemlens.sources.tables import Table
from itemlens.staging import checkpoint, stage

_SCORES_PER_BATCH = 1 << 21
_NO_THRESHOLD = np.iinfo(np.int64).min
_STEP_GROWTH = 8
# Scores of this magnitude or more are clamped to it and treated as overflows.
_OVERFLOW_SENTINEL = np.iinfo(np.int64).max
_FIRST_OVERFLOW_ID_SQL = "min(if(exists(vector, x -> x IS NULL), id, NULL))"


@dataclass(frozen=True)
class PivotIndexConfig:
    """Index sizing parameters. They affect only the execution plan, never the result.

    Pivots and ring radii are fitted on at most ``sample_rows`` vectors, but every vector is indexed. There
    is one pivot per ``rows_per_pivot`` vectors, up to ``most_pivots``. An annulus or a query set with more
    than ``tile_rows`` rows is split across several tasks.
    """

    sample_rows: int = 16_384
    rows_per_pivot: int = 2_048
    most_pivots: int = 1_024
    rings: int = 4
    tile_rows: int = 16_384


def quantise_vectors(
    df: DataFrame, id_col: str, vector_col: str, scale: int
) -> DataFrame:
    """Return ``id, vector`` with each component x quantised to ``floor(scale * x)``, so scores are exact integers.

    Drops only rows with a null id, a null vector, or a null or non-finite component. A component that
    overflows 64 bits becomes null, which indexing and searching report as an error.
    """
    vectors = df.select(
        column(id_col).cast("bigint"), column(vector_col).cast("array<double>")
    ).toDF("id", "x")
    valid_vectors = vectors.where(
        f"id IS NOT NULL AND (array_size(x) = 0 OR {all_finite('x')})"
    )
    component_sql = f"if(abs({scale} * c) < pow(2, 63), floor({scale} * c), NULL)"
    return valid_vectors.selectExpr(
        "id", f"transform(x, c -> {component_sql}) AS vector"
    )


@dataclass(frozen=True)
class PivotIndex:
    """A bucketed table of ``tile, members`` rows and a broadcast directory of at most ``most_pivots * rings`` annuli."""

    tiles: DataFrame
    buckets: int
    directory: Broadcast
    layout: PivotIndexConfig

    @classmethod
    def build(
        cls, vectors: DataFrame, config: PivotIndexConfig = PivotIndexConfig()
    ) -> PivotIndex:
        """Index the ``id, vector`` rows from ``quantise_vectors``. Shorter vectors are treated as zero-padded."""
        num_rows, dim, overflow_id = vectors.selectExpr(
            "count(1)", "greatest(max(size(vector)), 1)", _FIRST_OVERFLOW_ID_SQL
        ).first()
        _check_no_overflow(overflow_id, "component")
        hashed = vectors.selectExpr(
            "vector", "shiftrightunsigned(xxhash64(id, vector), 1) / pow(2, 63) AS draw"
        )
        sample = (
            hashed.where(f"draw * {num_rows} <= {config.sample_rows}")
            .orderBy("draw")
            .limit(config.sample_rows)
        )
        num_pivots = min(max(num_rows // config.rows_per_pivot, 1), config.most_pivots)
        pivots, radii = _fit_pivots_and_radii(
            _to_matrix(sample.toArrow()["vector"], dim).astype(float),
            num_pivots,
            config.rings,
        )

        def assign_annuli(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                points = _to_matrix(batch["vector"], dim).astype(float)
                pivot, distance = _find_nearest_pivots(points, pivots)
                annulus = pivot * config.rings + (distance[:, None] > radii[pivot]).sum(
                    1
                )
                columns = [
                    batch["id"],
                    batch["vector"],
                    annulus,
                    distance,
                    np.square(points).sum(1),
                ]
                yield pa.record_batch(
                    columns, ["id", "vector", "annulus", "distance", "square"]
                )

        schema = "id bigint, vector array<bigint>, annulus bigint, distance double, square double"
        keyed_vectors = checkpoint(vectors.mapInArrow(assign_annuli, schema))
        bound_exprs = (
            "min(distance) AS inner",
            "max(distance) AS outer",
            "max(square) AS square",
        )
        annuli = keyed_vectors.groupBy("annulus").agg(
            *map(expr, (*bound_exprs, f"ceil(count(1) / {config.tile_rows}) AS tiles"))
        )
        annuli = annuli.toArrow().sort_by("annulus")
        directory = {
            "pivots": pivots,
            **{name: annuli[name].to_numpy() for name in annuli.column_names},
        }
        directory["first_tile"] = np.cumsum(directory["tiles"]) - directory["tiles"]
        sc = vectors.sparkSession.sparkContext
        parallelism = min(sc.defaultParallelism, annuli.num_rows or 1)
        num_buckets = min(
            max(parallelism, num_rows // (8 * config.tile_rows)), Bucketed.MOST_BUCKETS
        )
        return cls(
            _build_tiles(keyed_vectors, directory, num_buckets),
            num_buckets,
            sc.broadcast(directory),
            config,
        )

    def search(
        self, queries: DataFrame, k: int = 10, exclude_self: bool = True
    ) -> DataFrame:
        """Return ``query_id, rank, id, score`` for the ``k`` highest inner products of each ``id, vector`` query.

        Ties are broken by ascending id. A query gets fewer than ``k`` rows if there are fewer candidates, and the
        result is empty if either side is. With ``exclude_self``, vectors with the query's id are excluded. Duplicate
        rows count separately, both as candidates and as queries. Other columns are ignored, regardless of name.
        Scores are exact for vectors of any length; a score in the result that overflows 64 bits raises an error.
        """
        if k < 1:
            raise InvalidInputError("A search needs k of at least 1.")
        staged_queries = stage(
            queries.selectExpr(
                "monotonically_increasing_id() AS query", "id", "vector"
            ),
            unfit=_FIRST_OVERFLOW_ID_SQL,
        )
        _check_no_overflow(staged_queries.totals["unfit"], "component")
        query_df = staged_queries.frame.withColumnRenamed("id", "query_id")
        num_annuli = len(self.directory.value["annulus"])
        top_k = query_df.selectExpr(
            "query", "query_id", "0L AS id", "0L AS score", "0 AS rank"
        ).limit(0)
        next_rank = 0
        step = self.layout.rings
        overflow_id = None
        while next_rank < num_annuli:
            thresholds = top_k.where(f"rank = {k}").selectExpr(
                "query", "score AS floor"
            )
            pending = query_df.join(thresholds, "query", "left").fillna(
                {"floor": _NO_THRESHOLD}
            )
            if next_rank:
                num_candidates = self._open_annuli(pending, next_rank)
                if not num_candidates:
                    break
                # If the bounds prune almost nothing, probe all remaining annuli at once to avoid extra passes.
                step = (
                    num_annuli
                    if num_candidates
                    > 0.9 * staged_queries.rows * (num_annuli - next_rank)
                    else step * _STEP_GROWTH
                )
            hits = self.hits(
                self.visits(pending, next_rank, next_rank + step),
                staged_queries.rows,
                k,
                exclude_self,
            )
            ranked = top_per_group(
                top_k.drop("rank").union(hits), "query", "score DESC, id", k
            )
            ranked = stage(
                ranked,
                unfit=f"min(if(abs(score) = {_OVERFLOW_SENTINEL}, query_id, NULL))",
            )
            top_k = ranked.frame
            overflow_id = ranked.totals["unfit"]
            next_rank = next_rank + step
        _check_no_overflow(overflow_id, "score")
        return top_k.select("query_id", "rank", "id", "score")

    def visits(self, queries: DataFrame, start_rank: int, stop_rank: int) -> DataFrame:
        """Pair each query with the tiles of its unpruned annuli ranked in ``[start_rank, stop_rank)``."""
        broadcast_directory = self.directory
        num_rings = self.layout.rings

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            directory = broadcast_directory.value
            for chunk, query_idx, annulus_idx in _iter_candidate_annuli(
                batches, directory, num_rings, slice(start_rank, stop_rank)
            ):
                pair_idx, tile_offset = expand_group_indices(
                    directory["tiles"][annulus_idx]
                )
                tile_keys = (
                    directory["annulus"][annulus_idx[pair_idx]],
                    directory["first_tile"][annulus_idx[pair_idx]] + tile_offset,
                )
                columns = [*chunk.take(query_idx[pair_idx]).columns, *tile_keys]
                yield pa.record_batch(columns, [*chunk.column_names, "annulus", "tile"])

        return queries.mapInArrow(
            route_queries, f"{queries.schema.toDDL()}, annulus bigint, tile bigint"
        )

    def hits(
        self, probes: DataFrame, queries: int, k: int, exclude_self: bool
    ) -> DataFrame:
        """Return the top ``k`` hits per query and tile. The query count, ``queries``, sets the number of scoring blocks."""
        dim = self.directory.value["pivots"].shape[1]
        num_blocks = queries // self.layout.tile_rows + 1

        def score_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for pair in (
                row
                for batch in batches
                for row in zip(batch["visitors"], batch["members"])
            ):
                tile_queries, candidates = (
                    pa.Table.from_struct_array(structs.values) for structs in pair
                )
                yield from _top_k_in_tile(
                    tile_queries, candidates, dim, k, exclude_self
                ).to_batches()

        grouped = probes.repartition(self.buckets, "tile").groupBy(
            "tile", expr(f"pmod(xxhash64(query), {num_blocks})")
        )
        query_blocks = grouped.agg(
            expr("collect_list(struct(query, query_id, vector, floor)) AS visitors")
        )
        joined = query_blocks.join(self.tiles.hint("merge"), "tile").select(
            "visitors", "members"
        )
        return joined.mapInArrow(
            score_tiles, "query bigint, query_id bigint, id bigint, score bigint"
        )

    def _open_annuli(self, queries: DataFrame, start_rank: int) -> int:
        """Count the unpruned annuli from ``start_rank`` onwards, summed over all queries."""
        broadcast_directory = self.directory
        num_rings = self.layout.rings

        def count_candidates(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            chunks = _iter_candidate_annuli(
                batches, broadcast_directory.value, num_rings, slice(start_rank, None)
            )
            yield pa.record_batch(
                {"open": [sum(len(query_idx) for _, query_idx, _ in chunks)]}
            )

        return (
            queries.mapInArrow(count_candidates, "open bigint")
            .selectExpr("sum(open)")
            .first()[0]
        )


def _check_no_overflow(overflow_id: int | None, value_kind: str) -> None:
    if overflow_id is not None:
        raise InvalidInputError(
            f"A {value_kind} of vector {overflow_id} does not fit 64 bits; use a smaller scale."
        )


def _build_tiles(
    keyed_vectors: DataFrame, directory: dict, num_buckets: int
) -> DataFrame:
    """Write and return the bucketed tile table: one row per annulus, or several for an oversized annulus."""
    tile_ranges = np.zeros((directory["annulus"].max(initial=0) + 1, 2), int)
    tile_ranges[directory["annulus"]] = np.column_stack(
        [directory["first_tile"], directory["tiles"]]
    )
    range_sql = (
        f"from_json('{tile_ranges.tolist()}', 'array<array<bigint>>')[int(annulus)]"
    )
    # Salt by row position, which is stable across reads of a checkpoint and also spreads duplicate rows.
    assigned = keyed_vectors.selectExpr(
        "*",
        f"{range_sql}[0] + pmod(xxhash64(monotonically_increasing_id()), {range_sql}[1]) AS tile",
    )
    tiles = (
        assigned.repartition(num_buckets, "tile")
        .groupBy("tile")
        .agg(expr("collect_list(struct(id, vector)) members"))
    )
    spark = keyed_vectors.sparkSession
    schema = "tile bigint, members array<struct<id:bigint,vector:array<bigint>>>"
    return (
        Table(
            spark,
            new_scratch_path(spark, "pivot-index"),
            schema,
            Bucketed("tile", num_buckets),
        )
        .replace(tiles)
        .read()
    )


def _iter_candidate_annuli(
    batches: Iterator[pa.RecordBatch], directory: dict, num_rings: int, ranks: slice
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield query chunks with the (query, annulus) index pairs in ``ranks`` whose bound meets the query's threshold."""
    dim = directory["pivots"].shape[1]
    chunk_size = max(_SCORES_PER_BATCH // (dim * int(directory["tiles"].sum())), 1)
    for chunk in (
        batch.slice(offset, chunk_size)
        for batch in batches
        for offset in range(0, len(batch), chunk_size)
    ):
        bounds, distances = _compute_upper_bounds(
            _to_matrix(chunk["vector"], dim).astype(float), directory, num_rings
        )
        probe_order = np.lexsort((distances, -bounds))[:, ranks]
        thresholds = chunk["floor"].to_numpy()[:, None]
        query_idx, rank_idx = np.nonzero(
            (np.take_along_axis(bounds, probe_order, 1) >= thresholds)
            | (thresholds == _NO_THRESHOLD)
        )
        yield chunk, query_idx, probe_order[query_idx, rank_idx]


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert integer vectors to matrix rows, zero-padded or truncated to ``dim`` columns."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    if (lengths == dim).all():
        return values.reshape(-1, dim)
    matrix = np.zeros((len(vectors), max(dim, lengths.max())), np.int64)
    matrix[expand_group_indices(lengths)] = values
    return matrix[:, :dim]


def _find_nearest_pivots(
    points: np.ndarray, pivots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    chunks = np.array_split(points, len(points) * len(pivots) // _SCORES_PER_BATCH + 1)
    nearest = np.concatenate(
        [
            (np.square(pivots).sum(1) - 2 * chunk @ pivots.T).argmin(1)
            for chunk in chunks
        ]
    )
    return nearest, np.linalg.norm(points - pivots[nearest], axis=1)


def _fit_pivots_and_radii(
    sample: np.ndarray, num_pivots: int, num_rings: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit pivots with a few k-means iterations and use each cluster's distance quantiles as its ring radii."""
    pivots = (
        sample[:num_pivots].copy() if len(sample) else np.zeros((1, sample.shape[1]))
    )
    for _ in range(5):
        nearest, _ = _find_nearest_pivots(sample, pivots)
        for pivot in np.unique(nearest):
            pivots[pivot] = sample[nearest == pivot].mean(0)
    (nearest, distances), radii = _find_nearest_pivots(sample, pivots), np.zeros(
        (len(pivots), num_rings - 1)
    )
    for pivot in np.unique(nearest):
        radii[pivot] = np.quantile(
            distances[nearest == pivot], np.arange(1, num_rings) / num_rings
        )
    return pivots, radii


def _compute_upper_bounds(
    points: np.ndarray, directory: dict, num_rings: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the score upper bound and the pivot distance for each query and annulus.

    Queries are computed one at a time so that their annuli sort identically in every step, regardless of batching.
    """
    distances = np.array(
        [np.linalg.norm(directory["pivots"] - point, axis=1) for point in points]
    )
    distances = distances[:, directory["annulus"] // num_rings]
    gaps = np.maximum(
        np.maximum(distances - directory["outer"], directory["inner"] - distances), 0
    )
    squared_norms = np.array([math.fsum(point * point) for point in points])[:, None]
    triangle_bounds = (squared_norms + directory["square"] - gaps * gaps) / 2
    rounding_margin = 1 + 1e-9 * (
        squared_norms + directory["square"] + distances * distances
    )
    return (
        np.minimum(triangle_bounds, np.sqrt(squared_norms * directory["square"]))
        + rounding_margin,
        distances,
    )


def _top_k_in_tile(
    tile_queries: pa.Table, candidates: pa.Table, dim: int, k: int, exclude_self: bool
) -> pa.Table:
    """Return ``query, query_id, id, score`` for each query's top ``k`` candidates that meet its score threshold."""
    hits = [np.empty((4, 0), np.int64)]
    if tile_queries.num_rows and candidates.num_rows:
        candidates = candidates.sort_by("id")
        ids = candidates["id"].to_numpy()
        targets = _to_matrix(candidates["vector"], dim).T
        float_targets = targets.astype(float)
        max_magnitude = float(np.abs(targets).max())
        for chunk in tile_queries.to_batches(max(_SCORES_PER_BATCH // len(ids), 1)):
            points = _to_matrix(chunk["vector"], dim)
            query_ids = chunk["query_id"].to_numpy()
            if dim * max_magnitude * float(np.abs(points).max(initial=0)) < 2**53:
                scores = (points.astype(float) @ float_targets).astype(np.int64)
            else:
                scores = _exact_inner_products(points, targets)
            if exclude_self:
                scores[query_ids[:, None] == ids] = _NO_THRESHOLD
            kth_idx = max(len(ids) - k, 0)
            cutoffs = np.maximum(
                np.partition(scores, kth_idx)[:, kth_idx], chunk["floor"].to_numpy()
            )[:, None]
            ties = (scores == cutoffs) & (cutoffs != _NO_THRESHOLD)
            query_idx, candidate_idx = np.nonzero(
                (scores > cutoffs) | ties & (ties.cumsum(1) <= k)
            )
            hits.append(
                [
                    chunk["query"].to_numpy()[query_idx],
                    query_ids[query_idx],
                    ids[candidate_idx],
                    scores[query_idx, candidate_idx],
                ]
            )
    return pa.table(list(np.hstack(hits)), ["query", "query_id", "id", "score"])


def _exact_inner_products(points: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Compute exact inner products, clamped to ``_OVERFLOW_SENTINEL``. Uses Python integers where int64 might overflow."""
    scores = points @ targets
    for query_idx, magnitudes in enumerate(
        np.abs(points.astype(float)) @ np.abs(targets.astype(float))
    ):
        at_risk_idx = np.flatnonzero(magnitudes >= 2**62)
        exact_scores = points[query_idx].astype(object) @ targets[
            :, at_risk_idx
        ].astype(object)
        scores[query_idx, at_risk_idx] = exact_scores.clip(
            -_OVERFLOW_SENTINEL, _OVERFLOW_SENTINEL
        )
    return scores
