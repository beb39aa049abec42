"""Exact cosine similarity search over dense and sparse vectors: top-k neighbours and pairs above a threshold.

Vectors have ``id, vector``, plus ``terms`` if sparse. Top-k results have ``id, rank, other_id, similarity``.
Similarities are compared at nine decimal places, ties are broken by id, and a zero vector has similarity 0.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from itemlens.conventions import validate_method
from itemlens.errors import InvalidInputError
from itemlens.kernels.scoring import (
    AVG_LENGTH_THRESHOLD,
    ExclusionRule,
    Kernel,
    Scorer,
    dense_kernel,
    links_only,
    sparse_kernel,
)
from itemlens.operators.blocks import Blocks, RangeFilter, score_blocks
from itemlens.operators.cells import (
    CellPartitioner,
    CentroidPartitioner,
    TermPartitioner,
)
from itemlens.operators.copies import (
    CopyGroups,
    search_top_k_with_dedup,
    search_pairs_with_dedup,
    drop_excess_duplicates,
)
from itemlens.operators.graphs import connected_components
from itemlens.operators.joins import lookup_join
from itemlens.operators.postings import PostingIndex, topic_sort_key_sql
from itemlens.operators.tiles import (
    HIT_COLUMNS,
    merge_top_k_hits,
    score_all_pairs,
    score_cells,
    score_in_place,
    score_one_cell,
)
from itemlens.settings import TASK_ROWS, TILE_ROWS
from itemlens.staging import Staged, checkpoint, run_concurrently, stage

NO_THRESHOLD = "-2D AS floor"

# Long texts would be replicated to too many term cells, so they are scored in blocks or through a posting index.
_IS_LONG = "size(terms) > 128"

# Holds the first ids in tie-break order, to pad the results of queries that share terms with too few targets.
_PADDING_CELL = "array(-1L)"

# Dense vectors are replicated to neighbouring cells only if the average replicated size per vector is within this limit.
_MAX_BYTES_PER_VECTOR = 32 << 10

# Scoring a pair costs far more in term cells than in blocks, so cells only pay off for a small fraction of all pairs.
_MAX_CELL_PAIR_FRACTION = 1 / 64

# Sparse block search samples 1 in N targets to set its thresholds, leaving about N candidates per requested hit.
_FLOOR_STEP = 16

# Limits on the sparse query count, in tiles. Above the first, merging top-k results from every target partition is too
# expensive. Below the second, there are too few queries to justify shuffling every target to each of its term cells.
_MOST_TILES_IN_PLACE = 1 / 32
_LEAST_TILES_IN_CELLS = 8

# Approximate number of sparse queries to sample when choosing between term cells and blocks.
_QUERY_SAMPLE_SIZE = 128


@dataclass(frozen=True)
class VectorSpace:
    """The scoring kernel and partitioning strategy for a vector type.

    Dense vectors may also be filtered: ``barring`` applies the filter to pairs, ``routing`` to whole blocks.
    """

    kernel: Kernel
    divide: Callable[[Staged], CellPartitioner]
    barring: ExclusionRule | None = None
    routing: RangeFilter = RangeFilter()


DENSE = VectorSpace(dense_kernel, CentroidPartitioner.fit)
SPARSE = VectorSpace(sparse_kernel, TermPartitioner.fit)


def get_vector_space(method: str) -> VectorSpace:
    """Return the vector space for a vectorisation method."""
    return DENSE if validate_method(method) == "dense" else SPARSE


def find_nearest(
    queries: Staged,
    targets: DataFrame,
    space: VectorSpace,
    skip_self: bool = True,
    high_ids_first: bool = False,
) -> DataFrame:
    """Return each query's top-k targets. Queries need a ``k`` column and must be staged with ``longest="max(k)"``.

    Small query sets are broadcast. Larger ones are scored in the cells or blocks that may contain their hits.
    """
    scoring = Scorer(space.kernel, skip_self, high_ids_first, space.barring)
    prepared_queries = queries.select("*", NO_THRESHOLD)
    max_k = queries.totals["longest"] or 1
    num_tiles = queries.rows / TILE_ROWS.of(queries.spark)
    if _can_broadcast_queries(queries) and (
        "terms" not in targets.columns or num_tiles <= _MOST_TILES_IN_PLACE
    ):
        return merge_top_k_hits(
            score_in_place(prepared_queries, targets, scoring), scoring, max_k
        ).select(*HIT_COLUMNS)

    candidates = drop_excess_duplicates(targets, max_k + 1, high_ids_first)
    if _fits_one_tile(candidates):
        return score_one_cell(prepared_queries, candidates.frame, scoring).select(
            *HIT_COLUMNS
        )
    partitioner = space.divide(candidates)
    if isinstance(partitioner, TermPartitioner):
        search_args = prepared_queries, candidates, scoring, min(max_k, candidates.rows)
        use_term_cells = (
            num_tiles >= _LEAST_TILES_IN_CELLS
            and _should_use_term_cells(candidates)
            and _has_low_replication(*search_args)
        )
        return (_search_terms if use_term_cells else _search_blocks)(
            *search_args
        ).select(*HIT_COLUMNS)
    cell_assignments = partitioner.promising(
        prepared_queries.frame
    ), partitioner.promising(candidates.frame)
    initial_hits, bounded_queries = _first_pass(*cell_assignments, scoring, max_k)
    query_blocks = Blocks.pack(
        prepared_queries.derive(bounded_queries),
        scoring,
        space.routing,
        is_offering=False,
    )
    target_blocks = Blocks.pack(
        candidates.derive(cell_assignments[1]), scoring, space.routing, is_offering=True
    )
    return merge_hits(
        initial_hits.unionByName(score_blocks(query_blocks, target_blocks, scoring)),
        scoring,
        max_k,
    ).select(*HIT_COLUMNS)


def neighbours(rows: DataFrame, space: VectorSpace, k: int) -> DataFrame:
    """Return the ``k`` nearest neighbours of each vector, excluding itself."""
    scoring = Scorer(space.kernel, barring=space.barring)
    query_exprs = ("*", f"{k} AS k", NO_THRESHOLD)

    def search(vectors: Staged) -> DataFrame:
        if _fits_one_tile(vectors):
            return score_one_cell(
                vectors.select(*query_exprs), vectors.frame, scoring
            ).select(*HIT_COLUMNS)
        partitioner = space.divide(vectors)
        queries = vectors.select(*query_exprs)
        if not isinstance(partitioner, TermPartitioner):
            with_cells = vectors.derive(
                partitioner.promising(vectors.frame).selectExpr(*query_exprs)
            )
        elif _should_use_term_cells(vectors):
            return _search_terms(queries, vectors, scoring, min(k, vectors.rows))
        else:
            with_cells = _with_topic_cells(
                _with_initial_thresholds(queries, vectors, scoring, k)
            )
        blocks = Blocks.pack(with_cells, scoring, space.routing, is_offering=True)
        hits = blocks.own_hits().union(score_blocks(blocks, blocks, scoring))
        expected_rows = vectors.rows * min(k, vectors.rows)
        if isinstance(partitioner, TermPartitioner):
            return merge_hits(hits, scoring, k, expected_rows).select(*HIT_COLUMNS)
        return merge_top_k_hits(
            _repartition_by_query(hits, expected_rows), scoring, k
        ).select(*HIT_COLUMNS)

    return search_top_k_with_dedup(rows, k, search)


def should_search_all_neighbours(spark: SparkSession, pairs: int, rows: int) -> bool:
    """Return whether this many directed ``pairs`` cost more than ``neighbours``, which scores each unordered pair once."""
    return rows > TILE_ROWS.of(spark) and 2 * pairs > rows**2


def find_similar_pairs(
    rows: DataFrame, space: VectorSpace, threshold: float
) -> DataFrame:
    """Return ``id, other_id, similarity`` for every pair with ``id < other_id`` and ``similarity >= threshold``."""
    return search_pairs_with_dedup(
        rows,
        lambda vectors: deduplicate_pairs(
            find_hits_above_threshold(vectors, space, threshold)
        ),
    )


def find_hits_above_threshold(
    vectors: Staged, space: VectorSpace, threshold: float
) -> DataFrame:
    """Run a similarity self-join at ``threshold``. A pair may appear in either direction and more than once."""
    if not 0 < threshold <= 1:
        raise InvalidInputError(
            f"A similarity threshold must be above 0 and at most 1, not {threshold}."
        )
    scoring = Scorer(space.kernel)
    threshold_sql = f"{threshold}D AS floor"
    if _fits_one_tile(vectors):
        return score_one_cell(
            vectors.select("*", threshold_sql), vectors.frame, scoring
        )
    if "terms" in vectors.frame.columns:
        return find_sparse_hits(
            vectors.select("*", threshold_sql), vectors, scoring, threshold
        )
    queries, targets = space.divide(vectors).for_pairs(vectors.frame, threshold)
    [replication_factor] = queries.selectExpr("coalesce(avg(size(cells)), 0)").first()
    if replication_factor * vectors.size > _MAX_BYTES_PER_VECTOR * vectors.rows:
        return score_all_pairs(vectors.select("*", threshold_sql), scoring)
    return score_cells(queries.selectExpr("*", threshold_sql), targets, scoring)


def find_sparse_hits(
    queries: Staged, targets: Staged, scoring: Scorer, threshold: float
) -> DataFrame:
    """Run a similarity self-join on sparse vectors, scoring every pair that reaches ``threshold``.

    Queries with a ``k`` column are scored against all their matches; otherwise a pair may be scored in one direction only.
    """

    def search_index(query_df: DataFrame, index_vectors: Staged) -> DataFrame:
        index = PostingIndex.build(index_vectors)
        return score_cells(
            index.within_reach(query_df, f"{threshold}D"), index.shards, scoring
        )

    if _are_mostly_long(targets):
        return search_index(queries.frame, targets)
    partitioner = TermPartitioner.fit(targets)
    short_targets = targets.where(f"NOT {_IS_LONG}")
    cell_assignments = (
        partitioner.for_pairs(side.frame.where(f"NOT {_IS_LONG}"), threshold)[0]
        for side in (queries, targets)
    )
    searches = [lambda: score_cells(*cell_assignments, scoring)]
    long_queries = stage(queries.frame.where(_IS_LONG))
    if long_queries.rows:
        searches.append(lambda: search_index(queries.frame, long_queries))
    if long_queries.rows and "k" in long_queries.frame.columns:
        broadcast_search = partial(
            score_in_place, long_queries, short_targets.frame, scoring
        )
        searches.append(
            broadcast_search
            if _can_broadcast_queries(long_queries)
            else partial(search_index, long_queries.frame, short_targets)
        )
    return reduce(DataFrame.union, run_concurrently(targets.spark, *searches))


def with_shared_terms(hits: DataFrame, vectors: Staged) -> DataFrame:
    """Add ``shared_terms``, the number of terms common to both sparse vectors of a hit."""
    with_query_terms = lookup_join(
        hits, vectors.select("id", "terms"), ["id"], costly=True
    )
    with_both_terms = lookup_join(
        with_query_terms,
        vectors.select("id AS other_id", "terms AS other_terms"),
        ["other_id"],
    )
    return with_both_terms.selectExpr(
        *hits.columns,
        "bigint(size(array_intersect(terms, other_terms))) AS shared_terms",
    )


def deduplicate_pairs(hits: DataFrame) -> DataFrame:
    """Deduplicate pairs found in both directions or in multiple cells, keeping the highest similarity."""
    pair_key = expr("least(id, other_id) AS id"), expr(
        "greatest(id, other_id) AS other_id"
    )
    return hits.groupBy(*pair_key).agg(expr("max(similarity) AS similarity"))


def find_families(rows: DataFrame, space: VectorSpace, threshold: float) -> DataFrame:
    """Return ``id, family_id, family_size`` for the connected components of pairs with ``similarity >= threshold``.

    Vectors are deduplicated before the search, and each tile emits only enough edges to connect its
    items, so even a very large family is never expanded into all of its pairs.
    """
    vectors = checkpoint(rows)
    unique_vectors, duplicates = CopyGroups.of(vectors)
    edges = find_hits_above_threshold(
        unique_vectors,
        replace(space, kernel=partial(links_only, space.kernel)),
        threshold,
    )
    components = connected_components(
        edges.selectExpr("id AS node", "other_id AS other")
    )
    nodes = (
        vectors.select("id")
        .join(duplicates.for_join(), "id", "left")
        .selectExpr("id", "coalesce(first, id) AS node")
    )
    with_components = lookup_join(nodes, components, ["node"], "left", costly=True)
    members = checkpoint(
        with_components.selectExpr("id", "coalesce(component, node) AS component")
    )
    families = members.groupBy("component").agg(
        expr("min(id) AS family_id"), expr("count(1) AS family_size")
    )
    return lookup_join(members, stage(families), ["component"]).select(
        "id", "family_id", "family_size"
    )


def _first_pass(
    queries: DataFrame, targets: DataFrame, scoring: Scorer, longest: int
) -> tuple[DataFrame, DataFrame]:
    """Return the hits from the most likely cells, and the queries with ``floor`` set to their k-th best similarity."""
    initial_hits = checkpoint(
        merge_hits(score_cells(queries, targets, scoring), scoring, longest)
    )
    return initial_hits, _with_floors(queries, initial_hits)


def _with_floors(queries: DataFrame, ranked_hits: DataFrame) -> DataFrame:
    thresholds = ranked_hits.where("rank = k").selectExpr(
        "id", "similarity AS kth_best"
    )
    joined_df = queries.join(thresholds.hint("merge"), "id", "left")
    return joined_df.selectExpr(
        "* EXCEPT (floor, kth_best)", "coalesce(kth_best, floor) AS floor"
    )


def _with_initial_thresholds(
    queries: Staged, targets: Staged, scoring: Scorer, longest: int
) -> Staged:
    """Set each sparse query's ``floor`` to its k-th best similarity in a target sample, unless the sample fits one tile.

    Without a threshold, every task would return a full top-k list per query. Thresholds never prune a true hit.
    """
    sample_df = targets.frame.where(
        f"pmod(xxhash64(id, {targets.rows}), {_FLOOR_STEP}) = 0"
    )
    sample = Staged(sample_df, targets.rows // _FLOOR_STEP, targets.size // _FLOOR_STEP)
    if _fits_one_tile(sample):
        return queries
    return queries.derive(
        checkpoint(
            _with_floors(
                queries.frame, _search_blocks(queries, sample, scoring, longest)
            )
        )
    )


def _search_blocks(
    queries: Staged, targets: Staged, scoring: Scorer, longest: int
) -> DataFrame:
    """Return the top-k hits for sparse queries by scoring them against every target block."""
    bounded_queries = _with_initial_thresholds(queries, targets, scoring, longest)
    query_blocks, target_blocks = run_concurrently(
        targets.spark,
        lambda: Blocks.pack(
            _with_topic_cells(bounded_queries),
            scoring,
            RangeFilter(),
            is_offering=False,
        ),
        lambda: Blocks.pack(
            _with_topic_cells(targets), scoring, RangeFilter(), is_offering=True
        ),
    )
    return merge_hits(
        score_blocks(query_blocks, target_blocks, scoring), scoring, longest
    )


def _with_topic_cells(vectors: Staged) -> Staged:
    return vectors.select("*", f"array({topic_sort_key_sql()}) AS cells")


def _should_use_term_cells(vectors: Staged) -> bool:
    """Return whether the sparse vectors are mostly short and their leading terms produce few candidate pairs."""
    if _are_mostly_long(vectors):
        return False
    num_pairs = TermPartitioner.fit(vectors).crowding(
        vectors.frame.where(f"NOT {_IS_LONG}")
    )
    return num_pairs <= _MAX_CELL_PAIR_FRACTION * vectors.rows**2


def _has_low_replication(
    queries: Staged, targets: Staged, scoring: Scorer, longest: int
) -> bool:
    """Return whether the shuffle for a term-cell search would stay proportional to the number of vectors.

    A large k reaches the cells of frequent terms, where each vector is replicated once per tile of the other side.
    Replication is estimated from a sample of the queries; the sample does not affect the search results.
    """
    is_sampled = f"pmod(xxhash64(id), {max(queries.rows // _QUERY_SAMPLE_SIZE, 1)}) = 0"
    sample = stage(queries.frame.where(f"{is_sampled} AND NOT {_IS_LONG}"))
    sample_hits = merge_top_k_hits(
        score_in_place(sample, targets.frame, scoring), scoring, longest
    )
    bounded_queries = _with_floors(sample.frame, sample_hits)
    short_targets = targets.frame.where(f"NOT {_IS_LONG}")
    query_counts, target_counts = (
        side.selectExpr("explode(cells) AS cell")
        .groupBy("cell")
        .agg(expr(f"count(1) AS {name}"))
        for side, name in zip(
            TermPartitioner.fit(targets).within_reach(bounded_queries, short_targets),
            ("queries", "targets"),
        )
    )
    [num_pairs] = (
        query_counts.join(target_counts, "cell")
        .selectExpr("coalesce(sum(queries * targets), 0)")
        .first()
    )
    replicated_rows = (
        num_pairs * queries.rows / max(sample.rows, 1) / TILE_ROWS.of(queries.spark)
    )
    return replicated_rows <= queries.rows + targets.rows


def _second_pass(
    queries: DataFrame,
    targets: DataFrame,
    all_targets: Staged,
    scoring: Scorer,
    longest: int,
) -> DataFrame:
    """Score sparse cells, padding queries that have too few positive hits with the first targets in tie-break order."""
    padding_targets = checkpoint(
        all_targets.frame.orderBy("id", ascending=not scoring.high_ids_first).limit(
            longest + 1
        )
    )
    padded_queries = queries.withColumn(
        "cells", expr(f"concat(cells, if(floor < 1e-8, {_PADDING_CELL}, array()))")
    )
    candidates = targets.unionByName(
        padding_targets.selectExpr("*", f"{_PADDING_CELL} AS cells"),
        allowMissingColumns=True,
    )
    return score_cells(padded_queries, candidates, scoring)


def _search_terms(
    queries: Staged, targets: Staged, scoring: Scorer, longest: int
) -> DataFrame:
    """Search the most likely cells, then any that could improve the hits. Only pairs of short texts use term cells."""

    def search_long_queries() -> DataFrame:
        long_queries = stage(queries.frame.where(_IS_LONG))
        if _can_broadcast_queries(long_queries):
            return score_in_place(
                long_queries, targets.frame.where(lit(long_queries.rows > 0)), scoring
            )
        return _search_blocks(long_queries, targets, scoring, longest)

    def search_short_queries() -> DataFrame:
        partitioner = TermPartitioner.fit(targets)
        long_targets = stage(targets.frame.where(_IS_LONG))
        short_queries, short_targets = (
            partitioner.promising(side.frame.where(f"NOT {_IS_LONG}"))
            for side in (queries, targets)
        )
        initial_hits, bounded_queries = _first_pass(
            short_queries, short_targets, scoring, longest
        )
        hits = initial_hits.unionByName(
            _second_pass(
                *partitioner.within_reach(bounded_queries, short_targets),
                targets,
                scoring,
                longest,
            )
        )
        if not long_targets.rows:
            return hits
        index = PostingIndex.build(long_targets)
        return hits.unionByName(
            score_cells(
                index.within_reach(bounded_queries.drop("cells")), index.shards, scoring
            )
        )

    hits = DataFrame.unionByName(
        *run_concurrently(targets.spark, search_short_queries, search_long_queries)
    )
    return merge_hits(hits, scoring, longest).select(*HIT_COLUMNS)


def _can_broadcast_queries(queries: Staged) -> bool:
    return queries.is_small and queries.rows <= TILE_ROWS.of(queries.spark)


def _estimate_term_count(vectors: Staged) -> int:
    """Estimate the total number of terms in sparse vectors, assuming 8 bytes per key and 8 bytes per value."""
    return vectors.size // 16 if "terms" in vectors.frame.columns else 0


def _are_mostly_long(vectors: Staged) -> bool:
    return _estimate_term_count(vectors) > AVG_LENGTH_THRESHOLD * vectors.rows


def _fits_one_tile(vectors: Staged) -> bool:
    return max(vectors.rows, _estimate_term_count(vectors) // 32) <= TILE_ROWS.of(
        vectors.spark
    )


def merge_hits(
    hits: DataFrame, scoring: Scorer, longest: int, expected_rows: int = 0
) -> DataFrame:
    """Deduplicate pairs scored in multiple cells, then apply ``merge_top_k_hits``. The highest score is the exact one."""
    pairs = (
        _repartition_by_query(hits, expected_rows)
        .groupBy("id", "other_id", "k")
        .agg(expr("max(similarity) AS similarity"))
    )
    return merge_top_k_hits(pairs, scoring, longest)


def _repartition_by_query(hits: DataFrame, expected_rows: int) -> DataFrame:
    """Repartition hits by query id, using more partitions than the session default if ``expected_rows`` requires it."""
    spark = hits.sparkSession
    num_partitions = math.ceil(expected_rows / TASK_ROWS.of(spark))
    exceeds_default = num_partitions > int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        hits.repartition(num_partitions, "id")
        if exceeds_default
        else hits.repartition("id")
    )
