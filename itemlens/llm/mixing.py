"""Mix possibly overlapping sources according to target weights.

Documents with the same set of sources form a *pool*. Only pool totals are collected to the driver, where a
minimum-cost flow allocates their words to the source quotas while minimising document repetition.
Each pool's documents are then logically concatenated in a seeded order, once per epoch, and each source
takes the word interval allocated to it. Words are counted once, no text is shuffled, and only rows
near an interval boundary are sorted.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from fractions import Fraction
from functools import reduce
from itertools import accumulate, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    regexp_count,
    shiftright,
    sort_array,
    spark_partition_id,
    when,
    xxhash64,
)

from itemlens.conventions import SEED
from itemlens.errors import InvalidInputError
from itemlens.llm.flow import allocate_capped_shares, solve_min_cost_flow
from itemlens.llm.rows import column, packed, text_or_empty
from itemlens.staging import Staged, checkpoint, collect_at_most, stage

# Maximum number of pools per plan. Sources are manually weighted categories, so cardinality should be low.
MAX_POOLS = 100_000

Source = str | None
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Sequence[float]]

# Use few ranges per radix pass so that partial aggregation reduces each task's rows to a few totals.
_DIGIT_BITS = 6
_WORD = r"[^\x20\x09-\x0D]+"
_ALLOCATION_TYPE = pa.struct(
    {
        "source": pa.string(),
        "source_size": pa.int64(),
        "target": pa.float64(),
        "start": pa.int64(),
        "stop": pa.int64(),
    }
)


@dataclass(frozen=True)
class MixConfig:
    """Source weights and sampling limits for a data mix.

    ``weights`` maps sources to weights (0 if absent), or is a function called with all sources in code
    point order, null last. The total budget is ``volume`` times the corpus word count. Each source is capped at
    ``max_epochs`` times its own word count, and any excess is redistributed to the others by weight.

    Word targets are met exactly by taking partial documents at interval boundaries. With
    ``whole_documents``, a boundary document is included only if most of it lies inside the interval.
    """

    weights: Weights
    volume: float = 1.0
    max_epochs: int = 1
    whole_documents: bool = False
    seed: int = SEED


def word_count(text: Column) -> Column:
    """Count words delimited by ASCII whitespace."""
    return regexp_count(text, lit(_WORD)).cast("bigint")


def plan_mix(
    docs: DataFrame,
    config: MixConfig,
    source_col: str = "source",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's word count and sampling plan as ``doc_id, size, sources, draws``.

    ``source_col`` holds a source or an array of sources. ``sources`` lists their ``source, source_size,
    target``; ``draws`` has a ``source, epoch, first_word, words`` entry for each time the document is sampled.

    Null is a valid source, and an empty or null array maps to it. Null and blank texts
    have size 0 and are never sampled. Ids only seed the ordering, so they may be null; duplicate rows count
    as separate documents. The result is independent of row order and partitioning. Long texts are not
    truncated. Empty input returns no rows. Other columns are ignored, regardless of name.
    """
    return _build_mix_plan(docs, config, source_col, id_col, text_col).select(
        "doc_id", "size", "sources", "draws"
    )


def mix(
    docs: DataFrame,
    config: MixConfig,
    source_col: str = "source",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the mixed corpus, emitting each row unchanged as often as ``plan_mix`` samples it in whole-document mode.

    A pool's intervals are contiguous, so documents up to a sort key cutoff are sampled once more than
    the rest. Only that cutoff is joined back to the texts, which are replicated without a shuffle. If it falls
    among rows with the same id and text, exactly the required number of them get an extra copy.
    """
    plan_df = _build_mix_plan(
        docs, replace(config, whole_documents=True), source_col, id_col, text_col
    )
    sample_counts = plan_df.where("size > 0").selectExpr(
        "pattern", "turn", "copy AS count", "size(draws) AS uses"
    )
    cutoff_exprs = (
        "max(struct(uses, turn, count)) AS early",
        "min(struct(uses, turn)) AS late",
    )
    is_tied = "early.uses > late.uses AND early.turn = late.turn AS is_tied"
    cutoffs = stage(
        sample_counts.groupBy("pattern")
        .agg(*map(expr, cutoff_exprs))
        .selectExpr("*", is_tied),
        ties="count_if(is_tied)",
    )

    non_blank_df = docs.where(text_or_empty(text_col).rlike(_WORD))
    keyed_df = packed(
        non_blank_df, *_pool_and_sort_keys(docs, config, source_col, id_col, text_col)
    )
    # Safe to broadcast: there is one cutoff per pool, and planning rejects more than MAX_POOLS.
    keyed_df = keyed_df.join(broadcast(cutoffs.frame), "pattern")
    copies_expr = "if(turn < early.turn OR turn = early.turn AND NOT is_tied, early.uses, late.uses)"
    mixed_df = keyed_df.selectExpr(
        "row", f"explode(array_repeat(true, {copies_expr}))"
    ).select("row.*")
    if not cutoffs.totals["ties"]:
        return mixed_df
    return mixed_df.union(
        _limit_tied_rows(keyed_df.where("is_tied AND turn = early.turn")).select(
            "row.*"
        )
    )


def _limit_tied_rows(tied_df: DataFrame) -> DataFrame:
    """Keep ``early.count`` tied rows per pool. There may be many, so number them per partition to avoid skew."""
    tied_df = checkpoint(tied_df.withColumn("part", spark_partition_id()))
    partition_counts = tied_df.groupBy("pattern", "part").count()
    partition_counts = partition_counts.selectExpr(
        "*", "sum(count) OVER (PARTITION BY pattern ORDER BY part) - count AS before"
    )
    row_number_expr = "before + row_number() OVER (PARTITION BY pattern, part ORDER BY xxhash64(to_json(row))) AS number"
    return (
        tied_df.join(partition_counts, ["pattern", "part"])
        .selectExpr("*", row_number_expr)
        .where("number <= early.count")
    )


def _pool_and_sort_keys(
    docs: DataFrame, config: MixConfig, source_col: str, id_col: str, text_col: str
) -> list[Column]:
    """Return the pool key ``pattern`` (the row's sorted sources) and the sort key ``turn`` (a seeded hash)."""
    source_array = (
        column(source_col)
        if dict(docs.dtypes)[source_col].startswith("array")
        else array(column(source_col))
    )
    sources = when(
        F.size(source_array) > 0, source_array.cast("array<string>")
    ).otherwise(array(lit(None)))
    sort_key = xxhash64(lit(config.seed), column(id_col), column(text_col))
    return [
        sort_array(array_distinct(sources)).alias("pattern"),
        sort_key.alias("turn"),
    ]


def _build_mix_plan(
    docs: DataFrame, config: MixConfig, source_col: str, id_col: str, text_col: str
) -> DataFrame:
    """Build the ``plan_mix`` output plus the internal ``pattern``, ``turn`` and ``copy`` columns."""
    word_counts = docs.select(
        column(id_col).alias("doc_id"),
        word_count(text_or_empty(text_col)).alias("size"),
        *_pool_and_sort_keys(docs, config, source_col, id_col, text_col),
        spark_partition_id().alias("part"),
    )
    checkpointed_df = checkpoint(word_counts)
    pools = collect_at_most(
        checkpointed_df.groupBy("pattern").agg(F.sum("size").alias("size")), MAX_POOLS
    )
    if pools is None:
        raise InvalidInputError(
            f"{source_col!r} has over {MAX_POOLS} distinct values; group them into categories."
        )
    allocations = broadcast(
        docs.sparkSession.createDataFrame(_allocate_pools(pools, config))
    )
    positioned_df = _assign_positions(checkpointed_df, allocations).join(
        allocations, "pattern"
    )
    return positioned_df.selectExpr(
        *("doc_id", "size", "pattern", "turn", "copy"),
        "transform(routes, route -> struct(route.source, route.source_size, route.target)) AS sources",
        f"{_draws_sql(config)} AS draws",
    )


def _assign_positions(df: DataFrame, allocations: DataFrame) -> DataFrame:
    """Add ``position``, a word offset within the pool that yields the same samples as the exact offset would.

    All rows between two interval boundaries are sampled identically, so their order does not matter. Radix
    selection narrows down the boundaries, one sort key digit per pass, until the rows at each boundary
    share a sort key or their count is at most the radix. Only those rows are sorted.
    """
    resolved_dfs = []
    candidates = df.selectExpr("*", "0L AS position")
    for shift in range(64 - _DIGIT_BITS, 0, -_DIGIT_BITS):
        candidates = candidates.withColumn("range", shiftright("turn", shift))
        boundaries = _find_boundary_ranges(candidates, allocations)
        # Safe to broadcast: each interval ends in one range, so there are no more boundary ranges than allocations.
        candidates = candidates.join(
            broadcast(boundaries.frame), ["pattern", "position"], "left"
        )
        candidates = candidates.selectExpr(
            "* EXCEPT (marks)",
            "array_max(filter(marks, mark -> mark.range <= range)) AS mark",
        )
        in_boundary_range = expr("mark.range <=> range")
        resolved_dfs.append(
            candidates.where(~in_boundary_range)
            .withColumn("position", coalesce("mark.stop", "position"))
            .drop("mark")
        )
        candidates = checkpoint(
            candidates.where(in_boundary_range)
            .withColumn("position", col("mark.start"))
            .drop("mark")
        )
        if not boundaries.totals["crowded"]:
            break
    return _assign_cumulative_offsets(candidates).unionByName(
        reduce(DataFrame.unionByName, resolved_dfs), allowMissingColumns=True
    )


def _find_boundary_ranges(df: DataFrame, allocations: DataFrame) -> Staged:
    """For each ``pattern, position`` group, return the sort key ranges that contain an interval boundary as ``marks``."""
    needs_split = (
        f"count(1) > {1 << _DIGIT_BITS} AND min(turn) < max(turn) AS is_crowded"
    )
    ranges = df.groupBy("pattern", "position", "range").agg(
        F.sum("size").alias("size"), expr(needs_split)
    )
    ranges = ranges.selectExpr(
        "*",
        "position + sum(size) OVER (PARTITION BY pattern, position ORDER BY range) AS stop",
    )
    has_boundary = "exists(routes, route -> try_mod(route.stop, pool_size) BETWEEN stop - size AND stop - 1)"
    ranges_agg = expr(
        "collect_list(struct(range, stop - size AS start, stop, is_crowded)) AS marks"
    )
    boundary_ranges = (
        ranges.join(allocations, "pattern")
        .where(has_boundary)
        .groupBy("pattern", "position")
        .agg(ranges_agg)
    )
    return stage(boundary_ranges, crowded="count_if(array_max(marks.is_crowded))")


def _assign_cumulative_offsets(df: DataFrame) -> DataFrame:
    """Add cumulative word offsets to rows that share a ``position``; ``copy`` numbers rows with the same sort key from 1.

    There may be many duplicate rows, so they are counted first and then numbered per partition to avoid skew.
    """
    group_cols = ["pattern", "position", "turn", "size", "part"]
    word_offset = "sum(count * size) OVER (PARTITION BY pattern, position ORDER BY turn, size, part) - count * size"
    copy_offset = "sum(count) OVER (PARTITION BY pattern, position, turn, size ORDER BY part) - count"
    offsets_df = (
        df.groupBy(group_cols)
        .count()
        .selectExpr(
            *group_cols,
            f"{word_offset} AS words_before",
            f"{copy_offset} AS copies_before",
        )
    )
    row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(group_cols)} ORDER BY part) AS number"
    numbered_df = df.join(offsets_df, group_cols).selectExpr("*", row_number_expr)
    return numbered_df.selectExpr(
        "* EXCEPT (position, words_before, copies_before, number)",
        "position + words_before + (number - 1) * size AS position",
        "copies_before + number AS copy",
    )


def _allocate_pools(pools: pa.Table, config: MixConfig) -> pa.Table:
    """Allocate each pool's words across epochs as one interval per source; return ``pattern, pool_size, routes``."""

    def nulls_last_key(source: Source) -> tuple[bool, str]:
        return source is None, source or ""

    sorted_pools = sorted(
        pools.to_pylist(),
        key=lambda pool: [nulls_last_key(source) for source in pool["pattern"]],
    )
    pool_keys = [pool["pattern"] for pool in sorted_pools]
    pool_sizes = [pool["size"] for pool in sorted_pools]
    sources = sorted(
        {source for pool_key in pool_keys for source in pool_key}, key=nulls_last_key
    )
    source_to_index = {source: i for i, source in enumerate(sources)}
    source_sizes = [0] * len(sources)
    pool_sources = [
        [source_to_index[source] for source in pool_key] for pool_key in pool_keys
    ]
    for size, source_indices in zip(pool_sizes, pool_sources):
        for i in source_indices:
            source_sizes[i] += size

    weights = (
        config.weights(sources)
        if callable(config.weights)
        else [config.weights.get(name, 0) for name in sources]
    )
    if (
        len(weights) != len(sources)
        or min(*weights, config.volume, config.max_epochs - 1) < 0
    ):
        raise InvalidInputError(
            "A mix needs a weight per source, none negative, and at least one epoch."
        )
    caps = [config.max_epochs * size for size in source_sizes]
    targets = allocate_capped_shares(
        Fraction(config.volume) * sum(pool_sizes), [*map(Fraction, weights)], caps
    )
    allocations = [
        [
            (sources[i], source_sizes[i], float(targets[i]), *interval)
            for i, interval in zip(flow, pairwise(accumulate(flow.values(), initial=0)))
        ]
        for flow in solve_min_cost_flow(
            pool_sizes, pool_sources, [*map(round, targets)], config.max_epochs
        )
    ]
    schema = pa.schema(
        {
            "pattern": pa.list_(pa.string()),
            "pool_size": pa.int64(),
            "routes": pa.list_(_ALLOCATION_TYPE),
        }
    )
    return pa.table([pool_keys, pool_sizes, allocations], schema=schema)


def _draws_sql(config: MixConfig) -> str:
    """Build SQL that intersects a document's word range in each epoch with each allocated interval."""
    start, stop = (
        f"route.{bound} - position - epoch * pool_size" for bound in ("start", "stop")
    )
    if config.whole_documents:
        first_word = "0L"
        num_words = f"if({start} <= size DIV 2 AND size DIV 2 < {stop}, size, 0L)"
    else:
        first_word = f"greatest({start}, 0)"
        num_words = f"least({stop}, size) - greatest({start}, 0)"
    draw_expr = f"named_struct('source', route.source, 'epoch', epoch, 'first_word', {first_word}, 'words', {num_words})"
    overlaps_expr = f"transform(sequence(0, {config.max_epochs - 1}), epoch -> transform(routes, route -> {draw_expr}))"
    return f"filter(flatten({overlaps_expr}), draw -> draw.words > 0)"
