"""Exact top-k search over more vectors than fit in a single task.

Vectors are sorted so that similar ones are adjacent, then packed into blocks. A block pair is pruned if
its centroids and radii, or its attribute ranges, rule out any hit. Blocks are stored once, a few per
partition (the ``shelf`` column). Each task reads two partitions in place (see ``grid``), and one matrix product
updates the top-k lists of both sides. More vectors therefore mean more tasks, not longer ones. When it is cheaper,
a dense query is scored only against the groups within a block that can contain a hit (see ``kernels.groups``).
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, product
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id, spark_partition_id

from itemlens.kernels.blocks import Block, build_block
from itemlens.kernels.groups import assign_groups
from itemlens.kernels.rows import flatten_list_array
from itemlens.kernels.scoring import HIT_SCHEMA, Scorer
from itemlens.operators.grid import (
    deserialise_table,
    serialise_table,
    cross_join_partitions,
)
from itemlens.operators.joins import prefilter_by_keys
from itemlens.settings import TILE_ROWS
from itemlens.staging import Staged, checkpoint, stage

# Cap the block count to bound the size of the block index; beyond this, blocks grow larger instead.
_MAX_BLOCKS = 16_384
_BLOCK_BYTES = 16 << 20
# Per-partition limits: bytes bound a task's memory use, and rows bound its runtime.
_BLOCK_GROUP_BYTES = 64 << 20
_SHELF_ROWS = 1 << 17
_BOUNDS_SCHEMA = "centre array<double>, radius double, floor double, wants array<double>, offers array<double>"
_BLOCK_PAIR_COLUMNS = ("home", "away", "is_visitor", "block")

BlockIndex = dict[str, np.ndarray]


@dataclass(frozen=True)
class RangeFilter:
    """Query ranges (``wants``) and target ranges (``offers``) that must overlap.

    Each range is a pair of SQL expressions for its lower and upper bounds. A null bound means unbounded.
    """

    wants: Sequence[tuple[str, str]] = ()
    offers: Sequence[tuple[str, str]] = ()


@dataclass(frozen=True)
class Blocks:
    """A checkpointed DataFrame of ``block, rows, hits`` and its block index.

    The index holds each block's bounds, partition id (``shelf``) and whether it is first in its partition (``opens``).
    """

    frame: DataFrame
    directory: BlockIndex

    @classmethod
    def pack(
        cls, rows: Staged, scorer: Scorer, range_filter: RangeFilter, is_offering: bool
    ) -> Blocks:
        """Pack vectors with a ``cells`` column into blocks. Queries that are also targets search their own block first."""
        is_query = "k" in rows.frame.columns
        # A pair filter requires the rows to stay sorted by their attributes.
        has_groups = "terms" not in rows.frame.columns and not scorer.barring
        side_ranges = {
            "wants": range_filter.wants if is_query else (),
            "offers": range_filter.offers if is_offering else (),
        }
        with_bounds = rows.frame.selectExpr(
            "*",
            *(
                f"{_range_bounds_sql(ranges)} AS {name}"
                for name, ranges in side_ranges.items()
            ),
        )
        default_size = min(
            TILE_ROWS.of(rows.spark), _BLOCK_BYTES * rows.rows // max(rows.size, 1)
        )
        block_size = max(default_size, math.ceil(rows.rows / _MAX_BLOCKS), 1)
        sort_keys = ["offers" if is_offering else "wants", expr("cells[0]"), "id"]
        sorted_rows = with_bounds.repartitionByRange(
            _block_group_count(rows, block_size), *sort_keys
        ).sortWithinPartitions(*sort_keys)

        def pack_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for position, table in enumerate(_split_evenly(list(batches), block_size)):
                table = assign_groups(table) if has_groups else table
                block = build_block(table, scorer)
                if is_query and is_offering:
                    block.meet(block)
                hits = serialise_table(pa.table(block.hits())) if is_query else None
                if is_query:
                    table = table.drop_columns("floor").append_column(
                        "floor", pa.array(block.floor)
                    )
                payloads = {
                    "rows": serialise_table(table.drop_columns([*side_ranges])),
                    "hits": hits,
                }
                columns = {
                    name: pa.array([value], pa.binary())
                    for name, value in payloads.items()
                }
                yield pa.record_batch(
                    columns | {"opens": [position == 0]} | _compute_block_bounds(block)
                )

        blocks = sorted_rows.drop("cells").mapInArrow(
            pack_partition, f"rows binary, hits binary, opens boolean, {_BOUNDS_SCHEMA}"
        )
        id_columns = {
            "block": monotonically_increasing_id(),
            "shelf": spark_partition_id(),
        }
        checkpointed = checkpoint(blocks.withColumns(id_columns))
        metadata = (
            checkpointed.drop("rows", "hits").toArrow().sort_by("block").to_pydict()
        )
        return cls(
            checkpointed, {name: np.array(values) for name, values in metadata.items()}
        )

    def __len__(self) -> int:
        return len(self.directory["block"])

    def own_hits(self) -> DataFrame:
        """Return the hits between vectors in the same block."""

        def unpack_hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for hits in (
                hits for batch in batches for hits in batch["hits"].to_pylist()
            ):
                yield from deserialise_table(hits).to_batches()

        return self.frame.select("hits").mapInArrow(unpack_hits, HIT_SCHEMA)


def plan_block_pairs(queries: Blocks, targets: Blocks) -> Staged:
    """List the blocks required by each partition pair as ``home, away, is_visitor, block, meets``.

    ``home`` and ``away`` are the query and target partition ids. For a target block (``is_visitor``), ``meets`` lists
    the query blocks to score it against. In a self-join, each unordered pair is planned once for both directions.
    """
    spark = queries.frame.sparkSession
    is_self_join = queries is targets
    broadcast_indexes = spark.sparkContext.broadcast(
        (queries.directory, targets.directory)
    )

    def plan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_index, target_index = broadcast_indexes.value
        query_partitions = (
            partition for batch in batches for partition in batch["id"].to_pylist()
        )
        for query_partition, target_partition in product(
            query_partitions, np.unique(target_index["shelf"]).tolist()
        ):
            candidates = _find_candidate_blocks(
                _filter_block_index(query_index, "shelf", [query_partition]),
                _filter_block_index(target_index, "shelf", [target_partition]),
                is_self_join,
            )
            if rows := [
                (query_partition, target_partition, *candidate)
                for candidate in candidates
            ]:
                yield pa.record_batch(
                    [*map(list, zip(*rows))], [*_BLOCK_PAIR_COLUMNS, "meets"]
                )

    partition_ids = spark.range(int(queries.directory["shelf"].max(initial=-1)) + 1)
    schema = "home bigint, away bigint, is_visitor boolean, block bigint, meets array<bigint>"
    return stage(partition_ids.mapInArrow(plan_partition, schema))


def score_blocks(queries: Blocks, targets: Blocks, scorer: Scorer) -> DataFrame:
    """Return the hits between different blocks. A query may get a partial top-k list from each of its tasks."""
    is_self_join = queries is targets
    broadcast_indexes = queries.frame.sparkSession.sparkContext.broadcast(
        (queries.directory, targets.directory)
    )
    # This join order delivers all query blocks with the first target block, so later targets need no buffering.
    pairs = cross_join_partitions(
        targets.frame.selectExpr(
            "shelf AS away", "struct(block, opens, rows) AS visitor"
        ),
        queries.frame.selectExpr("shelf AS home", "struct(block, opens, rows) AS host"),
    )
    # Emit each block once per task, when it is paired with the first block of the other partition.
    first_block_pairs = pairs.where(
        f"(host.opens OR visitor.opens) AND (home <= away OR NOT {is_self_join})"
    )
    stack_args = "false, host.block, host.rows, visitor.opens, true, visitor.block, visitor.rows, host.opens"
    unpivoted = first_block_pairs.selectExpr(
        "home", "away", f"stack(2, {stack_args}) AS (is_visitor, block, rows, is_due)"
    )
    required_blocks = prefilter_by_keys(
        unpivoted.where("is_due"),
        plan_block_pairs(queries, targets).select(*_BLOCK_PAIR_COLUMNS),
        _BLOCK_PAIR_COLUMNS,
    )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            (
                *(batch[name][row].as_py() for name in _BLOCK_PAIR_COLUMNS),
                batch["rows"][row].as_buffer(),
            )
            for batch in batches
            for row in range(len(batch))
        )
        for partition_pair, group in groupby(records, itemgetter(0, 1)):
            query_index, target_index = (
                _filter_block_index(index, "shelf", [partition])
                for index, partition in zip(broadcast_indexes.value, partition_pair)
            )
            yield from _score_block_pairs(
                map(itemgetter(2, 3, 4), group),
                _find_candidate_blocks(query_index, target_index, is_self_join),
                scorer,
            )

    return required_blocks.mapInArrow(score_partition, HIT_SCHEMA)


def _score_block_pairs(
    records: Iterator[tuple[bool, int, pa.Buffer]],
    candidates: list[tuple[bool, int, list[int]]],
    scorer: Scorer,
) -> Iterator[pa.RecordBatch]:
    """Yield the hits for one task's ``is_visitor, block, rows`` records, releasing each target block once scored."""
    plan = {
        (is_target, block_id): query_ids
        for is_target, block_id, query_ids in candidates
    }
    query_blocks, pending_targets = {}, {}

    def score_target(block_id: int) -> Iterator[pa.RecordBatch]:
        target = build_block(deserialise_table(pending_targets.pop(block_id)), scorer)
        for query_id in filter(query_blocks.__contains__, plan[True, block_id]):
            query_blocks[query_id].meet(target)
        if target.is_asking:
            yield target.hits()

    for is_target, block_id, rows in (
        record for record in records if record[:2] in plan
    ):
        if is_target:
            pending_targets[block_id] = rows
        else:
            query_blocks[block_id] = build_block(deserialise_table(rows), scorer)
        for ready_id in [
            target_id
            for target_id in pending_targets
            if query_blocks.keys() >= set(plan[True, target_id])
        ]:
            yield from score_target(ready_id)
    for block_id in list(pending_targets):
        yield from score_target(block_id)
    while query_blocks:
        yield query_blocks.popitem()[1].hits()


def _block_group_count(rows: Staged, block_rows: int) -> int:
    """Choose enough partitions to meet the size limits and for their pairs to use all cores, up to the block count."""
    # Range boundaries are sampled, so leave headroom to keep most partitions within their limits.
    min_for_size = math.ceil(
        1.2 * max(rows.rows / _SHELF_ROWS, rows.size / _BLOCK_GROUP_BYTES)
    )
    min_for_parallelism = int(
        2.5 * math.sqrt(rows.spark.sparkContext.defaultParallelism)
    )
    return (
        min(
            max(min_for_size, min_for_parallelism),
            math.ceil(1.2 * rows.rows / block_rows),
        )
        or 1
    )


def _filter_block_index(
    index: BlockIndex, column: str, allowed_values: list[int]
) -> BlockIndex:
    mask = np.isin(index[column], allowed_values)
    return {name: values[mask] for name, values in index.items()}


def _find_candidate_blocks(
    own: BlockIndex, other: BlockIndex, is_self_join: bool
) -> list[tuple[bool, int, list[int]]]:
    """Return ``is_visitor, block, meets`` for blocks that may produce a hit: queries (``own``) first, then targets."""
    is_candidate = _can_reach_threshold(own, other)
    if is_self_join:
        is_candidate = (is_candidate | _can_reach_threshold(other, own).T) & (
            own["block"][:, None] < other["block"]
        )
    query_entries = [
        (False, block, []) for block in own["block"][is_candidate.any(axis=1)].tolist()
    ]
    target_masks = zip(other["block"].tolist(), is_candidate.T)
    return query_entries + [
        (True, block, own["block"][mask].tolist())
        for block, mask in target_masks
        if mask.any()
    ]


def _range_bounds_sql(ranges: Sequence[tuple[str, str]]) -> str:
    """Build SQL for each range's lower and negated upper bound, so an element-wise minimum gives the enclosing range."""
    bounds = (
        f"coalesce(double({bound}), double('-inf'))"
        for low, high in ranges
        for bound in (low, f"-({high})")
    )
    return f"CAST(array({', '.join(bounds)}) AS array<double>)"


def _compute_block_bounds(block: Block) -> dict[str, pa.Array]:
    centroid, radius = block.cone()
    range_bounds = {
        name: flatten_list_array(block.rows[name])[0].reshape(len(block.ids), -1).min(0)
        for name in ("wants", "offers")
    }
    return {
        "centre": pa.array([centroid]),
        "radius": pa.array([radius]),
        "floor": pa.array([block.floor.min() if block.is_asking else np.inf]),
        **{name: pa.array([bounds]) for name, bounds in range_bounds.items()},
    }


def _can_reach_threshold(queries: BlockIndex, targets: BlockIndex) -> np.ndarray:
    """Return a mask of block pairs whose ranges overlap and whose best possible score reaches the query threshold."""
    angles = np.arccos((queries["centre"] @ targets["centre"].T).clip(-1, 1))
    max_similarity = np.cos(
        np.maximum(angles - queries["radius"][:, None] - targets["radius"] - 1e-6, 0)
    )
    query_bounds = queries["wants"][:, None]
    target_bounds = targets["offers"]
    overlap = (query_bounds[..., ::2] <= -target_bounds[:, 1::2]) & (
        target_bounds[:, ::2] <= -query_bounds[..., 1::2]
    )
    return (max_similarity >= queries["floor"][:, None] - 1e-8) & overlap.all(axis=-1)


def _split_evenly(batches: list[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """Split the batches into roughly equal tables of at most ``size`` rows."""
    if num_rows := sum(map(len, batches)):
        step = math.ceil(num_rows / math.ceil(num_rows / size))
        yield from (
            pa.Table.from_batches(batches).slice(start, step)
            for start in range(0, num_rows, step)
        )
