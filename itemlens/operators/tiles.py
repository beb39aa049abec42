"""Tiled similarity scoring: queries and targets are shuffled into bounded-size tiles and scored per tile.

Each tile emits only its hits, not every pair. Both sides have ``id`` and their vector columns;
queries also have ``floor`` (the minimum similarity) and, for a top-k search, ``k``.
"""

import math
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from itemlens.functions import vectors
from itemlens.functions.sql import once
from itemlens.kernels.scoring import HIT_SCHEMA, Scorer
from itemlens.operators.grid import bundled, compare_partition_pairs
from itemlens.operators.joins import lookup_join
from itemlens.operators.ordering import top_per_group, with_offsets
from itemlens.settings import TILE_ROWS
from itemlens.staging import Staged, stage

HIT_COLUMNS = ("id", "rank", "other_id", "similarity")

# When sizing tiles, a sparse vector with many terms counts as several rows.
SPARSE_LOAD = "1 + size(terms) DIV 64"

# Sparse targets with this column, and their queries, are sent to their cells as full vectors instead of suffixes.
IS_WHOLE_COLUMN = "is_whole"

_PART_BYTES = 32 << 20


def score_cells(queries: DataFrame, targets: DataFrame, scoring: Scorer) -> DataFrame:
    """Score each query against the targets that share one of its ``cells``.

    Rows are first counted per cell. Skewed cells are split into a grid of tiles by hashing the ids,
    so that no tile greatly exceeds the row limit on either side, even when a third of all vectors
    are similar. A target is pruned from a cell if it cannot meet any query's ``floor`` there.
    """
    # Without a k, every pair in a tile can be a hit, so use smaller tiles.
    tile_rows = math.ceil(
        TILE_ROWS.of(queries.sparkSession) / (1 if "k" in queries.columns else 4)
    )
    rows = _explode_cells(_union_queries_and_targets(queries, targets))
    cell_stats = rows.groupBy("cell").agg(
        expr("sum(if(is_query, load, 0)) AS queries"),
        expr("sum(if(is_query, 0, load)) AS targets"),
        expr("min((floor - 1e-8) / greatest(reach, 1e-8)) AS least_reach"),
    )
    grids = cell_stats.where(
        f"least(queries, targets) > 0 OR greatest(queries, targets) > {tile_rows}"
    ).selectExpr(
        "*",
        f"ceil(queries / {tile_rows}) AS query_parts",
        f"ceil(targets / {tile_rows}) AS target_parts",
    )
    grids = stage(
        grids, moved="coalesce(sum(queries * target_parts + targets * query_parts), 0)"
    )
    layout = grids.select("cell", "least_reach", "query_parts", "target_parts")
    if layout.is_small:
        tile_offsets = with_offsets(
            layout, ["cell"], "first_tile", weight="query_parts * target_parts"
        )
        assigned = rows.join(tile_offsets.for_join(), "cell")
    else:
        skewed_cells = stage(layout.frame.where("query_parts * target_parts != 1"))
        assigned = lookup_join(rows, skewed_cells, ["cell"], "left").fillna(
            1, ["query_parts", "target_parts"]
        )
        assigned = assigned.selectExpr("*", "hash(cell) AS first_tile")
    is_candidate = "query_parts * target_parts > 0 AND (is_query OR coalesce(reach >= least_reach, true))"
    assigned = assigned.where(is_candidate).drop(
        "load",
        "least_reach",
        *([IS_WHOLE_COLUMN, "reach"] if IS_WHOLE_COLUMN in rows.columns else []),
    )
    min_tasks = min(2 * grids.spark.sparkContext.defaultParallelism, grids.rows)
    return _score_tiles(
        assigned,
        scoring,
        max(min_tasks, math.ceil(grids.totals["moved"] / (2 * tile_rows)), 1),
    )


def score_one_cell(queries: Staged, targets: DataFrame, scoring: Scorer) -> DataFrame:
    """Score queries against targets known to fit in one tile. The resulting ranks need no merging."""
    layout = (
        "0 AS cell",
        "0 AS first_tile",
        f"{queries.tasks} AS query_parts",
        "1 AS target_parts",
    )
    return _score_tiles(
        _union_queries_and_targets(queries.frame, targets).selectExpr("*", *layout),
        scoring,
        queries.tasks,
    )


def score_in_place(queries: Staged, targets: DataFrame, scoring: Scorer) -> DataFrame:
    """Broadcast a query set known to be small and score each target partition without a shuffle."""
    broadcast_queries = queries.spark.sparkContext.broadcast(queries.frame.toArrow())
    tile_rows = TILE_ROWS.of(queries.spark)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return scoring.hits(
            broadcast_queries.value, _coalesce_batches(batches, tile_rows)
        )

    return targets.mapInArrow(score_partition, HIT_SCHEMA)


def score_all_pairs(points: Staged, scoring: Scorer) -> DataFrame:
    """Find hits above ``floor`` by brute force when cells cannot prune. Each hit appears in at least one direction."""
    num_partitions = math.ceil(
        max(4 * points.rows / TILE_ROWS.of(points.spark), points.size / _PART_BYTES)
    )
    partitions = bundled(points.frame.repartition(num_partitions, "id"))
    return compare_partition_pairs(
        partitions,
        partitions,
        lambda queries, targets: scoring.hits(queries, [targets]),
        HIT_SCHEMA,
    )


def merge_top_k_hits(hits: DataFrame, scoring: Scorer, max_k: int) -> DataFrame:
    """Merge each query's per-tile hits into its overall top ``k``."""
    order = f"{vectors.ranking_key('similarity')} DESC, other_id {'DESC' if scoring.high_ids_first else 'ASC'}"
    return top_per_group(hits.drop("rank"), "id", order, max_k).where("rank <= k")


def _union_queries_and_targets(queries: DataFrame, targets: DataFrame) -> DataFrame:
    flagged = queries.selectExpr("*", "true AS is_query"), targets.selectExpr(
        "*", "false AS is_query"
    )
    return flagged[0].unionByName(flagged[1], allowMissingColumns=True)


def _explode_cells(df: DataFrame) -> DataFrame:
    """Explode to one row per ``cell``, adding ``reach`` (the vector's norm there) and ``load`` (its tile size cost).

    Sparse vectors are L2-normalised and truncated to the suffix of terms at or after the cell's key. A pair
    therefore gets its exact cosine in the cell of its first shared term, and a lower score in later cells.
    """
    load_sql = f"{SPARSE_LOAD if 'terms' in df.columns else 1} AS load"
    if "terms" not in df.columns or IS_WHOLE_COLUMN in df.columns:
        return df.selectExpr(
            "* EXCEPT (cells)", "explode(cells) AS cell", "1D AS reach", load_sql
        )
    normalized = df.selectExpr("* EXCEPT (vector)", once(vector=vectors.unit("vector")))
    exploded = normalized.selectExpr("* EXCEPT (cells)", "explode(cells) AS cell")
    truncated = exploded.withColumn("terms", expr("filter(terms, key -> key >= cell)"))
    suffixes = truncated.withColumn(
        "vector", expr("slice(vector, size(vector) - size(terms) + 1, size(terms))")
    )
    return suffixes.selectExpr("*", f"{vectors.length('vector')} AS reach", load_sql)


def _score_tiles(assigned: DataFrame, scoring: Scorer, num_tasks: int) -> DataFrame:
    """Replicate each query across a row of its cell's grid and each target down a column, scoring each pair once."""
    grid_row = "transform(sequence(0, target_parts - 1), part -> pmod(xxhash64(id), query_parts) * target_parts + part)"
    grid_column = "sequence(pmod(xxhash64(id), target_parts), query_parts * target_parts - 1, target_parts)"
    tile_sql = f"explode(if(is_query, {grid_row}, {grid_column})) AS tile"
    tiled = assigned.selectExpr("* EXCEPT (query_parts, target_parts)", tile_sql)
    task_sql = f"int(pmod(first_tile + tile, {num_tasks})) AS task"
    repartitioned = tiled.selectExpr("* EXCEPT (first_tile)", task_sql).repartitionById(
        num_tasks, "task"
    )

    def score_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches)
        return scoring.hits(
            rows.filter(rows["is_query"]), [rows.filter(pc.invert(rows["is_query"]))]
        )

    return repartitioned.groupBy("task", "cell", "tile").applyInArrow(
        score_tile, HIT_SCHEMA
    )


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], min_rows: int
) -> Iterator[pa.Table]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= min_rows:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)
