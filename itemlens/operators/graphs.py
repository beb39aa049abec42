"""Graph reachability and connected components, implemented as iterative joins with a checkpoint after each pass."""

from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from itemlens.operators.joins import lookup_join
from itemlens.staging import Staged, stage

# Number of hops between checkpoints when the edges are small enough to broadcast.
_BROADCAST_HOPS = 6


def compute_hop_distances(edges: Staged, start_node: str) -> DataFrame:
    """Return ``node, depth`` for every node reachable from ``start_node`` via ``source, target`` edges.

    The breadth-first search only follows edges into nodes that have outgoing edges. Sink nodes,
    which make up most of a crawl graph, are added in one final join.
    """
    non_sink_nodes = stage(edges.frame.selectExpr("source AS target").distinct())
    internal_edges = stage(
        lookup_join(edges.frame, non_sink_nodes, ["target"]).where("source != target")
    )
    checkpoint_interval = _BROADCAST_HOPS if internal_edges.is_small else 1

    nodes_df = edges.spark.createDataFrame(
        pa.table({"source": [start_node]})
    ).selectExpr("*", "0 AS depth")
    for depth in count(1):
        nodes_df = (
            _expand_frontier(nodes_df, internal_edges, depth)
            .groupBy("source")
            .agg(expr("min(depth) AS depth"))
        )
        if depth % checkpoint_interval:
            continue
        visited = stage(nodes_df, open_ends=f"count_if(depth = {depth})")
        if not visited.totals["open_ends"]:
            break
        nodes_df = visited.frame

    successors_df = lookup_join(edges.frame, visited, ["source"]).selectExpr(
        "target", "depth + 1"
    )
    return (
        visited.frame.union(successors_df)
        .groupBy(expr("source AS node"))
        .agg(expr("min(depth) AS depth"))
    )


def _expand_frontier(nodes_df: DataFrame, edges: Staged, depth: int) -> DataFrame:
    """Return the visited nodes plus the current frontier's successors at ``depth``."""
    if edges.is_small:
        # This form reads the nodes only once, so several hops can share a query plan.
        stack_sql = f"stack(2, source, depth, if(depth = {depth - 1}, target, NULL), {depth}) AS (source, depth)"
        return (
            nodes_df.join(edges.for_join(), "source", "left")
            .selectExpr(stack_sql)
            .where("source IS NOT NULL")
        )
    frontier = stage(nodes_df.where(f"depth = {depth - 1}"))
    return nodes_df.union(
        lookup_join(edges.frame, frontier, ["source"]).selectExpr("target", "depth + 1")
    )


def connected_components(edges_df: DataFrame) -> Staged:
    """Return ``node, component`` for every node in the undirected ``node, other`` edges.

    Each pass contracts every node into its neighbour with the lowest random priority and relabels the
    edges between the contracted nodes. This removes a constant fraction of the nodes, so even a chain of
    length n takes about log n passes (Bögeholz, Brand and Todor, "In-database connected component analysis").
    Each component is identified by an arbitrary member.
    """
    remaining_edges = stage(edges_df.where("node != other"))
    contractions = []
    while remaining_edges.rows:
        endpoints_df = remaining_edges.frame.selectExpr(
            "explode(array(node, other)) AS member", "node", "other"
        )
        priority_exprs = [
            f"xxhash64({endpoint}, {len(contractions)})"
            for endpoint in ("node", "other")
        ]
        min_endpoint_sql = (
            f"if({priority_exprs[0]} <= {priority_exprs[1]}, node, other)"
        )
        leaders_df = endpoints_df.groupBy("member").agg(
            expr(
                f"min_by({min_endpoint_sql}, least({', '.join(priority_exprs)})) AS leader"
            )
        )
        contraction = stage(leaders_df)
        contractions.append(contraction)

        relabelled_df = lookup_join(
            remaining_edges.frame,
            contraction.select("member AS node", "leader AS one"),
            ["node"],
        )
        relabelled_df = lookup_join(
            relabelled_df,
            contraction.select("member AS other", "leader AS two"),
            ["other"],
        )
        contracted_edges_df = relabelled_df.where("one != two").selectExpr(
            "least(one, two) AS node", "greatest(one, two) AS other"
        )
        remaining_edges = stage(contracted_edges_df.distinct())

    if not contractions:
        return remaining_edges.select("node", "other AS component")
    components_df = contractions[0].frame.toDF("node", "component")
    for next_contraction in contractions[1:]:
        leader_lookup = next_contraction.select("member AS component", "leader")
        joined_df = lookup_join(
            components_df, leader_lookup, ["component"], "left", costly=True
        )
        components_df = joined_df.selectExpr(
            "node", "coalesce(leader, component) AS component"
        )
    return stage(components_df)
