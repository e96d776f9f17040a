"""Connected components by randomized contraction.

The algorithm is from Bögeholz, Brand and Todor, "In-database connected component analysis" (2020).
The graph shrinks by a constant factor per iteration, so even a long chain converges quickly.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logkiln.operators.skew import lookup
from logkiln.storage.scratch import Stored, store


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated `node` with its `component`, identified by one of its member nodes.

    `edges` has the columns `a` and `b`. Each iteration is materialized in the shared scratch
    directory.
    """
    graph = store(_normalize_edges(edges), "edges")
    leader_mappings: list[Stored] = []
    while graph.row_count or not leader_mappings:
        leaders = store(_choose_leaders(graph.rows, len(leader_mappings)), "leaders")
        contracted = graph.rows
        for endpoint in ("a", "b"):
            endpoint_leaders = leaders.select(F.col("node").alias(endpoint), "leader")
            contracted = lookup(contracted, endpoint_leaders, [endpoint], "inner")
            contracted = contracted.drop(endpoint).withColumnRenamed("leader", endpoint)
        leader_mappings.append(leaders)
        graph = store(_normalize_edges(contracted), "edges")

    # Compose the mappings in reverse so each is joined to a smaller one rather than to the largest.
    labels = leader_mappings.pop()
    while leader_mappings:
        final_leaders = labels.select(
            F.col("node").alias("leader"), F.col("leader").alias("final")
        )
        joined = lookup(leader_mappings.pop().rows, final_leaders, ["leader"])
        leader = F.coalesce("final", "leader").alias("leader")
        labels = store(joined.select("node", leader), "labels")
    return labels.rows.withColumnRenamed("leader", "component")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return ordered.filter(F.col("a") != F.col("b")).distinct()


def _choose_leaders(edges: DataFrame, iteration: int) -> DataFrame:
    """Return each node's `leader`: the node or neighbour that sorts first in this iteration.

    The first iteration sorts by node ID instead of by hash, which immediately resolves any
    component whose nodes are all adjacent to its minimum node.
    """

    def sort_key(node_col: str) -> Column:
        rank = F.xxhash64(F.lit(iteration), node_col) if iteration else F.lit(0)
        return F.struct(rank.alias("rank"), F.col(node_col).alias("node"))

    min_endpoint = F.least(sort_key("a"), sort_key("b")).alias("candidate")
    return (
        edges.select(min_endpoint, F.explode(F.array("a", "b")).alias("node"))
        .groupBy("node")
        .agg(F.min("candidate")["node"].alias("leader"))
    )
