"""Connected components and tree roots, computed with iterative joins.

The number of iterations is logarithmic in the longest path. Each iteration is materialized to
scratch storage, which truncates lineage and lets the job survive executor loss.
"""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linestate.operators.grouping import hash_salt, salted_left_join
from linestate.sources.scratch import materialize


def _min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(node_col)).agg(
        F.min("low").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that node's smallest lower neighbour, if any."""
    joined = salted_left_join(
        edges, _min_neighbours(edges, "low"), "low", salt=hash_salt("high")
    )
    return joined.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other lower neighbours to its minimum neighbour."""
    joined = salted_left_join(
        edges, _min_neighbours(edges, "high"), "high", salt=hash_salt("low")
    )
    high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(high.alias("high"), F.col("lowest").alias("low"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has degree one."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("edges")
    )
    return degrees.filter((F.col("is_high") == 1) & (F.col("edges") > 1)).isEmpty()


def connected_components(edge_list: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Label each ``node`` with its ``component``'s minimum node, which is itself omitted.

    This is the alternating algorithm of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). The number of edges never grows.
    """
    edges = edge_list.select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    edges = materialize(edges.filter(F.col("high") != F.col("low")), "edges")
    for step in cycle([_small_star, _large_star]):
        if _is_star_forest(edges):
            break
        edges = materialize(step(edges).distinct(), "edges")
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))


def find_roots(forest: DataFrame) -> DataFrame:
    """Find the ``root`` and ``depth`` of every ``node`` from its ``parent`` (null for roots).

    Uses pointer jumping: each iteration points a node at its ancestor's ancestor, doubling the
    distance covered. Only unresolved nodes are rewritten. The join is salted to avoid skew from
    ancestors with many descendants. Nodes whose parent does not exist are dropped.
    """
    is_root = F.col("parent").isNull()
    ancestors = materialize(
        forest.select(
            "node",
            F.coalesce("parent", "node").alias("ancestor"),
            (~is_root).cast("long").alias("depth"),
            is_root.alias("settled"),
        ),
        "ancestors",
    )
    resolved = ancestors.filter("settled")
    pending = ancestors.filter("NOT settled")
    while not pending.isEmpty():
        ancestor_lookup = resolved.unionByName(pending).select(
            F.col("node").alias("ancestor"),
            F.struct("ancestor", "depth", "settled").alias("above"),
        )
        updated = materialize(
            salted_left_join(
                pending, ancestor_lookup, "ancestor", salt=hash_salt("node")
            ).select(
                "node",
                "above.ancestor",
                (F.col("depth") + F.col("above.depth")).alias("depth"),
                "above.settled",
            ),
            "ancestors",
        )
        resolved = resolved.unionByName(updated.filter("settled"))
        pending = updated.filter("NOT settled")
    return resolved.select("node", F.col("ancestor").alias("root"), "depth")
