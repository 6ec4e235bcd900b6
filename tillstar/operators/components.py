"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.skew import lookup_join
from tillstar.sources.scratch import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each ``node`` in a two-column edge list with its ``component``, a representative node.

    Each iteration merges every node with the neighbour that ranks first in a new pseudo-random
    order. This removes a constant fraction of the nodes regardless of topology, so even a long
    chain converges in O(log n) iterations. Nodes with only self-loops are excluded.
    """
    edges = materialize(edge_list.toDF("a", "b").filter("a != b"))
    mappings = []
    while not edges.isEmpty():
        representatives = materialize(
            _choose_representatives(edges, seed=len(mappings))
        )
        mappings.append(representatives)
        edges = materialize(_contract_edges(edges, representatives))

    # Later mappings are smaller, so propagate labels backward from the last iteration.
    labels = mappings.pop() if mappings else edges.toDF("node", "leader")
    for representatives in reversed(mappings):
        labels = _follow_representatives(representatives, labels)
    return materialize(labels.toDF("node", "component"))


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    min_hash_node = f"if(xxhash64(a, {seed}) < xxhash64(b, {seed}), a, b)"
    representatives = (
        edges.selectExpr("explode(array(a, b)) AS node", f"{min_hash_node} AS leader")
        .groupBy("node")
        .agg(
            F.expr(
                f"min_by(leader, struct(xxhash64(leader, {seed}), leader)) AS leader"
            )
        )
    )
    return _follow_representatives(representatives, representatives)


def _follow_representatives(mapping: DataFrame, next_mapping: DataFrame) -> DataFrame:
    """Remap each node's representative through ``next_mapping``, keeping it if unmatched."""
    return lookup_join(
        mapping, next_mapping.toDF("leader", "next"), "leader", "node", "left"
    ).select("node", F.coalesce("next", "leader").alias("leader"))


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    partially_mapped = lookup_join(edges, representatives.toDF("a", "x"), "a", "b")
    return (
        lookup_join(
            partially_mapped, representatives.toDF("b", "y"), "b", "a", source=edges
        )
        .filter("x != y")
        .selectExpr("least(x, y) AS a", "greatest(x, y) AS b")
        .distinct()
    )
