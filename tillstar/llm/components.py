"""Connected components of an edge table, labelled by their minimum node id."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.skew import hot_key_salt, lookup_join
from tillstar.sources.scratch import materialize
from tillstar.workers import distribute_package

MAX_EDGES_IN_MEMORY = 1_000_000


def label_components(
    edges: DataFrame, folder: str, links_in_memory: int = MAX_EDGES_IN_MEMORY
) -> DataFrame:
    """Label each ``node`` of a two-column edge table with its minimum reachable id, ``component``.

    Each task computes local components in chunks of at most ``links_in_memory`` edges. When chunks
    assign different roots to a node, those roots are connected in a much smaller graph and the
    process repeats. Its edges are partitioned by a random endpoint, so even a long chain shrinks by
    a constant fraction per iteration. All tables, including the result, are written to ``folder``.
    """
    distribute_package(edges.sparkSession)
    edges, levels = edges.toDF("a", "b"), []
    while True:
        local_roots = edges.mapInArrow(
            lambda batches: _label_components_in_chunks(batches, links_in_memory),
            "node long, root long",
        )
        local_roots = materialize(local_roots, folder)
        roots = local_roots.groupBy("node").agg(
            F.min("root").alias("component"),
            (F.min("root") < F.max("root")).alias("disputed"),
        )
        roots = materialize(roots, folder)
        levels.append(roots.drop("disputed"))
        conflict_count = roots.filter("disputed").count()
        if not conflict_count:
            break
        # Fill each task up to the edge limit: larger partitions converge in fewer iterations.
        edges = _build_root_edges(local_roots, roots, seed=len(levels))
        edges = materialize(
            edges.coalesce(conflict_count // links_in_memory + 1), folder
        )

    labels = levels.pop()
    for roots in reversed(levels):
        joined = lookup_join(
            roots, labels.toDF("component", "next"), "component", "node", "left"
        )
        labels = joined.select(
            "node", F.coalesce("next", "component").alias("component")
        )
        labels = materialize(labels, folder)
    return labels


def find_local_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of an in-memory edge list and the minimum id each can reach."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    left, right = np.split(endpoints, 2)
    root = np.arange(len(nodes))
    while (root[left] != root[right]).any():
        left, right = root[left], root[right]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root[root] != root).any():
            root = root[root]
    return nodes, nodes[root]


def _label_components_in_chunks(
    batches: Iterator[pa.RecordBatch], max_edges: int
) -> Iterator[pa.RecordBatch]:
    def label_chunk(edges: pa.Table) -> pa.RecordBatch:
        nodes, roots = find_local_components(
            edges["a"].to_numpy(), edges["b"].to_numpy()
        )
        return pa.record_batch({"node": nodes, "root": roots})

    buffer = []
    for batch in batches:
        buffer.append(batch)
        while sum(map(len, buffer)) > max_edges:
            edges = pa.Table.from_batches(buffer)
            yield label_chunk(edges[:max_edges])
            buffer = edges[max_edges:].to_batches()
    if buffer:
        yield label_chunk(pa.Table.from_batches(buffer))


def _build_root_edges(local_roots: DataFrame, roots: DataFrame, seed: int) -> DataFrame:
    edges = (
        lookup_join(local_roots, roots.filter("disputed"), "node", "root")
        .filter("root != component")
        .selectExpr("root AS a", "component AS b")
        .distinct()
        .withColumn(
            "end", F.expr(f"if(xxhash64(a, {seed}) < xxhash64(b, {seed}), a, b)")
        )
    )
    return (
        edges.withColumn("salt", hot_key_salt(edges, "end", "a, b"))
        .repartition("end", "salt")
        .sortWithinPartitions("end")
        .select("a", "b")
    )
