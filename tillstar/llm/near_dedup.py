"""Near-duplicate detection using LSH, exact Jaccard verification and connected components.

Documents with identical shingle sets collapse into one node. Nodes whose sketches match on a band
share an LSH bucket. Every edge within a bucket is found directly or implied transitively, without
expanding the bucket into all candidate pairs:

1. Compare each member with its bucket's pivot (smallest id). This resolves typical clusters.
2. In buckets that still span multiple components, prune members whose component shares too few
   shingles with the other components. This resolves buckets caused by shared boilerplate.
3. Split the remaining candidates into tiles of bounded size and process each within one task.
"""

import hashlib
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.batches import select_id_and_text, map_slices
from tillstar.llm.components import label_components, find_local_components
from tillstar.llm.sketch import (
    MAX_COORDINATES,
    band_keys,
    shingle_sets,
    similarity_sketches,
)
from tillstar.operators.prefilter import might_contain, prefilter_by_keys
from tillstar.operators.skew import lookup_join
from tillstar.sources.scratch import materialize, temporary_workspace

# Number of columns of a tile's incidence matrix to multiply at a time.
_MATRIX_COLUMNS = 2048


@dataclass(frozen=True)
class SimilarityConfig:
    """LSH settings. Texts match if their shingle Jaccard similarity is at least ``min_percent``.

    A pair with similarity s is missed with probability about ``(1 - s**band_rows) ** bands``.
    With the defaults that is 5 in a million at the threshold, and 5 in 100 million at 0.8. The
    block sizes bound per-task memory.
    """

    shingle_words: int = 5
    min_percent: int = 75
    bands: int = 32
    band_rows: int = 4
    block_documents: int = 512
    block_shingles: int = 400_000

    def __post_init__(self):
        if not 0 < self.min_percent <= 100:
            raise ValueError("min_percent must lie between 1 and 100")
        if not 0 < self.bands * self.band_rows <= MAX_COORDINATES:
            raise ValueError(
                f"a sketch must have between 1 and {MAX_COORDINATES} coordinates"
            )

    def is_met(self, overlap, size, other_size):
        """Check whether the Jaccard threshold is met. Accepts integer columns or arrays."""
        return 100 * overlap >= self.min_percent * (size + other_size - overlap)


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    ``component_id`` is the smallest id in the connected component, and that document is kept.
    Texts that are null or have no words never match. Rows with a null id never match either: they
    are kept and have no component. Rows with the same id count as one document and share its edges.
    Texts are compared without truncation, and the threshold is inclusive. Other columns are
    ignored, and empty input returns no rows.
    """
    docs = select_id_and_text(docs)
    with temporary_workspace(docs.sparkSession) as folder:
        checkpoint = partial(materialize, within=folder)
        sketches = checkpoint(_compute_sketches(docs, similarity))
        nodes = checkpoint(
            sketches.dropna(subset="fingerprint")
            .groupBy("fingerprint")
            .agg(F.min(F.struct("doc_id", "n_shingles", "buckets")).alias("first"))
            .select("fingerprint", "first.*")
        )
        members = checkpoint(_find_candidate_buckets(nodes, folder))
        doc_shingles = checkpoint(
            _compute_shingles(prefilter_by_keys(docs, members, "doc_id"), similarity)
        )

        pivot_labels = label_components(
            checkpoint(_find_pivot_edges(members, doc_shingles, similarity)), folder
        )
        unresolved = checkpoint(
            _find_unresolved_buckets(
                _with_component_labels(members.filter("doc_id != pivot"), pivot_labels),
                folder,
            )
        )
        candidates = checkpoint(
            _prune_candidates(unresolved, doc_shingles, similarity, folder)
        )
        merged_labels = label_components(
            checkpoint(_find_edges_by_tile(candidates, doc_shingles, similarity)),
            folder,
        )

        labelled_nodes = checkpoint(
            _with_component_labels(nodes.select("fingerprint", "doc_id"), pivot_labels)
        )
        return materialize(_build_report(sketches, labelled_nodes, merged_labels))


def _compute_sketches(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute LSH buckets and a shingle-set ``fingerprint`` (null for rows that cannot match)."""

    def sketch_batch(batch: pa.RecordBatch) -> list:
        shingles, offsets = shingle_sets(batch["text"], similarity.shingle_words)
        sketches = similarity_sketches(
            shingles, offsets, similarity.bands * similarity.band_rows
        )
        keys = band_keys(sketches, similarity.bands).view(np.int64).reshape(-1)
        buckets = pa.ListArray.from_arrays(
            np.arange(len(offsets)) * similarity.bands, keys
        )
        digests = [
            hashlib.sha256(shingles[start:stop]).digest()
            for start, stop in pairwise(offsets)
        ]
        return [batch["doc_id"], np.diff(offsets), digests, buckets]

    schema = "doc_id long, n_shingles long, fingerprint binary, buckets array<long>"
    can_match = F.expr("n_shingles > 0 AND doc_id IS NOT NULL")
    sketches = map_slices(docs, sketch_batch, schema)
    return sketches.withColumn("fingerprint", F.when(can_match, F.col("fingerprint")))


def _compute_shingles(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def shingle_batch(batch: pa.RecordBatch) -> list:
        shingles, offsets = shingle_sets(batch["text"], similarity.shingle_words)
        return [
            batch["doc_id"],
            pa.ListArray.from_arrays(offsets, shingles.view(np.int64)),
        ]

    return map_slices(docs, shingle_batch, "doc_id long, shingles array<long>")


def _find_candidate_buckets(nodes: DataFrame, folder: str) -> DataFrame:
    """Return the members of non-singleton buckets, each with its bucket's pivot (smallest id)."""
    members = nodes.select(F.explode("buckets").alias("bucket"), "doc_id", "n_shingles")
    pivots = (
        members.groupBy("bucket")
        .agg(F.min("doc_id").alias("pivot"), F.count("*").alias("size"))
        .filter("size > 1")
        .drop("size")
    )
    pivots = materialize(pivots, folder)
    candidates = members.filter(might_contain(pivots, "bucket"))
    return lookup_join(candidates, pivots, "bucket", "doc_id", source=members)


def _find_pivot_edges(
    members: DataFrame, doc_shingles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Match each document against its pivots: at most one per band, regardless of bucket size."""
    pairs = members.filter("doc_id != pivot").select("doc_id", "pivot").distinct()
    with_shingles = pairs.join(doc_shingles, "doc_id")
    pair_shingles = lookup_join(
        with_shingles,
        doc_shingles.toDF("pivot", "others"),
        "pivot",
        "doc_id",
        source=members,
    )
    sizes = map(F.size, [F.array_intersect("shingles", "others"), "shingles", "others"])
    is_match = similarity.is_met(*(size.cast("long") for size in sizes))
    return pair_shingles.filter(is_match).select("doc_id", "pivot")


def _with_component_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    labelled = df.join(labels.toDF("doc_id", "component"), "doc_id", "left")
    return labelled.withColumn("component", F.coalesce("component", "doc_id"))


def _find_unresolved_buckets(members: DataFrame, folder: str) -> DataFrame:
    """Return members of multi-component buckets. ``smallest`` is the bucket's minimum set size."""
    members = materialize(members, folder)
    unresolved = (
        members.groupBy("bucket")
        .agg(
            (F.min("component") < F.max("component")).alias("mixed"),
            F.min("n_shingles").alias("smallest"),
        )
        .filter("mixed")
    )
    return lookup_join(members, unresolved.drop("mixed"), "bucket", "doc_id")


def _prune_candidates(
    members: DataFrame,
    doc_shingles: DataFrame,
    similarity: SimilarityConfig,
    folder: str,
) -> DataFrame:
    """Return the members that could still match another component, deduplicated per pivot.

    A document's overlap with any document outside its component is bounded by the number of
    shingles its component shares with others. If that upper bound misses the threshold even
    against the smallest possible set in the bucket, the member cannot match and is pruned.
    """
    component_shingles = (
        members.select("doc_id", "component")
        .distinct()
        .join(doc_shingles.filter(might_contain(members, "doc_id")), "doc_id")
        .select(F.explode("shingles").alias("shingle"), "component")
        .distinct()
    )
    exclusive_shingles = (
        component_shingles.groupBy("shingle")
        .agg(F.min("component").alias("component"), F.count("*").alias("holders"))
        .filter("holders = 1")
    )
    shared_counts = (
        component_shingles.selectExpr("component", "1 AS n")
        .union(exclusive_shingles.selectExpr("component", "-1"))
        .groupBy("component")
        .agg(F.sum("n").alias("shared"))
    )
    max_overlap = F.least("shared", "n_shingles")
    return (
        lookup_join(members, materialize(shared_counts, folder), "component", "doc_id")
        .filter(
            similarity.is_met(
                max_overlap, F.col("n_shingles"), F.greatest("smallest", max_overlap)
            )
        )
        .select("pivot", "doc_id", "n_shingles", "component")
        .distinct()
    )


def _find_edges_by_tile(
    members: DataFrame, doc_shingles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find edges between components. A tile is a pair of document blocks that share a pivot.

    A pivot's buckets (at most one per band) overlap heavily, so they are processed together.
    The largest component gets dedicated blocks that are never compared with each other, so a
    very large cluster with a few outliers costs only one pass over the cluster.
    """
    load_expr = f"greatest(1 / {similarity.block_documents}, n_shingles / {similarity.block_shingles})"
    layouts = (
        members.groupBy("pivot", "component")
        .agg(F.expr(f"sum(cast({load_expr} AS decimal(20, 10))) AS load"))
        .groupBy("pivot")
        .agg(
            F.expr("max_by(component, struct(load, component)) AS main"),
            F.expr("cast(ceil(max(load)) AS int) AS main_blocks"),
            F.expr("cast(ceil(sum(load) - max(load)) AS int) AS other_blocks"),
        )
        .filter("other_blocks > 0")
    )
    # The largest component's blocks have negative ids.
    block_expr = """if(component = main,
        -1 - pmod(hash(doc_id, 1), main_blocks), pmod(hash(doc_id, 1), other_blocks))"""
    partners_expr = "sequence(if(component = main, 0, -main_blocks), other_blocks - 1)"
    tiles = (
        lookup_join(members, layouts, "pivot", "doc_id")
        .selectExpr(
            "*", f"{block_expr} AS block", f"explode({partners_expr}) AS partner"
        )
        .selectExpr(
            "doc_id",
            "component",
            "pivot",
            "least(block, partner) AS low",
            "greatest(block, partner) AS high",
        )
    )
    return (
        tiles.join(doc_shingles.filter(might_contain(members, "doc_id")), "doc_id")
        .groupBy("pivot", "low", "high")
        .applyInArrow(
            lambda tile: _find_spanning_edges(tile, similarity), "a long, b long"
        )
    )


def _find_spanning_edges(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Return a minimal set of edges that preserves connectivity between the tile's components.

    Multiplying the document-shingle incidence matrix by its transpose gives all pairwise overlaps.
    """
    component = tile["component"].to_numpy()
    sizes = pc.list_value_length(tile["shingles"]).to_numpy().astype(np.int64)
    shingles = pc.list_flatten(tile["shingles"]).to_numpy()
    order = np.argsort(shingles)
    shingles = shingles[order]
    rows = np.repeat(np.arange(len(sizes)), sizes)[order]
    is_shared = (shingles == np.roll(shingles, 1)) | (shingles == np.roll(shingles, -1))
    shared_shingles, columns = np.unique(shingles[is_shared], return_inverse=True)
    rows = rows[is_shared]

    overlaps = np.zeros((len(sizes), len(sizes)), np.int32)
    for first_col in range(0, len(shared_shingles), _MATRIX_COLUMNS):
        start, stop = np.searchsorted(columns, [first_col, first_col + _MATRIX_COLUMNS])
        incidence = np.zeros(
            (len(sizes), columns[stop - 1] - first_col + 1), np.float32
        )
        incidence[rows[start:stop], columns[start:stop] - first_col] = 1
        overlaps += (incidence @ incidence.T).astype(np.int32)

    a, b = np.nonzero(component[:, None] < component)
    is_match = similarity.is_met(overlaps[a, b].astype(np.int64), sizes[a], sizes[b])
    nodes, roots = find_local_components(component[a[is_match]], component[b[is_match]])
    return pa.table({"a": nodes[nodes != roots], "b": roots[nodes != roots]})


def _build_report(
    sketches: DataFrame, nodes: DataFrame, merged_labels: DataFrame
) -> DataFrame:
    components = lookup_join(
        nodes, merged_labels.toDF("component", "merged"), "component", "doc_id", "left"
    ).select("fingerprint", F.coalesce("merged", "component").alias("component"))
    doc_fingerprints = sketches.select("doc_id", "n_shingles", "fingerprint")
    component_id = F.coalesce("component", "doc_id")
    return lookup_join(
        doc_fingerprints, components, "fingerprint", "doc_id", "left"
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )
