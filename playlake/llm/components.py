"""Connected components of the near-duplicate graph."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.llm.steps import look_up, materialize_with_metrics
from playlake.operators.skew import get_partition_count

EDGE_SCHEMA = "node long, root long"


class UnionFind:
    """Union-find over one task's nodes. Reduces any number of edges to at most one per node."""

    def __init__(self, nodes: np.ndarray) -> None:
        self._nodes, self._places = np.unique(nodes, return_inverse=True)
        self._roots = np.arange(len(self._nodes))

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Union pairs of nodes, given as indices into the array passed to the constructor."""
        roots = self._roots
        left = roots[self._places[left]]
        right = roots[self._places[right]]
        while (is_disjoint := left != right).any():
            left = left[is_disjoint]
            right = right[is_disjoint]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(grandparents := roots[roots], roots):
                roots[:] = grandparents
            left, right = roots[left], roots[right]

    def links(self) -> pa.RecordBatch:
        """Return each non-root ``node`` with the smallest node in its component as ``root``."""
        nodes = self._nodes
        roots = self._nodes[self._roots]
        return pa.record_batch(
            {"node": nodes[nodes != roots], "root": roots[nodes != roots]}
        )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each connected ``node`` with the smallest node in its component, as ``root``.

    ``edges`` holds undirected (``node``, ``root``) pairs. Each iteration contracts the edges of
    every partition to stars, then applies pointer jumping to move each edge to its root's root.
    This halves path lengths per iteration. Edges are partitioned by their larger endpoint, which
    spreads a star over all tasks and avoids skew on its centre.
    """
    oriented = edges.select(
        F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root")
    )
    edges, edge_metrics = materialize_with_metrics(oriented, "links")
    while True:
        n_partitions = get_partition_count(edges.sparkSession, edge_metrics["rows"])
        # Deduplicate: every task that merges the same two stars emits the same centre-to-centre edge.
        deduped = (
            edges.select("node", "root").distinct().repartition(n_partitions, "node")
        )
        stars, star_metrics = materialize_with_metrics(
            deduped.mapInArrow(_contract_edges, EDGE_SCHEMA), "stars"
        )
        min_roots = stars.groupBy(F.col("node").alias("root")).agg(
            F.min("root").alias("next_root")
        )
        next_roots, root_metrics = materialize_with_metrics(min_roots, "roots")
        compressed = look_up(stars, next_roots, "root", "left").select(
            "node",
            F.coalesce("next_root", "root").alias("root"),
            F.isnotnull("next_root").alias("moved"),
        )
        edges, edge_metrics = materialize_with_metrics(
            compressed, "links", moved=F.count_if("moved")
        )
        if not edge_metrics["moved"] and star_metrics["rows"] == root_metrics["rows"]:
            centres = stars.select(F.col("root").alias("node"), "root").distinct()
            return stars.unionByName(centres)


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if edge_batches := list(batches):
        edges = pa.Table.from_batches(edge_batches)
        union_find = UnionFind(
            np.concatenate([edges["node"].to_numpy(), edges["root"].to_numpy()])
        )
        indices = np.arange(len(edges))
        union_find.link(indices, indices + len(edges))
        yield union_find.links()
