"""Iterative message passing over the edges of a graph."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.operators.skew import find_crowded, get_partition_count
from playlake.sources import storage
from playlake.sources.lake import read_table, write_table

MAX_BROADCAST_BYTES = 16 * 2**20

# Balances the write cost of checkpointing against the planning time of a long lineage.
STEPS_PER_CHECKPOINT = 5


class Edges:
    """Directed edges from ``source`` to ``target``, materialized once for repeated joins.

    Edges are broadcast if their measured size is small. Otherwise they are partitioned by source
    and cached, with high-degree nodes salted across partitions, so each iteration shuffles only the
    nodes and their messages. Use as a context manager to unpersist the cache on exit.
    """

    def __init__(self, edges: DataFrame) -> None:
        spark = edges.sparkSession
        # Write a table for accurate size statistics; a checkpoint inherits upstream join estimates.
        path = storage.create_work_dir(spark, "edges")
        row_bytes = F.octet_length(F.to_json(F.struct(*edges.columns)))
        metrics = write_table(
            edges, path, tallies={"bytes": F.zeroifnull(F.sum(row_bytes))}
        )
        self.rows = read_table(spark, path, dict(edges.dtypes))
        self.count: int = metrics["rows"]
        self._partitions = get_partition_count(spark, self.count)

        if self._partitions == 1 and metrics["bytes"] <= MAX_BROADCAST_BYTES:
            self._hubs, self._placed = None, F.broadcast(self.rows)
        else:
            self._hubs = find_crowded(self.rows, ["source"])
            salted = self._hubs.scatter(self.rows) if self._hubs else self.rows
            key = ["source", "_salt"] if self._hubs else ["source"]
            self._placed = salted.repartition(
                self._partitions, *key
            ).sortWithinPartitions(*key)
            # Joins can only reuse the cached partitioning once the cache is materialized.
            self._placed.persist().count()

    def __enter__(self) -> Edges:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        if self._placed.is_cached:
            self._placed.unpersist()

    def leaving(
        self, nodes: DataFrame, how: str = "inner", where: str = "true"
    ) -> DataFrame:
        """Join each row of ``nodes`` to the outgoing edges of its ``node`` that match ``where``."""
        join_condition = f"node = source AND ({where})"
        if self._hubs:
            replicated = self._hubs.replicate(nodes.withColumnRenamed("node", "source"))
            nodes = replicated.withColumnsRenamed(
                {"source": "node", "_salt": "_node_salt"}
            )
            join_condition += " AND _node_salt = _salt"
        return nodes.join(self._placed, F.expr(join_condition), how)

    def compact(self, df: DataFrame) -> DataFrame:
        """Coalesce ``df`` to at most the partition count chosen for this graph's size.

        Adaptive query execution also coalesces small partitions, but only after a shuffle.
        """
        return df.coalesce(self._partitions)


def propagate_min_label(
    edges: Edges, labels: DataFrame, next_label: Column
) -> DataFrame:
    """Propagate ``labels`` through the graph and return the minimum ``label`` per reached ``node``.

    ``next_label`` is the expression for the label sent along an edge. Only nodes whose label just
    changed send messages to their neighbors, and iteration stops when no labels change.
    """

    def build_msg(node_column: str, label: Column, is_fresh: bool) -> Column:
        # On ties the existing label (is_fresh=False) sorts first, so it is not propagated again.
        candidate = F.struct(label.alias("label"), F.lit(is_fresh).alias("is_fresh"))
        return F.struct(F.col(node_column).alias("node"), candidate.alias("offer"))

    self_msg = build_msg("node", F.col("label"), False)
    edge_msg = build_msg("target", next_label, True)
    messages = F.inline(F.array(self_msg, edge_msg))
    labels = labels.select("node", "label", F.lit(True).alias("is_fresh"))
    while True:
        labels = edges.compact(labels)
        for _ in range(STEPS_PER_CHECKPOINT):
            labels = (
                edges.leaving(labels, "left", where="is_fresh")
                .select(messages)
                .where("node IS NOT NULL")
                .groupBy("node")
                .agg(F.expr("min(offer) AS offer"))
                .select("node", "offer.*")
            )
        labels, metrics = storage.checkpoint_with_aggregates(
            labels, fresh=F.count_if("is_fresh")
        )
        if not metrics["fresh"]:
            return labels.drop("is_fresh")
