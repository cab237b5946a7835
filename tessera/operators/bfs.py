"""Breadth-first search over a directed edge table, one Spark round per hop.

Each round joins the current frontier to the edges leaving it, sums the edge copies per reached
node (a partial aggregate, so hub nodes do not pile up in one task), checkpoints that small
result, and keeps the nodes not seen before as the next frontier. Only counts come back to the
driver. The edge table is grouped and checkpointed once. Each round reads it again; adaptive execution
broadcasts a frontier that turns out small and otherwise shuffles both sides, splitting hub nodes.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import checkpoint_root


@dataclass
class BfsRound:
    """Counts of one round i: edge copies leaving F(i-1), those ending at the target, |F(i)|."""

    iteration: int
    out_edges: int
    target_hits: int
    new_nodes: int
    new_non_heads: int = 0


@dataclass
class BfsResult:
    distances: DataFrame
    rounds: list[BfsRound] = field(default_factory=list)
    start_non_head: int = 0

    def first_hit(self) -> BfsRound | None:
        for r in self.rounds:
            if r.target_hits > 0:
                return r
        return None


def prepare_edges(edges: DataFrame) -> DataFrame:
    """Edge copies per (src, dst), checkpointed for repeated joins."""
    checkpoint_root(edges.sparkSession)
    agg = edges.groupBy("src", "dst").agg(F.sum("copies").alias("copies"))
    return agg.checkpoint(eager=True)


def bfs(
    spark: SparkSession,
    edges: DataFrame,
    start: int,
    max_depth: int = 10,
    target: int | None = None,
    stop_at_hit: bool = False,
    heads: DataFrame | None = None,
) -> BfsResult:
    """Shortest hop counts from ``start`` along ``edges`` (src, dst, copies), up to ``max_depth``.

    With ``target`` every round also counts the edge copies that end at it; with ``stop_at_hit``
    the search ends after the first round that has any. With ``heads`` (column ``node_id``) each
    round also counts how many newly reached nodes are not heads.
    """
    checkpoint_root(spark)
    prepared = prepare_edges(edges)
    visited = spark.createDataFrame([(int(start), 0)], "node_id bigint, distance int")
    frontier = visited.select("node_id")
    frontier_size = 1
    parts = [visited]
    rounds: list[BfsRound] = []
    if heads is not None:
        start_is_head = heads.where(F.col("node_id") == F.lit(int(start))).limit(1).count() > 0
        start_non_head = 0 if start_is_head else 1
    else:
        start_non_head = 0
    for i in range(1, max_depth + 1):
        if frontier_size == 0:
            # An empty frontier offers nothing; later rounds only report zeros.
            rounds.append(BfsRound(i, 0, 0, 0, 0))
            continue
        offers = (
            prepared.join(frontier, prepared["src"] == frontier["node_id"])
            .groupBy(F.col("dst").alias("node_id"))
            .agg(F.sum("copies").alias("copies"))
            .checkpoint(eager=True)
        )
        stats = offers.agg(
            F.coalesce(F.sum("copies"), F.lit(0)).alias("out"),
            F.coalesce(
                F.sum(F.when(F.col("node_id") == F.lit(target), F.col("copies"))), F.lit(0)
            ).alias("hits")
            if target is not None
            else F.lit(0).alias("hits"),
        ).first()
        seen = parts[0].select("node_id")
        for p in parts[1:]:
            seen = seen.unionByName(p.select("node_id"))
        new = offers.select("node_id").join(seen, "node_id", "left_anti").checkpoint(eager=True)
        frontier_size = new.count()
        non_heads = 0
        if heads is not None and frontier_size:
            non_heads = new.join(heads, "node_id", "left_anti").count()
        parts.append(new.withColumn("distance", F.lit(i)))
        frontier = new
        rounds.append(BfsRound(i, int(stats["out"]), int(stats["hits"]), frontier_size, non_heads))
        if stop_at_hit and stats["hits"] > 0:
            break
    distances = parts[0]
    for p in parts[1:]:
        distances = distances.unionByName(p)
    return BfsResult(distances=distances, rounds=rounds, start_non_head=start_non_head)
