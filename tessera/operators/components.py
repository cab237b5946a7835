"""Weakly connected components by alternating large-star and small-star rounds.

The edge set is rewritten until every node points straight at the smallest id of its component
(Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC 2014). Each round is a
grouped minimum and a join, so a hub's many edges are reduced by partial aggregation rather than
collected; the number of rounds grows with the logarithm of the component size, not its diameter.
Every round's edges are checkpointed to keep the plan short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import checkpoint_root


def _symmetric(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def _large_star(edges: DataFrame) -> DataFrame:
    sym = _symmetric(edges)
    # Written out, so that Spark can split the join at a node that most edges hang on.
    mins = sym.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("m")).checkpoint()
    return (
        sym.where(F.col("dst") > F.col("src"))
        .join(mins, "src")
        .select(F.col("dst").alias("src"), F.col("m").alias("dst"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    # Orient every edge from the larger id to the smaller one.
    down = edges.select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")
    ).where(F.col("src") != F.col("dst"))
    mins = down.groupBy("src").agg(F.min("dst").alias("m")).checkpoint()
    moved = down.join(mins, "src").select(F.col("dst").alias("src"), F.col("m").alias("dst"))
    own = mins.select("src", F.col("m").alias("dst"))
    return moved.unionByName(own).where(F.col("src") != F.col("dst")).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label of every node in ``nodes`` (column ``node_id``): the smallest id in its weakly connected
    component under ``edges`` (``src``, ``dst``; direction and self-loops ignored)."""
    checkpoint_root(nodes.sparkSession)
    current = (
        edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
        .where(F.col("src") != F.col("dst"))
        .distinct()
        .checkpoint(eager=True)
    )
    size = current.count()
    changed = True
    while changed:
        nxt = _small_star(_large_star(current)).checkpoint(eager=True)
        # Two distinct edge sets of equal size are equal when one holds nothing the other lacks.
        nxt_size = nxt.count()
        changed = nxt_size != size or nxt.join(current, ["src", "dst"], "left_anti").limit(1).count() > 0
        current, size = nxt, nxt_size
    # Converged edges run from each node straight to its component's smallest id.
    label = current.groupBy(F.col("src").alias("node_id")).agg(F.min("dst").alias("component"))
    return nodes.join(label, "node_id", "left").select(
        "node_id", F.coalesce(F.least("component", "node_id"), F.col("node_id")).alias("component")
    )
