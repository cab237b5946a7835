"""How nodes of the co-appearance graph are connected: routes to a target, and influence.

Both walk the graph in rounds. Every round's small result is checkpointed, and only counts and sums
come back to the driver.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.graph import DEFAULT_MAX_DEPTH, DEFAULT_TARGET, edge_list, graph_nodes, parse_adjacency
from tessera.session import checkpoint_root
from tessera.sources import tables

DAMPING = 0.85
# Values of each node that a round is extrapolated from, and rounds after which plain steps end the search.
KEPT_ROUNDS = 4
MIXED_ROUNDS = 60
EDGES_PER_TASK = 2_000_000


def routes_to_target(parsed: DataFrame, names: DataFrame, target: int, max_depth: int = DEFAULT_MAX_DEPTH) -> DataFrame:
    """For every node with a path to ``target`` of at most ``max_depth`` edges: its name, ``distance`` and
    ``route``, the nodes of its shortest path from itself to ``target``.

    Of several shortest paths the one with the smaller id where they first differ is taken. Such a path
    goes on with the smallest neighbour one step nearer, so each round only keeps that neighbour."""
    spark = parsed.sparkSession
    checkpoint_root(spark)
    edges = edge_list(parsed).select(F.col("src").alias("node_id"), "dst").checkpoint(eager=True)
    last = reached = spark.createDataFrame([(int(target), 0, [int(target)])], "node_id bigint, distance int, route array<bigint>")
    for distance in range(1, max_depth + 1):
        ahead = last.select(F.col("node_id").alias("dst"), F.col("route").alias("rest"))
        steps = edges.join(ahead.select("dst"), "dst").groupBy("node_id").agg(F.min("dst").alias("dst"))
        new = steps.join(reached.select("node_id"), "node_id", "left_anti").join(ahead, "dst")
        route = F.concat(F.array("node_id"), "rest").alias("route")
        last = new.select("node_id", F.lit(distance).alias("distance"), route).checkpoint(eager=True)
        if last.isEmpty():
            break
        reached = reached.unionByName(last)
    return reached.join(names.select("node_id", "name"), "node_id", "left").select("node_id", "name", "distance", "route")


def routes_to_target_job(
    spark: SparkSession, tables_dir: str, target: int = DEFAULT_TARGET, max_depth: int = DEFAULT_MAX_DEPTH
) -> DataFrame:
    parsed = parse_adjacency(tables.cooccur_lines(spark, tables_dir))
    return routes_to_target(parsed, tables.node_names(spark, tables_dir), target, max_depth)


def _mixture(products: np.ndarray) -> list[float]:
    """Shares, 1 in all, of the last rounds in which their changes cancel out best. ``products`` are the sums
    over all nodes of each two rounds' changes."""
    scale = 1 / np.sqrt(np.diag(products))
    # The small addition keeps shares finite when rounds changed alike.
    shares = scale * np.linalg.solve(products * np.outer(scale, scale) + 1e-10 * np.eye(len(scale)), scale)
    return [float(x) for x in shares / shares.sum()]


def node_influence(parsed: DataFrame, names: DataFrame, tolerance: float = 1e-5) -> DataFrame:
    """PageRank of every node: being listed by influential nodes counts for more.

    A node hands its influence on in proportion to how often it lists each neighbour; a node that lists
    none hands it to all nodes alike. Rounds end when no value changes by more than ``tolerance`` of
    itself. The values sum to 1.

    Edges stay in the tasks of their source, so a round only shuffles sums for each node. It starts from a mixture of
    the last rounds (Anderson acceleration), as large graphs would take about three times as many plain steps."""
    spark = parsed.sparkSession
    checkpoint_root(spark)
    edges = edge_list(parsed).checkpoint(eager=True)
    listed = edges.groupBy(F.col("src").alias("node_id")).agg(F.sum("copies").alias("listed"))
    nodes = graph_nodes(parsed).join(listed, "node_id", "left").checkpoint(eager=True)
    n = nodes.count()
    tasks = max(spark.sparkContext.defaultParallelism, math.ceil(edges.count() / EDGES_PER_TASK))
    placed = edges.repartition(tasks, "src").sortWithinPartitions("src").persist()
    placed.count()  # Spark knows where persisted edges are once they are there
    ranks = nodes.withColumn("influence", F.lit(1.0 / max(1, n)))
    ranks = ranks.withColumns({"values": F.array().cast("array<double>"), "changes": F.array().cast("array<float>")})
    change, rounds = 1.0, 0
    while n and change > tolerance:
        # What nodes without edges of their own hand to everyone.
        idle = ranks.where("listed IS NULL").agg(F.sum("influence")).first()[0] or 0.0
        handed = ranks.select(F.col("node_id").alias("src"), (F.col("influence") / F.col("listed")).alias("each"))
        received = placed.join(handed.hint("merge"), "src").groupBy(F.col("dst").alias("node_id")).agg(F.sum(F.col("each") * F.col("copies")).alias("received"))
        value = (1 - DAMPING) / n + DAMPING * (F.coalesce("received", F.lit(0.0)) + idle / n)
        stepped = ranks.join(received, "node_id", "left").select("node_id", "listed", "influence", "values", "changes", value.alias("value"))
        rounds += 1
        kept = min(rounds, KEPT_ROUNDS) if rounds < MIXED_ROUNDS else 1
        latest = {"values": F.col("value"), "changes": (1 - F.col("influence") / F.col("value")).cast("float")}
        past = [F.slice(F.concat(F.array(x), c), 1, kept).alias(c) for c, x in latest.items()]
        largest = F.abs(F.col("value") / F.col("influence") - 1).alias("largest")
        stepped = stepped.select("node_id", "listed", *past, largest).checkpoint(eager=True)
        changes = [F.col("changes")[i].cast("double") for i in range(kept)]
        sums = stepped.agg(F.max("largest"), *[F.sum(a * b) for a in changes for b in changes]).first()
        change, products = sums[0], np.reshape(sums[1:], (kept, kept))
        # The last round's values stand as they are.
        shares = _mixture(products) if change > tolerance else [1.0]
        mixed = sum(F.col("values")[i] * share for i, share in enumerate(shares))
        older = [F.slice(c, 1, KEPT_ROUNDS - 1).alias(c) for c in latest]
        ranks = stepped.select("node_id", "listed", F.greatest(mixed, F.lit((1 - DAMPING) / n)).alias("influence"), *older)
    placed.unpersist()
    return ranks.join(names.select("node_id", "name"), "node_id", "left").select("node_id", "name", "influence")


def node_influence_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return node_influence(parse_adjacency(tables.cooccur_lines(spark, tables_dir)), tables.node_names(spark, tables_dir))
