"""Co-appearance graph jobs: parsing adjacency lines, degrees, names, search and components.

A valid line is non-empty after trimming white space and splits on runs of white space into
decimal integer tokens; its first token is the head node and the rest its neighbour list, with
repeats and self-references kept. Edges run from the head to each listed neighbour and are never
added in reverse. Everything downstream uses only valid lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.graph import adjacency_tokens, all_integer_tokens, literal_split_degree
from tessera.operators import bfs as bfs_op
from tessera.operators.components import connected_components as components_op
from tessera.operators.ranking import top_k
from tessera.session import scratch_path
from tessera.sources import tables
from tessera.sources.text import write_table

DEFAULT_START = 1
DEFAULT_TARGET = 14
DEFAULT_MAX_DEPTH = 10


# ---------------------------------------------------------------- parsing

def classify_lines(lines: DataFrame) -> DataFrame:
    """Every line with its tokens and whether it is valid, blank or malformed."""
    tokens = adjacency_tokens(F.col("line"))
    return lines.select("line_no", "line", tokens.alias("tokens")).withColumn(
        "state",
        F.when(F.size("tokens") == 0, "blank").when(all_integer_tokens(F.col("tokens")), "valid").otherwise("invalid"),
    )


def parse_adjacency(lines: DataFrame) -> DataFrame:
    """Valid lines as ``(line_no, node_id, neighbors)``."""
    classified = classify_lines(lines).where(F.col("state") == "valid")
    return classified.select(
        "line_no",
        # try_cast: Catalyst may evaluate these before the validity filter; valid tokens always parse.
        F.col("tokens")[0].try_cast("bigint").alias("node_id"),
        F.transform(F.slice("tokens", 2, F.size("tokens")), lambda t: t.try_cast("bigint")).alias("neighbors"),
    )


def invalid_lines(lines: DataFrame) -> DataFrame:
    """Non-blank lines that are not valid, as ``(line_no, line)``."""
    return classify_lines(lines).where(F.col("state") == "invalid").select("line_no", "line")


PARSED_LINES_SQL = """
WITH t AS (SELECT line_no, regexp_replace(line, '^\\s+|\\s+$', '', 'g') AS s FROM cooccur_lines),
tk AS (SELECT line_no, CASE WHEN s = '' THEN [] ELSE regexp_split_to_array(s, '\\s+') END AS toks FROM t)
SELECT line_no, CAST(toks[1] AS BIGINT) AS node_id,
       list_transform(toks[2:], lambda x: CAST(x AS BIGINT)) AS neighbors
FROM tk
WHERE len(toks) > 0 AND list_bool_and(list_transform(toks, lambda x: regexp_full_match(x, '[0-9]+')))
"""


def parse_cooccur_lines_job(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Valid lines; malformed non-blank lines are written to ``quarantine_path`` with their line_no."""
    lines = tables.cooccur_lines(spark, tables_dir)
    write_table(invalid_lines(lines), quarantine_path or scratch_path(spark, "cooccur-quarantine"))
    return parse_adjacency(lines)


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_adjacency(tables.cooccur_lines(spark, tables_dir))


# ---------------------------------------------------------------- edges and degrees

def edge_list(parsed: DataFrame) -> DataFrame:
    """Distinct directed edges ``(src, dst)`` with the number of times each is listed."""
    return (
        parsed.select(F.col("node_id").alias("src"), F.explode("neighbors").alias("dst"))
        .groupBy("src", "dst")
        .agg(F.count(F.lit(1)).alias("copies"))
    )


EDGE_LIST_SQL = f"""
WITH p AS ({PARSED_LINES_SQL})
SELECT node_id AS src, dst, count(*) AS copies FROM (SELECT node_id, unnest(neighbors) AS dst FROM p)
GROUP BY node_id, dst
"""


def edge_list_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return edge_list(_parsed(spark, tables_dir))


def node_degree(parsed: DataFrame) -> DataFrame:
    """Neighbour entries per head node, summed over all its lines (repeats and self-loops count)."""
    return parsed.groupBy("node_id").agg(F.sum(F.size("neighbors").cast("bigint")).alias("connections"))


NODE_DEGREE_SQL = f"""
WITH p AS ({PARSED_LINES_SQL})
SELECT node_id, CAST(sum(len(neighbors)) AS BIGINT) AS connections FROM p GROUP BY node_id
"""


def node_degree_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return node_degree(_parsed(spark, tables_dir))


def literal_degree(lines: DataFrame) -> DataFrame:
    """Connections per head text by the single-space rule over every line, valid or not."""
    head, conns = literal_split_degree(F.col("line"))
    return lines.select(head.alias("head"), conns.alias("connections")).groupBy("head").agg(
        F.sum("connections").alias("connections")
    )


LITERAL_DEGREE_SQL = """
SELECT string_split(line, ' ')[1] AS head, CAST(sum(len(string_split(line, ' ')) - 1) AS BIGINT) AS connections
FROM cooccur_lines GROUP BY 1
"""


def literal_degree_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return literal_degree(tables.cooccur_lines(spark, tables_dir))


def most_connected(parsed: DataFrame, names: DataFrame) -> DataFrame:
    """The node with the most connections (ties to the smallest id) and its name, if any."""
    best = top_k(node_degree(parsed), [F.desc("connections"), F.asc("node_id")], 1)
    # Only the winner's name is kept before the join.
    name = names.select("node_id", "name").join(F.broadcast(best.select("node_id")), "node_id", "left_semi")
    return best.join(name, "node_id", "left").select("node_id", "name", "connections")


MOST_CONNECTED_SQL = f"""
WITH d AS ({NODE_DEGREE_SQL}), b AS (SELECT * FROM d ORDER BY connections DESC, node_id LIMIT 1)
SELECT b.node_id, n.name, b.connections FROM b LEFT JOIN node_names n USING (node_id)
"""


def most_connected_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return most_connected(_parsed(spark, tables_dir), tables.node_names(spark, tables_dir))


def least_connected(parsed: DataFrame, names: DataFrame) -> DataFrame:
    """Every named head node tied at the smallest number of connections."""
    deg = node_degree(parsed)
    low = deg.agg(F.min("connections").alias("connections"))
    return deg.join(low, "connections").join(names.select("node_id", "name"), "node_id").select(
        "node_id", "name", "connections"
    )


LEAST_CONNECTED_SQL = f"""
WITH d AS ({NODE_DEGREE_SQL})
SELECT d.node_id, n.name, d.connections FROM d JOIN node_names n USING (node_id)
WHERE d.connections = (SELECT min(connections) FROM d)
"""


def least_connected_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return least_connected(_parsed(spark, tables_dir), tables.node_names(spark, tables_dir))


def nodes_without_names(parsed: DataFrame, names: DataFrame) -> DataFrame:
    """Nodes (heads or neighbours) with no name row: lines they head and times they are listed."""
    heads = parsed.select("node_id", F.lit(1).alias("h"), F.lit(0).alias("i"))
    listed = parsed.select(F.explode("neighbors").alias("node_id"), F.lit(0).alias("h"), F.lit(1).alias("i"))
    counts = heads.unionByName(listed).groupBy("node_id").agg(
        F.sum("h").cast("bigint").alias("head_lines"), F.sum("i").cast("bigint").alias("in_edges")
    )
    return counts.join(names.select("node_id"), "node_id", "left_anti")


NODES_WITHOUT_NAMES_SQL = f"""
WITH p AS ({PARSED_LINES_SQL}),
o AS (SELECT node_id, 1 AS h, 0 AS i FROM p UNION ALL SELECT unnest(neighbors), 0, 1 FROM p)
SELECT node_id, CAST(sum(h) AS BIGINT) AS head_lines, CAST(sum(i) AS BIGINT) AS in_edges FROM o
WHERE node_id NOT IN (SELECT node_id FROM node_names)
GROUP BY node_id
"""


def nodes_without_names_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nodes_without_names(_parsed(spark, tables_dir), tables.node_names(spark, tables_dir))


# ---------------------------------------------------------------- breadth-first search

def bfs_distances(parsed: DataFrame, start: int, max_depth: int = DEFAULT_MAX_DEPTH) -> DataFrame:
    """``(node_id, distance)`` for every node within ``max_depth`` directed hops of ``start``."""
    res = bfs_op.bfs(parsed.sparkSession, edge_list(parsed), start, max_depth)
    return res.distances


def bfs_distances_sql(start: int, max_depth: int = DEFAULT_MAX_DEPTH) -> str:
    return f"""
WITH RECURSIVE e AS (SELECT DISTINCT src, dst FROM ({EDGE_LIST_SQL})),
walk(node_id, d) AS (SELECT CAST({int(start)} AS BIGINT), 0
                     UNION SELECT e.dst, walk.d + 1 FROM walk JOIN e ON e.src = walk.node_id
                     WHERE walk.d < {int(max_depth)})
SELECT node_id, CAST(min(d) AS INTEGER) AS distance FROM walk GROUP BY node_id
"""


def bfs_distances_job(
    spark: SparkSession, tables_dir: str, start: int = DEFAULT_START, max_depth: int = DEFAULT_MAX_DEPTH
) -> DataFrame:
    return bfs_distances(_parsed(spark, tables_dir), start, max_depth)


def distance_histogram(parsed: DataFrame, start: int, max_depth: int = DEFAULT_MAX_DEPTH) -> DataFrame:
    """Number of nodes at each hop distance from ``start``."""
    return (
        bfs_distances(parsed, start, max_depth)
        .groupBy("distance")
        .agg(F.count(F.lit(1)).alias("nodes"))
        .orderBy("distance")
    )


DISTANCE_HISTOGRAM_SQL = f"""
WITH d AS ({bfs_distances_sql(DEFAULT_START)})
SELECT distance, count(*) AS nodes FROM d GROUP BY distance ORDER BY distance
"""


def distance_histogram_job(
    spark: SparkSession, tables_dir: str, start: int = DEFAULT_START, max_depth: int = DEFAULT_MAX_DEPTH
) -> DataFrame:
    return distance_histogram(_parsed(spark, tables_dir), start, max_depth)


def degrees_of_separation(parsed: DataFrame, start: int, target: int, max_depth: int = DEFAULT_MAX_DEPTH) -> DataFrame:
    """One row: the first round whose frontier edges reach ``target`` and how many edge copies do
    (``degrees`` null and ``directions`` 0 when no round within ``max_depth`` does)."""
    spark = parsed.sparkSession
    res = bfs_op.bfs(spark, edge_list(parsed), start, max_depth, target=target, stop_at_hit=True)
    hit = res.first_hit()
    row = (hit.iteration, hit.target_hits) if hit else (None, 0)
    return spark.createDataFrame([row], "degrees int, directions bigint")


def degrees_of_separation_job(
    spark: SparkSession,
    tables_dir: str,
    start: int = DEFAULT_START,
    target: int = DEFAULT_TARGET,
    max_depth: int = DEFAULT_MAX_DEPTH,
) -> DataFrame:
    return degrees_of_separation(_parsed(spark, tables_dir), start, target, max_depth)


def bfs_progress(parsed: DataFrame, start: int, target: int, max_depth: int = DEFAULT_MAX_DEPTH) -> DataFrame:
    """Records handled in each round of a degrees-of-separation search: state rows plus edge
    copies leaving the frontier. State is every valid line in round 1 and afterwards every node
    that heads a valid line or has been reached."""
    spark = parsed.sparkSession
    heads = parsed.select("node_id").distinct().checkpoint(eager=True)
    n_lines = parsed.count()
    n_heads = heads.count()
    res = bfs_op.bfs(spark, edge_list(parsed), start, max_depth, target=target, stop_at_hit=True, heads=heads)
    rows, reached_non_heads = [], res.start_non_head
    hit_round = None
    for r in res.rounds:
        state = n_lines if r.iteration == 1 else n_heads + reached_non_heads
        rows.append((r.iteration, state + r.out_edges))
        reached_non_heads += r.new_non_heads
        if r.target_hits > 0:
            hit_round = r.iteration
            break
    if hit_round is None:
        # Rounds after an empty frontier examine no edges; state no longer changes.
        for i in range(len(rows) + 1, max_depth + 1):
            state = n_lines if i == 1 else n_heads + reached_non_heads
            rows.append((i, state))
    return spark.createDataFrame(rows, "iteration int, n_values bigint")


def bfs_progress_job(
    spark: SparkSession,
    tables_dir: str,
    start: int = DEFAULT_START,
    target: int = DEFAULT_TARGET,
    max_depth: int = DEFAULT_MAX_DEPTH,
) -> DataFrame:
    return bfs_progress(_parsed(spark, tables_dir), start, target, max_depth)


# ---------------------------------------------------------------- components

def graph_nodes(parsed: DataFrame) -> DataFrame:
    """Every id that heads a valid line or is listed in one."""
    return (
        parsed.select("node_id")
        .unionByName(parsed.select(F.explode("neighbors").alias("node_id")))
        .distinct()
    )


def connected_components(parsed: DataFrame) -> DataFrame:
    """Weakly connected components, each labelled by its smallest node id."""
    edges = edge_list(parsed).select("src", "dst")
    return components_op(graph_nodes(parsed), edges)


def connected_components_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return connected_components(_parsed(spark, tables_dir))
