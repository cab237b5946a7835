import pytest

from tessera.plans import graph as G
from tests.conftest import assert_same_rows, data_dir, duck, duck_rows, spark_rows

SMALL = ["1 2 3", "1 3", "2 1 4", "3 1 4", "4 2 3 5", "6", "7 1"]


def small_lines(spark, lines=SMALL):
    return spark.createDataFrame(list(enumerate(lines, 1)), "line_no bigint, line string")


def small(spark):
    return G.parse_adjacency(small_lines(spark))


def test_parse_rules(spark):
    lines = ["1 2 3 ", "  4\t5  6", "", "   ", "7 8x", "9", "10 10 10"]
    got = {r.line_no: (r.node_id, list(r.neighbors)) for r in G.parse_adjacency(small_lines(spark, lines)).collect()}
    assert got == {1: (1, [2, 3]), 2: (4, [5, 6]), 6: (9, []), 7: (10, [10, 10])}
    bad = [(r.line_no, r.line) for r in G.invalid_lines(small_lines(spark, lines)).collect()]
    assert bad == [(5, "7 8x")]


def test_small_degrees(spark):
    got = {r.node_id: r.connections for r in G.node_degree(small(spark)).collect()}
    assert got == {1: 3, 2: 2, 3: 2, 4: 3, 6: 0, 7: 1}
    names = spark.createDataFrame([(1, "ONE"), (4, "FOUR"), (6, "SIX ")], "node_id bigint, name string")
    assert [tuple(r) for r in G.most_connected(small(spark), names).collect()] == [(1, "ONE", 3)]
    assert [tuple(r) for r in G.least_connected(small(spark), names).collect()] == [(6, "SIX ", 0)]


def test_literal_degree_counts_every_space(spark):
    lines = ["1 2 3 ", "1  2", "x", ""]
    got = {r.head: r.connections for r in G.literal_degree(small_lines(spark, lines)).collect()}
    assert got == {"1": 5, "x": 0, "": 0}


def test_small_search(spark):
    p = small(spark)
    assert {r.node_id: r.distance for r in G.bfs_distances(p, 1).collect()} == {1: 0, 2: 1, 3: 1, 4: 2, 5: 3}
    assert [tuple(r) for r in G.degrees_of_separation(p, 1, 3).collect()] == [(1, 2)]
    assert [tuple(r) for r in G.degrees_of_separation(p, 1, 5).collect()] == [(3, 1)]
    assert [tuple(r) for r in G.degrees_of_separation(p, 1, 1).collect()] == [(2, 2)]
    assert [tuple(r) for r in G.degrees_of_separation(p, 1, 7).collect()] == [(None, 0)]
    assert [tuple(r) for r in G.bfs_progress(p, 1, 5).collect()] == [(1, 10), (2, 10), (3, 9)]
    assert [tuple(r) for r in G.distance_histogram(p, 1).collect()] == [(0, 1), (1, 2), (2, 1), (3, 1)]


def test_small_progress_without_hit(spark):
    rows = [tuple(r) for r in G.bfs_progress(small(spark), 1, 7, max_depth=5).collect()]
    # Rounds: 7 lines + 3 edges; 6 states + 4 edges; 6 + 3; then 7 states (5 reached) and no edges.
    assert rows == [(1, 10), (2, 10), (3, 9), (4, 7), (5, 7)]


def test_small_components(spark):
    got = {r.node_id: r.component for r in G.connected_components(small(spark)).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 1, 5: 1, 6: 6, 7: 1}


CASES = [
    ("edge_list", G.edge_list_job, G.EDGE_LIST_SQL),
    ("node_degree", G.node_degree_job, G.NODE_DEGREE_SQL),
    ("literal_degree", G.literal_degree_job, G.LITERAL_DEGREE_SQL),
    ("most_connected", G.most_connected_job, G.MOST_CONNECTED_SQL),
    ("least_connected", G.least_connected_job, G.LEAST_CONNECTED_SQL),
    ("nodes_without_names", G.nodes_without_names_job, G.NODES_WITHOUT_NAMES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, job, sql):
    tables_dir = data_dir(folder)
    assert_same_rows(spark_rows(job(spark, tables_dir)), duck_rows(duck(tables_dir), sql))


@pytest.mark.parametrize("folder,start", [("sf0.01", 1), ("odd", 1044), ("sf0.01", 1242)])
def test_bfs_matches_recursive_sql(spark, folder, start):
    tables_dir = data_dir(folder)
    actual = spark_rows(G.bfs_distances_job(spark, tables_dir, start, 4))
    assert_same_rows(actual, duck_rows(duck(tables_dir), G.bfs_distances_sql(start, 4)))


def test_parsed_lines_match_sql(spark):
    tables_dir = data_dir("odd")
    actual = spark_rows(G.parse_cooccur_lines_job(spark, tables_dir))
    assert_same_rows(actual, duck_rows(duck(tables_dir), G.PARSED_LINES_SQL))


def test_components_law(spark):
    tables_dir = data_dir("sf0.01")
    comp = {r.node_id: r.component for r in G.connected_components_job(spark, tables_dir).collect()}
    edges = [(r.src, r.dst) for r in G.edge_list_job(spark, tables_dir).collect()]
    # Brute-force union-find over the same edges.
    parent = {n: n for n in comp}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in comp:
        groups.setdefault(find(n), []).append(n)
    expected = {n: min(g) for g in groups.values() for n in g}
    assert comp == expected
