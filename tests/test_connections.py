"""Routes and influence against plain Python over the same valid lines."""

from collections import Counter

import pytest

from tessera.plans import connections as C
from tests.conftest import data_dir
from tests.test_graph_search import python_graph


def python_routes(out, target, max_depth=10):
    routes = {target: [target]}
    for _ in range(max_depth):
        new = {}
        for node, listed in out.items():
            if node not in routes:
                found = [[node, *routes[n]] for n in listed if n in routes]
                if found:
                    new[node] = min(found)
        routes |= new
    return routes


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_routes(spark, folder):
    _, out = python_graph(spark, folder)
    got = C.routes_to_target_job(spark, data_dir(folder), target=14).collect()
    assert {r.node_id: r.route for r in got} == python_routes(out, 14)
    assert all(r.distance + 1 == len(r.route) for r in got)


def test_target_without_lines_has_a_route(spark):
    parsed = spark.createDataFrame([(1, 1, [2])], "line_no bigint, node_id bigint, neighbors array<bigint>")
    names = spark.createDataFrame([(9, "NINE")], "node_id bigint, name string")
    assert [tuple(r) for r in C.routes_to_target(parsed, names, 9).collect()] == [(9, "NINE", 0, [9])]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_influence(spark, folder):
    _, out = python_graph(spark, folder)
    nodes = {*out} | {n for listed in out.values() for n in listed}
    copies = {node: Counter(listed) for node, listed in out.items() if listed}
    rank = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(200):
        idle = sum(v for node, v in rank.items() if node not in copies)
        new = dict.fromkeys(nodes, (0.15 + 0.85 * idle) / len(nodes))
        for node, listed in copies.items():
            for n, times in listed.items():
                new[n] += 0.85 * rank[node] * times / listed.total()
        rank = new
    got = {r.node_id: r.influence for r in C.node_influence_job(spark, data_dir(folder)).collect()}
    assert got == pytest.approx(rank, rel=1e-4)
    assert sum(got.values()) == pytest.approx(1, rel=1e-4)


def test_influence_settles_in_few_rounds_without_moving_edges(spark, monkeypatch):
    """Plain steps take 57 rounds on this chain of nodes."""
    lines = [(i, i, [j for j in (i - 1, i + 1) if 0 <= j < 400]) for i in range(400)]
    parsed = spark.createDataFrame(lines, "line_no bigint, node_id bigint, neighbors array<bigint>")
    names, plans, checkpoint = spark.createDataFrame([], "node_id bigint, name string"), [], type(parsed).checkpoint

    def noted(df, *args, **kwargs):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return checkpoint(df, *args, **kwargs)

    monkeypatch.setattr(type(parsed), "checkpoint", noted)
    got = {r.node_id: r.influence for r in C.node_influence(parsed, names).collect()}
    rank = dict.fromkeys(range(400), 1 / 400)
    for _ in range(200):
        new = dict.fromkeys(rank, 0.15 / 400)
        for _, node, listed in lines:
            for other in listed:
                new[other] += 0.85 * rank[node] / len(listed)
        rank = new
    assert got == pytest.approx(rank, rel=1e-4)
    rounds = [p for p in plans if "largest" in p]
    assert 3 < len(rounds) < 30
    # The persisted edges are joined where they are: no exchange stands between the join and their scan.
    for p in rounds:
        lines = p.split("InMemoryRelation")[0].splitlines()[:-1]
        assert "InMemoryTableScan" in lines[-1] and "copies" in lines[-1]
        assert "Exchange" not in "".join(lines[max(i for i, x in enumerate(lines) if "SortMergeJoin" in x):])
