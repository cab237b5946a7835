"""Search rounds against a plain Python breadth-first search over the same valid lines."""

import re
from collections import defaultdict

import pytest

from tessera.plans import graph as G
from tests.conftest import data_dir


def python_graph(spark, folder):
    lines = spark.read.parquet(f"{data_dir(folder)}/cooccur_lines.parquet").collect()
    valid = []
    for r in lines:
        toks = r.line.split()
        if toks and all(re.fullmatch(r"[0-9]+", t) for t in toks):
            valid.append([int(t) for t in toks])
    out = defaultdict(list)
    for toks in valid:
        out[toks[0]].extend(toks[1:])
    return valid, out


def python_rounds(valid, out, start, target, max_depth=10):
    heads = {t[0] for t in valid}
    dist = {start: 0}
    frontier = [start]
    rows, hit = [], None
    for i in range(1, max_depth + 1):
        state = len(valid) if i == 1 else len(heads | {n for n, d in dist.items() if d <= i - 1})
        offers = [v for u in frontier for v in out.get(u, [])]
        rows.append((i, state + len(offers)))
        hits = sum(1 for v in offers if v == target)
        nxt = []
        for v in offers:
            if v not in dist:
                dist[v] = i
                nxt.append(v)
        frontier = nxt
        if hits:
            hit = (i, hits)
            break
    return rows, hit or (None, 0)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rounds_match_python(spark, folder):
    valid, out = python_graph(spark, folder)
    parsed = G.parse_adjacency(spark.read.parquet(f"{data_dir(folder)}/cooccur_lines.parquet")).cache()
    heads = sorted(out)
    pairs = [(1, 14), (heads[len(heads) // 2], heads[-1]), (heads[-1], heads[-1]), (1, 999999)]
    for start, target in pairs:
        rows, hit = python_rounds(valid, out, start, target)
        assert [tuple(r) for r in G.degrees_of_separation(parsed, start, target).collect()] == [hit]
        assert [tuple(r) for r in G.bfs_progress(parsed, start, target).collect()] == rows
