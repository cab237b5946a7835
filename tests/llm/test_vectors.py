"""Vector searches against brute force."""

import numpy as np
import pytest

from tessera.llm import ann, topk, vectors

SCHEMA = "vec_id bigint, embedding array<float>, score string"


@pytest.fixture(scope="module")
def table():
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((12, 16))
    x = (centres[rng.integers(0, 12, 1500)] + 0.2 * rng.standard_normal((1500, 16))).astype(np.float32)
    x[100:140] = x[100]  # ties
    return x


@pytest.fixture(scope="module")
def df(spark, table):
    rows = [(i, v.tolist(), "x") for i, v in enumerate(table)]
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] * 16, [1.0, 2.0]]
    rows += [(9000 + 100 * i, v, None) for i, v in enumerate(odd)] + [(None, [1.0] * 16, "x"), rows[0], rows[7]]
    return spark.createDataFrame(rows, SCHEMA).checkpoint()


def found(df):
    out = {}
    for r in sorted(df.collect(), key=lambda r: (r.query_id, r.rank)):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
    return out


@pytest.mark.parametrize("blocks", [(1024, 2048), (4, 100)])
def test_largest_products(df, table, monkeypatch, blocks):
    monkeypatch.setattr(vectors, "QUERY_BLOCK", blocks[0])
    monkeypatch.setattr(vectors, "ROW_BLOCK", blocks[1])
    x = np.vstack([np.floor(table.astype(float) * 1024).astype(np.int64), np.zeros((1, 16), np.int64)])
    ids = np.array([*range(1500), 9200])
    result = found(topk.largest_products(df, df.where("vec_id % 100 = 0")))
    assert result.keys() == {*range(0, 1500, 100), 9200}
    for q, rows in result.items():
        scores = x @ x[ids == q][0]
        best = [i for i in np.lexsort((ids, -scores)) if ids[i] != q][:10]
        assert rows == [(ids[i], scores[i]) for i in best]


def tree(x):
    order, nodes = topk.Tree.build(x)
    return order, topk.Tree(x[order], nodes)


def test_tree_covers_and_prunes(table):
    x = np.floor(table.astype(float) * 1024)
    order, rows = tree(x)
    assert sorted(order.tolist()) == [*range(len(x))]
    stack, leaves = [0], []
    while stack:
        i = stack.pop()
        members = rows.x[rows.start[i] : rows.stop[i]]
        assert (np.linalg.norm(members - rows.centre[i], axis=1) <= rows.radius[i] + 1e-6).all()
        below = rows.children(i)
        if below:
            assert [rows.start[c] for c in below] + [rows.stop[i]] == [rows.start[i]] + [rows.stop[c] for c in below]
        stack += below
        leaves += [] if below else range(rows.start[i], rows.stop[i])
    assert sorted(leaves) == [*range(len(x))]
    search = topk.DualSearch(np.array([-1]), tree(x[:1])[1], order, rows, 10)
    search.visit()
    assert search.compared < len(x) / 2
    # The kth score of an earlier block leaves still less to compare.
    again = topk.DualSearch(np.array([-1]), tree(x[:1])[1], order, rows, 10, search.worst + 1e9)
    again.visit()
    assert again.compared == 0 and not len(again.found[0][0])


@pytest.mark.parametrize("large", [1, 2**17])
def test_products_are_exact_integers(large):
    x = np.floor(np.random.default_rng(1).standard_normal((900, 8)) * 1024 * large)
    q_order, queries = tree(x[:5])
    order, rows = tree(x)
    both = topk.DualSearch(q_order, queries, order, rows, 3)
    both.visit()
    for i, (ids, scores) in zip(q_order, both.found):
        exact = [sum(int(a) * int(b) for a, b in zip(x[i], row)) for row in x]
        assert [*zip(ids, scores)] == sorted(((j, s) for j, s in enumerate(exact) if j != i), key=lambda p: (-p[1], p[0]))[:3]


def test_later_round_skips_parts(df, table, monkeypatch):
    """On clustered vectors most parts can't reach the kth score of the first one, so queries aren't sent there."""
    monkeypatch.setattr(vectors, "ROW_BLOCK", 100)
    sent, packed = [], vectors.packed
    monkeypatch.setattr(vectors, "packed", lambda rows, *rest: (sent.append(rows), packed(rows, *rest))[1])
    topk.largest_products(df, df.where("vec_id % 100 = 0 AND vec_id < 1500"))
    assert sent[1].count() == 15  # the first round: one part each
    assert sent[2].count() < 15 * 14 / 2


def test_scan_abandons_candidates(table):
    x = np.random.default_rng(2).standard_normal((3000, 64))
    turn = ann.rotation(64)
    ids, distances, read = ann.scan(x[0], x[0] @ turn, np.arange(3000), x, (x @ turn).T, 11)
    exact = np.linalg.norm(x - x[0], axis=1)
    assert len({*ids} & {*np.argsort(exact)[:11]}) >= 9 and np.allclose(distances, exact[ids])
    assert read < 0.7 * x.size


def test_neighbours(df, table):
    result = found(ann.nearest_neighbours(df, df.where("vec_id % 100 = 0"), probed_share=0.5))
    assert {*range(0, 1500, 100)} <= result.keys()
    x, hits = table.astype(float), 0
    for q in range(0, 1500, 100):
        distance = np.sqrt(((x - x[q]) ** 2).sum(axis=1))
        best = [i for i in np.lexsort((np.arange(1500), distance)) if i != q][:10]
        hits += len({*best} & {i for i, _ in result[q]})
        assert all(abs(s - distance[i]) < 1e-12 for i, s in result[q]) and len(result[q]) == 10
        assert result[q] == sorted(result[q], key=lambda p: (p[1], p[0]))
    assert hits >= 0.9 * 150
    assert [i for i, _ in result[100]] == [*range(101, 111)]


@pytest.mark.parametrize("run", [ann.nearest_neighbours, topk.largest_products])
def test_small_tables(spark, df, run):
    assert run(df.limit(0), df.limit(0)).count() == 0
    few = spark.createDataFrame([(i, [1.0, float(i)], "x") for i in range(3)], SCHEMA)
    assert {(r.query_id, r.rank) for r in run(few, few).collect()} == {(q, r) for q in range(3) for r in (1, 2)}


def test_recall_without_clusters(spark):
    """Vectors in random directions are the hardest case for lists."""
    x = np.random.default_rng(6).standard_normal((4000, 64))
    df = spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(x)], SCHEMA)
    result = found(ann.nearest_neighbours(df, df.where("vec_id % 100 = 0")))
    x, hits = x.astype(np.float32).astype(float), 0
    for q, rows in result.items():
        distance = ((x - x[q]) ** 2).sum(axis=1)
        hits += len({*np.argsort(distance)[1:11]} & {i for i, _ in rows})
    assert hits >= 0.9 * 10 * len(result)
