"""Exact top-k search by inner product with cover trees over queries and data.

The upper level of the data's tree is a net of centres picked from a bounded sample, each as far as can be
from those before it; a part holds the rows nearest to one centre, and its covering radius is measured over
all rows. Below it, each block of a part has a tree of its own, built once: a node's members lie within
its radius of its centre, and its children are a net of the same kind. Queries are indexed alike.

No inner product between the members of two nodes exceeds the one of their centres by more than the radii
allow. A query skips whole parts whose bound is below its kth score, and two trees are searched together,
dropping a pair of nodes whose bound is below the worst kth score within the query node.

Components are turned into integers, ``floor(scale * x)``, so scores are exact. Defined results: null
vectors and those with null or non-finite components take no part, nor do rows with another number of
dimensions than the query; an id that stands in several rows counts once; of equal scores the smaller id
comes first; fewer than ``k`` candidates are all returned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import vectors
from tessera.session import checkpoint_root
from tessera.sources.tables import load_table

LEAF = 128
CHILDREN = 8
_EXACT = 2.0**53


def net(x: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``size`` rows of ``x``, the first one and then always the row farthest from all before, and for every row
    the place of its nearest one among them."""
    picked, own, away = [], np.zeros(len(x), np.int64), np.full(len(x), np.inf)
    while len(x) and len(picked) < size and away.max() > 0:
        picked.append(int(away.argmax()) if picked else 0)
        new = ((x - x[picked[-1]]) ** 2).sum(axis=1)
        own[new < away] = len(picked) - 1
        away = np.minimum(away, new)
    return np.array(picked, np.int64), own


class Tree:
    """Cover tree over rows stored in its order. Node ``i`` covers the rows from ``start[i]`` to ``stop[i]``, of which the
    first is its centre, within ``radius[i]``. Its children are ``i + 1`` and, from each on, the node ``after`` it, up
    to ``after[i]``; a leaf has none."""

    def __init__(self, x: np.ndarray, nodes: np.ndarray):
        self.x, self.radius = x, nodes[:, 3]
        self.start, self.stop, self.after = (nodes[:, c].astype(np.int64).tolist() for c in range(3))
        self.centre = x[self.start]
        self.length = np.linalg.norm(self.centre, axis=1)

    @staticmethod
    def build(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The order of the rows and the nodes' numbers."""
        order, nodes = [], []

        def add(members: np.ndarray) -> None:
            at, start = len(nodes), sum(map(len, order))
            radius = float(np.sqrt(((x[members] - x[members[0]]) ** 2).sum(axis=1)).max())
            nodes.append([start, start + len(members), 0, radius])
            if len(members) <= LEAF or radius == 0:
                order.append(members)
            else:
                picked, own = net(x[members], CHILDREN)
                for i, centre in enumerate(picked):
                    others = np.flatnonzero(own == i)
                    add(members[np.concatenate([[centre], others[others != centre]])])
            nodes[at][2] = len(nodes)

        add(np.arange(len(x)))
        return np.concatenate(order), np.array(nodes, float)

    def children(self, i: int) -> list[int]:
        found, child = [], i + 1
        while child < self.after[i]:
            found.append(child)
            child = self.after[child]
        return found


class DualSearch:
    """The best ``k`` rows of one block for each query of another. ``beat`` holds the queries' kth scores from earlier
    blocks; ``compared`` counts the pairs whose product was computed."""

    def __init__(self, q_ids: np.ndarray, q: Tree, ids: np.ndarray, rows: Tree, k: int, beat: np.ndarray | None = None):
        self.q_ids, self.q, self.ids, self.rows, self.k, self.compared = q_ids, q, ids, rows, k, 0
        self.found = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in q_ids]
        self.worst = np.full(len(q_ids), -np.inf) if beat is None else np.where(np.isnan(beat), -np.inf, beat)
        largest = float(np.abs(q.x).max(initial=0)) * float(np.abs(rows.x).max(initial=0)) * q.x.shape[1]
        self.kind = np.float64 if largest < _EXACT else np.int64  # doubles are exact up to there

    def visit(self, a: int = 0, b: int = 0) -> None:
        q, rows = self.q, self.rows
        bound = largest_product(q.centre[a] @ rows.centre[b], q.length[a], rows.length[b], q.radius[a], rows.radius[b])
        if bound < self.worst[q.start[a] : q.stop[a]].min():
            return
        below, above = rows.children(b), q.children(a)
        if below and (rows.radius[b] >= q.radius[a] or not above):
            # The most promising child first raises the kth scores for the others.
            for child in sorted(below, key=lambda c: -(q.centre[a] @ rows.centre[c] + q.length[a] * rows.radius[c])):
                self.visit(a, child)
        elif above:
            for child in above:
                self.visit(child, b)
        else:
            # Last, each query is a node of its own, of radius 0.
            some = np.arange(q.start[a], q.stop[a])
            lengths = np.linalg.norm(q.x[some], axis=1)
            bounds = largest_product(q.x[some] @ rows.centre[b], lengths, rows.length[b], 0.0, rows.radius[b])
            self.compare(some[bounds >= self.worst[some]], slice(rows.start[b], rows.stop[b]))

    def compare(self, some: np.ndarray, members: slice) -> None:
        scores = (self.q.x[some].astype(self.kind) @ self.rows.x[members].astype(self.kind).T).astype(np.int64)
        self.compared += scores.size
        near, ids = scores >= self.worst[some, None], self.ids[members]
        for at in np.flatnonzero(near.any(axis=1)):
            i, line = some[at], scores[at]
            good = np.flatnonzero(near[at] & (ids != self.q_ids[i]))
            if len(good) > self.k:  # ties with the kth stay for the order by id
                good = good[line[good] >= np.partition(line[good], -self.k)[-self.k]]
            both = np.concatenate([self.found[i][0], ids[good]]), np.concatenate([self.found[i][1], line[good]])
            best = np.lexsort((both[0], -both[1]))[: self.k]
            self.found[i] = both[0][best], both[1][best]
            if len(best) == self.k:
                self.worst[i] = max(self.worst[i], both[1][best[-1]])


def largest_product(product, length_a, length_b, radius_a, radius_b):
    """Bound on inner products within two balls, from the product and the lengths of their centres; with some room for
    rounding."""
    room = length_a * radius_b + length_b * radius_a + radius_a * radius_b
    return product + room + 1 + 1e-9 * (np.abs(product) + room)


def largest_products(
    df: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 1024
) -> DataFrame:
    """The ``k`` rows of ``df`` with the largest inner product for each row of ``queries``: ``query_id``,
    ``rank``, ``vec_id`` and the integer ``score``."""
    checkpoint_root(df.sparkSession)

    def integers(rows: DataFrame) -> DataFrame:
        whole = F.transform("v", lambda x: F.floor(x * scale).cast("double"))
        return vectors.usable(rows, id_col, vector_col).select("vec_id", whole.alias("v"))

    rows, centres = integers(df).checkpoint(), {}
    for dims, (n, sample) in vectors.samples(rows).items():
        # A length of vector that the sample missed is rare, and gets the origin as its only centre.
        picked = sample[net(sample, min(vectors.MOST_PARTS, -(-n // vectors.ROW_BLOCK)))[0]]
        centres[dims] = picked if len(picked) else np.zeros((1, dims))
    rows = vectors.dealt(rows, centres)
    radii = {dims: np.full(len(c), -1.0) for dims, c in centres.items()}
    for r in rows.groupBy("dims", "part").agg(F.max("away").alias("radius")).collect():  # one row for each centre at most
        radii[r["dims"]][r["part"]] = r["radius"]

    def visits(v: np.ndarray, beat: float) -> np.ndarray:
        if len(v) not in centres:
            return np.empty(0, np.int64)
        product, radius = centres[len(v)] @ v, radii[len(v)]
        lengths = np.linalg.norm(v), np.linalg.norm(centres[len(v)], axis=1)
        bound = largest_product(product, *lengths, 0.0, np.maximum(radius, 0))
        order = np.argsort(-product, kind="stable")
        return order[((radius >= 0) & ~(bound < beat))[order]]

    def index(x: np.ndarray) -> tuple[np.ndarray, bytes]:
        order, nodes = Tree.build(x)
        return order, nodes.tobytes()

    def search(q: vectors.Block, x: vectors.Block) -> Iterator:
        trees = [Tree(b.x, np.frombuffer(b.about).reshape(-1, 4)) for b in (q, x)]
        both = DualSearch(q.ids, trees[0], x.ids, trees[1], k, q.beat)
        both.visit()
        for own, (found, scores) in zip(q.ids, both.found):
            yield own, found, scores

    return vectors.nearest(integers(queries), rows, k, "bigint", True, index, visits, search)


def products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten largest inner products of every hundredth embedding with all others."""
    df = load_table(spark, tables_dir, "embeddings")
    return largest_products(df, df.where("vec_id % 100 = 0"))
