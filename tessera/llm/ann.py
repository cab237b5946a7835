"""Approximate nearest neighbours: an adaptive scan of dimensions within probed lists.

Vectors are dealt into lists by their nearest centre; the centres are fitted on a sample of about
``vectors.SAMPLE_ROWS`` rows, but every row is indexed. A query probes the lists of the nearest centres: the
nearest list first, whose kth distance is the one to beat in the others. Vectors are rotated once, when
lists are stored, so that any few dimensions estimate the whole distance, and are scanned in blocks of
columns. After each block a test compares the distance so far, scaled up to all dimensions, with the
distance to beat, and drops candidates that would exceed it except by a rare chance. Those left are
measured exactly, in double precision on the original vectors, and lower the distance to beat.

Defined results: null, zero and non-finite vectors take no part, nor do vectors with another number of
dimensions than the query; an id that stands in several rows counts once; of equal distances the smaller
id comes first; a table with fewer candidates than ``k`` returns them all if they are in probed lists.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tessera.llm import vectors
from tessera.session import checkpoint_root
from tessera.sources.tables import load_table

# Neighbours of vectors without clusters lie in most lists; clustered data need a far smaller share.
PROBED_SHARE = 0.85
COLUMNS = 8
# Width of the test in standard deviations of the estimate.
WIDTH = 2.0
_FIRST_ROWS = 128


def rotation(dims: int) -> np.ndarray:
    """A random rotation, the same one for every task."""
    return np.linalg.qr(np.random.default_rng(dims).standard_normal((dims, dims)))[0]


def fit_centres(sample: np.ndarray, lists: int, rounds: int = 8) -> np.ndarray:
    """Centres of ``lists`` clusters of the sample by repeated averaging."""
    centres = sample[:lists].copy()
    for _ in range(rounds):
        own = vectors.squared_distances(sample, centres).argmin(axis=1)
        for i in np.unique(own):
            centres[i] = sample[own == i].mean(axis=0)
    return centres


def most_so_far(dims: int, seen: int) -> float:
    """The share of a squared distance that ``seen`` of all dimensions hold at most, but for a rare chance. After a
    random rotation the share follows a beta distribution; with all dimensions seen only rounding is left."""
    spread = np.sqrt(2 * (dims - seen) / (seen * (dims + 2)))
    return seen / dims * (1 + WIDTH * spread) + 1e-5


def scan(
    query: np.ndarray, turned: np.ndarray, ids: np.ndarray, exact: np.ndarray, rotated: np.ndarray, k: int, beat: float = np.inf
) -> tuple[np.ndarray, np.ndarray, int]:
    """Ids and distances of a list's nearest rows closer than ``beat`` or as close, and how many components were read.
    ``rotated`` has a row for each dimension, ``turned`` is the rotated query."""
    dims, n = rotated.shape
    found, distances, read, start, rows = np.empty(0, np.int64), np.empty(0), 0, 0, _FIRST_ROWS
    while start < n:
        left = np.arange(start, min(n, start + rows))
        so_far = np.zeros(len(left))
        for column in range(0, dims if np.isfinite(beat) else 0, COLUMNS):
            block = rotated[column : column + COLUMNS, left] - turned[column : column + COLUMNS, None]
            read += block.size
            so_far = so_far + (block**2).sum(axis=0)
            stay = so_far <= beat**2 * most_so_far(dims, min(dims, column + COLUMNS)) + 1e-12
            left, so_far = left[stay], so_far[stay]
        read += len(left) * dims
        found = np.concatenate([found, ids[left]])
        distances = np.concatenate([distances, np.sqrt(((exact[left] - query) ** 2).sum(axis=1))])
        best = np.lexsort((found, distances))[:k]
        found, distances = found[best], distances[best]
        if len(best) == k:
            beat = min(beat, distances[-1])
        start, rows = start + rows, 2 * rows
    return found, distances, read


def nearest_neighbours(
    df: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding",
    lists: int | None = None, probed_share: float = PROBED_SHARE,
) -> DataFrame:
    """The ``k`` nearest rows of ``df`` found for each row of ``queries``: ``query_id``, ``rank``,
    ``vec_id`` and ``score``, the Euclidean distance. ``lists`` defaults to a quarter of the square root
    of the number of rows, at most ``vectors.MOST_PARTS``."""
    checkpoint_root(df.sparkSession)
    rows, centres = vectors.usable(df, id_col, vector_col, zero=False).checkpoint(), {}
    for dims, (n, sample) in vectors.samples(rows).items():
        # A length of vector that the sample missed is rare, and gets one list.
        sample = sample if len(sample) else np.zeros((1, dims))
        centres[dims] = fit_centres(sample, min(len(sample), lists or max(1, round(n**0.5 / 4)), vectors.MOST_PARTS))

    def visits(v: np.ndarray, beat: float) -> np.ndarray:
        own = centres.get(len(v), np.empty((0, len(v))))
        return np.argsort(vectors.squared_distances(v[None], own)[0], kind="stable")[: int(np.ceil(len(own) * probed_share))]

    def index(x: np.ndarray) -> tuple[np.ndarray, bytes]:
        return np.arange(len(x)), np.ascontiguousarray((x @ rotation(x.shape[1])).T, np.float32).tobytes()

    def search(q: vectors.Block, x: vectors.Block) -> Iterator:
        turned, rotated = (np.frombuffer(b.about, np.float32).reshape(b.x.shape[::-1]) for b in (q, x))
        for i, own in enumerate(q.ids):
            # The query itself may be in the list, so one more is kept until it's left out.
            ids, distances, _ = scan(q.x[i], turned[:, i], x.ids, x.x, rotated, k + 1, np.inf if np.isnan(q.beat[i]) else q.beat[i])
            yield own, ids[ids != own], distances[ids != own]

    return vectors.nearest(vectors.usable(queries, id_col, vector_col, zero=False), vectors.dealt(rows, centres), k, "double", False, index, visits, search)


def neighbours_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten nearest neighbours of every hundredth embedding among all others."""
    df = load_table(spark, tables_dir, "embeddings")
    return nearest_neighbours(df, df.where("vec_id % 100 = 0"))
