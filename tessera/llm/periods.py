"""Periodic runs of words, found through a grammar of the text.

A run is a stretch of words that repeats with a period: words one period apart are equal. Only stretches
of at least ``LEAST_REPEATS`` periods and ``LEAST_WORDS`` words count, each with its smallest period and
as far as it goes. Such a stretch covers several places of the grid 0, p, 2p, ... for its period p, so
comparing each place with the next finds every candidate in n/1 + n/2 + n/3 + ... steps.

How far a candidate goes is read from a grammar built by recompression. Rounds alternate between two steps:
blocks of one repeated symbol become a symbol of their own, with their length; then the symbols are dealt to
a left and a right side, and each pair of a left and a right symbol becomes a new symbol. Equal passages get
equal symbols but for their edges, so the longest common extension of two places is found by climbing from
level to level while the symbols agree and descending where they differ.

Words are runs of characters other than ASCII white space. Several texts share one grammar, kept apart by
symbols of their own; texts without a candidate need none. Defined results: null, empty and blank texts
have no words and no runs; repeated rows are treated alike; existing columns with the names of result
columns are replaced, and ``__runs`` is reserved. Memory grows with the longest text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_REPEATS = 4
LEAST_WORDS = 6
SLICE_BYTES = 4 << 20
_SIDES = 8


class Level(NamedTuple):
    """One step of the grammar: its symbols, and how they make up the symbols of the next level."""

    symbols: np.ndarray
    parent: np.ndarray  # the next level's symbol that each symbol goes into
    first: np.ndarray  # for each symbol of the next level, its first part
    last: np.ndarray
    blocks: bool


def _join(symbols: np.ndarray, begins: np.ndarray, blocks: bool) -> tuple[Level, np.ndarray]:
    """Joins symbols into parts that start where ``begins`` says, and names equal parts alike."""
    first = np.flatnonzero(begins)
    last = np.append(first[1:], len(symbols)) - 1
    size = last - first + 1
    other = np.where(size > 1, size if blocks else symbols[last] + 1, 0)
    named = np.unique(symbols[first] * (int(other.max()) + 1) + other, return_inverse=True)[1]
    return Level(symbols, np.cumsum(begins) - 1, first, last, blocks), named


def _block_begins(symbols: np.ndarray) -> np.ndarray:
    return np.append(True, symbols[1:] != symbols[:-1])


def _pair_begins(symbols: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """False at the right half of each pair. Of some random deals to the sides, the one with most pairs counts:
    on average a deal joins a quarter of all neighbours."""
    best = None
    for _ in range(_SIDES):
        left = rng.random(int(symbols.max()) + 1) < 0.5
        joined = left[symbols[:-1]] & ~left[symbols[1:]]
        if best is None or joined.sum() > best.sum():
            best = joined
    return np.append(True, ~best)


class Grammar:
    """Run-length grammar of a sequence, for comparing any two places of it."""

    def __init__(self, symbols: np.ndarray):
        self.levels: list[Level] = []
        rng, symbols, length = np.random.default_rng(0), np.asarray(symbols, np.int64), len(symbols)
        while len(symbols) > 1:
            for blocks in (True, False):
                begins = _block_begins(symbols) if blocks else _pair_begins(symbols, rng)
                level, symbols = _join(symbols, begins, blocks)
                self.levels.append(level)
        self.length = length

    def extension(self, a: np.ndarray, b: np.ndarray, way: int = 1) -> np.ndarray:
        """Number of equal symbols from places ``a`` and ``b`` on, rightwards (``way`` 1) or leftwards (-1).

        At every level only the symbols up to the next edge are compared: places inside a symbol of the next
        level first move to its edge. Where the symbols differ, their parts are compared on the way down.
        """
        a, b = np.array(a, np.int64), np.array(b, np.int64)
        began, top = a.copy(), np.zeros(len(a), np.int64)
        climbing = np.arange(len(a))
        for n, level in enumerate(self.levels):
            x, y = a[climbing], b[climbing]
            top[climbing] = n
            same = self._same(level, x, y)
            x, y, climbing = x[same], y[same], climbing[same]
            near, far = (level.first, level.last) if way > 0 else (level.last, level.first)
            up_x, up_y = level.parent[x], level.parent[y]
            inside = (near[up_x] != x) | (near[up_y] != y)
            step = np.where(inside, np.minimum(abs(far[up_x] - x), abs(far[up_y] - y)) + 1, 0)
            x, y = x + way * step, y + way * step
            a[climbing], b[climbing] = x, y
            ok = self._inside(level, x, y)
            x, y, climbing = x[ok], y[ok], climbing[ok]
            edge = (near[level.parent[x]] == x) & (near[level.parent[y]] == y)
            climbing = climbing[edge]
            a[climbing], b[climbing] = level.parent[x[edge]], level.parent[y[edge]]
            top[climbing] = n + 1
        for n in range(len(self.levels) - 1, -1, -1):
            level = self.levels[n]
            near, far = (level.first, level.last) if way > 0 else (level.last, level.first)
            down = np.flatnonzero(top > n)
            x, y = self._part(near, a[down], len(level.symbols)), self._part(near, b[down], len(level.symbols))
            same = self._same(level, x, y)
            step = np.ones(same.sum(), np.int64)
            if level.blocks:
                step += np.minimum(*(abs(far[level.parent[p[same]]] - p[same]) for p in (x, y)))
            x[same], y[same] = x[same] + way * step, y[same] + way * step
            a[down], b[down] = x, y
        return abs(a - began)

    @staticmethod
    def _inside(level: Level, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        return (np.minimum(x, y) >= 0) & (np.maximum(x, y) < len(level.symbols))

    @classmethod
    def _same(cls, level: Level, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        same = cls._inside(level, x, y)
        same[same] = level.symbols[x[same]] == level.symbols[y[same]]
        return same

    @staticmethod
    def _part(near: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
        """The near part of symbols of the next level; places before or after all of them stay outside."""
        part = np.where(at < 0, -1, length)
        ok = (at >= 0) & (at < len(near))
        part[ok] = near[at[ok]]
        return part


def _grid_matches(words: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of the grids that match the next ones often enough in a row, their periods, and the number of
    the row of matches that they belong to."""
    found, rows = [], 0
    for period in range(1, longest // LEAST_REPEATS + 1):
        grid = words[::period]
        equal = grid[1:] == grid[:-1]
        # A run covers LEAST_REPEATS periods, so at least one match fewer in a row.
        enough = equal
        for ahead in range(1, LEAST_REPEATS - 1):
            enough = enough[:-1] & equal[ahead:]
        at = np.flatnonzero(enough)
        if len(at):
            row = rows + np.cumsum(np.append(0, np.diff(at) > 1))
            rows = int(row[-1]) + 1
            found.append((at * period, np.full(len(at), period), row))
    return tuple(np.concatenate(c) for c in zip(*found)) if found else (np.empty(0, np.int64),) * 3


def _extents(grammar: Grammar, at: np.ndarray, period: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Distinct stretches that keep their period around the candidates, as rows of start, end and period.

    A candidate inside the extent of an earlier one adds nothing. Of each row of matches 1, 2, 4, ... candidates
    are therefore extended at a time, and those that they reach are left out.
    """
    found, take = [np.empty((0, 3), np.int64)], 1
    while len(at):
        _, first, row = np.unique(row, return_index=True, return_inverse=True)
        now = np.arange(len(at)) - first[row] < take
        reach = at[now] + grammar.extension(at[now], at[now] + period[now])
        back = grammar.extension(at[now] - 1, at[now] + period[now] - 1, -1)
        found.append(np.stack([at[now] - back, reach + period[now], period[now]], axis=1))
        farthest = np.zeros(len(first), np.int64)
        np.maximum.at(farthest, row[now], reach)
        rest = ~now & (at >= farthest[row])
        at, period, row, take = at[rest], period[rest], row[rest], 2 * take
    return np.unique(np.concatenate(found), axis=0)


def runs_of(texts: Sequence[np.ndarray]) -> list[np.ndarray]:
    """The runs of each sequence of word numbers, as rows of start, length and period, in that order."""
    lengths = np.array([*map(len, texts)], np.int64)
    starts = np.concatenate([np.zeros(1, np.int64), np.cumsum(lengths + 1)])
    # Behind every text stands a symbol that occurs nowhere else.
    joined = np.concatenate([part for n, words in enumerate(texts) for part in (words, [-1 - n])] or [np.empty(0, np.int64)])
    at, period, row = _grid_matches(joined, int(lengths.max(initial=0)))
    found = [np.empty((0, 3), np.int64) for _ in texts]
    if not len(at):
        return found
    owner = np.searchsorted(starts, at, side="right") - 1
    some = np.unique(owner)
    part = np.concatenate([joined[starts[n] : starts[n + 1]] for n in some])
    moved = np.concatenate([np.zeros(1, np.int64), np.cumsum(lengths[some] + 1)])
    at = at - starts[owner] + moved[np.searchsorted(some, owner)]
    start, end, period = _extents(Grammar(part - part.min()), at, period, row).T
    length = end - start
    long = length >= np.maximum(LEAST_WORDS, LEAST_REPEATS * period)
    # The same stretch with a multiple of its smallest period comes later in this order.
    runs = np.stack([start, length, period], axis=1)[long]
    runs = runs[np.unique(runs[:, :2], axis=0, return_index=True)[1]]
    owner = np.searchsorted(moved, runs[:, 0], side="right") - 1
    for n in np.unique(owner):
        found[some[n]] = runs[owner == n] - [moved[n], 0, 0]
    return found


def _collapse(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words without the repeats of each run, joined by a space."""
    if not len(runs):
        return b" ".join(words)
    inside = np.zeros(len(words) + 1, np.int64)
    np.add.at(inside, runs[:, 0] + runs[:, 2], 1)
    np.add.at(inside, runs[:, 0] + runs[:, 1], -1)
    return b" ".join([words[i] for i in np.flatnonzero(np.cumsum(inside)[:-1] == 0)])


def _slices(texts: pa.Array) -> Iterator[list[list[bytes]]]:
    """The words of the texts, in lists of about ``SLICE_BYTES``."""
    part, held = [], 0
    for text in texts:
        data = (text.as_py() or "").encode()
        part.append(data.split())  # without arguments: at \x20 and \x09-\x0D
        held += len(data)
        if held >= SLICE_BYTES:
            yield part
            part, held = [], 0
    yield part


def with_runs(df: DataFrame, text_col: str = "text", runs_col: str = "runs", collapsed_col: str = "collapsed") -> DataFrame:
    """Adds ``runs_col``, the runs of each text by start, then period (``start``, ``length``, ``period`` in words),
    and ``collapsed_col``, its words without the repeats: of each run the first period stays."""
    run = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])

    @F.arrow_udf("runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            sizes, runs, collapsed = [0], [np.empty((0, 3), np.int64)], []
            for part in _slices(texts):
                codes = pa.array([w for words in part for w in words], pa.binary()).dictionary_encode().indices
                ends = np.cumsum([0, *map(len, part)])
                codes = codes.to_numpy().astype(np.int64)
                found = runs_of([codes[a:b] for a, b in zip(ends, ends[1:])])
                sizes += map(len, found)
                runs += found
                collapsed += map(_collapse, part, found)
            runs = pa.StructArray.from_arrays([pa.array(c.copy()) for c in np.concatenate(runs).T], fields=[*run])
            lists = pa.ListArray.from_arrays(pa.array(np.cumsum(sizes), pa.int32()), runs)
            texts = pa.array(collapsed, pa.binary()).cast(pa.string())
            yield pa.StructArray.from_arrays([lists, texts], names=["runs", "collapsed"])

    found = df.withColumn("__runs", find(text_col))
    return found.withColumns({runs_col: F.col("__runs.runs"), collapsed_col: F.col("__runs.collapsed")}).drop("__runs")


def _highest(runs: Column) -> Column:
    """The run with most repeats; of equal ones the first."""
    more = lambda best, run: run["length"] * best["period"] > best["length"] * run["period"]
    return F.reduce(runs, F.get(runs, F.lit(0)), lambda best, run: F.when(more(best, run), run).otherwise(best))


def run_digests(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document its number of runs, the run with most repeats, and digests of all runs and of the
    collapsed text."""
    found = with_runs(df.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))).withColumn("best", _highest(F.col("runs")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", *(r[k].cast("string") for k in ("start", "length", "period"))), F.lit("\n")))
    return found.select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        "best.start", "best.length", "best.period",
        F.expr("1000 * best.length DIV best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
