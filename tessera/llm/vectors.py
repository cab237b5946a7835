"""Vector searches in two rounds: a stated set of queries against all rows, part by part.

Rows are dealt into parts by their nearest centre, and parts into blocks of bounded size, each packed
into one row together with an index that is built once. In the first round a query visits only its most
promising part. The kth score found there goes along to the second round, where it rules out whole
parts before any vector is sent to them, and most of the rows in the others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUERY_BLOCK = 1024
ROW_BLOCK = 2048
# Centres are picked from about so many rows; their number never exceeds MOST_PARTS for vectors of one length.
SAMPLE_ROWS = 10_000
MOST_PARTS = 1024
_STEP = 1000


@dataclass
class Block:
    """Vectors with their ids, what their index says and, for queries, the scores to beat (NaN: none)."""

    ids: np.ndarray
    x: np.ndarray
    about: bytes
    beat: np.ndarray


def usable(df: DataFrame, id_col: str, vector_col: str, zero: bool = True) -> DataFrame:
    """``(vec_id, v)`` with ``v`` in doubles, for rows that have an id and a vector without null or
    non-finite components; without ``zero`` also no vector of zeros only. An id that stands in several
    rows counts once, with the smallest of its vectors."""
    rows = df.select(F.col(id_col).cast("bigint").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("v"))
    whole = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("vec_id").isNotNull() & (F.size("v") > 0) & whole)
    rows = rows if zero else rows.where(F.exists("v", lambda x: x != 0))
    return rows.groupBy("vec_id").agg(F.min("v").alias("v"))


def samples(rows: DataFrame) -> dict[int, tuple[int, np.ndarray]]:
    """For each length of vector the number of rows and a sample of them, about ``SAMPLE_ROWS`` in all. Rows are
    picked by a hash of their id, so the sample doesn't depend on how they are dealt."""
    sizes = {r["dims"]: r["n"] for r in rows.groupBy(F.size("v").alias("dims")).agg(F.count(F.lit(1)).alias("n")).collect()}
    share = min(1.0, SAMPLE_ROWS / max(1, sum(sizes.values())))
    picked = rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    found = picked.toArrow().sort_by("vec_id")["v"].to_pylist()
    return {dims: (n, np.array([v for v in found if len(v) == dims]).reshape(-1, dims)) for dims, n in sizes.items()}


def squared_distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances of the rows of ``x`` from the centres, without the share that only the row decides."""
    return (centres**2).sum(axis=1) - 2 * x @ centres.T


def dealt(rows: DataFrame, centres: dict[int, np.ndarray]) -> DataFrame:
    """``rows`` with their ``part``, the number of the nearest centre (-1 where their length has none), and ``away``,
    the distance from it."""

    @F.arrow_udf("part int, away double")
    def nearest_centre(vectors: pa.Array) -> pa.Array:
        parts, away = np.full(len(vectors), -1, np.int32), np.full(len(vectors), np.inf)
        lengths = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
        for dims in set(lengths.tolist()) & centres.keys():
            same = np.flatnonzero(lengths == dims)
            for at in np.split(same, range(_STEP, len(same), _STEP)):
                x = vectors.take(pa.array(at)).flatten().to_numpy().reshape(-1, dims)
                parts[at] = squared_distances(x, centres[dims]).argmin(axis=1)
                away[at] = np.linalg.norm(x - centres[dims][parts[at]], axis=1)
        return pa.StructArray.from_arrays([pa.array(parts), pa.array(away)], ["part", "away"])

    return rows.withColumn("at", nearest_centre("v")).select("vec_id", "v", F.size("v").alias("dims"), "at.*")


def packed(rows: DataFrame, block_rows: int, index: Callable[[np.ndarray], tuple[np.ndarray, bytes]]) -> DataFrame:
    """Blocks of rows of equal ``dims`` and ``part``, numbered ``block`` out of ``blocks``. ``index`` gives the order
    in which a block's vectors are stored, and what a search needs to know about them."""
    counts = rows.groupBy("dims", "part").agg(F.ceil(F.count(F.lit(1)) / block_rows).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int")
    both = rows.join(counts, ["dims", "part"]).withColumn("block", block).groupBy("dims", "part", "block", "blocks")
    both = both.agg(F.sort_array(F.collect_list(F.struct("vec_id", "v", "beat"))).alias("rows"))
    both = both.select("dims", "part", "block", "blocks", "rows.vec_id", F.flatten("rows.v").alias("x"), "rows.beat")

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                ids, x, beat = (batch[c][i].values.to_numpy(zero_copy_only=False) for c in ("vec_id", "x", "beat"))
                x = x.reshape(len(ids), -1)
                order, about = index(x)
                packs = [a[order].astype(t).tobytes() for a, t in ((ids, "<i8"), (x, "<f8"), (beat, "<f8"))]
                columns = [*batch.select(["dims", "part", "block", "blocks"]).slice(i, 1).columns]
                columns += [pa.array([p], pa.binary()) for p in (*packs, about)]
                yield pa.RecordBatch.from_arrays(columns, ["dims", "part", "block", "blocks", "ids", "x", "beat", "about"])

    return both.mapInArrow(build, "dims int, part int, block int, blocks int, ids binary, x binary, beat binary, about binary")


def _compared(asked: DataFrame, stored: DataFrame, score_type: str, search: Callable) -> DataFrame:
    """What ``search`` finds in all pairs of a query block and a row block of the same part. The pairs of a query block
    spread over ``lanes`` join keys, so that no task holds more than its share of them."""
    lanes = max(1, int(asked.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    where = ["dims", "part"]
    turns = asked.groupBy(*where).agg(F.max("blocks").alias("turns"))
    lane = F.pmod(F.xxhash64(*where, "block"), F.lit(lanes)).cast("int").alias("lane")
    turn = F.explode(F.sequence(F.lit(0), F.col("turns") - 1)).alias("turn")
    stored = stored.join(turns, where).select(*where, lane, turn, "ids", "x", "about")
    used = stored.select(*where, "turn", "lane").distinct()
    asked = asked.select(*where, F.col("block").alias("turn"), *[F.col(c).alias(f"q_{c}") for c in ("ids", "x", "about", "beat")])
    pairs = stored.join(asked.join(used, [*where, "turn"]), [*where, "turn", "lane"])
    types = (pa.int64(), pa.int64(), pa.float64() if score_type == "double" else pa.int64())

    def block(row: dict, prefix: str) -> Block:
        ids = np.frombuffer(row[f"{prefix}ids"], "<i8")
        beat = np.frombuffer(row.get(f"{prefix}beat", b""), "<f8")
        return Block(ids, np.frombuffer(row[f"{prefix}x"], "<f8").reshape(len(ids), -1), row[f"{prefix}about"], beat)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch[name][i].as_py() for name in batch.schema.names}
                found = [f for f in search(block(row, "q_"), block(row, "")) if len(f[1])]
                columns = [np.repeat([q for q, *_ in found], [len(ids) for _, ids, _ in found])] if found else [[]]
                columns += [np.concatenate(c) for c in list(zip(*found))[1:]] if found else [[], []]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["query_id", "vec_id", "score"])

    columns = ["ids", "x", "about", "q_ids", "q_x", "q_about", "q_beat"]
    return pairs.select(*columns).mapInArrow(run, f"query_id bigint, vec_id bigint, score {score_type}")


def nearest(
    queries: DataFrame, rows: DataFrame, k: int, score_type: str, largest: bool, index: Callable, visits: Callable, search: Callable
) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score``: each query's ``k`` best rows; ties go to the smaller id.

    ``rows`` come from ``dealt``. ``visits(vector, beat)`` names the parts that can hold better rows than the score
    ``beat`` (NaN: any row), most promising first; ``search(queries, rows)`` yields ``(query_id, ids, scores)`` for two
    blocks, leaving out the query's own id.
    """

    def sent(first: bool):
        @F.arrow_udf("array<int>")
        def parts(vectors: pa.Array, beats: pa.Array) -> pa.Array:
            out = []
            for v, beat in zip(vectors, beats.to_numpy(zero_copy_only=False)):
                v = v.values.to_numpy()
                most, worth = visits(v, np.nan)[:1], visits(v, beat)
                out.append(most if first else worth[~np.isin(worth, most)])
            return pa.array(out, pa.list_(pa.int32()))

        return parts

    none = F.lit(float("nan")).alias("beat")
    stored = packed(rows.select("dims", "part", "vec_id", "v", none), ROW_BLOCK, index).checkpoint()
    order = F.col("score").desc() if largest else F.col("score").asc()
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(order, "vec_id"))

    def round_of(asked: DataFrame, first: bool) -> DataFrame:
        asked = asked.select("vec_id", "v", F.size("v").alias("dims"), "beat", F.explode(sent(first)("v", "beat")).alias("part"))
        return _compared(packed(asked, QUERY_BLOCK, index), stored, score_type, search)

    def best(found: DataFrame) -> DataFrame:
        return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

    start = best(round_of(queries.select("vec_id", "v", none), True)).checkpoint()
    beats = start.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").cast("double").alias("beat"))
    carried = queries.join(beats, "vec_id", "left").withColumn("beat", F.coalesce("beat", F.lit(float("nan"))))
    return best(start.drop("rank").unionByName(round_of(carried, False)))
