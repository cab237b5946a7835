"""Dropping lines that stand in many documents.

Counting is one grouped sum over line hashes. The lines found in several documents then go into an
index of shards. Each shard is a minimal perfect hash, which gives every line of the shard its own
place in two compact arrays: a fingerprint, by which foreign lines are told apart, and the number of
documents. Documents send the hashes of their lines to the shards and probe the arrays; only hits
return, and they are what the final pass drops. Shards have a bounded number of lines, and every
shard is copied to several tasks, so neither a large corpus nor a very common line meets in one task.

A line's key is the line without ASCII white space at both ends, A-Z lower-cased; keys are held as
128-bit hashes. Defined results: a null or empty text is one empty line, and empty keys never count as
repeated; each row of the input is a document of its own, repeated rows and ids included; existing
columns with the names of result columns are replaced; ``__id``, ``__kept`` and ``__hits`` are reserved.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import checkpoint_root
from tessera.sources.tables import load_table

KEYS_PER_SHARD = 1 << 17
_PROBE_ROWS = 2000


def _keys(lines: list[bytes]) -> list[bytes]:
    return [line.strip() for line in lines]  # bytes.strip() removes exactly \x20 and \x09-\x0D


def _hashes(keys: list[bytes]) -> np.ndarray:
    """Two 64-bit hashes for each key, as rows."""
    return np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, keys)), "<u8").reshape(-1, 2)


def _text_hashes(text: str | None) -> np.ndarray:
    """Hashes of the distinct keys of a text, the empty key left out."""
    return _hashes(list({*_keys((text or "").encode().lower().split(b"\n"))} - {b""}))


def line_counts(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Number of documents ``n`` for each distinct line, named by its hashes ``h1`` and ``h2``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_text_hashes(t.as_py()) for t in batch[0]]
            pairs = np.concatenate([np.empty((0, 2), "<u8"), *found])
            distinct, n = np.unique(pairs.view("V16").ravel(), return_counts=True)
            keys = distinct.view("<i8").reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(keys[:, 0].copy()), pa.array(keys[:, 1].copy()), pa.array(n)], ["h1", "h2", "n"])

    counted = df.select(text_col).mapInArrow(count, "h1 bigint, h2 bigint, n bigint")
    return counted.groupBy("h1", "h2").agg(F.sum("n").alias("n"))


class LineIndex:
    """Document counts of a fixed set of lines, found by a minimal perfect hash.

    Level by level, the keys that have a slot of their own keep it and the others go on to the next
    level with another hash. A key's place in the arrays is the rank of its slot among all kept ones.
    """

    def __init__(self, levels: list[np.ndarray], fingerprints: np.ndarray, counts: np.ndarray):
        self.levels, self.fingerprints, self.counts = levels, fingerprints, counts
        ranks = np.cumsum(np.concatenate([np.zeros(1, bool), *levels]), dtype=np.int64)
        starts = np.cumsum([0, *map(len, levels)])
        self.ranks = [ranks[a : a + len(level)] for a, level in zip(starts, levels)]

    @staticmethod
    def _slots(hashes: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = (hashes[:, 0] + np.uint64(level) * hashes[:, 1]) * np.uint64(0x9E3779B97F4A7C15)
        return ((mixed >> np.uint64(32)) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, hashes: np.ndarray, counts: np.ndarray) -> LineIndex:
        """Index of distinct rows of ``hashes``."""
        levels, order, rest = [], [], np.arange(len(hashes))
        while len(rest):
            slots = cls._slots(hashes[rest], len(levels), 2 * len(rest))
            alone = np.bincount(slots, minlength=2 * len(rest)) == 1
            kept = alone[slots]
            levels.append(alone)
            order.append(rest[kept][np.argsort(slots[kept])])
            rest = rest[~kept]
        order = np.concatenate([np.empty(0, np.int64), *order])
        return cls(levels, hashes[order, 1], counts[order])

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Document counts of the lines, 0 for those that the index doesn't hold."""
        counts, rest = np.zeros(len(hashes), np.int64), np.arange(len(hashes))
        for level, (bits, ranks) in enumerate(zip(self.levels, self.ranks)):
            slots = self._slots(hashes[rest], level, len(bits))
            here = bits[slots]
            place, at = ranks[slots[here]], rest[here]
            same = self.fingerprints[place] == hashes[at, 1]
            counts[at[same]] = self.counts[place[same]]
            rest = rest[~here]
        return counts

    def pack(self) -> dict:
        bits = np.concatenate([np.zeros(0, bool), *self.levels])
        return {
            "sizes": np.array([*map(len, self.levels)], "<i8").tobytes(),
            "bits": np.packbits(bits).tobytes(),
            "prints": self.fingerprints.astype("<u8").tobytes(),
            "counts": np.minimum(self.counts, (1 << 32) - 1).astype("<u4").tobytes(),
        }

    @classmethod
    def unpack(cls, row: dict) -> LineIndex:
        ends = np.cumsum(np.frombuffer(row["sizes"], "<i8"))
        bits = np.unpackbits(np.frombuffer(row["bits"], np.uint8)).astype(bool)
        levels = np.split(bits[: ends[-1]], ends[:-1]) if len(ends) else []
        return cls(levels, np.frombuffer(row["prints"], "<u8"), np.frombuffer(row["counts"], "<u4"))


_INDEX = "sizes binary, bits binary, prints binary, counts binary"
_PROBE = "id string, hashes binary"


def build_index(counts: DataFrame, shards: int) -> DataFrame:
    """One row for each shard of the lines in ``counts``."""

    def build(key: tuple, rows: pa.Table) -> pa.Table:
        hashes = np.stack([rows[h].to_numpy().view(np.uint64) for h in ("h1", "h2")], axis=1)
        row = {"shard": pa.array([key[0].as_py()], pa.int32())}
        return pa.table(row | {k: [v] for k, v in LineIndex.build(hashes, rows["n"].to_numpy()).pack().items()})

    sharded = counts.withColumn("shard", F.pmod("h1", F.lit(shards)).cast("int"))
    return sharded.groupBy("shard").applyInArrow(build, f"shard int, {_INDEX}")


def _probes(df: DataFrame, shards: int, copies: int) -> DataFrame:
    """The line hashes of each text ``id``, packed by shard and dealt over the shard's copies."""
    schema = pa.schema({"shard": pa.int32(), "copy": pa.int32(), "id": pa.string(), "hashes": pa.binary()})

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _PROBE_ROWS):
                part, rows = batch.slice(start, _PROBE_ROWS), []
                texts = dict(zip(part["id"].to_pylist(), part["text"]))  # copies of a text once
                for n, (i, text) in enumerate(texts.items()):
                    hashes = _text_hashes(text.as_py())
                    shard = hashes[:, 0].view(np.int64) % shards
                    order = np.argsort(shard)
                    found, starts = np.unique(shard[order], return_index=True)
                    rows += [(s, n % copies, i, h.tobytes()) for s, h in zip(found, np.split(hashes[order], starts[1:]))]
                columns = zip(*rows) if rows else [()] * 4
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    return df.where("id IS NOT NULL").mapInArrow(split, f"shard int, copy int, {_PROBE}")


def _hits(index: DataFrame, probes: DataFrame, copies: int, min_docs: int) -> DataFrame:
    """Per document ``id`` and shard, the hashes of its lines that stand in ``min_docs`` documents."""

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = None  # of each copy of a shard the index row comes first
        for batch in batches:
            ids, packed = [], []
            new = np.flatnonzero(batch["sizes"].is_valid().to_numpy(zero_copy_only=False)).tolist()
            for start, end in zip([0, *new], [*new, batch.num_rows]):
                if start in new:
                    shard = LineIndex.unpack({k: batch[k][start].as_py() for k in ("sizes", "bits", "prints", "counts")})
                    start += 1
                rows = [h.as_py() for h in batch["hashes"][start:end]]
                if not rows or shard is None:
                    continue
                hashes = np.frombuffer(b"".join(rows), "<u8").reshape(-1, 2)
                hit = shard.find(hashes) >= min_docs
                owner = np.repeat(np.arange(len(rows)), [len(r) // 16 for r in rows])[hit]
                hashes = hashes[hit]
                for at in np.split(np.arange(len(owner)), np.flatnonzero(np.diff(owner)) + 1) if len(owner) else ():
                    ids.append(batch["id"][start + int(owner[at[0]])].as_py())
                    packed.append(hashes[at].tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.string()), pa.array(packed, pa.binary())], ["id", "hashes"])

    copied = index.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
    both = copied.unionByName(probes, allowMissingColumns=True)
    order = ["shard", "copy", F.col("sizes").isNull()]
    # A shard without an index row would be probed with the one before it, so every shard has a row.
    return both.repartition("shard", "copy").sortWithinPartitions(*order).mapInArrow(probe, _PROBE)


def _drop(text: str | None, hits: bytes) -> tuple[str, int, int]:
    """The text without the lines in ``hits``, its number of lines, and how many were dropped."""
    lines = (text or "").split("\n")
    if not hits:
        return text or "", len(lines), 0
    gone = {hits[i : i + 16] for i in range(0, len(hits), 16)}
    keys = _keys((text or "").encode().lower().split(b"\n"))
    kept = [line for line, key in zip(lines, keys) if xxhash.xxh3_128_digest(key) not in gone]
    return "\n".join(kept), len(lines), len(lines) - len(kept)


def drop_repeated_lines(
    df: DataFrame, text_col: str = "text", min_docs: int = 10, lines_col: str = "n_lines", dropped_col: str = "n_dropped"
) -> DataFrame:
    """``df`` with ``text_col`` holding only the lines whose key stands in fewer than ``min_docs``
    documents, and their number in ``lines_col`` (before dropping) and ``dropped_col``."""
    spark = df.sparkSession
    checkpoint_root(spark)
    # Lines of a single document need no place in the index; for the others its counts decide.
    repeated = line_counts(df, text_col).where(F.col("n") >= min(2, min_docs)).checkpoint()
    shards = -(-repeated.count() // KEYS_PER_SHARD) or 1
    copies = max(4, -(-int(spark.conf.get("spark.sql.shuffle.partitions")) // shards))
    every = spark.range(shards).select(F.col("id").cast("int").alias("shard"))
    index = every.join(build_index(repeated, shards), "shard", "left")
    empty = LineIndex.build(np.empty((0, 2), np.uint64), np.empty(0, np.int64)).pack()
    index = index.select("shard", *[F.coalesce(k, F.lit(v)).alias(k) for k, v in empty.items()])
    # Documents are named by their text: equal texts drop equal lines.
    named = df.select(F.sha2(text_col, 256).alias("id"), F.col(text_col).alias("text"))
    hits = _hits(index, _probes(named, shards, copies), copies, min_docs)
    # Written out, so that Spark can split the join at a text that has very many copies.
    by_text = hits.groupBy(F.col("id").alias("__id")).agg(F.collect_set("hashes").alias("__hits")).checkpoint()

    @F.arrow_udf("text string, n_lines bigint, n_dropped bigint")
    def kept(texts: pa.Array, hits: pa.Array) -> pa.Array:
        rows = [_drop(t.as_py(), b"".join(h.as_py() or ())) for t, h in zip(texts, hits)]
        text, n_lines, n_dropped = zip(*rows) if rows else ((), (), ())
        columns = [pa.array(text, pa.string()), pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())]
        return pa.StructArray.from_arrays(columns, names=["text", "n_lines", "n_dropped"])

    joined = df.join(by_text, F.sha2(text_col, 256) == F.col("__id"), "left").drop("__id")
    done = joined.withColumn("__kept", kept(F.col(text_col), F.col("__hits")))
    results = {text_col: "__kept.text", lines_col: "__kept.n_lines", dropped_col: "__kept.n_dropped"}
    return done.withColumns({k: F.col(v) for k, v in results.items()}).drop("__kept", "__hits")


def line_digests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document its number of lines, how many were dropped as repeated, and a digest of the rest."""
    docs = load_table(spark, tables_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
