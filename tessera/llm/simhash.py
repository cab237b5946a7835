"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

A fingerprint is embedded as a vector of bit counts, one for each two-bit segment. The Manhattan
distance of two such vectors never exceeds the number of differing bits, so it serves as a lower
bound in a range join on the integer grid. With at most d differing bits, one of d // 2 + 1 groups of
segments holds at most one of them: in that group the vectors are equal or are neighbours on the
grid. Every fingerprint goes to its own cell and to the cells one count above, so that each linked
pair meets in a cell, where the bits are compared exactly.

Copies share a fingerprint and are compared once. Within a cell only the links that join two trees
are returned, not all pairs, and a cell with more than ``block_rows`` rows is split into pairs of
blocks. Connected components then give each document the smallest id of its group.

Defined results: a null or empty text has fingerprint zero and is linked like any other; repeated
rows each appear in the result; null ids are allowed and never name a group that has another id.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.components import connected_components
from tessera.session import checkpoint_root
from tessera.sources.tables import load_table

SEED = 42
_LANES = np.uint64(0x0101010101010101)
_PAIR_BITS = 0x5555555555555555
_SPACE = re.compile(rb"[\x20\x09-\x0D]")
_WINDOW_BYTES = 1 << 22
_BROADCAST_CELLS = 10_000
_SMALL_CELL = 48


def _word_windows(data: bytes) -> Iterator[list[bytes]]:
    start = 0
    while start < len(data):
        cut = _SPACE.search(data, start + _WINDOW_BYTES)
        end = cut.start() if cut else len(data)
        yield data[start:end].split()
        start = end


def _bit_counts(hashes: np.ndarray) -> np.ndarray:
    """How many of the 64-bit hashes have each bit set, lowest bit first."""
    counts = np.zeros((8, 8), np.int64)  # byte, bit
    steps = np.arange(0, len(hashes), 255)  # a byte holds the sum of 255 bits
    for bit in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(bit)) & _LANES, steps)
        counts[:, bit] = lanes.astype("<u8").view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return counts.ravel()


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of a text: a bit is 1 if it is set in over half the shingles' XXH64 hashes.

    Words are runs without ASCII white space, A-Z lower-cased; a text with fewer words than a shingle
    has one shingle of them all, one without words has fingerprint 0.
    """
    counts, total, carried = np.zeros(64, np.int64), 0, []
    for words in _word_windows((text or "").encode().lower()):
        words = carried + words
        if len(words) >= shingle_words:
            shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
            hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
            counts += _bit_counts(hashes)
            total += len(hashes)
        carried = words[len(words) - shingle_words + 1 :] if len(words) >= shingle_words else words
    if not total:
        return xxhash.xxh64_intdigest(b" ".join(carried), SEED) if carried else 0
    return int(np.packbits(2 * counts > total, bitorder="little").view("<u8")[0])


def fingerprints(df: DataFrame, text_col: str = "text", out_col: str = "fingerprint", shingle_words: int = 3) -> DataFrame:
    """Adds the fingerprint of ``text_col`` as a bigint with the same bits."""

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(t.as_py(), shingle_words) for t in texts], np.uint64).view(np.int64))

    return df.withColumn(out_col, simhash(F.col(text_col)))


def grid_cells(prints: DataFrame, max_bits: int) -> DataFrame:
    """Cells ``(part, cell, fp, home)`` that each distinct fingerprint ``fp`` goes to.

    ``cell`` holds the bit counts of the segments of one part, two bits each; ``home`` marks a
    fingerprint's own cell, the others are one count above it.
    """
    parts = max_bits // 2 + 1
    # Count of two bits by logic alone: 64-bit sums would overflow.
    low, high = F.col("fp").bitwiseAND(F.lit(_PAIR_BITS)), F.shiftrightunsigned("fp", 1).bitwiseAND(F.lit(_PAIR_BITS))
    counts = low.bitwiseXOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))
    own = prints.withColumn("counts", counts)
    rows = []
    for part in range(parts):
        segments = range(32 * part // parts, 32 * (part + 1) // parts)
        mask = sum(3 << 2 * s for s in segments)
        cell = F.col("counts").bitwiseAND(F.lit(_signed(mask)))
        above = [
            F.when(cell.bitwiseAND(F.lit(_signed(2 << 2 * s))) == 0, cell.bitwiseXOR(_next_count(cell, s))) for s in segments
        ]
        rows.append(F.struct(F.lit(part).alias("part"), cell.alias("cell"), F.lit(True).alias("home")))
        rows += [F.struct(F.lit(part).alias("part"), c.alias("cell"), F.lit(False).alias("home")) for c in above]
    return own.select("fp", F.explode(F.array(*rows)).alias("at")).select("at.*", "fp").where(F.col("cell").isNotNull())


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _next_count(cell, segment: int):
    """Bits to flip so that the segment's count goes from 0 to 1 or from 1 to 2."""
    one, both = _signed(1 << 2 * segment), _signed(3 << 2 * segment)
    return F.when(cell.bitwiseAND(F.lit(one)) == 0, F.lit(one)).otherwise(F.lit(both))


def _split_hot(cells: DataFrame, block_rows: int) -> DataFrame:
    """Cells with columns ``lo`` and ``hi``: pairs of blocks of which each holds at most about
    ``block_rows`` rows. Two rows of a cell meet in at least one pair."""
    hot = (
        cells.groupBy("part", "cell").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > block_rows).checkpoint(eager=True)
    )
    hot = F.broadcast(hot) if hot.count() <= _BROADCAST_CELLS else hot
    blocks = F.coalesce(F.ceil(F.col("n") / block_rows), F.lit(1)).cast("int")
    placed = cells.join(hot, ["part", "cell"], "left").withColumn("blocks", blocks)
    placed = placed.withColumn("block", F.pmod(F.xxhash64("fp"), F.col("blocks")).cast("int"))
    pairs = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda other: F.struct(F.least("block", other).alias("lo"), F.greatest("block", other).alias("hi")),
    )
    return placed.select("part", "cell", "home", "fp", F.explode(pairs).alias("p")).select("part", "cell", "home", "fp", "p.*")


class _Forest:
    """Union-find over fingerprints that returns only the links joining two trees."""

    def __init__(self):
        self.above: dict[int, int] = {}
        self.links: list[tuple[int, int]] = []

    def root(self, x: int) -> int:
        above = self.above
        while (up := above.setdefault(x, x)) != x:
            above[x] = x = above[up]
        return x

    def link(self, a: int, b: int) -> None:
        x, y = self.root(a), self.root(b)
        if x != y:
            self.above[max(x, y)] = min(x, y)
            self.links.append((a, b))


def _link_large(forest: _Forest, prints: np.ndarray, home: np.ndarray, max_bits: int) -> None:
    """Links within one cell, a row against all later ones; rows already in its tree cost no link."""
    tree = np.arange(len(prints))
    for i in range(len(prints) - 1):
        near = np.bitwise_count(prints[i] ^ prints[i + 1 :]) <= max_bits
        if not home[i]:
            near &= home[i + 1 :]
        other = np.flatnonzero(near & (tree[i + 1 :] != tree[i])) + i + 1
        for label in np.unique(tree[other]):
            j = other[tree[other] == label][0]
            forest.link(int(prints[i]), int(prints[j]))
        if len(other):
            tree[np.isin(tree, tree[other])] = tree[i]


def _link_cells(cell: np.ndarray, prints: np.ndarray, home: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links within runs of equal ``cell`` numbers."""
    forest = _Forest()
    starts = np.flatnonzero(np.diff(cell, prepend=cell[0] - 1))
    sizes = np.diff(starts, append=len(cell))
    for start, size in zip(starts[sizes > _SMALL_CELL], sizes[sizes > _SMALL_CELL]):
        _link_large(forest, prints[start : start + size], home[start : start + size], max_bits)
    # Small cells together: each row against the row k places later, while that is in the same cell.
    left = np.repeat(starts + sizes, sizes) - np.arange(len(cell)) - 1
    at = np.flatnonzero((left > 0) & (np.repeat(sizes, sizes) <= _SMALL_CELL))
    for k in range(1, _SMALL_CELL):
        at = at[left[at] >= k]
        if not len(at):
            break
        near = at[(np.bitwise_count(prints[at] ^ prints[at + k]) <= max_bits) & (home[at] | home[at + k])]
        for a, b in zip(prints[near].tolist(), prints[near + k].tolist()):
            forest.link(a, b)
    return forest.links


def near_links(prints: DataFrame, max_bits: int = 3, block_rows: int = 2048) -> DataFrame:
    """Links ``(src, dst)`` between the distinct fingerprints in column ``fp`` that connect exactly the
    groups which all pairs differing in at most ``max_bits`` bits would connect."""
    keys = ["part", "cell", "lo", "hi"]

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in _with_end(batches):
            if batch is not None:
                columns = [batch[k].to_numpy(zero_copy_only=False) for k in (*keys, "fp", "home")]
                rest = columns if rest is None else [np.concatenate(x) for x in zip(rest, columns)]
            if rest is None or not len(rest[0]):
                continue
            new = np.zeros(len(rest[0]), bool)
            for k in rest[:4]:
                new[1:] |= k[1:] != k[:-1]
            end = len(new) if batch is None else int(np.flatnonzero(new)[-1]) if new.any() else 0
            if end:
                found = _link_cells(np.cumsum(new[:end]), rest[4][:end].view(np.uint64), rest[5][:end], max_bits)
                pairs = np.array(found, np.uint64).reshape(-1, 2).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0].copy()), pa.array(pairs[:, 1].copy())], ["src", "dst"])
                rest = [x[end:] for x in rest]

    placed = _split_hot(grid_cells(prints, max_bits), block_rows)
    # Which links join the trees depends on the order of rows. With a full order a task that runs again, after an executor
    # was lost, returns the same links; parts of two different sets might not connect a group.
    ordered = placed.repartition(*keys).sortWithinPartitions(*keys, "fp", "home")
    return ordered.mapInArrow(links, "src bigint, dst bigint").distinct()


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def print_groups(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """``component`` of each distinct fingerprint ``fp``; those of a component are linked by a chain."""
    links = near_links(prints, max_bits)
    linked = links.select(F.col("src").alias("node_id")).union(links.select("dst")).distinct()
    groups = connected_components(linked, links).withColumnRenamed("node_id", "fp")
    return prints.join(groups, "fp", "left").select("fp", F.coalesce("component", "fp").alias("component"))


def near_duplicates(
    df: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 3
) -> DataFrame:
    """Per document ``doc_id``, ``fingerprint`` (bigint) and ``component_id``: the smallest id that a
    chain of fingerprints, each differing from the next in at most ``max_bits`` bits, leads to."""
    checkpoint_root(df.sparkSession)
    texts = df.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    docs = fingerprints(texts, shingle_words=shingle_words).select("doc_id", F.col("fingerprint").alias("fp")).checkpoint()
    smallest = docs.groupBy("fp").agg(F.min("doc_id").alias("smallest")).checkpoint()
    named = smallest.join(print_groups(smallest.select("fp"), max_bits), "fp")
    names = named.groupBy("component").agg(F.min("smallest").alias("component_id"))
    by_print = named.join(names, "component").select("fp", "component_id")
    return docs.join(by_print, "fp").select("doc_id", F.col("fp").alias("fingerprint"), "component_id")


def keep_one_per_group(
    df: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 3
) -> DataFrame:
    """The documents without near copies: of each group the one with the smallest id stays, null ids last.

    Rows are told apart by id and text, so different texts under one id, or without an id, all stay."""
    checkpoint_root(df.sparkSession)
    named = df.withColumn("__digest", F.sha2(text_col, 256))
    texts = named.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), "__digest")
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "__digest")
    prints = fingerprints(texts, shingle_words=shingle_words).select(row.alias("row"), F.col("fingerprint").alias("fp"))
    first = prints.groupBy("fp").agg(F.min("row").alias("row")).checkpoint()
    kept = first.join(print_groups(first.select("fp"), max_bits), "fp").groupBy("component").agg(F.min("row").alias("row"))
    kept = kept.select(F.col("row.doc_id").alias("__id"), F.col("row.__digest").alias("__kept"))
    same = F.col(id_col).eqNullSafe(F.col("__id")) & F.col("__digest").eqNullSafe(F.col("__kept"))
    return named.join(kept, same, "left_semi").dropDuplicates([id_col, "__digest"]).drop("__digest")


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, fingerprints as 16 hexadecimal digits."""
    found = near_duplicates(load_table(spark, tables_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
