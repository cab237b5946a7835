"""Mixing sources of documents to target weights by systematic sampling.

Each document is expected to appear ``target / source size`` times in the mix. Within its source the
expected copies are summed up in an order by document size, one random offset is added, and the
document is taken once for each whole number that the sum passes. A source's number of documents is
then exact to one, and as the order runs through the sizes, its number of words comes near the target.

The running sum is built from buckets of similar size, split further by hash so that a bucket holds
about ``rows_per_bucket`` rows: sums inside buckets come from a window, and only one row per bucket
takes part in the sum over buckets. Sums are integers, so reruns agree whatever the partitioning.

Defined results: null and empty texts have size 0 and are taken like other documents of their source;
a null source is a source of its own; a source without words has target 0; repeated rows are
documents of their own. Columns that start with ``__mix`` are reserved.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import checkpoint_root
from tessera.sources.tables import load_table

WEIGHTS = (3, 1, 2)
# Expected copies are counted in parts of a copy.
_UNIT_BITS = 24
_UNIT = 1 << _UNIT_BITS
_BROADCAST_SOURCES = 10_000
_BLOCK_BITS = 10
RESULTS = ("size", "source_size", "target", "copies")
_WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words, that is of runs without ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("bigint")


def _numbered(sources: DataFrame) -> DataFrame:
    """Adds ``number``: 0, 1, ... over the sources by code point, null last, sorted in parallel."""
    order = F.col("source").asc_nulls_last()
    placed = sources.orderBy(order).withColumn("at", F.monotonically_increasing_id()).checkpoint()
    placed = placed.withColumn("part", F.shiftright("at", 33))
    # One row for each partition of the sort.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy("part").agg(F.count(F.lit(1)).alias("n"))
    starts = sizes.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    number = F.col("start") + F.col("at").bitwiseAND(F.lit((1 << 33) - 1))
    return placed.join(starts, "part").withColumn("number", number).drop("part", "start", "at")


def source_targets(sources: DataFrame, weights: Sequence[int] = WEIGHTS, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Adds ``number`` and ``target`` to a table of sources (``source``, ``source_size``).

    The sources take the weights in turn and share ``share`` times the sum of all sizes by weight. A
    target stops at ``most`` times its source's size; what is over is shared by the others.
    """
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("number") % len(weights) + 1).cast("int"))
    table = _numbered(sources).select("source", "number", "source_size", weight.cast("double").alias("weight"))
    table = table.withColumn("limit", most * F.col("source_size")).checkpoint()
    level, full = 0.0, -1  # words for each unit of weight; sources at their limit
    while True:
        at_limit = F.col("limit") <= level * F.col("weight")
        sums = table.agg(
            F.sum("source_size").alias("all"),
            F.count(F.when(at_limit, 1)).alias("full"),
            F.sum(F.when(at_limit, F.col("limit"))).alias("used"),
            F.sum(F.when(~at_limit, F.col("weight"))).alias("weight"),
        ).first()
        if sums["full"] == full or not sums["weight"]:
            break
        full, level = sums["full"], (share * sums["all"] - (sums["used"] or 0.0)) / sums["weight"]
    target = F.least("limit", level * F.col("weight")) if sums["weight"] else F.col("limit")
    return table.select("source", "number", "source_size", target.alias("target"))


def _bucket_starts(rows: DataFrame) -> DataFrame:
    """Expected copies of a source before each of its buckets, summed in two levels: over blocks of buckets, then
    inside each block. So one source's buckets needn't meet in one task, however many documents it has."""
    block = ["__mix_number", "__mix_class", "__mix_block"]
    before = lambda *order: Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy("__mix_number", "__mix_class", "__mix_part").agg(F.sum("__mix_expected").alias("__mix_n"))
    sums = sums.withColumn("__mix_block", F.shiftright("__mix_part", _BLOCK_BITS))
    blocks = sums.groupBy(*block).agg(F.sum("__mix_n").alias("__mix_all"))
    over_blocks = before("__mix_class", "__mix_block").partitionBy("__mix_number")
    blocks = blocks.select(*block, F.coalesce(F.sum("__mix_all").over(over_blocks), F.lit(0)).alias("__mix_earlier"))
    inside = F.coalesce(F.sum("__mix_n").over(before("__mix_part").partitionBy(*block)), F.lit(0))
    starts = sums.withColumn("__mix_inside", inside).join(blocks, block)
    return starts.select("__mix_number", "__mix_class", "__mix_part", (F.col("__mix_earlier") + F.col("__mix_inside")).alias("__mix_start"))


def _counted(df: DataFrame, source_col: str, text_col: str, seed: int, rows_per_bucket: int) -> DataFrame:
    """``df`` with ``__mix_size``, ``__mix_source_size``, ``__mix_target`` and ``__mix_copies``."""
    checkpoint_root(df.sparkSession)
    # Columns of the operator's own results don't change the order.
    hashed = [c for c, kind in df.dtypes if kind in ("string", "bigint", "int") and c.lower() not in RESULTS]
    order = F.xxhash64(F.lit(seed), *hashed)
    sized = df.withColumns({"__mix_size": word_count(F.col(text_col)), "__mix_order": order})
    sources = sized.groupBy(F.col(source_col).alias("source")).agg(F.sum("__mix_size").alias("source_size"), F.count(F.lit(1)).alias("n"))
    sources = sources.checkpoint()
    parts = -(-(sources.agg(F.max("n")).first()[0] or 1) // rows_per_bucket)
    targets = source_targets(sources.drop("n"))
    targets = targets.select(*[F.col(c).alias(f"__mix_{c}") for c in targets.columns])
    targets = F.broadcast(targets) if sources.count() <= _BROADCAST_SOURCES else targets
    expected = F.when(F.col("__mix_source_size") > 0, F.round(_UNIT * F.col("__mix_target") / F.col("__mix_source_size"))).otherwise(0)
    rows = sized.join(targets, F.col(source_col).eqNullSafe(F.col("__mix_source"))).withColumns({
        "__mix_expected": expected.cast("bigint"),
        # Sizes in a class differ by less than a tenth.
        "__mix_class": F.floor(8 * F.log2(F.col("__mix_size") + F.lit(1.0))).cast("int"),
        "__mix_part": F.floor(F.shiftrightunsigned("__mix_order", 32) / F.lit(1 << 32) * parts).cast("int"),
    })
    bucket = ["__mix_number", "__mix_class", "__mix_part"]
    inside = Window.partitionBy(*bucket).orderBy("__mix_order").rowsBetween(Window.unboundedPreceding, 0)
    placed = rows.withColumn("__mix_sum", F.sum("__mix_expected").over(inside)).join(_bucket_starts(rows), bucket)
    offset = F.pmod(F.xxhash64(F.lit(seed), "__mix_number"), F.lit(_UNIT))
    end = F.col("__mix_start") + F.col("__mix_sum") + offset
    copies = F.shiftright(end, _UNIT_BITS) - F.shiftright(end - F.col("__mix_expected"), _UNIT_BITS)
    return placed.select(*df.columns, "__mix_size", "__mix_source_size", "__mix_target", copies.alias("__mix_copies"))


def with_copies(
    df: DataFrame, source_col: str = "source", text_col: str = "text", seed: int = 0, rows_per_bucket: int = 20_000
) -> DataFrame:
    """Adds ``size`` (words), ``source_size``, ``target`` and ``copies``: how often the mix takes a row.
    Existing columns of these names are replaced."""
    counted = _counted(df, source_col, text_col, seed, rows_per_bucket)
    kept = [c for c in df.columns if c.lower() not in RESULTS]
    return counted.select(*kept, *[F.col(f"__mix_{c}").alias(c) for c in RESULTS])


def mix(df: DataFrame, source_col: str = "source", text_col: str = "text", seed: int = 0, rows_per_bucket: int = 20_000) -> DataFrame:
    """The mix itself: the rows of ``df`` as they are, each as often as it is taken."""
    taken = _counted(df, source_col, text_col, seed, rows_per_bucket).where("__mix_copies > 0")
    repeats = F.explode(F.array_repeat(F.lit(1), F.col("__mix_copies").cast("int")))
    return taken.withColumn("__mix_copy", repeats).select(*df.columns)


def mixed_words_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document its size in words, its source's size and target, and the words that the mix takes."""
    docs = load_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return with_copies(docs).select("doc_id", "size", "source_size", "target", taken)
