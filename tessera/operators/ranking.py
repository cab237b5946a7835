"""Ordering operators: top-k, top-k per group, and positions in a total order.

``ordered_position`` numbers rows 1..n by a parallel range sort: each row's place in its partition
plus the number of rows before that partition. With a ``within`` key the sort runs by key first, and
a key that spans several partitions is numbered on from one to the next, so a hot key is split too.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import checkpoint_root

# Where a sorted row stands: its partition in the upper bits, its place in there in the lower 33.
_AT, _PART = "__at", "__part"
_PLACE_BITS = 33


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """First ``k`` rows in the given total order (planned as TakeOrderedAndProject: no full sort)."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """First ``k`` rows of every group, numbered 1..k in ``rank_col`` (a window group limit)."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def _partition_starts(placed: DataFrame, within: Sequence[str]) -> list[tuple[int, int]]:
    """For each partition of the sort, the rows before it; with ``within``, those of its first key.

    One row for each partition comes back: its size, its first and last key, and where the last begins.
    """
    key, place = F.struct(F.lit(0), *within), F.col(_AT).bitwiseAND(F.lit((1 << _PLACE_BITS) - 1))
    # The greatest key with the greatest negative place: the last key, and the place of its first row.
    last = F.max(F.struct(key.alias("key"), (-place).alias("begins")))
    parts = placed.groupBy(_PART).agg(F.count(F.lit(1)).alias("n"), F.min(key).alias("first"), last.alias("last"))
    starts, before, key_before = [], 0, None
    for part in sorted(parts.collect(), key=lambda r: r[_PART]):
        before = before if part["first"] == key_before else 0
        starts.append((part[_PART], before))
        begins = -part["last"]["begins"]
        before, key_before = part["n"] - begins + (0 if begins else before), part["last"]["key"]
    return starts


def ordered_position(
    df: DataFrame, order: str | Column | Sequence[str | Column], within: Sequence[str] = (), pos_col: str = "pos"
) -> DataFrame:
    """Adds ``pos_col``: the 1-based position of each row by ``order`` among the rows with the same
    ``within`` key (among all rows when ``within`` is empty).

    Rows that ``order`` leaves equal are numbered in any order.
    """
    checkpoint_root(df.sparkSession)
    within, order = list(within), [order] if isinstance(order, (str, Column)) else list(order)
    placed = df.orderBy(*within, *order).withColumn(_AT, F.monotonically_increasing_id()).checkpoint()
    placed = placed.withColumn(_PART, F.shiftright(_AT, _PLACE_BITS))
    starts = df.sparkSession.createDataFrame(_partition_starts(placed, within), f"{_PART} bigint, __before bigint")
    place = F.col(_AT).bitwiseAND(F.lit((1 << _PLACE_BITS) - 1)) + 1
    before = F.col("__before")
    if within:
        number = F.row_number().over(Window.partitionBy(_PART, *within).orderBy(_AT))
        placed = placed.withColumn("__number", number)
        # Only the first key of a partition can have begun before it.
        place, before = F.col("__number"), F.when(place == F.col("__number"), before).otherwise(0)
    joined = placed.join(F.broadcast(starts), _PART)
    return joined.withColumn(pos_col, (place + before).cast("bigint")).drop(_AT, _PART, "__before", "__number")
