"""Audience and rating quantiles of each film for any range of days, from stored summaries.

Ratings are summed up once for each day and film: a HyperLogLog sketch of the raters, and how many gave
each number of stars. Both merge, so a second level holds the same for stretches of ``STRETCH`` days. A
period is answered from the stretches inside it and the days at its two ends, without reading ratings.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.ratings import DISTINCT_LG_K
from tessera.session import path_exists, scratch_path
from tessera.sources import tables
from tessera.sources.text import write_table

STRETCH = 32
_STARS = [f"stars_{i}" for i in range(1, 6)]


def _merged(summaries: DataFrame, *keys: str) -> DataFrame:
    return summaries.groupBy(*keys).agg(F.hll_union_agg("raters").alias("raters"), *[F.sum(s).alias(s) for s in _STARS])


def save_summaries(ratings: DataFrame, path: str) -> None:
    """Writes the summaries of the days and of the stretches under ``path``; fails when it exists. Days are numbered
    from 1970-01-01 on, in UTC; ratings without a time take no part."""
    spark = ratings.sparkSession
    if path_exists(spark, path):
        raise FileExistsError(f"output location already exists: {path}")
    timed = ratings.where("ts IS NOT NULL").withColumn("day", F.floor(F.col("ts") / 86400))
    stars = [F.count_if(F.col("rating") == i).alias(s) for i, s in enumerate(_STARS, 1)]
    days = timed.groupBy("day", "item_id").agg(F.hll_sketch_agg("user_id", DISTINCT_LG_K).alias("raters"), *stars)
    # In the order of days, so that a period skips the files outside it.
    write_table(days.repartitionByRange("day", "item_id").sortWithinPartitions("day"), f"{path}/days")
    saved = spark.read.parquet(f"{path}/days").withColumn("stretch", F.floor(F.col("day") / STRETCH))
    stretches = _merged(saved, "stretch", "item_id")
    write_table(stretches.repartitionByRange("stretch", "item_id").sortWithinPartitions("stretch"), f"{path}/stretches")


def summaries_in(spark: SparkSession, path: str, first_day: date, last_day: date) -> DataFrame:
    """The fewest stored summaries that cover the period, both days included."""
    first, last = ((d - date(1970, 1, 1)).days for d in (first_day, last_day))
    start, end = -(-first // STRETCH), (last + 1) // STRETCH  # whole stretches, the end left out
    days, columns = F.col("day").between(first, last), ["item_id", "raters", *_STARS]
    if start < end:
        days &= (F.col("day") < start * STRETCH) | (F.col("day") >= end * STRETCH)
    stretches = spark.read.parquet(f"{path}/stretches").where((F.col("stretch") >= start) & (F.col("stretch") < end))
    return stretches.select(columns).union(spark.read.parquet(f"{path}/days").where(days).select(columns))


def _star_at(rank: Column) -> Column:
    """The number of stars that the rating at ``rank`` has in ascending order; null beyond the last."""
    found, up_to = F.lit(None).cast("int"), [sum((F.col(s) for s in _STARS[1:i]), F.col(_STARS[0])) for i in range(1, 6)]
    for stars, count in reversed([*enumerate(up_to, 1)]):
        found = F.when(count >= rank, F.lit(stars)).otherwise(found)
    return found


def item_summary_for_period(summaries: DataFrame) -> DataFrame:
    """Per film the estimated number of raters, the number of ratings from 1 to 5 stars, their median and their 90th
    percentile."""
    n = sum((F.col(s) for s in _STARS[1:]), F.col(_STARS[0]))
    found = _merged(summaries, "item_id").withColumn("n_valid", n)
    ranks = {"p50": F.expr("(n_valid + 1) div 2"), "p90": F.expr("(9 * n_valid + 9) div 10")}
    quantiles = [F.when(F.col("n_valid") > 0, _star_at(rank)).alias(name) for name, rank in ranks.items()]
    return found.select("item_id", F.hll_sketch_estimate("raters").alias("raters"), "n_valid", *quantiles)


def item_summary_for_period_job(
    spark: SparkSession, tables_dir: str, first_day: str = "2003-01-01", last_day: str = "2003-12-31", saved_path: str | None = None
) -> DataFrame:
    """Audience and rating quantiles of each film from ``first_day`` to ``last_day``. Summaries are read at
    ``saved_path``, and saved there first when nothing is."""
    saved_path = saved_path or scratch_path(spark, "rating-summaries")
    if not path_exists(spark, saved_path):
        save_summaries(tables.ratings(spark, tables_dir), saved_path)
    return item_summary_for_period(summaries_in(spark, saved_path, date.fromisoformat(first_day), date.fromisoformat(last_day)))
