"""Roster jobs: friend counts by age and a SQL selection over a named view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources import tables


def _known(members: DataFrame) -> DataFrame:
    return members.where(F.col("age").isNotNull() & F.col("friends").isNotNull())


def friends_by_age_truncated(members: DataFrame) -> DataFrame:
    """Sum of friends over the number of members of each age, truncated toward zero."""
    agg = _known(members).groupBy("age").agg(
        F.sum(F.col("friends").cast("bigint")).alias("total"), F.count(F.lit(1)).alias("n")
    )
    return agg.select("age", F.expr("total div n").cast("bigint").alias("avg_friends"))


FRIENDS_BY_AGE_TRUNCATED_SQL = """
SELECT age, CAST(trunc(sum(friends) / count(*)) AS BIGINT) AS avg_friends
FROM members WHERE age IS NOT NULL AND friends IS NOT NULL GROUP BY age
"""


def friends_by_age_truncated_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return friends_by_age_truncated(tables.members(spark, tables_dir))


def friends_by_age_rounded(members: DataFrame) -> DataFrame:
    """Mean friends per age rounded half away from zero to two decimals, ordered by age."""
    agg = _known(members).groupBy("age").agg(
        F.sum(F.col("friends").cast("bigint")).alias("total"), F.count(F.lit(1)).alias("n")
    )
    # Exact rounding on integers: (200 * |total| + n) div (2 * n) hundredths, with total's sign.
    hundredths = F.expr("(200 * abs(total) + n) div (2 * n)")
    sign = F.when(F.col("total") < 0, F.lit(-1)).otherwise(F.lit(1))
    return agg.select("age", (sign * hundredths / F.lit(100.0)).alias("friends_avg")).orderBy("age")


FRIENDS_BY_AGE_ROUNDED_SQL = """
SELECT age, sign(sum(friends)) * ((200 * abs(sum(friends)) + count(*)) // (2 * count(*))) / 100.0 AS friends_avg
FROM members WHERE age IS NOT NULL AND friends IS NOT NULL GROUP BY age ORDER BY age
"""


def friends_by_age_rounded_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return friends_by_age_rounded(tables.members(spark, tables_dir))


def mean_friends_by_age(members: DataFrame) -> DataFrame:
    """Unrounded mean of non-null friend counts per non-null age, ordered by age."""
    return (
        members.where(F.col("age").isNotNull())
        .groupBy("age")
        .agg(F.avg("friends").alias("mean_friends"))
        .orderBy("age")
    )


MEAN_FRIENDS_BY_AGE_SQL = """
SELECT age, avg(friends) AS mean_friends FROM members WHERE age IS NOT NULL GROUP BY age ORDER BY age
"""


def mean_friends_by_age_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mean_friends_by_age(tables.members(spark, tables_dir))


TEENAGERS_SQL = "SELECT id, name, age, friends FROM {view} WHERE age BETWEEN 13 AND 19"


def teenagers(members: DataFrame, view: str = "roster") -> DataFrame:
    """Members aged 13 to 19 inclusive, selected by SQL over ``members`` registered as ``view``."""
    members.createOrReplaceTempView(view)
    return members.sparkSession.sql(TEENAGERS_SQL.format(view=view))


def teenagers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return teenagers(tables.members(spark, tables_dir))
