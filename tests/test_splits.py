import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tessera.operators.ranking import ordered_position
from tests.conftest import data_dir

SMALL = [(1, 1, 10, 5), (2, 2, 10, 4), (3, 1, 20, 5), (4, 3, 10, 1), (5, 2, 20, 4),
         (6, 1, 30, 1), (7, 3, 30, 5), (8, 4, 40, 0), (9, 4, 50, 3), (10, 2, 30, 2)]


def small(spark):
    return spark.createDataFrame([r + (r[0],) for r in SMALL], "seq bigint, user_id bigint, item_id bigint, rating int, ts bigint")


@pytest.mark.parametrize("partitions", [1, 3, 17])
def test_positions_equal_a_plain_window_whatever_the_partitioning(spark, partitions):
    # A heavy user holds half of the rows and so spans most partitions of the sort; some ids are null.
    users = F.when(F.col("seq") % 2 == 0, 7).when(F.col("seq") % 11 > 0, F.col("user_id"))
    df = spark.read.parquet(f"{data_dir('odd')}/ratings.parquet").withColumn("user_id", users)
    plain = df.withColumn("p", F.row_number().over(Window.partitionBy("user_id").orderBy("seq")))
    expected = sorted((r.seq, r.p) for r in plain.select("seq", "p").collect())
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = ordered_position(df, "seq", within=["user_id"], pos_col="p").select("seq", "p").collect()
        whole = ordered_position(df, F.desc("seq"), pos_col="p").select("seq", "p").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted((r.seq, r.p) for r in got) == expected
    assert [p for _, p in sorted(((r.seq, r.p) for r in whole), reverse=True)] == list(range(1, len(whole) + 1))


def test_positions_of_an_empty_table(spark):
    df = spark.createDataFrame([], "seq bigint, user_id bigint")
    assert ordered_position(df, "seq").collect() == ordered_position(df, "seq", within=["user_id"]).collect() == []
