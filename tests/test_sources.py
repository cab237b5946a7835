"""Readers and writers of the text layouts, on small lines made up for the test."""

from tessera.plans import recommend as S
from tests.conftest import assert_same_rows, data_dir, spark_rows


def lines(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value string")


def test_pair_text_round_trip(spark, scratch_dir):
    tables_dir = data_dir("sf0.001")
    ratings = spark.read.parquet(f"{tables_dir}/ratings.parquet")
    saved, _ = S.export_similarities(spark, ratings, f"{scratch_dir}/pairs-text", text=True)
    assert_same_rows(spark_rows(saved), spark_rows(S.item_similarities(ratings)))
