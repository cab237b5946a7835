"""Plan shape: the physical plans keep to built-in operators, pushed-down filters and bounded tasks."""

import re

from pyspark.sql import functions as F
from tessera.operators.ranking import ordered_position
from tessera.plans import graph as G
from tessera.plans import ratings as R
from tessera.plans import recommend as S
from tessera.plans import text as X
from tessera.plans import weather as W
from tests.conftest import data_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_pair_job_has_no_cartesian_product_or_python(spark):
    p = plan(S.item_similarities_job(spark, data_dir("sf0.001")))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in p
    assert "SortMergeJoin" in p or "BroadcastHashJoin" in p


def test_one_item_lookup_pushes_item_filter_to_scan(spark):
    p = plan(S.similar_items_job(spark, data_dir("sf0.001"), 22, 0.8, 5))
    assert "EqualTo(item_id,22)" in p


def test_selection_and_projection_reach_the_scan(spark):
    p = plan(W.min_temperature_job(spark, data_dir("sf0.001")))
    assert "IsNotNull(value)" in p and "StringContains(element,TMIN)" in p
    assert "obs_time" not in p.split("ReadSchema")[1].split("\n")[0]


def test_aggregates_combine_before_the_shuffle(spark):
    for df in (R.popular_items_job(spark, data_dir("sf0.001")), X.word_counts_job(spark, data_dir("sf0.001")),
               G.node_degree_job(spark, data_dir("sf0.001"))):
        p = plan(df)
        assert "partial_count" in p or "partial_sum" in p


def test_positions_never_gather_rows_in_one_task(spark):
    df = spark.read.parquet(f"{data_dir('sf0.01')}/ratings.parquet").repartition(4)
    for within in ([], ["user_id"]):
        p = plan(ordered_position(df, "seq", within=within))
        assert "SinglePartition" not in p
        assert ("Window [row_number()" in p) == bool(within)


def test_words_stay_in_the_jvm(spark):
    p = plan(X.word_counts_job(spark, data_dir("sf0.001")))
    assert "Python" not in p


def test_pairs_are_summed_where_they_are_formed(spark):
    """Only rating cells are shuffled: no exchange stands above the join of a user's cells."""
    p = plan(S.item_similarities_job(spark, data_dir("sf0.001"), block_rows=3))
    assert "SortMergeJoin" in p and "Exchange" not in p.split("SortMergeJoin")[0]


def test_support_bound_shuffles_ratings_by_user_only(spark):
    p = plan(S.strong_pairs_job(spark, data_dir("sf0.001")))
    assert "Exchange hashpartitioning(user_id#" in p and not re.search(r"hashpartitioning\(user_id#\w+, item_id#", p)


def test_pairs_with_wanted_items_are_summed_where_they_are_formed(spark):
    cells = S.rating_cells(spark.read.parquet(f"{data_dir('sf0.001')}/ratings.parquet"))
    p = plan(S.anchored_corating_sums(cells, spark.createDataFrame([(1,), (2,)], "item bigint")))
    assert "SortMergeJoin" in p and "Exchange" not in p.split("SortMergeJoin")[0]


def test_neighbours_of_all_items_form_each_pair_once(spark):
    p = plan(S.similar_items_all_job(spark, data_dir("sf0.001")))
    assert p.count("SortMergeJoin") == plan(S.item_similarities_job(spark, data_dir("sf0.001"))).count("SortMergeJoin")
