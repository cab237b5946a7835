import tracemalloc

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from tessera.plans import factorization as FZ
from tests.conftest import data_dir


def test_recommendations_skip_rated_items(spark):
    tables_dir = data_dir("sf0.001")
    ratings = spark.read.parquet(f"{tables_dir}/ratings.parquet")
    movies = spark.read.parquet(f"{tables_dir}/movies.parquet")
    recs = FZ.factorization_recommendations(ratings, movies).cache()
    assert recs.join(ratings.select("user_id", "item_id"), ["user_id", "item_id"]).count() == 0
    per_user = recs.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), F.max("rank").alias("r")).collect()
    assert per_user and all(r.n <= 10 and r.n == r.r for r in per_user)
    # Ranks follow the predicted score.
    by_user = {}
    for r in recs.collect():
        by_user.setdefault(r.user_id, []).append((r["rank"], r.predicted))
    for rows in by_user.values():
        preds = [p for _, p in sorted(rows)]
        assert preds == sorted(preds, reverse=True)


def test_chunked_scoring_matches_whole_batches(spark):
    tables_dir = data_dir("sf0.001")
    ratings = spark.read.parquet(f"{tables_dir}/ratings.parquet")
    model = FZ.fit(FZ.valid_rows(ratings))
    whole = sorted(tuple(r) for r in FZ.top_items_per_user(model, ratings).collect())
    # Three users' scores at a time, so every Arrow batch is cut into many chunks.
    chunked = sorted(tuple(r) for r in FZ.top_items_per_user(model, ratings, score_cells=3 * 40).collect())
    assert whole == chunked and len(whole) > 0


def test_item_blocks_give_the_same_recommendations(spark):
    tables_dir = data_dir("sf0.001")
    ratings = spark.read.parquet(f"{tables_dir}/ratings.parquet")
    model = FZ.fit(FZ.valid_rows(ratings))
    whole = sorted((r.user_id, r["rank"], r.item_id) for r in FZ.top_items_per_user(model, ratings).collect())
    # Blocks of at most ten items: the 40-item catalogue is scored in eight passes and merged.
    blocked = sorted((r.user_id, r["rank"], r.item_id) for r in FZ.top_items_per_user(model, ratings, block_items=10).collect())
    assert whole == blocked and len(whole) > 0


def test_wide_ids_are_renumbered(spark):
    tables_dir = data_dir("sf0.001")
    ratings = spark.read.parquet(f"{tables_dir}/ratings.parquet")
    # The same ratings with user and item ids shifted past 32 bits.
    shift = 10**12
    wide = ratings.withColumn("user_id", F.col("user_id") + shift).withColumn("item_id", F.col("item_id") + shift)
    model = FZ.fit(FZ.valid_rows(wide))
    assert model.user_index is not None
    preds = FZ.predict(model, FZ.valid_rows(wide)).agg(F.min("prediction"), F.max("prediction"), F.count(F.lit(1))).first()
    assert 1.0 <= preds[0] <= preds[1] <= 5.0 and preds[2] == FZ.valid_rows(wide).count()
    recs = FZ.top_items_per_user(model, wide)
    assert recs.agg(F.min("item_id")).first()[0] > shift
    assert recs.join(wide.select("user_id", "item_id"), ["user_id", "item_id"]).count() == 0


def test_scoring_many_users_holds_few_scores_at_once():
    rng = np.random.default_rng(1)
    users = pd.DataFrame({"user_id": range(4000), "b_user": 0.0, "features": list(rng.normal(size=(4000, 5))), "rated": [[0]] * 4000})
    films = [{"item_id": i, "features": f, "b_item": 0.0} for i, f in enumerate(rng.normal(size=(3000, 5)))]
    tracemalloc.start()
    best = FZ._score_block(users, pd.DataFrame({"rows": [films]}), 10, FZ.SCORE_CELLS)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(best) == 40_000 and not (best["item_id"] == 0).any()
    assert peak < 100e6
