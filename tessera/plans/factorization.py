"""Latent-factor rating model: global mean, regularised user and item biases, and Spark ML ALS
factors fitted to what the biases leave unexplained.

``prediction = mu + b_user + b_item + <p_user, q_item>``, clipped to [1, 5]. The biases are two
grouped aggregations; the factors are Spark's blocked ALS, which partitions users and items and
never gathers a rating matrix in one place. Rows whose user has no training rating are predicted
by the mean and the item's bias, rows whose item has none by the mean and the user's bias.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.ranking import ordered_position, top_k_per_group
from tessera.plans.splits import holdout_per_user, kfold_split
from tessera.session import checkpoint_root
from tessera.sources import tables

INT_MAX = 2**31 - 1  # ALS ids are 32-bit; wider ids are renumbered densely
# Scoring meets users and items in blocks of about these sizes.
BLOCK_ITEMS = 50_000
BLOCK_USERS = 10_000
# Scores held at once by one scoring task (users in a chunk times items): 16 MB of doubles, and as much for their order.
SCORE_CELLS = 2_000_000


@dataclass
class FactorModel:
    mu: float
    user_bias: DataFrame
    item_bias: DataFrame
    factors: ALSModel
    # Dense 32-bit indices of user and item ids, present only when some id needs 64 bits.
    user_index: DataFrame | None = None
    item_index: DataFrame | None = None


def dense_index(ids: DataFrame, col: str) -> DataFrame:
    """``(col, idx)``: the distinct values of ``col`` numbered 1..n in order, as 32-bit ints."""
    distinct = ids.select(col).distinct()
    return ordered_position(distinct, col, pos_col="idx").select(col, F.col("idx").cast("int").alias("idx"))


@dataclass
class FactorSettings:
    rank: int = 5
    reg: float = 1.0
    max_iter: int = 5
    item_bias_reg: float = 1.0
    user_bias_reg: float = 10.0
    seed: int = 7


def valid_rows(ratings: DataFrame) -> DataFrame:
    return ratings.where(F.col("rating").between(1, 5))


def fit(train: DataFrame, settings: FactorSettings = FactorSettings()) -> FactorModel:
    """Fits biases and ALS factors to ``train`` rows (user_id, item_id, rating in 1..5)."""
    checkpoint_root(train.sparkSession)  # ALS checkpoints its factor lineage every few iterations
    rows = train.select("user_id", "item_id", F.col("rating").cast("double").alias("r"))
    stats = rows.agg(
        F.avg("r").alias("mu"),
        F.greatest(F.max("user_id"), F.max("item_id")).alias("max_id"),
        F.least(F.min("user_id"), F.min("item_id")).alias("min_id"),
    ).first()
    if stats["mu"] is None:
        raise ValueError("no training ratings")
    mu = float(stats["mu"])
    wide = stats["max_id"] > INT_MAX or stats["min_id"] < 0
    item_bias = rows.groupBy("item_id").agg(
        (F.sum(F.col("r") - mu) / (F.count(F.lit(1)) + settings.item_bias_reg)).alias("b_item")
    )
    with_item = rows.join(item_bias, "item_id")
    user_bias = with_item.groupBy("user_id").agg(
        (F.sum(F.col("r") - mu - F.col("b_item")) / (F.count(F.lit(1)) + settings.user_bias_reg)).alias("b_user")
    )
    resid = with_item.join(user_bias, "user_id").select(
        "user_id", "item_id", (F.col("r") - mu - F.col("b_item") - F.col("b_user")).alias("resid")
    )
    user_index = item_index = None
    if wide:
        # ALS takes 32-bit ids: number the distinct ids densely and train on those numbers.
        user_index = dense_index(rows, "user_id").checkpoint(eager=True)
        item_index = dense_index(rows, "item_id").checkpoint(eager=True)
    resid = _with_als_ids(resid, user_index, item_index)
    als = ALS(
        userCol="user", itemCol="item", ratingCol="resid", rank=settings.rank, regParam=settings.reg,
        maxIter=settings.max_iter, seed=settings.seed, coldStartStrategy="nan", nonnegative=False,
        implicitPrefs=False, checkpointInterval=5,
    )
    return FactorModel(mu, user_bias, item_bias, als.fit(resid.select("user", "item", "resid")), user_index, item_index)


def _with_als_ids(rows: DataFrame, user_index: DataFrame | None, item_index: DataFrame | None) -> DataFrame:
    """Adds the 32-bit ``user`` and ``item`` columns ALS works on (-1 for ids it never saw)."""
    if user_index is None:
        return rows.withColumn("user", F.col("user_id").cast("int")).withColumn("item", F.col("item_id").cast("int"))
    u = user_index.select("user_id", F.col("idx").alias("user"))
    i = item_index.select("item_id", F.col("idx").alias("item"))
    return (
        rows.join(u, "user_id", "left")
        .join(i, "item_id", "left")
        .withColumn("user", F.coalesce("user", F.lit(-1)))
        .withColumn("item", F.coalesce("item", F.lit(-1)))
    )


def predict(model: FactorModel, rows: DataFrame, out_col: str = "prediction") -> DataFrame:
    """Adds ``out_col`` to ``rows`` (which carry user_id and item_id)."""
    keyed = _with_als_ids(rows, model.user_index, model.item_index)
    scored = model.factors.transform(keyed).withColumnRenamed("prediction", "__dot")
    scored = scored.join(model.user_bias, "user_id", "left").join(model.item_bias, "item_id", "left")
    # A side without training rows contributes nothing: an unseen user gets the item's biased
    # mean, an unseen item the user's, and when both are unseen the training mean remains.
    dot = F.when(F.isnan("__dot") | F.col("__dot").isNull(), F.lit(0.0)).otherwise(F.col("__dot"))
    raw = F.lit(model.mu) + F.coalesce("b_user", F.lit(0.0)) + F.coalesce("b_item", F.lit(0.0)) + dot
    pred = F.least(F.lit(5.0), F.greatest(F.lit(1.0), raw))
    return scored.withColumn(out_col, pred).drop("user", "item", "__dot", "b_user", "b_item")


def rmse(df: DataFrame, label: str = "rating", pred: str = "prediction"):
    return F.sqrt(F.avg((F.col(label) - F.col(pred)) * (F.col(label) - F.col(pred))))


def factorization_fold_rmse(ratings: DataFrame, k: int = 5, settings: FactorSettings = FactorSettings()) -> DataFrame:
    """Per fold of ``kfold_split``: one model trained on that fold's training rows, and its RMSE
    over the fold's test rows (valid ratings only)."""
    spark = ratings.sparkSession
    folded = valid_rows(kfold_split(ratings, k)).checkpoint(eager=True)
    out = []
    for i in range(1, k + 1):
        train, test = folded.where(F.col("fold") != i), folded.where(F.col("fold") == i)
        if train.limit(1).count() == 0:
            # Nothing to learn from: the fold gets its test count and no error figure.
            out.append((i, test.count(), None))
            continue
        scored = predict(fit(train, settings), test)
        row = scored.agg(F.count(F.lit(1)).alias("n"), rmse(scored).alias("rmse")).first()
        out.append((i, int(row["n"]), float(row["rmse"]) if row["rmse"] is not None else None))
    return spark.createDataFrame(out, "fold int, n_test bigint, rmse double")


def factorization_fold_rmse_job(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    return factorization_fold_rmse(tables.ratings(spark, tables_dir), k)


def holdout_rating_predictions(
    ratings: DataFrame, start: int = 1, stop: int = 10, max_test: int = 100_000,
    settings: FactorSettings = FactorSettings(),
) -> DataFrame:
    """``(seq, rating, prediction)`` for each valid test row of the per-user holdout, from a model
    trained on the valid training rows only."""
    split = valid_rows(holdout_per_user(ratings, start, stop, max_test)).checkpoint(eager=True)
    train, test = split.where(F.col("split") == "train"), split.where(F.col("split") == "test")
    if train.limit(1).count() == 0:
        # No training rows: no model, so no prediction for whatever test rows exist.
        return test.select("seq", "rating", F.lit(None).cast("double").alias("prediction"))
    return predict(fit(train, settings), test).select("seq", "rating", "prediction")


def holdout_rating_predictions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return holdout_rating_predictions(tables.ratings(spark, tables_dir))


def _score_block(users: pd.DataFrame, items: pd.DataFrame, k: int, score_cells: int) -> pd.DataFrame:
    """Each user's ``k`` best unrated items of one block of items, as ``(user_id, item_id, raw, b_user)``
    where ``raw`` is the item bias plus the factor product."""
    if users.empty or items.empty:
        return pd.DataFrame({"user_id": [], "item_id": [], "raw": [], "b_user": []})
    block = pd.DataFrame(list(items["rows"].iloc[0])).sort_values("item_id")
    ids = block["item_id"].to_numpy(dtype=np.int64)  # sorted, so rated items are found by bisection
    factors, b_item = np.stack(block["features"].to_numpy()).astype(np.float64), block["b_item"].to_numpy(dtype=np.float64)
    k, found = min(k, len(ids)), []
    # Users per scoring chunk, so that one score matrix stays near score_cells numbers.
    chunk = max(1, score_cells // len(ids))
    for lo in range(0, len(users), chunk):
        part = users.iloc[lo : lo + chunk]
        scores = np.stack(part["features"].to_numpy()).astype(np.float64) @ factors.T
        scores += b_item
        for row, seen in enumerate(part["rated"]):
            if seen is not None and len(seen):
                wanted = np.asarray(seen, dtype=np.int64)
                cols = np.minimum(np.searchsorted(ids, wanted), len(ids) - 1)
                scores[row, cols[ids[cols] == wanted]] = -np.inf
        top = np.argpartition(scores, len(ids) - k, axis=1)[:, len(ids) - k :].copy()  # a view would keep the whole order
        best = np.take_along_axis(scores, top, axis=1)
        keep = np.isfinite(best)
        owner = np.nonzero(keep)[0]
        found.append(pd.DataFrame({
            "user_id": part["user_id"].to_numpy()[owner], "item_id": ids[top[keep]], "raw": best[keep],
            "b_user": part["b_user"].to_numpy()[owner],
        }))
    return pd.concat(found)


def _factor_ids(factors: DataFrame, index: DataFrame | None, col: str) -> DataFrame:
    """ALS factor rows ``(id, features)`` keyed by the original ``col`` id."""
    if index is None:
        return factors.select(F.col("id").cast("bigint").alias(col), "features")
    return factors.join(index, factors["id"] == index["idx"]).select(col, "features")


def top_items_per_user(
    model: FactorModel,
    ratings: DataFrame,
    k: int = 10,
    score_cells: int = SCORE_CELLS,
    block_items: int = BLOCK_ITEMS,
) -> DataFrame:
    """The ``k`` best-scored items each user has no rating row for, ranked 1..k.

    Items and users are dealt into blocks by hash. Every block of users meets every block of items in a
    task of its own, where the items that a user has rated are masked; each user's best ``k`` of every
    block are then merged by a window. Only the numbers of users and items reach the driver."""
    items = _factor_ids(model.factors.itemFactors, model.item_index, "item_id").join(model.item_bias, "item_id")
    users = _factor_ids(model.factors.userFactors, model.user_index, "user_id").join(model.user_bias, "user_id")
    item_blocks = -(-model.factors.itemFactors.count() // block_items) or 1
    lanes = int(ratings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    user_blocks = max(lanes, -(-model.factors.userFactors.count() // BLOCK_USERS))
    item_block = F.pmod(F.xxhash64("item_id"), F.lit(item_blocks)).cast("int").alias("item_block")
    user_block = F.pmod(F.xxhash64("user_id"), F.lit(user_blocks)).cast("int").alias("user_block")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    packed = items.groupBy(item_block).agg(F.collect_list(F.struct("item_id", "features", "b_item")).alias("rows"))
    packed = packed.select("item_block", every(user_blocks).alias("user_block"), "rows")
    rated = ratings.select("user_id", "item_id", item_block).distinct()
    rated = rated.groupBy("user_id", "item_block").agg(F.collect_list("item_id").alias("rated"))
    asked = users.select("user_id", "features", "b_user", user_block, every(item_blocks).alias("item_block"))
    asked = asked.join(rated, ["user_id", "item_block"], "left")
    keys = ["user_block", "item_block"]
    scored = asked.groupBy(*keys).cogroup(packed.groupBy(*keys)).applyInPandas(
        lambda some, block: _score_block(some, block, k, score_cells), "user_id bigint, item_id bigint, raw double, b_user double"
    )
    ranked = top_k_per_group(scored, ["user_id"], [F.desc("raw"), F.asc("item_id")], k)
    predicted = F.least(F.lit(5.0), F.greatest(F.lit(1.0), F.lit(model.mu) + F.col("b_user") + F.col("raw")))
    return ranked.select("user_id", F.col("rank").cast("int").alias("rank"), "item_id", predicted.alias("predicted"))


def factorization_recommendations(ratings: DataFrame, movies: DataFrame, k: int = 10,
                                  settings: FactorSettings = FactorSettings()) -> DataFrame:
    """Top ``k`` unrated items per user from a model trained on all valid ratings, with titles."""
    spark = ratings.sparkSession
    if valid_rows(ratings).limit(1).count() == 0:
        return spark.createDataFrame([], "user_id bigint, rank int, item_id bigint, title string, predicted double")
    model = fit(valid_rows(ratings), settings)
    recs = top_items_per_user(model, ratings, k)
    return recs.join(movies.select("item_id", "title"), "item_id", "left").select(
        "user_id", "rank", "item_id", "title", "predicted"
    )


def factorization_recommendations_job(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return factorization_recommendations(tables.ratings(spark, tables_dir), tables.movies(spark, tables_dir), k)
