"""Rating statistics: histograms, popularity, per-user and per-item summaries, validation.

Every aggregate here is a single grouped aggregation with partial (map-side) aggregation, so hot
items or users are reduced before the shuffle. Dimension tables (movies, raters) are joined after
aggregating, on already-reduced rows, and Spark broadcasts them only when its size estimate is
under the broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.ranking import top_k
from tessera.session import scratch_path
from tessera.sources import tables
from tessera.sources.text import whitespace_field, write_table



def valid_rating() -> Column:
    """A rating in 1..5 (null ratings are not valid)."""
    return F.col("rating").between(1, 5)


def _titles(movies: DataFrame) -> DataFrame:
    return movies.select("item_id", "title")


# ---------------------------------------------------------------- histogram and popularity

def rating_histogram(ratings: DataFrame) -> DataFrame:
    """Rows per distinct rating value (null and out-of-range values included), by value."""
    return ratings.groupBy("rating").agg(F.count(F.lit(1)).alias("count")).orderBy(
        F.col("rating").asc_nulls_last()
    )


RATING_HISTOGRAM_SQL = """
SELECT rating, count(*) AS count FROM ratings GROUP BY rating ORDER BY rating NULLS LAST
"""


def rating_histogram_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rating_histogram(tables.ratings(spark, tables_dir))


def item_counts(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("item_id").agg(F.count(F.lit(1)).alias("count"))


def popular_items(ratings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` items with the most rating rows, ties to the smaller item id."""
    return top_k(item_counts(ratings), [F.desc("count"), F.asc("item_id")], k)


POPULAR_ITEMS_SQL = """
SELECT item_id, count(*) AS count FROM ratings GROUP BY item_id
ORDER BY count DESC, item_id LIMIT 10
"""


def popular_items_job(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return popular_items(tables.ratings(spark, tables_dir), k)


def popular_items_titled(ratings: DataFrame, movies: DataFrame, k: int = 10) -> DataFrame:
    """``popular_items`` with the catalogue title attached (null when absent)."""
    top = popular_items(ratings, k)
    return (
        top.join(_titles(movies), "item_id", "left")
        .select("item_id", "title", "count")
        .orderBy(F.desc("count"), F.asc("item_id"))
    )


POPULAR_ITEMS_TITLED_SQL = """
WITH top AS (SELECT item_id, count(*) AS count FROM ratings GROUP BY item_id
             ORDER BY count DESC, item_id LIMIT 10)
SELECT t.item_id, m.title, t.count FROM top t LEFT JOIN movies m USING (item_id)
ORDER BY t.count DESC, t.item_id
"""


def popular_items_titled_job(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return popular_items_titled(tables.ratings(spark, tables_dir), tables.movies(spark, tables_dir), k)


# ---------------------------------------------------------------- per user / per item

def ratings_per_user(ratings: DataFrame) -> DataFrame:
    """Rows, mean of non-null ratings, first and last non-null ts of every user."""
    return ratings.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.avg("rating").alias("mean_rating"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


RATINGS_PER_USER_SQL = """
SELECT user_id, count(*) AS n_ratings, avg(rating) AS mean_rating,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM ratings GROUP BY user_id
"""


def ratings_per_user_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratings_per_user(tables.ratings(spark, tables_dir))


def item_rating_summary(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per item: rows, valid (1..5) ratings, their mean, the count of each star, and the title."""
    star = [F.count(F.when(F.col("rating") == s, 1)) for s in range(1, 6)]
    agg = ratings.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count(F.when(valid_rating(), 1)).alias("n_valid"),
        F.avg(F.when(valid_rating(), F.col("rating"))).alias("mean_rating"),
        F.array(*star).alias("stars"),
    )
    return agg.join(_titles(movies), "item_id", "left").select(
        "item_id", "title", "n_ratings", "n_valid", "mean_rating", "stars"
    )


ITEM_RATING_SUMMARY_SQL = """
SELECT r.item_id, m.title, count(*) AS n_ratings,
       count(*) FILTER (WHERE rating BETWEEN 1 AND 5) AS n_valid,
       avg(rating) FILTER (WHERE rating BETWEEN 1 AND 5) AS mean_rating,
       [count(*) FILTER (WHERE rating = 1), count(*) FILTER (WHERE rating = 2),
        count(*) FILTER (WHERE rating = 3), count(*) FILTER (WHERE rating = 4),
        count(*) FILTER (WHERE rating = 5)] AS stars
FROM ratings r LEFT JOIN movies m USING (item_id)
GROUP BY r.item_id, m.title
"""


def item_rating_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return item_rating_summary(tables.ratings(spark, tables_dir), tables.movies(spark, tables_dir))


def top_rated_items(ratings: DataFrame, movies: DataFrame, min_count: int = 50, k: int = 10) -> DataFrame:
    """Highest mean valid rating among items with at least ``min_count`` valid ratings."""
    agg = (
        ratings.where(valid_rating())
        .groupBy("item_id")
        .agg(F.avg("rating").alias("mean_rating"), F.count(F.lit(1)).alias("n_valid"))
        .where(F.col("n_valid") >= min_count)
    )
    order = [F.desc("mean_rating"), F.desc("n_valid"), F.asc("item_id")]
    return (
        top_k(agg, order, k)
        .join(_titles(movies), "item_id", "left")
        .select("item_id", "title", "mean_rating", "n_valid")
        .orderBy(*order)
    )


TOP_RATED_ITEMS_SQL = """
WITH a AS (SELECT item_id, avg(rating) AS mean_rating, count(*) AS n_valid
           FROM ratings WHERE rating BETWEEN 1 AND 5 GROUP BY item_id HAVING count(*) >= 50
           ORDER BY mean_rating DESC, n_valid DESC, item_id LIMIT 10)
SELECT a.item_id, m.title, a.mean_rating, a.n_valid FROM a LEFT JOIN movies m USING (item_id)
ORDER BY a.mean_rating DESC, a.n_valid DESC, a.item_id
"""


def top_rated_items_job(spark: SparkSession, tables_dir: str, min_count: int = 50, k: int = 10) -> DataFrame:
    return top_rated_items(tables.ratings(spark, tables_dir), tables.movies(spark, tables_dir), min_count, k)


# ---------------------------------------------------------------- by rater occupation / film genre

def _per_key_totals(ratings: DataFrame, key: str) -> DataFrame:
    """Pre-aggregate rows, valid-rating sum and valid count per ``key`` before any join."""
    return ratings.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.when(valid_rating(), F.col("rating").cast("bigint"))).alias("valid_sum"),
        F.count(F.when(valid_rating(), 1)).alias("valid_n"),
    )


def _mean_of(total: str, count: str):
    return F.when(F.col(count) > 0, F.col(total) / F.col(count))


def ratings_by_occupation(ratings: DataFrame, raters: DataFrame) -> DataFrame:
    """Raters, rating rows and mean valid rating per normalised (trimmed, lower-case) occupation."""
    per_user = _per_key_totals(ratings, "user_id")
    trimmed = F.regexp_replace(F.col("occupation"), r"^\s+|\s+$", "")
    occ = raters.select("user_id", F.lower(trimmed).alias("occupation"))
    agg = per_user.join(occ, "user_id").groupBy("occupation").agg(
        F.count(F.lit(1)).alias("n_users"),
        F.sum("n_rows").alias("n_ratings"),
        F.sum("valid_sum").alias("valid_sum"),
        F.sum("valid_n").alias("valid_n"),
    )
    return agg.select("occupation", "n_users", "n_ratings", _mean_of("valid_sum", "valid_n").alias("mean_rating"))


RATINGS_BY_OCCUPATION_SQL = """
SELECT lower(regexp_replace(u.occupation, '^\\s+|\\s+$', '', 'g')) AS occupation, count(DISTINCT r.user_id) AS n_users,
       count(*) AS n_ratings, avg(r.rating) FILTER (WHERE r.rating BETWEEN 1 AND 5) AS mean_rating
FROM ratings r JOIN raters u USING (user_id)
GROUP BY 1
"""


def ratings_by_occupation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratings_by_occupation(tables.ratings(spark, tables_dir), tables.raters(spark, tables_dir))


def ratings_by_genre(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Rated items, rating rows and mean valid rating per genre; a row counts once per distinct genre."""
    per_item = _per_key_totals(ratings, "item_id")
    genres = movies.select("item_id", F.explode(F.array_distinct("genres")).alias("genre"))
    agg = per_item.join(genres, "item_id").groupBy("genre").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.sum("n_rows").alias("n_ratings"),
        F.sum("valid_sum").alias("valid_sum"),
        F.sum("valid_n").alias("valid_n"),
    )
    return agg.select("genre", "n_items", "n_ratings", _mean_of("valid_sum", "valid_n").alias("mean_rating"))


RATINGS_BY_GENRE_SQL = """
WITH g AS (SELECT DISTINCT item_id, unnest(genres) AS genre FROM movies)
SELECT g.genre, count(DISTINCT r.item_id) AS n_items, count(*) AS n_ratings,
       avg(r.rating) FILTER (WHERE r.rating BETWEEN 1 AND 5) AS mean_rating
FROM ratings r JOIN g USING (item_id)
GROUP BY g.genre
"""


def ratings_by_genre_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratings_by_genre(tables.ratings(spark, tables_dir), tables.movies(spark, tables_dir))


# ---------------------------------------------------------------- current rating per pair

def latest_rating_per_pair(ratings: DataFrame) -> DataFrame:
    """The winning row of every (user, item): largest ts (null lowest), then larger seq."""
    winner = F.max(
        F.struct(
            F.col("ts").isNotNull().alias("has_ts"),
            F.coalesce(F.col("ts"), F.lit(0)).alias("ts_key"),
            F.col("seq").alias("seq"),
            F.col("rating").alias("rating"),
            F.col("ts").alias("ts"),
        )
    )
    agg = ratings.groupBy("user_id", "item_id").agg(
        winner.alias("w"), F.count(F.lit(1)).alias("n_lines")
    )
    return agg.select(
        "user_id", "item_id", F.col("w.rating").alias("rating"), F.col("w.ts").alias("ts"),
        F.col("w.seq").alias("seq"), "n_lines",
    )


LATEST_RATING_PER_PAIR_SQL = """
SELECT user_id, item_id, rating, ts, seq, n_lines FROM (
  SELECT *, count(*) OVER (PARTITION BY user_id, item_id) AS n_lines,
         row_number() OVER (PARTITION BY user_id, item_id ORDER BY ts DESC NULLS LAST, seq DESC) AS rn
  FROM ratings) WHERE rn = 1
"""


def latest_rating_per_pair_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_rating_per_pair(tables.ratings(spark, tables_dir))


# ---------------------------------------------------------------- validation

def rating_reason(known_item: Column) -> Column:
    """First failing check of a rating row, or null when the row is valid."""
    return (
        F.when(F.col("rating").isNull(), "rating_missing")
        .when(~valid_rating(), "rating_range")
        .when(F.col("ts").isNull(), "ts_missing")
        .when(~known_item, "unknown_item")
    )


def classify_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Every rating row with ``reason`` (null when valid) and ``status`` ('ok' or 'rejected')."""
    known = movies.select("item_id", F.lit(True).alias("__known")).distinct()
    flagged = ratings.join(known, "item_id", "left")
    reason = rating_reason(F.col("__known").isNotNull())
    return (
        flagged.withColumn("reason", reason)
        .withColumn("status", F.when(F.col("reason").isNull(), "ok").otherwise("rejected"))
        .drop("__known")
    )


def ratings_quarantine(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    return classify_ratings(ratings, movies).select("seq", "status", "reason")


RATINGS_QUARANTINE_SQL = """
SELECT seq,
       CASE WHEN rating IS NULL OR rating NOT BETWEEN 1 AND 5 OR ts IS NULL
                 OR item_id NOT IN (SELECT item_id FROM movies) THEN 'rejected' ELSE 'ok' END AS status,
       CASE WHEN rating IS NULL THEN 'rating_missing'
            WHEN rating NOT BETWEEN 1 AND 5 THEN 'rating_range'
            WHEN ts IS NULL THEN 'ts_missing'
            WHEN item_id NOT IN (SELECT item_id FROM movies) THEN 'unknown_item' END AS reason
FROM ratings
"""

RATING_COLUMNS = ["seq", "user_id", "item_id", "rating", "ts"]


def ratings_quarantine_job(
    spark: SparkSession, tables_dir: str, clean_path: str | None = None, quarantine_path: str | None = None
) -> DataFrame:
    """Validates ratings, writing valid rows to ``clean_path`` and rejected rows with their reason
    to ``quarantine_path`` (fresh folders under the checkpoint folder when not given). Returns the
    status of every row, read back from the two written tables."""
    classified = classify_ratings(tables.ratings(spark, tables_dir), tables.movies(spark, tables_dir))
    clean_path = clean_path or scratch_path(spark, "ratings-clean")
    quarantine_path = quarantine_path or scratch_path(spark, "ratings-quarantine")
    classified = classified.persist()
    try:
        write_table(classified.where(F.col("status") == "ok").select(*RATING_COLUMNS), clean_path)
        write_table(
            classified.where(F.col("status") == "rejected").select(*RATING_COLUMNS, "reason"), quarantine_path
        )
    finally:
        classified.unpersist()
    clean = spark.read.parquet(clean_path).select("seq", F.lit("ok").alias("status"), F.lit(None).cast("string").alias("reason"))
    rejected = spark.read.parquet(quarantine_path).select("seq", F.lit("rejected").alias("status"), "reason")
    return clean.unionByName(rejected)


# ---------------------------------------------------------------- bounded-memory estimates

# HyperLogLog with 2^15 registers: relative standard error about 0.6 %.
DISTINCT_LG_K = 15
# Frequent-items sketch size: counts off by at most about 3.5 / 16384 of all rows.
TOP_K_ITEMS_TRACKED = 10_000
# Rank accuracy of the quantile summaries: relative rank error 1/1000.
QUANTILE_ACCURACY = 1000


def approx_distinct_raters_per_item(ratings: DataFrame) -> DataFrame:
    """Estimated distinct raters of every item from a mergeable HyperLogLog sketch per item."""
    return ratings.groupBy("item_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", DISTINCT_LG_K)).alias("raters")
    )


def approx_distinct_raters_per_item_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_raters_per_item(tables.ratings(spark, tables_dir))


def approx_rating_quantiles_per_item(ratings: DataFrame) -> DataFrame:
    """Exact valid-rating count and approximate median and 90th percentile per item."""
    q = F.percentile_approx(F.col("rating"), [0.5, 0.9], QUANTILE_ACCURACY)
    agg = ratings.where(valid_rating()).groupBy("item_id").agg(F.count(F.lit(1)).alias("n_valid"), q.alias("q"))
    return agg.select("item_id", "n_valid", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90"))


def approx_rating_quantiles_per_item_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_rating_quantiles_per_item(tables.ratings(spark, tables_dir))


def approx_popular_items(ratings: DataFrame, k: int = 10) -> DataFrame:
    """Most-rated items from a mergeable frequent-items sketch, with estimated counts."""
    top = ratings.agg(F.expr(f"approx_top_k(item_id, {int(k)}, {TOP_K_ITEMS_TRACKED})").alias("top"))
    return (
        top.select(F.explode("top").alias("t"))
        .select(F.col("t.item").cast("bigint").alias("item_id"), F.col("t.count").cast("bigint").alias("count"))
        .orderBy(F.desc("count"), F.asc("item_id"))
    )


def approx_popular_items_job(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return approx_popular_items(tables.ratings(spark, tables_dir), k)


# ---------------------------------------------------------------- straight from text lines

def text_rating_histogram(lines: DataFrame) -> DataFrame:
    """How many lines (``value``) have each text as their third field, in the order of the text; white space
    separates fields. Nothing is converted, and lines with fewer fields count nowhere."""
    stars = whitespace_field(lines, 2, "rating").where(F.col("rating").isNotNull())
    return stars.groupBy("rating").agg(F.count(F.lit(1)).alias("count")).orderBy("rating")


def text_rating_histogram_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The histogram of the delivered files that separate fields by white space (``.data``)."""
    lines = tables.load_table(spark, tables_dir, "rating_deliveries").where(F.col("file_name").endswith(".data"))
    return text_rating_histogram(lines.select(F.col("line").alias("value")))
