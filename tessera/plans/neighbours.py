"""Neighbours looked up in saved similarities, without scoring pairs again.

Saved pairs stand under both of their films and are sorted by film over the files, so the statistics
that Parquet keeps of each file let a lookup skip all files but the one or two that hold its film.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.ranking import top_k_per_group
from tessera.plans.recommend import best_neighbours, both_ways, item_similarities
from tessera.session import path_exists, scratch_path
from tessera.sources import tables
from tessera.sources.text import parse_positional, read_ascii_titles, read_lines, write_lines, write_table, written_out
from tessera.streaming.deliveries import rating_delivery_import_job

ROWS_PER_FILE = 4_000_000


def save_neighbours(sims: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Saves scored pairs as ``(item_id, neighbor_id, score, num_pairs)`` for lookups by film and returns them
    read back; fails when ``path`` exists."""
    spark = sims.sparkSession
    if path_exists(spark, path):
        raise FileExistsError(f"output location already exists: {path}")
    # Sorting over files reads its input twice. Pairs in order take less disk, here and when they are shuffled.
    sims = written_out(sims.sortWithinPartitions("item1", "item2"), "pairs")
    files = -(-2 * sims.count() // rows_per_file) or 1
    ordered = both_ways(sims).repartitionByRange(files, "item_id", "neighbor_id").sortWithinPartitions("item_id", F.desc("score"))
    write_table(ordered, path)
    return spark.read.parquet(path)


def because_you_rated(
    saved: DataFrame, ratings: DataFrame, delivered: DataFrame, movies: DataFrame,
    min_score: float = 0.97, min_pairs: int = 50, k: int = 10,
) -> DataFrame:
    """For every rater in ``delivered``, the best ``k`` neighbours of the film they liked last (four or five
    stars) that they haven't rated yet."""
    latest = F.struct(F.col("ts").isNotNull(), F.coalesce("ts", F.lit(0)), "line_id", "item_id")
    liked = delivered.where("rating BETWEEN 4 AND 5").groupBy("user_id").agg(F.max(latest)["item_id"].alias("liked_item_id"))
    strong = saved.where((F.col("score") > F.lit(float(min_score))) & (F.col("num_pairs") > F.lit(int(min_pairs))))
    found = liked.join(strong.withColumnRenamed("item_id", "liked_item_id"), "liked_item_id")
    seen = ratings.select("user_id", F.col("item_id").alias("neighbor_id")).union(delivered.select("user_id", "item_id"))
    order = [F.desc("score"), F.desc("num_pairs"), F.asc("neighbor_id")]
    best = top_k_per_group(found.join(seen, ["user_id", "neighbor_id"], "left_anti"), ["user_id"], order, k)
    titles = movies.select(F.col("item_id").alias("neighbor_id"), "title")
    liked_titles = movies.select(F.col("item_id").alias("liked_item_id"), F.col("title").alias("liked_title"))
    return best.join(titles, "neighbor_id", "left").join(liked_titles, "liked_item_id", "left").select(
        "user_id", F.col("rank").cast("int").alias("rank"), "liked_item_id", "liked_title",
        F.col("neighbor_id").alias("item_id"), "title", "score", "num_pairs",
    )


def because_you_rated_job(
    spark: SparkSession, tables_dir: str, saved_path: str | None = None, min_score: float = 0.97, min_pairs: int = 50, k: int = 10
) -> DataFrame:
    """Suggestions for the raters in the delivered files. Similarities are looked up at ``saved_path``, and saved
    there first when nothing is."""
    ratings, saved_path = tables.ratings(spark, tables_dir), saved_path or scratch_path(spark, "neighbours")
    if not path_exists(spark, saved_path):
        save_neighbours(item_similarities(ratings), saved_path)
    delivered = rating_delivery_import_job(spark, tables_dir)
    return because_you_rated(spark.read.parquet(saved_path), ratings, delivered, tables.movies(spark, tables_dir), min_score, min_pairs, k)


def titled_neighbours_from_text(
    spark: SparkSession, ratings_path: str, titles_path: str, saved_path: str, aside_path: str,
    item_id: int | None = None, min_score: float = 0.97, min_pairs: int = 50, k: int = 10,
) -> DataFrame:
    """From ``::``-separated ratings and titles to the best neighbours of every film, or of ``item_id``, with titles
    in ASCII.

    Every scored pair is saved at ``saved_path``. Lines without a whole user and film number and a number of stars
    take no part; their text is written to ``aside_path``."""
    fields = {0: ("user_id", "bigint"), 1: ("item_id", "bigint"), 2: ("rating", "double")}
    lines = parse_positional(read_lines(spark, ratings_path), fields, "::")
    write_lines(lines.where("NOT ok").select("value"), aside_path)
    saved = save_neighbours(item_similarities(lines.where("ok"), value_type="double"), saved_path)
    best = best_neighbours(saved if item_id is None else saved.where(F.col("item_id") == F.lit(int(item_id))), min_score, min_pairs, k)
    titles = read_ascii_titles(spark, titles_path)
    other = titles.select(F.col("item_id").alias("neighbor_id"), F.col("title").alias("neighbor_title"))
    return best.join(titles, "item_id", "left").join(other, "neighbor_id", "left").select(
        "item_id", "title", "rank", "neighbor_id", "neighbor_title", "score", "num_pairs"
    )
