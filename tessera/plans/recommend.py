"""Item-to-item cosine similarity and the neighbour and recommendation queries built on it.

The score of items a < b is sum(x*y) / (sqrt(sum x^2) * sqrt(sum y^2)) over the co-ratings of
users who rated both (norms over co-ratings only, no centring), 0.0 when the denominator is 0;
``num_pairs`` is the number of co-ratings. Repeated rows of a user and item multiply.

Queries about one item or one user never build the full pair table: they join only the rows of
the users who rated the anchor items, which Catalyst can prune at the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.similarity import safe_cosine
from tessera.operators.pairs import anchored_corating_sums, corating_sums, rating_cells
from tessera.operators.ranking import top_k, top_k_per_group
from tessera.session import path_exists, scratch_path
from tessera.sources import tables
from tessera.sources.text import read_ascii_titles, read_delimited, read_pair_text, write_pair_text, write_table


DEFAULT_BLOCK_ROWS = 4096
# Default anchors of the one-item and one-user queries when none is given.
DEFAULT_ITEM = 1
DEFAULT_USER = 1
# Pairs are scored from single items only up to this share of the catalogue; a pair of two of them is formed twice.
MOST_ANCHORS = 0.25


def rows_of_raters(ratings: DataFrame, anchor_rows: DataFrame) -> DataFrame:
    """The rating rows of every user with a non-null rating in ``anchor_rows`` (the rows of the
    anchor items): the only rows that can form a co-rating with those items."""
    raters = anchor_rows.where(F.col("rating").isNotNull()).select("user_id").distinct()
    # Adaptive execution turns this into a broadcast join when the measured rater set is small.
    return ratings.join(raters, "user_id", "left_semi")


def _score(xy: str, xx: str, yy: str) -> Column:
    return safe_cosine(F.col(xy).cast("double"), F.col(xx).cast("double"), F.col(yy).cast("double"))


def item_similarities(
    ratings: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS, value_type: str = "bigint", names: DataFrame | None = None
) -> DataFrame:
    """``(item1, item2, score, num_pairs)`` for every co-rated pair ``item1 < item2``, and ``name1`` and ``name2``
    from ``names`` (``item, name``) if given."""
    # Dealt by user once, ratings need no other shuffle until their cells are copied.
    sums = corating_sums(rating_cells(ratings.repartition("user_id"), value_type=value_type), block_rows, names)
    named = [] if names is None else ["name1", "name2"]
    return sums.select("item1", "item2", _score("sum_xy", "sum_xx", "sum_yy").alias("score"), "num_pairs", *named)


ITEM_SIMILARITIES_SQL = """
WITH r AS (SELECT user_id, item_id, CAST(rating AS BIGINT) AS x FROM ratings WHERE rating IS NOT NULL)
SELECT a.item_id AS item1, b.item_id AS item2,
       CASE WHEN sqrt(sum(a.x * a.x)) * sqrt(sum(b.x * b.x)) = 0 THEN 0.0
            ELSE sum(a.x * b.x) / (sqrt(sum(a.x * a.x)) * sqrt(sum(b.x * b.x))) END AS score,
       count(*) AS num_pairs
FROM r a JOIN r b ON a.user_id = b.user_id AND a.item_id < b.item_id
GROUP BY a.item_id, b.item_id
"""


def item_similarities_job(spark: SparkSession, tables_dir: str, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    return item_similarities(tables.ratings(spark, tables_dir), block_rows)


def item_similarities_titled(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Every scored pair with both catalogue titles (null when absent); no pair is dropped."""
    titles = movies.select(F.col("item_id").alias("item"), F.col("title").alias("name"))
    sims = item_similarities(ratings, names=titles).withColumnsRenamed({"name1": "title1", "name2": "title2"})
    return sims.select("item1", "title1", "item2", "title2", "score", "num_pairs")


ITEM_SIMILARITIES_TITLED_SQL = f"""
WITH s AS ({ITEM_SIMILARITIES_SQL})
SELECT s.item1, m1.title AS title1, s.item2, m2.title AS title2, s.score, s.num_pairs
FROM s LEFT JOIN movies m1 ON m1.item_id = s.item1 LEFT JOIN movies m2 ON m2.item_id = s.item2
"""


def item_similarities_titled_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return item_similarities_titled(tables.ratings(spark, tables_dir), tables.movies(spark, tables_dir))


# ---------------------------------------------------------------- neighbours of one item



def neighbour_order() -> list[Column]:
    """Score, then support, both descending; then the smaller neighbour id."""
    return [F.desc("score"), F.desc("num_pairs"), F.asc("item_id")]


def neighbours_from_pairs(
    sims: DataFrame, movies: DataFrame, item_id: int, min_score: float, min_pairs: int, k: int
) -> DataFrame:
    """Best ``k`` neighbours of ``item_id`` in a scored pair table, with titles."""
    me = F.lit(int(item_id))
    hits = sims.where(
        ((F.col("item1") == me) | (F.col("item2") == me))
        & (F.col("score") > F.lit(float(min_score)))
        & (F.col("num_pairs") > F.lit(int(min_pairs)))
    ).select(
        F.when(F.col("item1") == me, F.col("item2")).otherwise(F.col("item1")).alias("item_id"),
        "score",
        "num_pairs",
    )
    best = top_k(hits, neighbour_order(), k)
    return best.join(movies.select("item_id", "title"), "item_id", "left").select(
        "item_id", "title", "score", "num_pairs"
    ).orderBy(*neighbour_order())


def similar_items(
    ratings: DataFrame,
    movies: DataFrame,
    item_id: int,
    min_score: float = 0.97,
    min_pairs: int = 50,
    k: int = 10,
) -> DataFrame:
    """Best ``k`` neighbours of ``item_id`` whose score and support both exceed the thresholds.

    Only the co-ratings of users who rated ``item_id`` are formed."""
    spark = ratings.sparkSession
    anchor = F.broadcast(spark.createDataFrame([(int(item_id),)], "item bigint"))
    # The item filter reaches the Parquet scan; only those raters' rows are aggregated.
    relevant = rows_of_raters(ratings, ratings.where(F.col("item_id") == F.lit(int(item_id))))
    sums = anchored_corating_sums(rating_cells(relevant), anchor)
    hits = sums.select(
        F.col("other").alias("item_id"),
        _score("sum_xy", "sum_aa", "sum_oo").alias("score"),
        "num_pairs",
    ).where((F.col("score") > F.lit(float(min_score))) & (F.col("num_pairs") > F.lit(int(min_pairs))))
    best = top_k(hits, neighbour_order(), k)
    return best.join(movies.select("item_id", "title"), "item_id", "left").select(
        "item_id", "title", "score", "num_pairs"
    ).orderBy(*neighbour_order())


def similar_items_sql(item_id: int, min_score: float = 0.97, min_pairs: int = 50, k: int = 10) -> str:
    """Reference SQL for ``similar_items`` with the given arguments."""
    return f"""
WITH s AS ({ITEM_SIMILARITIES_SQL}),
n AS (SELECT CASE WHEN item1 = {int(item_id)} THEN item2 ELSE item1 END AS item_id, score, num_pairs
      FROM s WHERE (item1 = {int(item_id)} OR item2 = {int(item_id)})
        AND score > {float(min_score)} AND num_pairs > {int(min_pairs)}
      ORDER BY score DESC, num_pairs DESC, item_id LIMIT {int(k)})
SELECT n.item_id, m.title, n.score, n.num_pairs FROM n LEFT JOIN movies m USING (item_id)
ORDER BY n.score DESC, n.num_pairs DESC, n.item_id
"""


def similar_items_job(
    spark: SparkSession,
    tables_dir: str,
    item_id: int = DEFAULT_ITEM,
    min_score: float = 0.97,
    min_pairs: int = 50,
    k: int = 10,
) -> DataFrame:
    return similar_items(
        tables.ratings(spark, tables_dir), tables.movies(spark, tables_dir), item_id, min_score, min_pairs, k
    )


def both_ways(sims: DataFrame) -> DataFrame:
    """Scored pairs under each of their items: ``(item_id, neighbor_id, score, num_pairs)``."""
    # Listed twice from one row: a union would form all pairs twice.
    ends = [F.struct(F.col(a).alias("item_id"), F.col(b).alias("neighbor_id")) for a, b in (("item1", "item2"), ("item2", "item1"))]
    return sims.select(F.inline(F.array(*ends)), "score", "num_pairs")


def best_neighbours(pairs: DataFrame, min_score: float, min_pairs: int, k: int) -> DataFrame:
    """The best ``k`` neighbours of each item above both thresholds, ranked 1..k."""
    strong = pairs.where((F.col("score") > F.lit(float(min_score))) & (F.col("num_pairs") > F.lit(int(min_pairs))))
    ranked = top_k_per_group(strong, ["item_id"], [F.desc("score"), F.desc("num_pairs"), F.asc("neighbor_id")], k)
    return ranked.select("item_id", F.col("rank").cast("int").alias("rank"), "neighbor_id", "score", "num_pairs")


def similar_items_all(ratings: DataFrame, min_score: float = 0.97, min_pairs: int = 50, k: int = 10) -> DataFrame:
    """For every item, its best ``k`` neighbours above both thresholds, ranked 1..k."""
    sims = item_similarities(ratings).where(
        (F.col("score") > F.lit(float(min_score))) & (F.col("num_pairs") > F.lit(int(min_pairs)))
    )
    return best_neighbours(both_ways(sims), min_score, min_pairs, k)


SIMILAR_ITEMS_ALL_SQL = f"""
WITH s AS ({ITEM_SIMILARITIES_SQL}),
f AS (SELECT * FROM s WHERE score > 0.97 AND num_pairs > 50),
b AS (SELECT item1 AS item_id, item2 AS neighbor_id, score, num_pairs FROM f
      UNION ALL SELECT item2, item1, score, num_pairs FROM f),
r AS (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, num_pairs DESC, neighbor_id) AS rank FROM b)
SELECT item_id, CAST(rank AS INTEGER) AS rank, neighbor_id, score, num_pairs FROM r WHERE rank <= 10
"""


def similar_items_all_job(
    spark: SparkSession, tables_dir: str, min_score: float = 0.97, min_pairs: int = 50, k: int = 10
) -> DataFrame:
    return similar_items_all(tables.ratings(spark, tables_dir), min_score, min_pairs, k)


def similar_items_by_title(
    ratings: DataFrame, movies: DataFrame, text: str, min_score: float = 0.97, min_pairs: int = 50, k: int = 10
) -> DataFrame:
    """Best neighbours of every film whose title contains ``text``, whatever its case.

    All matching films are listed, also when several share a title; one without neighbours has a single
    row with rank 0. Only pairs with those films are scored, unless they make up much of the catalogue."""
    wanted = F.lower(F.lit(text.strip()))
    films = movies.where(F.contains(F.lower("title"), wanted)).select("item_id", "title")
    names = movies.select(F.col("item_id").alias("neighbor_id"), F.col("title").alias("neighbor_title"))
    if films.count() > MOST_ANCHORS * movies.count():
        best = similar_items_all(ratings, min_score, min_pairs, k)
    else:
        relevant = rows_of_raters(ratings, ratings.join(films, "item_id", "left_semi"))
        sums = anchored_corating_sums(rating_cells(relevant), films.select(F.col("item_id").alias("item")))
        score = _score("sum_xy", "sum_aa", "sum_oo").alias("score")
        pairs = sums.select(F.col("anchor").alias("item_id"), F.col("other").alias("neighbor_id"), score, "num_pairs")
        best = best_neighbours(pairs, min_score, min_pairs, k)
    best = best.join(names, "neighbor_id", "left")
    return films.join(best, "item_id", "left").select(
        "item_id", "title", F.coalesce("rank", F.lit(0)).alias("rank"), "neighbor_id", "neighbor_title", "score", "num_pairs"
    )


def similar_items_by_title_job(
    spark: SparkSession, tables_dir: str, text: str = "the", min_score: float = 0.97, min_pairs: int = 50, k: int = 10
) -> DataFrame:
    return similar_items_by_title(
        tables.ratings(spark, tables_dir), tables.movies(spark, tables_dir), text, min_score, min_pairs, k
    )


# ---------------------------------------------------------------- pruned search for strong pairs

def strong_pairs(ratings: DataFrame, min_score: float = 0.97, min_pairs: int = 50) -> DataFrame:
    """Pairs with score > ``min_score`` and num_pairs > ``min_pairs``, with exact scores, found
    without scoring pairs that cannot reach the support threshold.

    An item a can only reach num_pairs > ``min_pairs`` with some b if
    sum over users u of c(u, a) * max_item c(u, item) exceeds ``min_pairs`` (c counts a user's
    rows of an item), so items below that bound are removed before any pair is formed."""
    # Dealt by user once, ratings need no other shuffle for the users' maxima.
    cells = rating_cells(ratings.repartition("user_id"))
    user_max = cells.groupBy("user").agg(F.max("c").alias("max_c"))
    bound = (
        cells.join(user_max, "user")
        .groupBy("item")
        .agg(F.sum(F.col("c") * F.col("max_c")).alias("bound"))
        .where(F.col("bound") > F.lit(int(min_pairs)))
        .select("item")
    )
    kept = cells.join(bound, "item", "left_semi")
    sums = corating_sums(kept)
    return sums.select(
        "item1", "item2", _score("sum_xy", "sum_xx", "sum_yy").alias("score"), "num_pairs"
    ).where((F.col("score") > F.lit(float(min_score))) & (F.col("num_pairs") > F.lit(int(min_pairs))))


STRONG_PAIRS_SQL = f"SELECT * FROM ({ITEM_SIMILARITIES_SQL}) WHERE score > 0.97 AND num_pairs > 50"


def strong_pairs_job(
    spark: SparkSession, tables_dir: str, min_score: float = 0.97, min_pairs: int = 50
) -> DataFrame:
    return strong_pairs(tables.ratings(spark, tables_dir), min_score, min_pairs)


# ---------------------------------------------------------------- export for later lookups

def export_similarities(
    spark: SparkSession,
    ratings: DataFrame,
    output_path: str,
    item_id: int | None = None,
    movies: DataFrame | None = None,
    text: bool = False,
) -> tuple[DataFrame, DataFrame | None]:
    """Scores every co-rated pair and saves them at ``output_path`` as Parquet (or, with ``text``,
    as ``((item1, item2), (score, num_pairs))`` lines); fails before any
    work when the location exists. Returns the saved table read back and, when ``item_id`` is
    given, that item's best neighbours looked up in the saved table with the default thresholds."""
    if path_exists(spark, output_path):
        raise FileExistsError(f"output location already exists: {output_path}")
    if text:
        write_pair_text(item_similarities(ratings), output_path)
        saved = read_pair_text(spark, output_path)
    else:
        # In this order Parquet needs about a third less disk.
        write_table(item_similarities(ratings).sortWithinPartitions("item1", "item2"), output_path)
        saved = spark.read.parquet(output_path)
    report = None
    if item_id is not None:
        if movies is None:
            raise ValueError("movies are needed to title the neighbour report")
        report = neighbours_from_pairs(saved, movies, item_id, 0.97, 50, 10)
    return saved, report


def similarity_table_export_job(
    spark: SparkSession,
    tables_dir: str,
    output_path: str | None = None,
    item_id: int | None = None,
    report_path: str | None = None,
) -> DataFrame:
    """Saves every scored pair at ``output_path`` and returns the saved table. With ``item_id``, the
    item's ten best neighbours (default thresholds) are written to ``report_path`` (by default the
    output location with ``-neighbours`` appended)."""
    output_path = output_path or scratch_path(spark, "item-similarities")
    saved, report = export_similarities(
        spark, tables.ratings(spark, tables_dir), output_path, item_id, tables.movies(spark, tables_dir)
    )
    if report is not None:
        write_table(report, report_path or f"{output_path.rstrip('/')}-neighbours")
    return saved


# ---------------------------------------------------------------- recommendations for one user

def recommend_for_user(
    ratings: DataFrame,
    movies: DataFrame,
    user_id: int,
    min_score: float = 0.5,
    min_pairs: int = 5,
    k: int = 10,
) -> DataFrame:
    """Unrated items for ``user_id``, predicted as the similarity-weighted mean of the user's
    ratings of similar items (score > ``min_score``, num_pairs > ``min_pairs``)."""
    mine = ratings.where(F.col("user_id") == F.lit(int(user_id)))
    rated = mine.where(F.col("rating").isNotNull()).select(
        F.col("item_id").alias("anchor"), F.col("rating").cast("double").alias("r")
    )
    # One user's items: adaptive execution broadcasts them once their measured size is small.
    seen = mine.select(F.col("item_id").alias("item")).distinct()
    anchors = rated.select(F.col("anchor").alias("item")).distinct()
    anchor_rows = ratings.join(anchors.select(F.col("item").alias("item_id")), "item_id", "left_semi")
    sums = anchored_corating_sums(rating_cells(rows_of_raters(ratings, anchor_rows)), anchors, exclude=seen)
    sims = sums.select(
        "anchor", "other", _score("sum_xy", "sum_aa", "sum_oo").alias("score"), "num_pairs"
    ).where((F.col("score") > F.lit(float(min_score))) & (F.col("num_pairs") > F.lit(int(min_pairs))))
    preds = (
        sims.join(rated, "anchor")
        .groupBy(F.col("other").alias("item_id"))
        .agg(
            # Equal ratings predict exactly themselves, so that support and id decide between items.
            F.when(F.min("r") == F.max("r"), F.min("r"))
            .otherwise(F.sum(F.col("score") * F.col("r")) / F.sum("score"))
            .alias("predicted"),
            F.count(F.lit(1)).alias("support"),
        )
    )
    order = [F.desc("predicted"), F.desc("support"), F.asc("item_id")]
    best = top_k(preds, order, k)
    return best.join(movies.select("item_id", "title"), "item_id", "left").select(
        "item_id", "title", "predicted", "support"
    ).orderBy(*order)


def recommend_for_user_sql(user_id: int, min_score: float = 0.5, min_pairs: int = 5, k: int = 10) -> str:
    """Reference SQL for ``recommend_for_user`` with the given arguments."""
    return f"""
WITH s AS ({ITEM_SIMILARITIES_SQL}),
f AS (SELECT * FROM s WHERE score > {float(min_score)} AND num_pairs > {int(min_pairs)}),
b AS (SELECT item1 AS j, item2 AS i, score FROM f UNION ALL SELECT item2, item1, score FROM f),
mine AS (SELECT item_id, rating FROM ratings WHERE user_id = {int(user_id)}),
p AS (SELECT b.i AS item_id, sum(b.score * m.rating) / sum(b.score) AS predicted, count(*) AS support
      FROM b JOIN mine m ON m.item_id = b.j AND m.rating IS NOT NULL
      WHERE b.i NOT IN (SELECT item_id FROM mine)
      GROUP BY b.i ORDER BY predicted DESC, support DESC, item_id LIMIT {int(k)})
SELECT p.item_id, mv.title, p.predicted, p.support FROM p LEFT JOIN movies mv USING (item_id)
ORDER BY p.predicted DESC, p.support DESC, p.item_id
"""


def recommend_for_user_job(
    spark: SparkSession,
    tables_dir: str,
    user_id: int = DEFAULT_USER,
    min_score: float = 0.5,
    min_pairs: int = 5,
    k: int = 10,
) -> DataFrame:
    return recommend_for_user(
        tables.ratings(spark, tables_dir), tables.movies(spark, tables_dir), user_id, min_score, min_pairs, k
    )


# ---------------------------------------------------------------- text inputs

# Columns of a '::'-separated ratings file: user, item, rating (fractional allowed), then ignored fields.
COLON_RATINGS_SCHEMA = "user_id bigint, item_id bigint, rating double"


def similar_items_from_text(
    spark: SparkSession,
    ratings_path: str,
    titles_path: str,
    item_id: int,
    output_path: str | None = None,
    min_score: float = 0.97,
    min_pairs: int = 50,
    k: int = 10,
) -> DataFrame:
    """The whole-cluster workflow over ``::``-separated text: reads ratings with a declared schema
    (ratings may be fractional; they are used as given), scores every co-rated pair, saves them to
    ``output_path`` when one is given, and returns the best neighbours of ``item_id`` with titles
    whose non-ASCII characters are deleted."""
    ratings = read_delimited(spark, ratings_path, COLON_RATINGS_SCHEMA, "::")
    titles = read_ascii_titles(spark, titles_path)
    rows = ratings.select("user_id", "item_id", F.col("rating").alias("x"))
    cells = rows.where(F.col("x").isNotNull()).groupBy(
        F.col("user_id").alias("user"), F.col("item_id").alias("item")
    ).agg(F.count(F.lit(1)).alias("c"), F.sum("x").alias("s"), F.sum(F.col("x") * F.col("x")).alias("q"))
    sums = corating_sums(cells)
    sims = sums.select("item1", "item2", _score("sum_xy", "sum_xx", "sum_yy").alias("score"), "num_pairs")
    if output_path:
        if path_exists(spark, output_path):
            raise FileExistsError(f"output location already exists: {output_path}")
        write_table(sims, output_path)
        sims = spark.read.parquet(output_path)
    return neighbours_from_pairs(sims, titles, item_id, min_score, min_pairs, k)
