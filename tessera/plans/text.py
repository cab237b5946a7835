"""Word statistics over the lines of a book.

Words are the lower-cased text (Unicode full mapping, final sigma included) cut at every run of
characters that are not letters, numbers or '_'. Counting is a grouped count with map-side
combining, so frequent words never pile up in one task. The display form of a word deletes its
non-ASCII characters after counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.text import strip_non_ascii, words
from tessera.operators.ranking import top_k, top_k_per_group
from tessera.session import checkpoint_root
from tessera.sources import tables

# Heavy-hitter sketch size: counts are off by at most about 3.5 / 16384 of all occurrences.
TOP_K_ITEMS_TRACKED = 10_000
# HyperLogLog register count 2^18: relative standard error about 0.2 %.
DISTINCT_LG_K = 18


def tokens(lines: DataFrame, text_col: str = "text") -> DataFrame:
    """One row ``word`` per word occurrence."""
    return lines.select(F.explode(words(F.col(text_col))).alias("word"))


def word_frequencies(lines: DataFrame, text_col: str = "text") -> DataFrame:
    return tokens(lines, text_col).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_counts(lines: DataFrame, text_col: str = "text") -> DataFrame:
    """``(word, display, count)`` rarest first; words whose ASCII display is empty are dropped."""
    return (
        word_frequencies(lines, text_col)
        .withColumn("display", strip_non_ascii(F.col("word")))
        .where(F.col("display") != "")
        .select("word", "display", "count")
        .orderBy("count", "word")
    )


def word_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return word_counts(tables.book_lines(spark, tables_dir))


def top_words(lines: DataFrame, k: int = 20, text_col: str = "text") -> DataFrame:
    """The ``k`` most frequent words, ties to the smaller word in code-point order."""
    return top_k(word_frequencies(lines, text_col), [F.desc("count"), F.asc("word")], k)


def top_words_job(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    return top_words(tables.book_lines(spark, tables_dir), k)


def approx_top_words(lines: DataFrame, k: int = 20, text_col: str = "text") -> DataFrame:
    """Heavy-hitter words from a mergeable frequent-items sketch, with estimated counts."""
    top = tokens(lines, text_col).agg(
        F.expr(f"approx_top_k(word, {int(k)}, {TOP_K_ITEMS_TRACKED})").alias("top")
    )
    return top.select(F.explode("top").alias("t")).select(
        F.col("t.item").alias("word"), F.col("t.count").cast("bigint").alias("count")
    )


def approx_top_words_job(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    return approx_top_words(tables.book_lines(spark, tables_dir), k)


def approx_distinct_words(lines: DataFrame, text_col: str = "text") -> DataFrame:
    """Exact number of word occurrences and a HyperLogLog estimate of the vocabulary size."""
    return tokens(lines, text_col).agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.hll_sketch_estimate(F.hll_sketch_agg("word", DISTINCT_LG_K)).alias("distinct_words"),
    )


def approx_distinct_words_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_words(tables.book_lines(spark, tables_dir))


# ---------------------------------------------------------------- chapters

CHAPTER_HEADING = r"(?U)^\s*CHAPTER [0-9]+\s*$"


def with_chapter(lines: DataFrame, text_col: str = "text") -> DataFrame:
    """Adds ``chapter``: the ``line_no`` of the heading that a line stands under, or of the book's first
    line before any heading.

    Lines are sorted in parallel; each partition of the sort finds its own headings, and the last heading
    of each one is handed on through a table of one row for each partition."""
    checkpoint_root(lines.sparkSession)
    heading = F.when(F.col(text_col).rlike(CHAPTER_HEADING), F.col("line_no"))
    placed = lines.withColumn("__heading", heading).orderBy("line_no").withColumn("__part", F.spark_partition_id())
    placed = placed.checkpoint(eager=True)
    parts = placed.groupBy("__part").agg(F.max("__heading").alias("last"), F.min("line_no").alias("first"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, 0)
    handed = parts.select("__part", F.coalesce(F.max("last").over(before), F.min("first").over(upto)).alias("__handed"))
    inside = Window.partitionBy("__part").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    chapter = F.coalesce(F.max("__heading").over(inside), F.col("__handed"))
    return placed.join(handed, "__part").withColumn("chapter", chapter).drop("__heading", "__part", "__handed")


def chapter_keywords(lines: DataFrame, k: int = 10, text_col: str = "text") -> DataFrame:
    """The ``k`` words that most set each chapter apart: its count of the word times the logarithm of
    all chapters over those that hold the word. Words that stand in every chapter never count."""
    placed = with_chapter(lines, text_col)
    chapters = float(placed.agg(F.countDistinct("chapter")).first()[0])
    found = placed.select("chapter", F.explode(words(F.col(text_col))).alias("word"))
    counts = found.groupBy("chapter", "word").agg(F.count(F.lit(1)).alias("count"))
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    score = F.round(F.col("count") * F.log(F.lit(chapters) / F.col("df")), 6)
    scored = counts.join(spread, "word").withColumn("score", score).where("score > 0")
    best = top_k_per_group(scored, ["chapter"], [F.desc("score"), F.asc("word")], k)
    return best.select("chapter", "rank", "word", "count", "score")


def chapter_keywords_job(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return chapter_keywords(tables.book_lines(spark, tables_dir), k)
