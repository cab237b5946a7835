"""Streaming jobs. Each ``start_*`` function starts a query on a folder of arriving Parquet files
and returns it; each ``*_table`` function reads the current result; each ``*_job`` runs a query
over the files present now (``availableNow``) and returns the result.

Restarting a query with the same checkpoint folder resumes after the last committed batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tessera.functions.text import strip_non_ascii, words
from tessera.functions.units import fixed_label, tenths_c_to_f
from tessera.operators.ranking import top_k
from tessera.plans.graph import parse_adjacency
from tessera.plans.ratings import classify_ratings
from tessera.session import is_folder, scratch_path
from tessera.sources import tables
from tessera.sources.tables import RATINGS_SCHEMA
from tessera.streaming.changelog import compact, current_rows, epoch_writer, read_changelog, split_epoch_writer

READINGS_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in ("station_id", "obs_date", "element")]
    + [T.StructField("value", T.IntegerType())]
    + [T.StructField(c, T.StringType()) for c in ("m_flag", "q_flag", "s_flag", "obs_time")]
)
LINES_SCHEMA = T.StructType([T.StructField("line_no", T.LongType()), T.StructField("line", T.StringType())])
BOOK_SCHEMA = T.StructType([T.StructField("line_no", T.LongType()), T.StructField("text", T.StringType())])


def table_files(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str]:
    """Folder and file pattern to stream a table from, be it one file or a folder of part files."""
    path = tables.table_path(tables_dir, name)
    return (path, "*.parquet") if is_folder(spark, path) else (tables_dir, f"{name}.parquet")


def read_stream(
    spark: SparkSession, source_dir: str, schema: T.StructType, pattern: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Parquet files named like ``pattern`` in ``source_dir`` as an unbounded table."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def start_query(stream: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str, mode: str,
           available_now: bool, name: str) -> StreamingQuery:
    writer = stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(sink)
    writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()


class _Paths:
    def __init__(self, spark: SparkSession, label: str, output: str | None, checkpoint: str | None):
        self.output = output or scratch_path(spark, f"{label}-out")
        self.checkpoint = checkpoint or scratch_path(spark, f"{label}-state")


# ---------------------------------------------------------------- rating histogram

HISTOGRAM_SCHEMA = T.StructType([T.StructField("rating", T.IntegerType()), T.StructField("count", T.LongType())])


def start_rating_histogram(spark: SparkSession, source_dir: str, output: str, checkpoint: str,
                           pattern: str = "*.parquet", available_now: bool = True,
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Running count of rating lines per rating value."""
    s = read_stream(spark, source_dir, RATINGS_SCHEMA, pattern, max_files_per_trigger)
    agg = s.groupBy("rating").agg(F.count(F.lit(1)).alias("count"))
    return start_query(agg, epoch_writer(output), checkpoint, "update", available_now, "rating_histogram")


def rating_histogram_table(spark: SparkSession, output: str) -> DataFrame:
    return current_rows(spark, output, HISTOGRAM_SCHEMA, ["rating"]).orderBy(F.col("rating").asc_nulls_last())


def streaming_rating_histogram_job(spark: SparkSession, tables_dir: str, output: str | None = None,
                                   checkpoint: str | None = None) -> DataFrame:
    p = _Paths(spark, "rating-histogram", output, checkpoint)
    source, pattern = table_files(spark, tables_dir, "ratings")
    _run(start_rating_histogram(spark, source, p.output, p.checkpoint, pattern))
    return rating_histogram_table(spark, p.output)


# ---------------------------------------------------------------- popular items

ITEM_COUNT_SCHEMA = T.StructType([T.StructField("item_id", T.LongType()), T.StructField("count", T.LongType())])


def start_item_counts(spark: SparkSession, source_dir: str, output: str, checkpoint: str,
        pattern: str = "*.parquet", available_now: bool = True,
        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Running count of rating lines for every item (all items, not only the leaders)."""
    s = read_stream(spark, source_dir, RATINGS_SCHEMA, pattern, max_files_per_trigger)
    agg = s.groupBy("item_id").agg(F.count(F.lit(1)).alias("count"))
    return start_query(agg, epoch_writer(output), checkpoint, "update", available_now, "item_counts")


def popular_items_table(spark: SparkSession, output: str, k: int = 10) -> DataFrame:
    counts = current_rows(spark, output, ITEM_COUNT_SCHEMA, ["item_id"])
    return top_k(counts, [F.desc("count"), F.asc("item_id")], k)


def streaming_popular_items_job(spark: SparkSession, tables_dir: str, output: str | None = None,
                                checkpoint: str | None = None) -> DataFrame:
    p = _Paths(spark, "item-counts", output, checkpoint)
    source, pattern = table_files(spark, tables_dir, "ratings")
    _run(start_item_counts(spark, source, p.output, p.checkpoint, pattern))
    return popular_items_table(spark, p.output)


# ---------------------------------------------------------------- word counts

WORD_COUNT_SCHEMA = T.StructType([T.StructField("word", T.StringType()), T.StructField("count", T.LongType())])


def start_word_counts(spark: SparkSession, source_dir: str, output: str, checkpoint: str,
        pattern: str = "*.parquet", available_now: bool = True,
        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Running word frequencies of arriving book lines; words without any ASCII character can't be shown and
    aren't stored."""
    s = read_stream(spark, source_dir, BOOK_SCHEMA, pattern, max_files_per_trigger)
    found = s.select(F.explode(words(F.col("text"))).alias("word")).where(strip_non_ascii(F.col("word")) != "")
    agg = found.groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    return start_query(agg, epoch_writer(output), checkpoint, "update", available_now, "word_counts")


def word_counts_table(spark: SparkSession, output: str) -> DataFrame:
    counts = current_rows(spark, output, WORD_COUNT_SCHEMA, ["word"])
    return (
        counts.withColumn("display", strip_non_ascii(F.col("word")))
        .select("word", "display", "count")
        .orderBy("count", "word")
    )


def streaming_word_counts_job(spark: SparkSession, tables_dir: str, output: str | None = None,
                              checkpoint: str | None = None) -> DataFrame:
    p = _Paths(spark, "word-counts", output, checkpoint)
    source, pattern = table_files(spark, tables_dir, "book_lines")
    _run(start_word_counts(spark, source, p.output, p.checkpoint, pattern))
    return word_counts_table(spark, p.output)


# ---------------------------------------------------------------- minimum temperature

MIN_F_SCHEMA = T.StructType([T.StructField("station_id", T.StringType()), T.StructField("min_f", T.DoubleType())])


def start_min_temperature(spark: SparkSession, source_dir: str, output: str, checkpoint: str,
        pattern: str = "*.parquet", available_now: bool = True,
        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Running lowest TMIN reading (Fahrenheit) per station."""
    s = read_stream(spark, source_dir, READINGS_SCHEMA, pattern, max_files_per_trigger)
    agg = (
        s.where(F.col("element").contains("TMIN") & F.col("value").isNotNull())
        .groupBy("station_id")
        .agg(F.min(tenths_c_to_f(F.col("value"))).alias("min_f"))
    )
    return start_query(agg, epoch_writer(output), checkpoint, "update", available_now, "min_temperature")


def min_temperature_table(spark: SparkSession, output: str) -> DataFrame:
    rows = current_rows(spark, output, MIN_F_SCHEMA, ["station_id"])
    return rows.select("station_id", "min_f", fixed_label(F.col("min_f")).alias("label"))


def streaming_min_temperature_job(spark: SparkSession, tables_dir: str, output: str | None = None,
                                  checkpoint: str | None = None) -> DataFrame:
    p = _Paths(spark, "min-temperature", output, checkpoint)
    source, pattern = table_files(spark, tables_dir, "station_readings")
    _run(start_min_temperature(spark, source, p.output, p.checkpoint, pattern))
    return min_temperature_table(spark, p.output)


# ---------------------------------------------------------------- node degree

DEGREE_SCHEMA = T.StructType([T.StructField("node_id", T.LongType()), T.StructField("connections", T.LongType())])


def start_node_degree(spark: SparkSession, source_dir: str, output: str, checkpoint: str,
        pattern: str = "*.parquet", available_now: bool = True,
        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Running neighbour count of every head of a valid adjacency line; invalid lines are skipped."""
    s = read_stream(spark, source_dir, LINES_SCHEMA, pattern, max_files_per_trigger)
    agg = parse_adjacency(s).groupBy("node_id").agg(F.sum(F.size("neighbors").cast("bigint")).alias("connections"))
    return start_query(agg, epoch_writer(output), checkpoint, "update", available_now, "node_degree")


def node_degree_table(spark: SparkSession, output: str) -> DataFrame:
    return current_rows(spark, output, DEGREE_SCHEMA, ["node_id"])


def streaming_node_degree_job(spark: SparkSession, tables_dir: str, output: str | None = None,
                              checkpoint: str | None = None) -> DataFrame:
    p = _Paths(spark, "node-degree", output, checkpoint)
    source, pattern = table_files(spark, tables_dir, "cooccur_lines")
    _run(start_node_degree(spark, source, p.output, p.checkpoint, pattern))
    return node_degree_table(spark, p.output)


# ---------------------------------------------------------------- validated ingest

CLEAN_SCHEMA = T.StructType(list(RATINGS_SCHEMA.fields))
REJECT_SCHEMA = T.StructType(list(RATINGS_SCHEMA.fields) + [T.StructField("reason", T.StringType())])


def start_ratings_ingest(spark: SparkSession, source_dir: str, movies: DataFrame, clean_path: str,
                         quarantine_path: str, checkpoint: str, pattern: str = "*.parquet",
                         available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Validates arriving rating lines against a fixed catalogue; valid rows go to ``clean_path``,
    rejected rows with their reason to ``quarantine_path``, each batch exactly once."""
    s = read_stream(spark, source_dir, RATINGS_SCHEMA, pattern, max_files_per_trigger)
    checked = classify_ratings(s, movies).select(
        "seq", "user_id", "item_id", "rating", "ts", "reason", "status"
    )
    cols = [f.name for f in RATINGS_SCHEMA.fields]
    sink = split_epoch_writer({"ok": (clean_path, cols), "rejected": (quarantine_path, cols + ["reason"])}, "status")
    return start_query(checked, sink, checkpoint, "append", available_now, "ratings_ingest")


def ingest_status_table(spark: SparkSession, clean_path: str, quarantine_path: str) -> DataFrame:
    clean = current_rows(spark, clean_path, CLEAN_SCHEMA)
    rejected = current_rows(spark, quarantine_path, REJECT_SCHEMA)
    return clean.select("seq", F.lit("ok").alias("status"), F.lit(None).cast("string").alias("reason")).unionByName(
        rejected.select("seq", F.lit("rejected").alias("status"), "reason")
    )


def streaming_ratings_ingest_job(spark: SparkSession, tables_dir: str, clean_path: str | None = None,
                                 quarantine_path: str | None = None, checkpoint: str | None = None) -> DataFrame:
    clean_path = clean_path or scratch_path(spark, "ingest-clean")
    quarantine_path = quarantine_path or scratch_path(spark, "ingest-quarantine")
    checkpoint = checkpoint or scratch_path(spark, "ingest-state")
    movies = tables.movies(spark, tables_dir)
    source, pattern = table_files(spark, tables_dir, "ratings")
    _run(start_ratings_ingest(spark, source, movies, clean_path, quarantine_path, checkpoint, pattern))
    return ingest_status_table(spark, clean_path, quarantine_path)


# ---------------------------------------------------------------- latest rating upsert

LATEST_SCHEMA = T.StructType(
    [T.StructField(c, T.LongType()) for c in ("user_id", "item_id")]
    + [T.StructField("rating", T.IntegerType()), T.StructField("ts", T.LongType()),
       T.StructField("seq", T.LongType()), T.StructField("n_lines", T.LongType())]
)


def start_latest_rating(spark: SparkSession, source_dir: str, output: str, checkpoint: str,
        pattern: str = "*.parquet", available_now: bool = True,
        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keeps, per (user, item), the winning row (largest ts, null lowest, then larger seq) and the
    number of rows seen, whatever order rows arrive in; changed keys are upserted every batch."""
    s = read_stream(spark, source_dir, RATINGS_SCHEMA, pattern, max_files_per_trigger)
    winner = F.max(F.struct(
        F.col("ts").isNotNull().alias("has_ts"), F.coalesce(F.col("ts"), F.lit(0)).alias("ts_key"),
        F.col("seq").alias("seq"), F.col("rating").alias("rating"), F.col("ts").alias("ts"),
    ))
    agg = s.groupBy("user_id", "item_id").agg(winner.alias("w"), F.count(F.lit(1)).alias("n_lines")).select(
        "user_id", "item_id", F.col("w.rating").alias("rating"), F.col("w.ts").alias("ts"),
        F.col("w.seq").alias("seq"), "n_lines",
    )
    return start_query(agg, epoch_writer(output), checkpoint, "update", available_now, "latest_rating")


def latest_rating_table(spark: SparkSession, output: str) -> DataFrame:
    return current_rows(spark, output, LATEST_SCHEMA, ["user_id", "item_id"])


def streaming_latest_rating_upsert_job(spark: SparkSession, tables_dir: str, output: str | None = None,
                                       checkpoint: str | None = None) -> DataFrame:
    p = _Paths(spark, "latest-rating", output, checkpoint)
    source, pattern = table_files(spark, tables_dir, "ratings")
    _run(start_latest_rating(spark, source, p.output, p.checkpoint, pattern))
    return latest_rating_table(spark, p.output)


# ---------------------------------------------------------------- item counts per day, event time

DAY_COUNT_SCHEMA = T.StructType(
    [T.StructField("item_id", T.LongType()), T.StructField("day", T.DateType()), T.StructField("count", T.LongType())]
)
# Days that still take lines, with the newest event time counted in each row.
OPEN_DAY_SCHEMA = T.StructType([*DAY_COUNT_SCHEMA.fields, T.StructField("newest", T.LongType())])
OPEN_DAYS, CLOSED_DAYS = "open", "closed"


def _still_open(spark: SparkSession, output: str, upto: int | None = None) -> Column:
    """Whether ``day`` lies behind the last closed one."""
    closed = read_changelog(spark, f"{output}/{CLOSED_DAYS}", DAY_COUNT_SCHEMA, upto)
    last = closed.agg(F.max(F.unix_date("day"))).first()[0]
    return F.lit(True) if last is None else F.unix_date("day") > F.lit(last)


def _day_writer(output: str, delay_days: int) -> Callable[[DataFrame, int], None]:
    """Keeps running counts of the open days, and writes each day's final counts once, when the newest line of
    the batches before is ``delay_days`` past its end: from then on the query takes no more lines for it."""
    running, final = epoch_writer(f"{output}/{OPEN_DAYS}"), epoch_writer(f"{output}/{CLOSED_DAYS}")

    def write(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        running(batch, epoch_id)
        before = read_changelog(spark, f"{output}/{OPEN_DAYS}", OPEN_DAY_SCHEMA, epoch_id - 1)
        newest = before.agg(F.max("newest")).first()[0]
        rows = current_rows(spark, f"{output}/{OPEN_DAYS}", OPEN_DAY_SCHEMA, ["item_id", "day"], upto=epoch_id)
        over = (F.unix_date("day") + 1 + delay_days) * F.lit(86400).cast("bigint") <= F.lit(newest).cast("bigint")
        final(rows.where(over & _still_open(spark, output, epoch_id - 1)).drop("newest"), epoch_id)

    return write


def start_item_counts_by_day(spark: SparkSession, source_dir: str, output: str, checkpoint: str,
                             delay_days: int = 2, pattern: str = "*.parquet", available_now: bool = True,
                             max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Rating lines per item per UTC day of ``ts``. A day is closed and its counts are final once the delay
    has passed it; lines that arrive later than that are dropped."""
    s = read_stream(spark, source_dir, RATINGS_SCHEMA, pattern, max_files_per_trigger)
    timed = s.where(F.col("ts").isNotNull()).withColumn("event_time", F.timestamp_seconds("ts"))
    agg = (
        timed.withWatermark("event_time", f"{int(delay_days)} days")
        .groupBy("item_id", F.window("event_time", "1 day"))
        .agg(F.count(F.lit(1)).alias("count"), F.max("ts").alias("newest"))
        .select(
            "item_id",
            F.date_from_unix_date(F.floor(F.unix_seconds(F.col("window.start")) / 86400).cast("int")).alias("day"),
            "count", "newest",
        )
    )
    return start_query(agg, _day_writer(output, int(delay_days)), checkpoint, "update", available_now, "item_counts_by_day")


ITEM_COUNTS_BY_DAY_SQL = """
SELECT item_id, CAST(to_timestamp(ts) AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS count
FROM ratings WHERE ts IS NOT NULL GROUP BY ALL
"""


def closed_days_table(spark: SparkSession, output: str) -> DataFrame:
    """Final counts of the closed days."""
    return current_rows(spark, f"{output}/{CLOSED_DAYS}", DAY_COUNT_SCHEMA)


def item_counts_by_day_table(spark: SparkSession, output: str) -> DataFrame:
    """Final counts of the closed days and running counts of the open ones."""
    rows = current_rows(spark, f"{output}/{OPEN_DAYS}", OPEN_DAY_SCHEMA, ["item_id", "day"]).drop("newest")
    return closed_days_table(spark, output).unionByName(rows.where(_still_open(spark, output)))


def streaming_item_counts_by_day_job(spark: SparkSession, tables_dir: str, output: str | None = None,
                                     checkpoint: str | None = None) -> DataFrame:
    p = _Paths(spark, "item-day-counts", output, checkpoint)
    source, pattern = table_files(spark, tables_dir, "ratings")
    _run(start_item_counts_by_day(spark, source, p.output, p.checkpoint, pattern=pattern))
    return item_counts_by_day_table(spark, p.output)


# ---------------------------------------------------------------- compaction of all stored results

# The tables that each job stores: folder under its output, schema and keys.
STORED = {
    "streaming_rating_histogram": [("", HISTOGRAM_SCHEMA, ["rating"])],
    "streaming_popular_items": [("", ITEM_COUNT_SCHEMA, ["item_id"])],
    "streaming_word_counts": [("", WORD_COUNT_SCHEMA, ["word"])],
    "streaming_min_temperature": [("", MIN_F_SCHEMA, ["station_id"])],
    "streaming_node_degree": [("", DEGREE_SCHEMA, ["node_id"])],
    "streaming_ratings_ingest": [("/clean", CLEAN_SCHEMA, []), ("/quarantine", REJECT_SCHEMA, [])],
    "streaming_latest_rating_upsert": [("", LATEST_SCHEMA, ["user_id", "item_id"])],
    "streaming_item_counts_by_day": [
        (f"/{CLOSED_DAYS}", DAY_COUNT_SCHEMA, []), (f"/{OPEN_DAYS}", OPEN_DAY_SCHEMA, ["item_id", "day"]),
    ],
}


def compact_results(spark: SparkSession, job: str, output: str) -> int:
    """Rewrites the stored result of ``job`` at ``output`` to its current rows; returns how many there are."""
    stored = 0
    for folder, schema, keys in STORED[job]:
        # The final counts of closed days are stored on their own.
        still = _still_open(spark, output) if folder == f"/{OPEN_DAYS}" else None
        compact(spark, f"{output}{folder}", schema, keys, still)
        stored += read_changelog(spark, f"{output}{folder}", schema).count()
    return stored


def run_all(spark: SparkSession, landing: str, results: str) -> None:
    """Brings every job's result under ``results`` up to date with the tables that have arrived in ``landing``."""
    at = lambda job: {"output": f"{results}/{job}", "checkpoint": f"{results}/{job}-state"}
    streaming_rating_histogram_job(spark, landing, **at("streaming_rating_histogram"))
    streaming_popular_items_job(spark, landing, **at("streaming_popular_items"))
    streaming_word_counts_job(spark, landing, **at("streaming_word_counts"))
    streaming_min_temperature_job(spark, landing, **at("streaming_min_temperature"))
    streaming_node_degree_job(spark, landing, **at("streaming_node_degree"))
    streaming_latest_rating_upsert_job(spark, landing, **at("streaming_latest_rating_upsert"))
    streaming_item_counts_by_day_job(spark, landing, **at("streaming_item_counts_by_day"))
    ingest = f"{results}/streaming_ratings_ingest"
    streaming_ratings_ingest_job(spark, landing, f"{ingest}/clean", f"{ingest}/quarantine", f"{ingest}-state")


def compact_all(spark: SparkSession, results: str) -> DataFrame:
    """Compacts every job's result under ``results``; returns the ``stored_rows`` of each ``job`` from then on."""
    stored = [(job, compact_results(spark, job, f"{results}/{job}")) for job in STORED]
    return spark.createDataFrame(stored, "job string, stored_rows bigint")
