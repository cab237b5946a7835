"""Streaming jobs: final results equal the batch jobs, and restarts neither lose nor repeat rows."""

import os

import pytest
from pyspark.sql import functions as F

from tessera.plans import graph as G
from tessera.plans import ratings as R
from tessera.plans import text as X
from tessera.plans import weather as W
from tessera.streaming import jobs as S
from tessera.streaming.changelog import compact, current_rows, superseded
from tests.conftest import assert_same_rows, data_dir, spark_rows


@pytest.fixture(scope="module")
def tables_dir():
    return data_dir("sf0.01")


def test_histogram(spark, tables_dir):
    assert_same_rows(spark_rows(S.streaming_rating_histogram_job(spark, tables_dir)),
                     spark_rows(R.rating_histogram_job(spark, tables_dir)))


def test_popular_items(spark, tables_dir):
    assert_same_rows(spark_rows(S.streaming_popular_items_job(spark, tables_dir)),
                     spark_rows(R.popular_items_job(spark, tables_dir)), ordered=True)


def test_word_counts(spark, tables_dir):
    assert_same_rows(spark_rows(S.streaming_word_counts_job(spark, tables_dir)),
                     spark_rows(X.word_counts_job(spark, tables_dir)))


def test_min_temperature(spark, tables_dir):
    assert_same_rows(spark_rows(S.streaming_min_temperature_job(spark, tables_dir)),
                     spark_rows(W.min_temperature_job(spark, tables_dir)))


def test_node_degree(spark):
    tables_dir = data_dir("odd")
    assert_same_rows(spark_rows(S.streaming_node_degree_job(spark, tables_dir)),
                     spark_rows(G.node_degree_job(spark, tables_dir)))


def test_ingest(spark, tables_dir):
    ratings = spark.read.parquet(f"{tables_dir}/ratings.parquet")
    movies = spark.read.parquet(f"{tables_dir}/movies.parquet")
    assert_same_rows(spark_rows(S.streaming_ratings_ingest_job(spark, tables_dir)),
                     spark_rows(R.ratings_quarantine(ratings, movies)))


def test_latest_rating(spark, tables_dir):
    assert_same_rows(spark_rows(S.streaming_latest_rating_upsert_job(spark, tables_dir)),
                     spark_rows(R.latest_rating_per_pair_job(spark, tables_dir)))


def test_item_counts_by_day_bounds(spark, tables_dir):
    got = {(r.item_id, r.day): r["count"] for r in S.streaming_item_counts_by_day_job(spark, tables_dir).collect()}
    ratings = spark.read.parquet(f"{tables_dir}/ratings.parquet").where("ts IS NOT NULL")
    exact = {(r.item_id, r.day): r["count"] for r in ratings.groupBy(
        "item_id", F.date_from_unix_date(F.floor(F.col("ts") / 86400).cast("int")).alias("day")).count().collect()}
    # One file arrives in one batch, so no row is late: every count is exact.
    assert got == exact


def test_restart_does_not_lose_or_repeat(spark, tables_dir, scratch_dir):
    root = f"{scratch_dir}/landing-restart"
    src = f"{root}/in"
    out, ck = f"{root}/out", f"{root}/ck"
    clean, rej = f"{root}/clean", f"{root}/rej"
    ratings = spark.read.parquet(f"{tables_dir}/ratings.parquet")
    movies = spark.read.parquet(f"{tables_dir}/movies.parquet")
    top = ratings.agg(F.max("seq")).first()[0]
    part = F.floor((F.col("seq") - 1) * 4 / F.lit(top))
    for i in (0, 1):
        ratings.where(part == i).write.parquet(f"{src}/batch{i}")
        for f in os.listdir(f"{src}/batch{i}"):
            if f.endswith(".parquet"):
                os.link(f"{src}/batch{i}/{f}", f"{src}/b{i}-{f}")
    S.start_rating_histogram(spark, src, out, ck, pattern="b*.parquet", max_files_per_trigger=1).awaitTermination()
    S.start_ratings_ingest(spark, src, movies, clean, rej, ck + "-i", pattern="b*.parquet").awaitTermination()
    # A snapshot of the rows so far; later reads combine it with the batches after it.
    assert S.compact_results(spark, "streaming_rating_histogram", out) == S.rating_histogram_table(spark, out).count()
    # A restart with nothing new must not count anything twice.
    S.start_rating_histogram(spark, src, out, ck, pattern="b*.parquet").awaitTermination()
    for i in (2, 3):
        ratings.where(part == i).write.parquet(f"{src}/batch{i}")
        for f in os.listdir(f"{src}/batch{i}"):
            if f.endswith(".parquet"):
                os.link(f"{src}/batch{i}/{f}", f"{src}/b{i}-{f}")
    S.start_rating_histogram(spark, src, out, ck, pattern="b*.parquet", max_files_per_trigger=1).awaitTermination()
    S.start_ratings_ingest(spark, src, movies, clean, rej, ck + "-i", pattern="b*.parquet").awaitTermination()
    assert_same_rows(spark_rows(S.rating_histogram_table(spark, out)), spark_rows(R.rating_histogram(ratings)))
    status = S.ingest_status_table(spark, clean, rej)
    assert status.count() == ratings.count()
    assert_same_rows(spark_rows(status), spark_rows(R.ratings_quarantine(ratings, movies)))


def test_item_counts_by_day_with_late_files(spark, tables_dir, scratch_dir):
    """Files arrive one per batch; the oldest third arrives last, behind the watermark."""
    root = f"{scratch_dir}/landing-late"
    src, out, ck = f"{root}/in", f"{root}/out", f"{root}/ck"
    ratings = spark.read.parquet(f"{tables_dir}/ratings.parquet").where("ts IS NOT NULL")
    lo, hi = ratings.agg(F.min("ts"), F.max("ts")).first()
    cut1, cut2 = lo + (hi - lo) // 3, lo + 2 * (hi - lo) // 3
    parts = [ratings.where(f"ts > {cut1} AND ts <= {cut2}"), ratings.where(f"ts > {cut2}"), ratings.where(f"ts <= {cut1}")]
    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(f"{src}/d{i}")
        for f in os.listdir(f"{src}/d{i}"):
            if f.endswith(".parquet"):
                os.link(f"{src}/d{i}/{f}", f"{src}/f{i}-{f}")
        S.start_item_counts_by_day(spark, src, out, ck, pattern="f*.parquet").awaitTermination()
        if i == 1:
            closed = {tuple(r) for r in S.closed_days_table(spark, out).collect()}
    # A closed day has been written once and stays as it is.
    after = [tuple(r) for r in S.closed_days_table(spark, out).collect()]
    assert closed and closed <= {*after} and len(after) == len({r[:2] for r in after})
    got = {(r.item_id, r.day): r["count"] for r in S.item_counts_by_day_table(spark, out).collect()}
    day = F.date_from_unix_date(F.floor(F.col("ts") / 86400).cast("int")).alias("day")
    exact = {(r.item_id, r.day): r["count"] for r in ratings.groupBy("item_id", day).count().collect()}
    on_time = {(r.item_id, r.day): r["count"] for r in parts[0].unionByName(parts[1]).groupBy("item_id", day).count().collect()}
    for key, n in on_time.items():
        assert on_time[key] <= got.get(key, 0) <= exact[key]
    for key, n in got.items():
        assert n <= exact[key]
    # The late third is far behind the watermark: its days are not counted.
    assert sum(got.values()) < sum(exact.values())


@pytest.mark.parametrize("job, batch", [
    (S.streaming_rating_histogram_job, R.rating_histogram_job), (S.streaming_popular_items_job, R.popular_items_job),
    (S.streaming_word_counts_job, X.word_counts_job), (S.streaming_min_temperature_job, W.min_temperature_job),
    (S.streaming_node_degree_job, G.node_degree_job), (S.streaming_latest_rating_upsert_job, R.latest_rating_per_pair_job),
])
def test_folder_tables(spark, folder_tables, job, batch):
    rows = spark_rows(job(spark, folder_tables))
    assert rows
    assert_same_rows(rows, spark_rows(batch(spark, folder_tables)))


def test_folder_tables_ingest_and_days(spark, folder_tables):
    lines = spark.read.parquet(f"{folder_tables}/ratings.parquet").count()
    assert S.streaming_ratings_ingest_job(spark, folder_tables).count() == lines
    assert S.streaming_item_counts_by_day_job(spark, folder_tables).count() > 0


@pytest.fixture(scope="module")
def folder_tables(spark, scratch_dir):
    """The smallest tables, each stored as a folder of several part files."""
    for t in ("ratings", "movies", "book_lines", "station_readings", "cooccur_lines"):
        table = spark.read.parquet(f"{data_dir('sf0.001')}/{t}.parquet")
        table.repartition(3).write.parquet(f"{scratch_dir}/folders/{t}.parquet")
    return f"{scratch_dir}/folders"


def test_compaction(spark, scratch_dir):
    """Results are the same before and after, nothing but current rows is left, and later rows are added."""
    tables_dir, results, landing = data_dir("sf0.001"), f"{scratch_dir}/compaction/results", f"{scratch_dir}/compaction/landing"
    batches = {
        "streaming_rating_histogram": (S.rating_histogram_table, R.rating_histogram_job),
        "streaming_word_counts": (S.word_counts_table, X.word_counts_job),
        "streaming_min_temperature": (S.min_temperature_table, W.min_temperature_job),
        "streaming_node_degree": (S.node_degree_table, G.node_degree_job),
        "streaming_latest_rating_upsert": (S.latest_rating_table, R.latest_rating_per_pair_job),
        "streaming_popular_items": (S.popular_items_table, R.popular_items_job),
    }
    tables = batches | {
        "streaming_item_counts_by_day": (S.item_counts_by_day_table, None),
        "streaming_ratings_ingest": (lambda spark, path: S.ingest_status_table(spark, f"{path}/clean", f"{path}/quarantine"), None),
    }
    for late in (False, True):
        for name in ("ratings", "movies", "book_lines", "cooccur_lines", "station_readings"):
            rows = spark.read.parquet(f"{tables_dir}/{name}.parquet")
            part = rows.where((F.abs(F.hash(rows.columns[0])) % 2 == 1) == late) if name != "movies" else rows.where(str(not late))
            part.write.mode("append").parquet(f"{landing}/{name}.parquet")
        S.run_all(spark, landing, results)
        before = {job: spark_rows(table(spark, f"{results}/{job}")) for job, (table, _) in tables.items()}
        stored = dict(S.compact_all(spark, results).collect())
        assert stored == dict(S.compact_all(spark, results).collect())
        for job, (table, _) in tables.items():
            assert_same_rows(spark_rows(table(spark, f"{results}/{job}")), before[job])
            assert stored[job] == len(before[job]) or job == "streaming_popular_items"
            for folder, _, _ in S.STORED[job]:
                assert superseded(spark, f"{results}/{job}{folder}") == []
                assert len(os.listdir(f"{results}/{job}{folder}/snapshot")) == 1
    for job, (table, batch) in batches.items():
        assert_same_rows(spark_rows(table(spark, f"{results}/{job}")), spark_rows(batch(spark, tables_dir)))
    ratings = spark.read.parquet(f"{tables_dir}/ratings.parquet")
    assert stored["streaming_popular_items"] == ratings.select("item_id").distinct().count()
    assert stored["streaming_ratings_ingest"] == ratings.count()


def test_compaction_leaves_what_others_wrote(spark, scratch_dir):
    path, schema = f"{scratch_dir}/others", S.HISTOGRAM_SCHEMA
    for epoch in (0, 1):
        spark.createDataFrame([(3, epoch + 1)], schema).write.parquet(f"{path}/log/epoch={epoch}")
    assert compact(spark, path, schema, ["rating"]) == 1
    assert sorted(superseded(spark, path)) == [f"{path}/log/epoch={n}" for n in (0, 1)]
    assert os.path.exists(f"{path}/log/epoch=0/_SUCCESS")
    assert spark_rows(current_rows(spark, path, schema, ["rating"])) == [(3, 2)]
