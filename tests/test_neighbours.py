"""Lookups in saved similarities, and neighbours from text files."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
import regex
from tessera.plans import neighbours as N
from tessera.plans import ratings as R
from tessera.plans import recommend as S
from tests.conftest import assert_same_rows, data_dir, spark_rows


def test_lookup_of_one_film_needs_few_files(spark, scratch_dir):
    tables_dir, path = data_dir("sf0.01"), f"{scratch_dir}/neighbours"
    sims = S.item_similarities_job(spark, tables_dir).checkpoint()
    saved = N.save_neighbours(sims, path, rows_per_file=2_000)
    files = [f.removeprefix("file://") for f in saved.inputFiles()]
    item = sims.where("score > 0.9 AND num_pairs > 20").first().item1
    span = [pq.read_metadata(f).row_group(0).column(0).statistics for f in files]
    assert len(files) > 20 and sum(s.min <= item <= s.max for s in span) <= 2
    expected = S.similar_items_all(spark.read.parquet(f"{tables_dir}/ratings.parquet"), 0.9, 20)
    assert_same_rows(spark_rows(S.best_neighbours(saved, 0.9, 20, 10)), spark_rows(expected))
    with pytest.raises(FileExistsError):
        N.save_neighbours(sims, path)


def test_saved_neighbours_take_little_disk(spark, scratch_dir):
    sims = S.item_similarities_job(spark, data_dir("sf0.001"))
    files = N.save_neighbours(sims, f"{scratch_dir}/small-neighbours").inputFiles()
    groups = [m.row_group(0) for m in (pq.read_metadata(f.removeprefix("file://")) for f in files) if m.num_row_groups]
    assert groups and all(g.column(0).compression == "ZSTD" for g in groups)


def test_titled_neighbours_from_text(spark, scratch_dir):
    base, tables_dir = f"{scratch_dir}/text-neighbours", data_dir("sf0.01")
    ratings = spark.read.parquet(f"{tables_dir}/ratings.parquet")
    lines = ratings.selectExpr("concat_ws('::', user_id, item_id, coalesce(string(rating), ''), ts)")
    # Two made-up lines that can't be read.
    lines.union(spark.createDataFrame([("1::2::good::5",), ("",)], "line string")).write.text(f"{base}/ratings")
    films = [(r.item_id, r.title) for r in spark.read.parquet(f"{tables_dir}/movies.parquet").limit(60).collect()]
    text = spark.createDataFrame([(f"{i}::{(t or '').strip()}::drama|war",) for i, t in films], "line string")
    text.write.text(f"{base}/titles")
    found = N.titled_neighbours_from_text(spark, f"{base}/ratings", f"{base}/titles", f"{base}/saved", f"{base}/aside", None, 0.9, 15, 5)
    expected = S.similar_items_all(ratings, 0.9, 15, 5)
    assert_same_rows(spark_rows(found.drop("title", "neighbor_title")), spark_rows(expected))
    ascii_titles = {i: (t or "").strip().encode("ascii", "ignore").decode().split("::")[0] for i, t in films}
    rows = found.collect()
    assert rows and all((r.title, r.neighbor_title) == (ascii_titles.get(r.item_id), ascii_titles.get(r.neighbor_id)) for r in rows)
    aside = [r.value for r in spark.read.text(f"{base}/aside").collect()]
    assert {"1::2::good::5", ""} <= {*aside} and len(aside) == 2 + ratings.where("rating IS NULL").count()
    item = rows[0].item_id
    one = N.titled_neighbours_from_text(spark, f"{base}/ratings", f"{base}/titles", f"{base}/saved1", f"{base}/aside1", item, 0.9, 15, 5)
    assert_same_rows(spark_rows(one), spark_rows(found.where(f"item_id = {item}")))


def test_histogram_of_lines(spark):
    lines = ["1\t2\t3\t4", " 1  2 04 ", "1\u20032\u00a03", "1 2", "", "1\x1c2 3 4", "1 2 3"]
    df = spark.createDataFrame([(x,) for x in lines], "value string")
    thirds = [f[2] for f in (regex.findall(r"\P{White_Space}+", x) for x in lines) if len(f) > 2]
    assert spark_rows(R.text_rating_histogram(df)) == sorted(Counter(thirds).items())
    rows = spark.read.parquet(f"{data_dir('sf0.01')}/rating_deliveries.parquet").where("file_name LIKE '%.data'").collect()
    thirds = [f[2] for f in (regex.findall(r"\P{White_Space}+", r.line) for r in rows) if len(f) > 2]
    assert spark_rows(R.text_rating_histogram_job(spark, data_dir("sf0.01"))) == sorted(Counter(thirds).items())


def test_titles_of_few_films_are_answered_from_those_films(spark, monkeypatch):
    tables_dir = data_dir("sf0.01")
    monkeypatch.setattr(S, "MOST_ANCHORS", 1.0)
    few = spark_rows(S.similar_items_by_title_job(spark, tables_dir, "the", 0.9, 15))
    monkeypatch.setattr(S, "MOST_ANCHORS", 0.0)
    assert_same_rows(few, spark_rows(S.similar_items_by_title_job(spark, tables_dir, "the", 0.9, 15)))
    assert any(r[2] for r in few)
