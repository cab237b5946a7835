import pytest

from tessera.plans import ratings as R
from tests.conftest import assert_same_rows, data_dir, duck, duck_rows, spark_rows

CASES = [
    ("rating_histogram", R.rating_histogram_job, R.RATING_HISTOGRAM_SQL, False),
    ("popular_items", R.popular_items_job, R.POPULAR_ITEMS_SQL, True),
    ("popular_items_titled", R.popular_items_titled_job, R.POPULAR_ITEMS_TITLED_SQL, True),
    ("ratings_per_user", R.ratings_per_user_job, R.RATINGS_PER_USER_SQL, False),
    ("item_rating_summary", R.item_rating_summary_job, R.ITEM_RATING_SUMMARY_SQL, False),
    ("top_rated_items", R.top_rated_items_job, R.TOP_RATED_ITEMS_SQL, True),
    ("ratings_by_occupation", R.ratings_by_occupation_job, R.RATINGS_BY_OCCUPATION_SQL, False),
    ("ratings_by_genre", R.ratings_by_genre_job, R.RATINGS_BY_GENRE_SQL, False),
    ("latest_rating_per_pair", R.latest_rating_per_pair_job, R.LATEST_RATING_PER_PAIR_SQL, False),
    ("ratings_quarantine", R.ratings_quarantine_job, R.RATINGS_QUARANTINE_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, job, sql, ordered):
    tables_dir = data_dir(folder)
    actual = spark_rows(job(spark, tables_dir))
    expected = duck_rows(duck(tables_dir), sql)
    assert_same_rows(actual, expected, ordered=ordered)


def test_histogram_counts_sum_to_rows(spark):
    tables_dir = data_dir("sf0.001")
    total = R.rating_histogram_job(spark, tables_dir).agg({"count": "sum"}).first()[0]
    assert total == spark.read.parquet(f"{tables_dir}/ratings.parquet").count()


def test_latest_rating_null_ts_ranks_lowest(spark):
    rows = [(1, 7, 3, 4, 100), (2, 7, 3, 5, None), (3, 7, 3, 2, 100), (4, 8, 3, None, 50)]
    df = spark.createDataFrame(rows, "seq bigint, user_id bigint, item_id bigint, rating int, ts bigint")
    got = {(r.user_id, r.item_id): (r.rating, r.ts, r.seq, r.n_lines) for r in R.latest_rating_per_pair(df).collect()}
    assert got == {(7, 3): (2, 100, 3, 3), (8, 3): (None, 50, 4, 1)}
