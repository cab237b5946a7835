import pytest

from tessera.plans import roster as M
from tessera.plans import weather as W
from tests.conftest import assert_same_rows, data_dir, duck, duck_rows, spark_rows

CASES = [
    ("min_temperature", W.min_temperature_job, W.MIN_TEMPERATURE_SQL, False),
    ("max_temperature", W.max_temperature_job, W.MAX_TEMPERATURE_SQL, False),
    ("station_temperature_range", W.station_temperature_range_job, W.STATION_TEMPERATURE_RANGE_SQL, False),
    ("readings_quarantine", W.readings_quarantine_job, W.READINGS_QUARANTINE_SQL, False),
    ("friends_by_age_truncated", M.friends_by_age_truncated_job, M.FRIENDS_BY_AGE_TRUNCATED_SQL, False),
    ("friends_by_age_rounded", M.friends_by_age_rounded_job, M.FRIENDS_BY_AGE_ROUNDED_SQL, True),
    ("mean_friends_by_age", M.mean_friends_by_age_job, M.MEAN_FRIENDS_BY_AGE_SQL, True),
    ("teenagers", M.teenagers_job, M.TEENAGERS_SQL.format(view="members"), False),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, job, sql, ordered):
    tables_dir = data_dir(folder)
    assert_same_rows(spark_rows(job(spark, tables_dir)), duck_rows(duck(tables_dir), sql), ordered=ordered)


def test_small_min_temperature(spark):
    rows = [("S1", "TMIN", -148), ("S1", "TMIN", 0), ("S1", "TMAX", -200), ("S2", "XTMIN", -135), ("S3", "tmin", 5)]
    df = spark.createDataFrame(rows, "station_id string, element string, value int")
    got = {r.station_id: r.label for r in W.min_temperature(df).collect()}
    assert got == {"S1": "5.36F", "S2": "7.70F"}


def test_small_friend_means(spark):
    df = spark.createDataFrame([(1, "a", 13, 1), (2, "b", 13, 2), (3, "c", 13, 2)], "id bigint, name string, age int, friends int")
    assert M.friends_by_age_truncated(df).first().avg_friends == 1
    assert M.friends_by_age_rounded(df).first().friends_avg == 1.67
    rows = [(i, "x", 40, 2 if i == 0 else 1) for i in range(40)]
    df = spark.createDataFrame(rows, "id bigint, name string, age int, friends int")
    assert M.friends_by_age_rounded(df).first().friends_avg == 1.03


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_station_quantile_bounds(spark, folder):
    tables_dir = data_dir(folder)
    got = {r.station_id: (r.n, r.p50, r.p90) for r in W.approx_station_temperature_quantiles_job(spark, tables_dir).collect()}
    con = duck(tables_dir)
    vals = {}
    for sid, v in con.execute("SELECT station_id, value FROM station_readings WHERE contains(element, 'TMAX') AND value IS NOT NULL").fetchall():
        vals.setdefault(sid, []).append(v)
    assert set(got) == set(vals)
    for sid, vs in vals.items():
        vs.sort()
        n, p50, p90 = got[sid]
        assert n == len(vs)
        tol = max(1, int(0.01 * n))
        for p, q in ((p50, 0.5), (p90, 0.9)):
            import math
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vs) if x == p]
            assert ranks and min(abs(r - target) for r in ranks) <= tol


def test_monthly_temperatures(spark):
    rows = spark_rows(W.station_monthly_temperatures_job(spark, data_dir("sf0.01")))
    assert_same_rows(rows, duck_rows(duck(data_dir("sf0.01")), W.STATION_MONTHLY_TEMPERATURES_SQL))
