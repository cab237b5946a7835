"""Film summaries of a period against the ratings themselves."""

import math
import uuid
from collections import defaultdict
from datetime import date, timedelta

import pytest

from tessera.plans import summaries
from tests.conftest import data_dir

PERIODS = [("2003-01-01", "2003-12-31"), ("2001-05-17", "2001-05-17"), ("2000-02-20", "2000-04-05"), ("1960-01-01", "2090-01-01")]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_periods(spark, scratch_dir, folder):
    saved = f"{scratch_dir}/{uuid.uuid4().hex}"
    ratings = spark.read.parquet(f"{data_dir(folder)}/ratings.parquet").where("ts IS NOT NULL").collect()
    for number, (first, last) in enumerate(PERIODS):
        # Once summaries are saved, no table is needed any more.
        tables_dir = "no-such-folder" if number else data_dir(folder)
        found = summaries.item_summary_for_period_job(spark, tables_dir, first, last, saved).collect()
        users, stars = defaultdict(set), defaultdict(list)
        for r in ratings:
            if date.fromisoformat(first) <= date(1970, 1, 1) + timedelta(days=r.ts // 86400) <= date.fromisoformat(last):
                users[r.item_id] |= {r.user_id} - {None}
                stars[r.item_id] += [r.rating] if r.rating in (1, 2, 3, 4, 5) else []
        assert len(found) == len(users) and {r.item_id for r in found} == users.keys()
        for r in found:
            exact, given = len(users[r.item_id]), sorted(stars[r.item_id])
            assert abs(r.raters - exact) <= max(2, 0.05 * exact)
            expected = [given[math.ceil(len(given) * q / 10) - 1] if given else None for q in (5, 9)]
            assert [r.n_valid, r.p50, r.p90] == [len(given), *expected]


def test_long_periods_read_few_days(spark, scratch_dir):
    """The days of a stretch that lies in the period aren't read one by one."""
    saved = f"{scratch_dir}/{uuid.uuid4().hex}"
    rows = [(1, 7, 3, day * 86400) for day in range(-40, 400)]
    summaries.save_summaries(spark.createDataFrame(rows, "user_id bigint, item_id bigint, rating int, ts bigint"), saved)
    year = summaries.summaries_in(spark, saved, date(1970, 1, 2), date(1970, 12, 31))
    assert year.count() < 2 * summaries.STRETCH
    assert [tuple(r) for r in summaries.item_summary_for_period(year).collect()] == [(7, 1, 364, 3, 3)]
    with pytest.raises(FileExistsError):
        summaries.save_summaries(spark.createDataFrame(rows, "user_id bigint, item_id bigint, rating int, ts bigint"), saved)
