import math
from collections import Counter, defaultdict

import pytest

from tessera.plans import ratings as R
from tests.conftest import data_dir


def rows(spark, folder):
    return spark.read.parquet(f"{data_dir(folder)}/ratings.parquet").select("user_id", "item_id", "rating").collect()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_raters_within_bound(spark, folder):
    exact = defaultdict(set)
    for r in rows(spark, folder):
        exact[r.item_id].add(r.user_id)
    got = {r.item_id: r.raters for r in R.approx_distinct_raters_per_item_job(spark, data_dir(folder)).collect()}
    assert set(got) == set(exact)
    for item, users in exact.items():
        assert abs(got[item] - len(users)) <= max(2, 0.05 * len(users))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rating_quantiles_within_rank_bound(spark, folder):
    vals = defaultdict(list)
    for r in rows(spark, folder):
        if r.rating is not None and 1 <= r.rating <= 5:
            vals[r.item_id].append(r.rating)
    got = {r.item_id: (r.n_valid, r.p50, r.p90) for r in R.approx_rating_quantiles_per_item_job(spark, data_dir(folder)).collect()}
    assert set(got) == set(vals)
    for item, vs in vals.items():
        vs.sort()
        n, p50, p90 = got[item]
        assert n == len(vs)
        tol = max(1, math.ceil(0.01 * n))
        for p, q in ((p50, 0.5), (p90, 0.9)):
            ranks = [i + 1 for i, x in enumerate(vs) if x == p]
            assert ranks and min(abs(r - math.ceil(q * n)) for r in ranks) <= tol


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_popular_items_sketch_bounds(spark, folder):
    data = rows(spark, folder)
    n = len(data)
    counts = Counter(r.item_id for r in data)
    kth = sorted(counts.values(), reverse=True)[9]
    got = [(r.item_id, r["count"]) for r in R.approx_popular_items_job(spark, data_dir(folder)).collect()]
    assert len(got) <= 10
    assert got == sorted(got, key=lambda t: (-t[1], t[0]))
    for item, c in got:
        assert abs(c - counts[item]) <= 0.001 * n
    for item, c in counts.items():
        if c > kth + 0.002 * n:
            assert item in dict(got)
