"""Targets follow the sharing rule, and the mix meets them."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from tessera.llm import mixing


def plain_targets(sizes):
    """Targets by resharing what is over a limit until nothing is."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    target, left, open_ = dict.fromkeys(names, 0.0), 1.5 * sum(sizes.values()), set(names)
    while left > 1e-9 and open_:
        total = sum(weight[s] for s in open_)
        for s in open_:
            target[s] += left * weight[s] / total
        over = {s for s in open_ if target[s] >= 2 * sizes[s]}
        left = sum(target[s] - 2 * sizes[s] for s in over)
        target |= {s: 2.0 * sizes[s] for s in over}
        open_ -= over
    return target


SIZES = [
    {}, {"a": 10}, {"a": 0}, {"a": 0, None: 5}, {"b": 1, "a": 1000, "é": 7, "Z": 30, None: 4}, {f"s{i}": i**2 for i in range(40)},
]


@pytest.mark.parametrize("sizes", SIZES, ids=range(len(SIZES)))
def test_targets(spark, sizes):
    mixing.checkpoint_root(spark)
    df = spark.createDataFrame([*sizes.items()], "source string, source_size bigint")
    found = {r.source: r.target for r in mixing.source_targets(df).collect()}
    expected = plain_targets(sizes)
    assert found.keys() == expected.keys()
    assert all(math.isclose(found[s], expected[s], abs_tol=1e-6) for s in found)


@pytest.mark.parametrize("rows_per_bucket", [1_000_000, 50])
def test_mix(spark, rows_per_bucket):
    rng = random.Random(8)
    rows = [(i, "w " * int(rng.paretovariate(1)), rng.choice(["a", "a", "a", "b", "c", None]), "x") for i in range(3000)]
    rows += [(7, None, "b", None), (None, "", None, "x"), (8, "\x1f \x0b é x", "tiny", "x")] + rows[:5]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, source string, SIZE string")
    found = mixing.with_copies(df, rows_per_bucket=rows_per_bucket).collect()
    words = lambda t: len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))
    assert Counter((r.doc_id, r.size) for r in found) == Counter((r[0], words(r[1])) for r in rows)
    sizes, taken, largest = Counter(), Counter(), defaultdict(int)
    for r in found:
        sizes[r.source] += r.size
        taken[r.source] += r.copies * r.size
        largest[r.source] = max(largest[r.source], r.size)
        assert 0 <= r.copies <= 2
    expected = plain_targets(sizes)
    for r in found:
        assert r.source_size == sizes[r.source] and math.isclose(r.target, expected[r.source], abs_tol=1e-6)
    for s in sizes:
        assert abs(taken[s] - expected[s]) <= 2 * largest[s] + 0.02 * expected[s]
    key = lambda r: str((r.doc_id, r.copies))
    again = mixing.with_copies(df.repartition(3), rows_per_bucket=rows_per_bucket).collect()
    assert sorted(map(key, again)) == sorted(map(key, found))


def test_mix_repeats_whole_rows(spark):
    df = spark.createDataFrame([(i, f"w{i} x", "ab"[i % 2]) for i in range(40)], "doc_id bigint, text string, source string")
    mixed = mixing.mix(df)
    assert mixed.columns == df.columns
    copies = {r.doc_id: r.copies for r in mixing.with_copies(df).collect()}
    assert Counter(r.doc_id for r in mixed.collect()) == Counter({i: n for i, n in copies.items() if n})
    assert mixing.with_copies(df.limit(0)).count() == 0


def test_mix_keeps_columns_named_like_its_results(spark):
    rows = [(i, "two words", "a", f"s{i}", -1.5, None) for i in range(30)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, source string, size string, target double, Copies string")
    mixed = mixing.mix(df)
    assert mixed.schema == df.schema
    assert {*mixed.collect()} <= {*df.collect()} and mixed.count() == 45


def test_buckets_of_one_source_in_several_blocks(spark, monkeypatch):
    df = spark.range(3000).selectExpr("id AS doc_id", "repeat('w ', CAST(1 + id % 7 AS INT)) AS text", "'a' AS source")
    row = lambda r: (r.doc_id, r.copies)
    whole = sorted(map(row, mixing.with_copies(df, rows_per_bucket=10).collect()))
    monkeypatch.setattr(mixing, "_BLOCK_BITS", 2)
    assert sorted(map(row, mixing.with_copies(df, rows_per_bucket=10).collect())) == whole
