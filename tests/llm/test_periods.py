"""Runs of words equal those found by comparing every word with the one a period later."""

import random

import numpy as np
import pytest

from tessera.llm import periods


def brute_runs(words):
    runs = {}
    for p in range(1, len(words) // 4 + 1):
        start = None
        for i in range(len(words) - p + 1):
            if i < len(words) - p and words[i] == words[i + p]:
                start = i if start is None else start
            elif start is not None:
                if i + p - start >= max(6, 4 * p):
                    runs.setdefault((start, i + p - start), p)
                start = None
    return sorted((s, n, p) for (s, n), p in runs.items())


def collapsed(words, runs):
    return " ".join(w for i, w in enumerate(words) if not any(s + p <= i < s + n for s, n, p in runs))


def sequences():
    rng = random.Random(4)
    for n in [0, 1, 5, 6, 7, 8, 30, 90, 200] * 60:
        words = [rng.randrange(rng.choice((1, 2, 3, 40))) for _ in range(n)]
        if n > 20:  # most get a stretch with a period of their own
            a, p = rng.randrange(n // 2), rng.randrange(1, 9)
            for i in range(a + p, min(n, a + rng.randrange(1, 9) * p)):
                words[i] = words[i - p]
        yield words


def test_runs_equal_brute_force():
    texts = [np.array(w, np.int64) for w in sequences()]
    found = periods.runs_of(texts)
    assert sum(map(len, found)) > 100
    for words, runs in zip(texts, found):
        assert [tuple(r) for r in runs.tolist()] == brute_runs(words.tolist())
    assert periods.runs_of([]) == []


@pytest.mark.parametrize("letters", [1, 2, 5])
def test_extensions_equal_plain_comparison(letters):
    rng = np.random.default_rng(letters)
    text = np.concatenate([rng.integers(0, letters, 150), np.tile(rng.integers(0, letters, 7), 12), rng.integers(0, letters, 40)])
    grammar = periods.Grammar(text)
    a, b = (x.ravel() for x in np.meshgrid(np.arange(-1, len(text) + 1), np.arange(-1, len(text) + 1)))
    a, b = a[a != b], b[a != b]
    for way in (1, -1):
        inside = lambda x: 0 <= x < len(text)
        def plain(i, j):
            n = 0
            while inside(i) and inside(j) and text[i] == text[j]:
                i, j, n = i + way, j + way, n + 1
            return n
        assert grammar.extension(a, b, way).tolist() == [plain(i, j) for i, j in zip(a.tolist(), b.tolist())]


def test_columns(spark, monkeypatch):
    texts = [None, "", " \n ", "a", "a a a a a a", "x " + "one two\tthree\n" * 5 + "one end", "é " * 7 + " ", "a b a b a b a b a a a a a a", "word " * 20_000 + "end"]
    rows = [(i, t, "kept", "old") for i, t in enumerate(texts + texts[4:5])]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, other string, RUNS string").coalesce(1)
    for slice_bytes in (1, 1 << 20):
        monkeypatch.setattr(periods, "SLICE_BYTES", slice_bytes)
        out = periods.with_runs(df)
        assert sorted(c.lower() for c in out.columns) == ["collapsed", "doc_id", "other", "runs", "text"]
        for r in out.collect():
            words = (r["text"] or "").encode().split()
            expected = [(0, 20_000, 1)] if len(words) > 1000 else brute_runs(words)
            assert [tuple(x) for x in r["runs"]] == expected
            if len(words) < 1000:
                assert r["collapsed"] == collapsed([w.decode() for w in words], expected)
    digests = {r["doc_id"]: r for r in periods.run_digests(df).collect()}
    assert [digests[5][k] for k in ("n_runs", "start", "length", "period", "exponent_milli")] == [1, 1, 16, 3, 5333]
    assert digests[0]["start"] is None and digests[0]["runs_sha256"] == digests[1]["collapsed_sha256"]
    assert periods.run_digests(df.limit(0)).count() == 0
