import math
import re
import unicodedata
from collections import Counter

import pytest

from tessera.plans import text as X
from tests.conftest import data_dir


def python_words(line: str) -> list[str]:
    """Brute-force tokeniser: Python's full lower-casing, then runs of L/N/_ characters."""
    out, cur = [], []
    for ch in line.lower():
        if ch == "_" or unicodedata.category(ch)[0] in "LN":
            cur.append(ch)
        elif cur:
            out.append("".join(cur))
            cur = []
    if cur:
        out.append("".join(cur))
    return out


def python_counts(spark, folder):
    lines = [r.text for r in spark.read.parquet(f"{data_dir(folder)}/book_lines.parquet").collect()]
    return Counter(w for line in lines for w in python_words(line))


def ascii_only(w):
    return "".join(c for c in w if ord(c) < 128)


def test_small_rules(spark):
    df = spark.createDataFrame([(1, "Café caf don't x_1 東京 CAF!"), (2, "ΟΔΟΣ ΣΑΣ ΑΣ‘Α")], "line_no bigint, text string")
    got = {(r.word, r.display, r["count"]) for r in X.word_counts(df).collect()}
    assert got == {("café", "caf", 1), ("don", "don", 1), ("t", "t", 1), ("x_1", "x_1", 1), ("caf", "caf", 2)}
    words = {r.word for r in X.word_frequencies(df).collect()}
    assert {"οδος", "σας"} <= words


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_word_counts_match_python(spark, folder):
    counts = python_counts(spark, folder)
    expected = sorted(((w, ascii_only(w), c) for w, c in counts.items() if ascii_only(w)), key=lambda t: (t[2], t[0]))
    got = [(r.word, r.display, r["count"]) for r in X.word_counts_job(spark, data_dir(folder)).collect()]
    assert got == expected


def test_top_words_match_python(spark):
    counts = python_counts(spark, "sf0.01")
    expected = sorted(counts.items(), key=lambda t: (-t[1], t[0]))[:20]
    got = [(r.word, r["count"]) for r in X.top_words_job(spark, data_dir("sf0.01")).collect()]
    assert got == expected


def test_approx_top_words_bounds(spark):
    counts = python_counts(spark, "sf0.01")
    n = sum(counts.values())
    kth = sorted(counts.values(), reverse=True)[19]
    got = {r.word: r["count"] for r in X.approx_top_words_job(spark, data_dir("sf0.01")).collect()}
    assert len(got) <= 20
    for w, c in got.items():
        assert abs(c - counts[w]) <= 0.001 * n
    for w, c in counts.items():
        if c > kth + 0.002 * n:
            assert w in got


def test_approx_distinct_words(spark):
    counts = python_counts(spark, "sf0.01")
    row = X.approx_distinct_words_job(spark, data_dir("sf0.01")).first()
    assert row.occurrences == sum(counts.values())
    assert abs(row.distinct_words - len(counts)) <= 0.02 * len(counts)


def python_keywords(lines, k=10):
    """Row by row: chapters in line order, then counts weighted by how few chapters hold a word."""
    chapters, chapter = {}, None
    for line_no, text in sorted(lines):
        if chapter is None or re.fullmatch(r"CHAPTER [0-9]+", (text or "").strip()):
            chapter = line_no
        chapters.setdefault(chapter, Counter()).update(python_words(text or ""))
    df = Counter(w for words in chapters.values() for w in words)
    out = []
    for chapter, words in chapters.items():
        scored = [(-round(n * math.log(len(chapters) / df[w]), 6), w, n) for w, n in words.items()]
        best = sorted(x for x in scored if x[0] < 0)[:k]
        out += [(chapter, rank, w, n, -score) for rank, (score, w, n) in enumerate(best, 1)]
    return sorted(out)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_chapter_keywords(spark, folder):
    lines = [tuple(r) for r in spark.read.parquet(f"{data_dir(folder)}/book_lines.parquet").select("line_no", "text").collect()]
    got = sorted(tuple(r) for r in X.chapter_keywords_job(spark, data_dir(folder)).collect())
    assert got == python_keywords(lines)


def test_chapters_span_partitions(spark):
    # A made-up book: a foreword, two chapters with one heading, and a line that only looks like one.
    texts = ["fox", "fox den", " CHAPTER 1 ", "owl", "owl", "CHAPTER one", "bat", "CHAPTER 1", "elk", "", None]
    lines = [(i, t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(lines, "line_no bigint, text string").repartition(5)
    assert {r.line_no: r.chapter for r in X.with_chapter(df).collect()} == dict(zip(range(11), [0, 0, 2, 2, 2, 2, 2, 7, 7, 7, 7]))
    assert sorted(tuple(r) for r in X.chapter_keywords(df).collect()) == python_keywords(lines)
    assert X.chapter_keywords(df.limit(0)).count() == 0
