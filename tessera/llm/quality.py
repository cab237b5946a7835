"""Quality classifier trained without labels.

Simple labellers each vote good or bad on a text, or abstain. They overlap and err, so a model of their
accuracies is estimated by expectation-maximisation from how often each combination of votes occurs
over all documents. Its posterior then labels a bounded sample, about ``TRAIN_ROWS`` documents, on
which a linear scorer over hashed features is fitted: trigrams of character classes, which see signs,
capitals and layout in any language, and coarse shape counts. The scorer judges every document.

Defined results: null and empty texts, and texts without a word, score 0 and are rejected; repeated rows
are judged alike; existing columns with the names of result columns are replaced.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.batches import one_by_one
from tessera.sources.tables import load_table

TRAIN_ROWS = 10_000
FEATURES = 1024
_STEP = 1 << 20
_WINDOW = 1000
GOOD, BAD, ABSTAIN = 0, 1, 2

_UPPER, _LOWER, _DIGIT = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789"
_SIGNS = {bytes([b]) for b in b"#$%&*|<>{}~^=_+-/"}
_CLASSES = np.arange(256, dtype=np.uint8)
for _members, _name in ((_UPPER, b"A"), (_LOWER, b"a"), (bytes(range(128, 256)), b"a"), (_DIGIT, b"0")):
    _CLASSES[list(_members)] = _name[0]


def shape(text: str | None) -> dict[str, float]:
    """Counts and shares that the labellers judge by; empty for a text without words."""
    data = (text or "").encode()
    words = data.split()
    if not words:
        return {}
    n = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    letters = n[list(_UPPER)].sum() + n[list(_LOWER)].sum() + n[128:].sum()
    # Counted in windows, since a text has the fewer new words the longer it gets.
    distinct = sum(len(set(words[i : i + _WINDOW])) for i in range(0, len(words), _WINDOW))
    plain = letters + n[list(_DIGIT)].sum() + n[list(b" \t\r\n.,;:'\"()-/?!@+")].sum()
    return {
        "words": len(words),
        "signs": 1 - plain / len(data),
        "capitals": n[list(_UPPER)].sum() / max(1, letters),
        "letters": letters / len(data),
        "lone signs": sum(map(_SIGNS.__contains__, words)) / len(words),
        "repeats": sum(map(eq, words, words[1:])) / len(words),
        "variety": distinct / len(words),
        "stops": n[list(b".!?")].sum() / len(words),
        "length": (len(data) - n[list(b" \t\r\n")].sum()) / len(words),
    }


def _vote(name: str, good: Callable[[float], bool], bad: Callable[[float], bool], least_words: int = 1) -> Callable[[dict], int]:
    def labeller(s: dict) -> int:
        if not s or s["words"] < least_words:
            return ABSTAIN
        return BAD if bad(s[name]) else GOOD if good(s[name]) else ABSTAIN

    return labeller


LABELLERS = (
    _vote("signs", lambda x: x < 0.002, lambda x: x > 0.02),
    _vote("capitals", lambda x: x < 0.15, lambda x: x > 0.4),
    _vote("repeats", lambda x: x < 0.05, lambda x: x > 0.2, 5),
    _vote("variety", lambda x: x > 0.3, lambda x: x < 0.1, 30),
    _vote("stops", lambda x: x < 0.4, lambda x: x > 0.6, 10),
    _vote("letters", lambda x: x > 0.75, lambda x: x < 0.65, 20),
    _vote("lone signs", lambda x: x < 0.05, lambda x: x > 0.2, 5),
    _vote("length", lambda x: 3 < x < 8, lambda x: x < 2 or x > 12, 5),
)


def votes(text: str | None) -> int:
    """The labellers' votes as the digits of a number to base 3."""
    s = shape(text)
    return sum(labeller(s) * 3**i for i, labeller in enumerate(LABELLERS))


class LabelModel:
    """Accuracies of the labellers and the share of bad documents."""

    def __init__(self, patterns: dict[int, int], rounds: int = 100):
        codes, n = np.array(sorted(patterns)), np.array([patterns[code] for code in sorted(patterns)], float)
        cast = codes[:, None] // 3 ** np.arange(len(LABELLERS)) % 3
        self.share = 0.2
        # Chance that a labeller which doesn't abstain votes bad, on good and on bad documents.
        self.fires = np.array([[0.02] * len(LABELLERS), [0.4] * len(LABELLERS)])
        for _ in range(rounds):
            bad = self._posterior(cast)
            self.share = float((bad @ n + 1) / (n.sum() + 5))
            for i, weight in enumerate((n * (1 - bad), n * bad)):
                self.fires[i] = (weight @ (cast == BAD) + 0.01) / (weight @ (cast != ABSTAIN) + 0.1)

    def _posterior(self, cast: np.ndarray) -> np.ndarray:
        odds = np.log(self.share / (1 - self.share))
        odds = odds + (cast == BAD) @ np.log(self.fires[1] / self.fires[0])
        odds = odds + (cast == GOOD) @ np.log((1 - self.fires[1]) / (1 - self.fires[0]))
        return 1 / (1 + np.exp(-odds))

    def bad(self, codes: np.ndarray) -> np.ndarray:
        """Probability that documents with these votes are bad."""
        return self._posterior(codes[:, None] // 3 ** np.arange(len(LABELLERS)) % 3)


def features(text: str | None) -> np.ndarray:
    """Hashed features of a text: square roots of trigram shares, and one for each coarse shape value."""
    data, counts = np.frombuffer((text or "").encode(), np.uint8), np.zeros(FEATURES)
    for start in range(0, len(data), _STEP):
        c = _CLASSES[data[start : start + _STEP + 2]].astype(np.uint32)
        mixed = (c[:-2] * 961 + c[1:-1] * 31 + c[2:]) * np.uint32(2654435761) >> np.uint32(22)
        counts += np.bincount(mixed, minlength=FEATURES)
    found = np.sqrt(counts / max(1, counts.sum()))
    for i, (name, value) in enumerate(shape(text).items()):
        if name != "words":
            found[(i * 7919 + int(min(value, 20) * 20) * 104729) % FEATURES] += 0.5
    return found.astype(np.float32)


def fit_scorer(x: np.ndarray, bad: np.ndarray, steps: int = 400, penalty: float = 1e-4) -> np.ndarray:
    """Weights and, last, the intercept of a logistic model of probabilities ``bad``, by accelerated
    gradient steps."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    weights = before = np.zeros(x.shape[1], np.float32)
    step = 4 / max(1e-9, float((x**2).sum(axis=1).max()))
    for i in range(steps):
        ahead = weights + i / (i + 3) * (weights - before)
        slope = x.T @ (1 / (1 + np.exp(-x @ ahead)) - bad).astype(np.float32) / max(1, len(x)) + penalty * ahead
        before, weights = weights, ahead - step * slope
    return weights


def fit(df: DataFrame, text_col: str = "text", train_rows: int = TRAIN_ROWS) -> np.ndarray:
    """Weights of the scorer: votes are counted over all rows, about ``train_rows`` rows train it."""

    @F.arrow_udf("int")
    def cast(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in one_by_one(batches):
            yield pa.array([votes(t.as_py()) for t in texts], pa.int32())

    # At most 3 rows for each labeller to the power of their number come back, whatever the input.
    patterns = {r["votes"]: r["n"] for r in df.groupBy(cast(text_col).alias("votes")).agg(F.count(F.lit(1)).alias("n")).collect()}
    if not patterns:
        return np.zeros(FEATURES + 1, np.float32)
    model = LabelModel(patterns)
    share = min(1.0, train_rows / sum(patterns.values()))

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in one_by_one(batches):
            found = [features(t.as_py()).astype(np.float16).tobytes() for t in batch[0]]
            cast = [votes(t.as_py()) for t in batch[0]]
            columns = [batch[1], pa.array(cast, pa.int32()), pa.array(found, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["hash", "votes", "x"])

    # Texts are picked by their hash and copies count once, so the sample doesn't depend on how rows are dealt.
    hashed = df.select(F.col(text_col).alias("text"), F.xxhash64(text_col).alias("hash"))
    picked = hashed.where((F.shiftright("hash", 11) + (1 << 52)) / F.lit(float(1 << 53)) < share).dropDuplicates(["hash"])
    rows = picked.mapInArrow(sample, "hash bigint, votes int, x binary").toArrow().sort_by("hash")
    x = np.frombuffer(b"".join(rows["x"].to_pylist()), np.float16).astype(np.float32).reshape(-1, FEATURES)
    return fit_scorer(x, model.bad(rows["votes"].to_numpy()))


def judge(
    df: DataFrame, text_col: str = "text", train_rows: int = TRAIN_ROWS, quality_col: str = "quality", keep_col: str = "keep"
) -> DataFrame:
    """Adds ``quality_col`` (0 to 1, the scorer's probability that a text is good) and ``keep_col``."""
    weights = fit(df, text_col, train_rows)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in one_by_one(batches):
            yield pa.array([_score(t.as_py(), weights) for t in texts], pa.float64())

    return df.withColumn(quality_col, score(text_col)).withColumn(keep_col, F.col(quality_col) >= 0.5)


def _score(text: str | None, weights: np.ndarray) -> float:
    if not (text or "").encode().split():
        return 0.0
    return float(1 / (1 + np.exp(features(text) @ weights[:-1] + weights[-1])))


def quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document and whether it stays in the corpus."""
    return judge(load_table(spark, tables_dir, "documents").select("doc_id", "text")).drop("text")
