"""The classifier is right on held-out labels and on odd texts."""

import os

import numpy as np
from pyspark.sql import functions as F

from tessera.llm import quality


def test_label_model_finds_accuracies():
    rng = np.random.default_rng(2)
    bad = rng.random(40_000) < 0.2
    k = len(quality.LABELLERS)
    fires = np.where(bad[:, None], np.linspace(0.4, 0.9, k), np.linspace(0.02, 0.1, k))
    cast = np.where(rng.random(fires.shape) < 0.2, quality.ABSTAIN, rng.random(fires.shape) < fires)
    codes, n = np.unique(cast @ 3 ** np.arange(k), return_counts=True)
    model = quality.LabelModel(dict(zip(codes.tolist(), n.tolist())))
    assert abs(model.share - 0.2) < 0.02
    assert np.abs(model.fires[1] - np.linspace(0.4, 0.9, k)).max() < 0.05
    assert ((model.bad(cast @ 3 ** np.arange(k)) > 0.5) == bad).mean() > 0.97


def test_long_texts_are_judged_whole(monkeypatch):
    text = "Some plain words, then another line.\n" * 50
    whole = quality.features(text)
    monkeypatch.setattr(quality, "_STEP", 10)
    assert np.allclose(quality.features(text), whole)


def test_variety_is_taken_from_the_whole_text():
    # A made-up text that starts with ever new words and then repeats one sentence.
    text = " ".join(f"word{i}" for i in range(1000)) + " the same few words come again" * 3000
    assert quality.shape(text)["variety"] < 0.1


def test_held_out_labels(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    judged = quality.quality_job(spark, tables)
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    found = judged.join(labels, "doc_id").select("keep", labels.quality).toPandas()
    good, bad = found[found.quality == 1], found[found.quality == 0]
    assert len(good) > 1000 and len(bad) > 100
    assert good.keep.mean() > 0.995
    assert bad.keep.mean() < 0.1


def test_odd_rows(spark):
    plain = "The old house stood by the river, and nobody had lived there for years. "
    rows = [(1, plain * 3, 1.0), (1, plain * 3, None), (2, None, 1.0), (None, "", 1.0), (3, " \n", 1.0), (4, "###$$$ " * 300, 1.0)]
    rows += [(i, plain * (i % 5 + 1), 1.0) for i in range(10, 60)] + [(i, "A %% ### !! $$$ | " * (i % 5 + 9), 1.0) for i in range(60, 80)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, Quality double")
    found = quality.judge(df)
    assert sorted(c.lower() for c in found.columns) == ["doc_id", "keep", "quality", "text"]
    found = found.collect()
    assert len(found) == len(rows)
    for r in found:
        assert r.keep == ((r.text or "").startswith("The old")), r
    assert quality.judge(df.limit(0)).count() == 0


def test_partitioning_does_not_change_the_scorer(spark):
    docs = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.01/documents.parquet").select("text")
    dealt = docs.union(docs).repartition(5, F.length("text"))
    assert (quality.fit(docs.union(docs), train_rows=300) == quality.fit(dealt, train_rows=300)).all()
