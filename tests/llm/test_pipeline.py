"""Every pipeline stage takes effect and hands on whole documents."""

import os

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_stages(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    sizes = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, tables)
        assert out.schema.simpleString() == docs.schema.simpleString(), name
        docs = out.checkpoint()
        sizes.append(docs.count())
    assert sizes[0] > sizes[1] == sizes[2] > sizes[3]
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, tables)
    assert tokens.columns == [*docs.columns, "ids"]
    assert tokens.where("size(ids) > 0").count() > 0.9 * docs.count()


def test_empty_table(spark, scratch_dir):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    spark.read.parquet(f"{tables}/documents.parquet").limit(0).write.parquet(f"{scratch_dir}/none/documents.parquet")
    assert corpus_pipeline.run(spark, f"{scratch_dir}/none").count() == 0


def test_stages_keep_columns_named_like_their_results(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    names = ["quality", "keep", "n_lines", "n_dropped", "size", "target", "copies", "fingerprint", "id"]
    docs = spark.read.parquet(f"{tables}/documents.parquet").selectExpr("*", *[f"concat('{c}', doc_id) AS {c}" for c in names])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tables).checkpoint()
        assert docs.count() == docs.where(" AND ".join(f"{c} <=> concat('{c}', doc_id)" for c in names)).count() > 0
