"""From raw documents to token ids: each stage works on all that the stage before it kept.

Run it over a tables folder with ``run(spark, tables_dir)``; every stage's documents are written as
Parquet under the shared checkpoint folder and read back, which cuts the lineage, so a lost executor
repeats one stage at most. ``TOKENIZER_DIR`` names the folder with the tokenizer file.

Defined results: a null, empty or blank text is of low quality and goes in the first stage; of equal rows one
stays before sources are mixed; every stage of an empty table is empty; long texts are processed whole. Columns of
the input come through unchanged, whatever their names, but for ``text`` and ``n_chars`` without repeated lines and
for ``ids``, which the last stage sets. Names that start with ``__`` are reserved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.llm import bpe, lines, mixing, quality, simhash
from tessera.session import scratch_path
from tessera.sources.tables import load_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier keeps."""
    judged = quality.judge(docs, quality_col="__quality", keep_col="__keep")
    return judged.where("__keep").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that stand in ten or more of them; ``n_chars`` follows the text."""
    kept = lines.drop_repeated_lines(docs, lines_col="__n_lines", dropped_col="__n_dropped")
    return kept.selectExpr(*["CAST(length(text) AS BIGINT) AS n_chars" if c == "n_chars" else f"`{c}`" for c in docs.columns])


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.keep_one_per_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that the sources meet their target weights."""
    return mixing.mix(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their token ids."""
    return bpe.encode(docs, bpe.default_tokenizer())


STAGES = [
    ("quality classifier", drop_low_quality),
    ("line dedup", drop_repeated_lines),
    ("near-copy dedup", drop_near_copies),
    ("source mixing", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` in ``sf_dir``."""
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
