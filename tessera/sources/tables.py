"""Loading the Parquet tables a job reads.

A *tables folder* holds one Parquet file (or folder) per table, named ``<table>.parquet``.
Declared schemas are used where a job promises typed columns; Parquet pushes filters and
prunes columns at the scan either way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RATINGS_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType(), False),
        T.StructField("user_id", T.LongType(), True),
        T.StructField("item_id", T.LongType(), True),
        T.StructField("rating", T.IntegerType(), True),
        T.StructField("ts", T.LongType(), True),
    ]
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, tables_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read table ``name`` from ``tables_dir``; with ``schema`` the columns are declared, not discovered."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating lines ``(seq, user_id, item_id, rating, ts)``, read with the declared schema."""
    return load_table(spark, tables_dir, "ratings", RATINGS_SCHEMA)


def movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "movies")


def raters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "raters")


def members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "members")


def station_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "station_readings")


def cooccur_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "cooccur_lines")


def node_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "node_names")


def book_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "book_lines")
