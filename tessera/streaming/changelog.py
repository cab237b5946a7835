"""Per-epoch changelog tables written by ``foreachBatch`` and read back as current rows.

Layout under a table path::

    log/epoch=<id>/        rows a micro-batch changed (rewritten whole if the batch is replayed)
    snapshot/upto=<id>/    current rows as of epoch <id>, written by ``compact``

Readers take the newest finished snapshot and only the log epochs after it, so a snapshot takes effect in one
step: until it is finished, the batches that it replaces are read. ``compact`` then removes what the
snapshot has replaced, as far as this process wrote it; ``superseded`` lists what earlier runs have left.
Readers that are still at work on replaced batches should finish before a table is compacted.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.session import folders_in, path_exists, remove_folder

EPOCH = "epoch"
# Batch and snapshot folders that this process made; only these are ever removed.
_MADE: set[str] = set()


def log_path(path: str) -> str:
    return f"{path.rstrip('/')}/log"


def snapshot_root(path: str) -> str:
    return f"{path.rstrip('/')}/snapshot"


def _write(rows: DataFrame, folder: str, mode: str = "overwrite") -> None:
    made = folder in _MADE or not path_exists(rows.sparkSession, folder)
    rows.write.mode(mode).parquet(folder)
    if made:
        _MADE.add(folder)


def epoch_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that (re)writes each micro-batch to ``log/epoch=<id>``."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        _write(batch, f"{log_path(path)}/{EPOCH}={epoch_id}")

    return write


def split_epoch_writer(
    routes: dict[str, tuple[str, Sequence[str]]], column: str
) -> Callable[[DataFrame, int], None]:
    """Like ``epoch_writer`` but routes rows by the value of ``column``: ``routes`` maps a value to
    the table path and the columns written there."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist()
        try:
            for value, (path, cols) in routes.items():
                epoch_writer(path)(batch.where(F.col(column) == value).select(*cols), epoch_id)
        finally:
            batch.unpersist()

    return write


def _with_epoch(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(EPOCH, T.LongType())])


def _numbered(spark: SparkSession, root: str, finished: bool = False) -> dict[int, str]:
    """Folders named ``<column>=<number>`` under ``root``, by number."""
    folders = {int(f.rsplit("=", 1)[1]): f for f in folders_in(spark, root) if "=" in f.rsplit("/", 1)[-1]}
    return {n: f for n, f in folders.items() if not finished or path_exists(spark, f"{f}/_SUCCESS")}


def _latest_snapshot(spark: SparkSession, path: str) -> int | None:
    return max(_numbered(spark, snapshot_root(path), finished=True), default=None)


def read_changelog(spark: SparkSession, path: str, schema: T.StructType, upto: int | None = None) -> DataFrame:
    """The rows of the newest snapshot and of every batch after it, with their ``epoch``; with ``upto``, only
    batches up to that one."""
    full, start = _with_epoch(schema), _latest_snapshot(spark, path)
    rows = spark.createDataFrame([], full)
    if path_exists(spark, log_path(path)):
        rows = spark.read.schema(full).parquet(log_path(path))
    rows = rows if upto is None else rows.where(F.col(EPOCH) <= F.lit(upto))
    if start is None:
        return rows
    snapshot = spark.read.schema(schema).parquet(f"{snapshot_root(path)}/upto={start}")
    return snapshot.withColumn(EPOCH, F.lit(start).cast("bigint")).unionByName(rows.where(F.col(EPOCH) > F.lit(start)))


def current_rows(
    spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str] = (), upto: int | None = None
) -> DataFrame:
    """The latest row of every key (an aggregate, so no key's history meets in one task); without
    ``keys``, the table only ever gains rows and all of them are current."""
    rows = read_changelog(spark, path, schema, upto)
    if not keys:
        return rows.drop(EPOCH)
    values = [f.name for f in schema.fields if f.name not in keys]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(EPOCH)).alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def compact(
    spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str] = (), still: Column | None = None
) -> int | None:
    """Rewrites the table to its current rows (those for which ``still`` holds, if given) and returns the epoch
    up to which it did so, or None when nothing was logged.

    Safe to run while the query keeps appending later epochs, and to repeat: without new batches nothing changes."""
    done = _latest_snapshot(spark, path)
    last = max(_numbered(spark, log_path(path), finished=True), default=done)
    if last is not None and (done is None or last > done):
        rows = current_rows(spark, path, schema, keys, upto=last)
        _write(rows if still is None else rows.where(still), f"{snapshot_root(path)}/upto={last}")
    for folder in superseded(spark, path):
        if folder in _MADE:
            remove_folder(spark, folder)
            _MADE.discard(folder)
    return last


def superseded(spark: SparkSession, path: str) -> list[str]:
    """Batch and snapshot folders that the newest snapshot has replaced and nobody reads any more."""
    done = _latest_snapshot(spark, path)
    if done is None:
        return []
    batches, snapshots = _numbered(spark, log_path(path)), _numbered(spark, snapshot_root(path))
    return [f for n, f in batches.items() if n <= done] + [f for n, f in snapshots.items() if n < done]
