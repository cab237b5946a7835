"""Session helpers: where shared scratch data lives.

Jobs that cut lineage or write side tables put them under the checkpoint folder that the
cluster names in ``spark.checkpoint.dir`` (or that the caller set with ``setCheckpointDir``).
That folder must be visible to every executor; only a local-mode session, which has no other
executors, gets a fresh local folder when none is configured.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session; raises when none is configured."""
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if path:
            spark.sparkContext.setCheckpointDir(path)
            path = spark.sparkContext.getCheckpointDir()
    if not path and spark.sparkContext.master.startswith("local"):
        # A single-JVM session has no other executors to share with; a local folder is enough.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tessera-checkpoints-"))
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "No checkpoint folder: set spark.checkpoint.dir to a folder shared by all executors"
        )
    return path.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unused location under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex}"


def _on_file_system(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its Hadoop file system."""
    fs, hpath = _on_file_system(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder on its Hadoop file system."""
    fs, hpath = _on_file_system(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def folders_in(spark: SparkSession, path: str) -> list[str]:
    """The folders directly under ``path``, none when it doesn't exist."""
    fs, hpath = _on_file_system(spark, path)
    found = fs.listStatus(hpath) if fs.exists(hpath) else []
    return [f"{path}/{status.getPath().getName()}" for status in found if status.isDirectory()]


def remove_folder(spark: SparkSession, path: str) -> None:
    """Removes a folder with all it holds. Only for folders that the caller made itself."""
    fs, hpath = _on_file_system(spark, path)
    fs.delete(hpath, True)
