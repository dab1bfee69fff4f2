"""Shared working folders for jobs that write files.

Jobs that write outputs, versions or streaming checkpoints need a folder that
every executor can reach. The cluster names one in ``spark.checkpoint.dir``;
fresh working folders are made beneath it. Only a local-mode session without
that setting gets a new temporary folder of its own, as tests do.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def _strip_file_scheme(path: str) -> str:
    if path.startswith("file://"):
        return path[len("file://") :]
    if path.startswith("file:"):
        return path[len("file:") :]
    return path


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder (``spark.checkpoint.dir``).

    A local-mode session without one gets a fresh temporary folder, registered
    as its checkpoint folder; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return _strip_file_scheme(current)
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    local = tempfile.mkdtemp(prefix="scan-catalog-")
    sc.setCheckpointDir(local)
    return _strip_file_scheme(sc.getCheckpointDir() or local)


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, not yet existing folder path under the shared root, unique to this call."""
    return os.path.join(shared_root(spark), f"{label}-{uuid.uuid4().hex[:12]}")


def save(df: DataFrame, path: str) -> DataFrame:
    """Evaluate ``df`` once into a new Parquet table at ``path`` and read it back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
