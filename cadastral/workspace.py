"""Where jobs keep the folders they create.

Jobs that need a folder of their own (a fresh store for an ingest run, a
staging table, a stream's progress) place it under the shared folder the
cluster names in ``spark.checkpoint.dir``. A local session without that
setting gets a temporary folder, as tests do; a cluster session without it
is an error, since machine-local folders are not shared between executors.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set for local sessions if missing."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="cadastral-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, label: str) -> str:
    """A new, empty folder path under the shared root, unique to this call."""
    return os.path.join(shared_root(spark), "cadastral-runs", f"{label}-{uuid.uuid4().hex}")
