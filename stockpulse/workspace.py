"""Where jobs keep checkpoints, staged files and tables they produce.

On a cluster the shared folder named by ``spark.checkpoint.dir`` is used, so every executor
and a restarted driver see the same files. Only when a session has no such setting (a local
test session) is a private folder created and registered as the checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_SETTING = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; a fresh private one only if none is set.

    The folder comes from ``spark.checkpoint.dir`` or from an earlier
    ``SparkContext.setCheckpointDir``. Without either (a local session), a temporary folder
    is registered as the checkpoint folder; on a cluster that is an error.
    """
    sc = spark.sparkContext
    root = spark.conf.get(_SETTING, None) or sc.getConf().get(_SETTING, None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if sc.getCheckpointDir() is None:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError(f"set {_SETTING} to a folder that the driver and all executors share")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="stockpulse-"))
    return sc.getCheckpointDir().rstrip("/")


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A folder path, unique to this run, below the shared root. Spark creates it on write."""
    return f"{shared_root(spark)}/{purpose}-{uuid.uuid4().hex}"
