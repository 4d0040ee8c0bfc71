"""Session helpers: the shared folder for checkpoints and job state."""
from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    On a local master with no folder configured, a fresh temporary folder is
    used, since a local session's tasks all share one file system.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = sc.getConf().get("spark.checkpoint.dir", None)
    if not conf and sc.master.startswith("local"):
        conf = tempfile.mkdtemp(prefix="planscope-checkpoints-")
    if not conf:
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir() or conf


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the shared checkpoint folder for one run of one job."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
