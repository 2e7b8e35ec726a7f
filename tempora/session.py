"""Where jobs keep the tables they write.

Jobs write their results under the session's checkpoint folder
(``spark.checkpoint.dir``), which on a cluster must be a shared file system
that every executor and the Spark driver can reach. The folder is only chosen
here when none is configured and Spark runs in local mode.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def work_dir(spark: SparkSession) -> str:
    """Return the shared folder for written tables and checkpoints."""
    sc = spark.sparkContext
    base = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if base:
        return base.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that every "
            "executor can reach, such as a distributed file system path"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tempora-"))
    return sc.getCheckpointDir().rstrip("/")


def new_location(spark: SparkSession, name: str) -> str:
    """A fresh path under :func:`work_dir` for a table called ``name``."""
    return f"{work_dir(spark)}/tables/{name}-{uuid.uuid4().hex}"
