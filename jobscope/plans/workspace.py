"""Output folders for jobs that write files.

Jobs write their files below the session's ``spark.checkpoint.dir``, which on
a cluster names a shared folder that every executor can reach. Each run takes
a fresh sub-folder, so nothing is overwritten across runs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; an error when none is set."""
    base = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise ValueError("spark.checkpoint.dir is not set; point it at a shared folder")
    return base.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder path for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/jobscope/{job}/{uuid.uuid4().hex}"
