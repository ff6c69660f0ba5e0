"""Where jobs write their outputs: a shared folder named by the cluster."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Jobs write tables, exports and streaming progress below it, so every
    executor sees the same files and a lost executor loses no output.  The
    folder is `spark.checkpoint.dir` when the session was started with it,
    else the SparkContext's checkpoint directory.  Only a local-mode session
    with neither gets a fresh folder of its own, since there the machine is
    the whole cluster.
    """
    sc = spark.sparkContext
    value = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if value:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(value)
        return value.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"{CHECKPOINT_DIR_KEY} is not set; point it at a folder all executors share")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="pricelens-"))
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run of one job, below the shared folder."""
    return f"{shared_dir(spark)}/pricelens/{purpose}/{uuid.uuid4().hex}"


def written(table: DataFrame, purpose: str) -> DataFrame:
    """Write a table below the shared folder and read it back.

    It is then computed once, outlives lost executors, and has a size that
    Spark knows when it chooses a join.
    """
    path = new_run_dir(table.sparkSession, purpose)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
