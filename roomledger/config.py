"""Session-level settings shared by the jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for stored tables, lineage cuts and streaming progress.

    It is the folder named by ``spark.checkpoint.dir``, which on a cluster is
    a shared file system, so what jobs write there survives the loss of an
    executor. A local session that names none gets a folder below its table
    warehouse; on a cluster that folder may lie on the driver's own disk, so
    there the setting is required.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_roomledger_checkpoints"
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of the job ``name`` under the shared root."""
    return f"{checkpoint_root(spark)}/roomledger/{name}/{uuid.uuid4().hex}"
