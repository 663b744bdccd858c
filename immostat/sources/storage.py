"""Shared storage locations for checkpoints and job output.

Jobs that cut lineage or keep state need a folder every executor can reach.
The cluster names it in ``spark.checkpoint.dir``; it is read from the session.
Only a local-mode session without that setting gets a private folder under the
system temporary directory (the situation of tests and single-machine runs).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
WAREHOUSE_CONF = "immostat.warehouse.dir"


def shared_dir(spark: SparkSession) -> str:
    """Folder named by ``spark.checkpoint.dir``, also registered as the checkpoint directory."""
    sc = spark.sparkContext
    base = spark.conf.get(CHECKPOINT_CONF, None)
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set: jobs on a cluster need a shared folder for "
                "checkpoints and intermediate tables"
            )
        base = tempfile.mkdtemp(prefix="immostat-")
        spark.conf.set(CHECKPOINT_CONF, base)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def warehouse_root(spark: SparkSession) -> str:
    """Root folder for stored tables: ``immostat.warehouse.dir`` or a folder under the shared dir."""
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if root:
        shared_dir(spark)
        return root.rstrip("/")
    return f"{shared_dir(spark)}/warehouse"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """Fresh folder for one run of ``job``; nothing is ever written there before."""
    return f"{warehouse_root(spark)}/{job}/{uuid.uuid4().hex}"


def table_path(data_dir: str, name: str) -> str:
    """Path of a stored parquet table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str):
    """Read one stored parquet table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))
