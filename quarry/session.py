"""Session helpers: where written tables go, and how functions reach executors."""

from __future__ import annotations

import sys
import tempfile
import time
import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """Shared folder for tables the jobs write, taken from ``spark.checkpoint.dir``.

    On a cluster the setting must name a shared file system. Only a local-mode
    session without the setting gets a fresh temporary folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="quarry-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable: point the context at the shared folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(work_root(spark) + "/rdd")


def new_output_dir(spark: SparkSession, label: str) -> str:
    """A folder no earlier run used, under the shared work root, for one job's tables."""
    stamp = time.strftime("%Y%m%d-%H%M%S")
    return f"{work_root(spark)}/quarry/{label}-{stamp}-{uuid.uuid4().hex[:8]}"


def ship_by_value(module_name: str) -> None:
    """Pickle a module's functions by value into tasks, so executors need not have the package installed."""
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])
