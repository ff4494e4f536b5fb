"""Session-level helpers: where to checkpoint and where to put job output."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``. On a cluster it must be set to shared
    storage. Only a local session without it gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        root = configured
    elif sc.getCheckpointDir():
        root = sc.getCheckpointDir()
    elif _is_local(spark):
        root = tempfile.mkdtemp(prefix="dinestat-checkpoints-")
    else:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an HDFS or object-store folder) before running."
        )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


_intermediates: list[str] = []


def intermediate_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder for a table that only serves later steps; it goes with
    ``drop_intermediates``."""
    _intermediates.append(run_folder(spark, purpose))
    return _intermediates[-1]


def drop_intermediates(spark: SparkSession) -> int:
    """Remove the intermediate tables that this process has written so far,
    and return their number. Call it once the results that were built on them
    are written; DataFrames that still read them fail afterwards."""
    dropped = 0
    while _intermediates:
        path = spark._jvm.org.apache.hadoop.fs.Path(_intermediates.pop())
        dropped += bool(path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True))
    return dropped


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one run's output."""
    return f"{checkpoint_root(spark)}/dinestat-{purpose}-{uuid.uuid4().hex}"
