"""Locating input tables and the shared working folder."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet input table ``name`` stored under ``root``.

    Tables are stored as ``<root>/<name>.parquet`` (a file or a folder).
    Column pruning and filter pushdown reach the scan through Catalyst. The
    folder is listed anew on each call, so files that arrived since are read.
    """
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Jobs that stage files or cut lineage write below the folder named by
    ``spark.checkpoint.dir``; on a cluster that is a shared store every
    executor can reach. Only when a local session names none does this pick
    a fresh local folder and register it; a cluster session without one is an
    error, because its executors could not read such a folder.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    if not re.match(r"local(\[[^\]]*\])?$", spark.sparkContext.master):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    path = tempfile.mkdtemp(prefix="ridgeline-")
    spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)
    return spark.sparkContext.getCheckpointDir() or path


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder below the shared folder for one run of a job."""
    base = shared_dir(spark)
    return os.path.join(base, f"{label}-{uuid.uuid4().hex[:12]}")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable by naming the shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))
