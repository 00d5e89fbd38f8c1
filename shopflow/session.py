"""Session helpers: reading the shop tables and finding a shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir`` (``<dir>/<name>.parquet``)."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs that write snapshots, tables or checkpoints put them under this
    folder, which every executor can reach. Only a local-mode session that
    names none gets a fresh local folder; a cluster session must name one.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        _ensure_checkpoint_dir(spark, conf_dir)
        return conf_dir
    sc = _context(spark)
    if sc is None:
        raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
    current = sc.getCheckpointDir()
    if current:
        return os.path.dirname(current.rstrip("/"))
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
    local = tempfile.mkdtemp(prefix="shopflow-")
    sc.setCheckpointDir(local)
    return local


def _context(spark: SparkSession):
    """The SparkContext of a classic session; None for a Spark Connect session."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def _ensure_checkpoint_dir(spark: SparkSession, path: str) -> None:
    sc = _context(spark)
    if sc is not None and not sc.getCheckpointDir():
        sc.setCheckpointDir(path)


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one run."""
    return os.path.join(shared_dir(spark), "shopflow-work", f"{label}-{uuid.uuid4().hex[:12]}")


def unique_name(label: str) -> str:
    """A unique catalog name for tables or databases of one run."""
    return f"{label}_{uuid.uuid4().hex[:12]}"
