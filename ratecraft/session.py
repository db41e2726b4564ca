"""Session helpers: building a local session and locating the shared work folder.

Jobs that persist intermediate tables (cached targets, split assignments,
panels, model outputs) write them below the folder the cluster names in
``spark.checkpoint.dir``. On a cluster that folder must be shared storage; the
library never falls back to a machine-local temporary folder there. Only in
local mode, when no folder is configured, a fresh temporary folder is created
for the session.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession


def local_session(app_name: str = "ratecraft", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session with AQE on and the web UI off, for tests and command-line runs."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for persisted tables and checkpoints.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). When it
    is unset and the session runs in local mode, a new temporary folder is
    created and registered as the checkpoint folder; on a cluster an unset
    folder is an error, because a machine-local path would not be visible to
    other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if current:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    path = tempfile.mkdtemp(prefix="ratecraft-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir().rstrip("/")


def work_path(spark: SparkSession, kind: str, source: str, *parts: str) -> str:
    """A stable location for a persisted table derived from ``source``.

    The same job over the same input folder maps to the same path, so a later
    run finds and reuses the stored table.
    """
    tag = hashlib.sha1(os.path.abspath(source).encode("utf-8")).hexdigest()[:12]
    root = checkpoint_root(spark)
    pieces = [root, "ratecraft", kind, tag, *parts]
    return "/".join(p.strip("/") if i else p.rstrip("/") for i, p in enumerate(pieces))
