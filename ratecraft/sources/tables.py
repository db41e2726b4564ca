"""Readers for the raw tables and a read-through cache for derived tables."""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ratecraft.session import checkpoint_root
from ratecraft.sources.schemas import SCHEMAS


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``{data_dir}/{name}.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy accessors for the raw tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def latest_build(spark: SparkSession, path: str) -> str | None:
    """The newest complete build folder below ``path`` (one holding ``_SUCCESS``), if any."""
    jpath, fs = _fs(spark, path)
    if not fs.exists(jpath):
        return None
    builds = sorted(
        (st.getPath().getName() for st in fs.listStatus(jpath) if st.isDirectory()),
        reverse=True,
    )
    for name in builds:
        if name.startswith("build-"):
            done, _ = _fs(spark, f"{path}/{name}/_SUCCESS")
            if fs.exists(done):
                return f"{path}/{name}"
    return None


def stored(df: DataFrame) -> DataFrame:
    """The same rows, written once to a new folder of the session's checkpoint folder.

    Like ``checkpoint``, but compressed and by column: wide frames take a small
    part of the disk, and later passes read only the columns they use.
    """
    path = f"{checkpoint_root(df.sparkSession)}/ratecraft/stored/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cached_table(
    spark: SparkSession,
    path: str,
    build: Callable[[], DataFrame],
    force: bool = False,
    partition_by: list[str] | None = None,
) -> DataFrame:
    """Return the table stored at ``path``; build and write it first when absent or forced.

    Each build goes to a new ``build-<time>`` folder and readers take the newest
    complete one, so a rebuild never deletes an earlier table and a half-written
    build is never read. Writing and re-reading also cuts the lineage of
    whatever produced the table, so later jobs start from a plain parquet scan.
    """
    found = None if force else latest_build(spark, path)
    if found is None:
        found = f"{path}/build-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        writer = build().write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(found)
    return spark.read.parquet(found)
