"""Reading corpus tables and storing intermediate ones in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ratecraft.session import checkpoint_root


def corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """``{data_dir}/{name}.parquet`` as a DataFrame."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the folder in ``spark.checkpoint.dir`` and read it back.

    Later steps then start from a plain scan that survives lost executors. Each
    call takes a new folder, so nothing that exists is overwritten.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/corpus/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small_batches(spark: SparkSession, rows: int = 500) -> None:
    """From now on, hand this session's Python workers at most ``rows`` rows at once.

    Texts are long next to usual rows. With Spark's default of 10,000 rows, a
    batch and its copies in the JVM and in Python take hundreds of megabytes
    for each task. A lower setting of the session stays.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    now = int(spark.conf.get(name))
    spark.conf.set(name, str(min(now, rows) if now > 0 else rows))
