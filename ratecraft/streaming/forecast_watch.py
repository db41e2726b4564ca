"""Validate forecast deliveries as they land, with Structured Streaming.

A forecasting team drops forecast tables (one or more parquet files per
delivery) into a landing folder. This job watches the folder and, for every
micro-batch of new files, runs the same publication checks as the batch
validator (row count against origins x series x horizon, nulls, negatives,
horizon range, date alignment, quantile crossing, repeated keys) per feature
set. Each result row is appended to a report table with the batch id and
the time it was checked.

The stream's progress lives in its own checkpoint folder, so a restarted job
(or one whose executors were lost) resumes after the last committed batch
and never validates a file twice. By default that folder sits below the
session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ratecraft.plans.forecast_eval import HORIZON, validate_forecast_table
from ratecraft.session import work_path
from ratecraft.sources.schemas import SCHEMAS


def watch_forecast_deliveries(
    spark: SparkSession,
    landing_dir: str,
    report_dir: str,
    checkpoint_dir: str | None = None,
    horizon: int = HORIZON,
    available_now: bool = False,
    max_files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start the validation stream; returns the running query.

    ``available_now`` processes every file present at start and then stops,
    which suits scheduled runs; otherwise the query keeps watching.
    """
    reader = spark.readStream.schema(SCHEMAS["demand_forecast"])
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_batch))
    deliveries = reader.parquet(landing_dir)

    def validate(batch: DataFrame, batch_id: int) -> None:
        report = validate_forecast_table(batch, horizon).select(
            F.lit(batch_id).cast("bigint").alias("batch_id"), F.current_timestamp().alias("checked_at"), "*"
        )
        report.write.mode("append").parquet(report_dir)

    writer = deliveries.writeStream.foreachBatch(validate).option(
        "checkpointLocation", checkpoint_dir or work_path(spark, "stream_checkpoints", landing_dir, "forecast_watch")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
