"""Request log lines masked as they arrive, appended to a shareable log.

The file sink records every committed batch in its metadata log, so after a
stop the query resumes from its checkpoint and no line is written twice or
lost; late lines are written like any other (there is no event-time state).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from epiflow import schemas
from epiflow.plans.requests import redact_secrets


def read_log_stream(spark: SparkSession, source_dir: str, file_glob: str = "*.parquet",
                    max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schemas.REQUEST_LOG).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def start(log_stream: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True,
          processing_time: str | None = None) -> StreamingQuery:
    writer = (redact_secrets(log_stream).writeStream.format("parquet").outputMode("append")
              .option("path", out_dir).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    return writer.start()


def read_output(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(out_dir)
