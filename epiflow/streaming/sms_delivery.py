"""Delivery callbacks as a stream, keeping the SMS log up to date.

The callbacks are folded per provider message id by a streaming
aggregation (``max_by`` per column over the arrival sequence), whose state
lives in the state store and is restored from the checkpoint after a stop.
Each column keeps the value of the callback with the highest sequence that
sets it, so the result does not depend on batch boundaries, and a callback
seen twice changes nothing.  No watermark: a callback may come at any time.

After each micro-batch the log rows of the touched message ids are written,
with their folded values, to a new folder ``<updates>/batch_id=<n>/attempt=<id>``.
A batch that runs again after a failure writes another attempt with the
same rows (the fold is deterministic), and a failed attempt leaves no
committed files, so readers lose nothing and apply nothing twice: the
current log is the base log overlaid with the row of the newest batch for
each log id (``current_log``).  Nothing is ever overwritten or deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from epiflow import schemas
from epiflow.plans.messaging import SMS_COLUMNS, apply_folded, fold_delivery_reports

# Touched message ids of one micro-batch are broadcast to the log scan only
# up to this many; larger batches use a shuffle join.
BROADCAST_TOUCHED_LIMIT = 2_000_000


def read_reports_stream(spark: SparkSession, source_dir: str, file_glob: str = "*.parquet",
                        max_files_per_trigger: int | None = None) -> DataFrame:
    reader = (spark.readStream.schema(schemas.SMS_DELIVERY_REPORTS)
              .option("pathGlobFilter", file_glob))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def start(reports: DataFrame, base_logs: DataFrame, updates_dir: str, checkpoint: str,
          available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    folded = fold_delivery_reports(reports)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        touched = batch.persist()
        try:
            keys = touched.select("providerMessageId")
            if touched.count() <= BROADCAST_TOUCHED_LIMIT:
                keys = F.broadcast(keys)
            rows = apply_folded(base_logs.join(keys, "providerMessageId", "left_semi"), touched)
            attempt = uuid.uuid4().hex
            (rows.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
             .write.mode("errorifexists").parquet(f"{updates_dir}/batch_id={batch_id}/attempt={attempt}"))
        finally:
            touched.unpersist()

    writer = (folded.writeStream.outputMode("update").foreachBatch(upsert)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    return writer.start()


def current_log(spark: SparkSession, base_logs: DataFrame, updates_dir: str) -> DataFrame:
    """The SMS log with every written update applied (newest batch wins)."""
    try:
        updates = spark.read.parquet(updates_dir)
    except Exception:
        return base_logs.select(*SMS_COLUMNS)
    newest = (updates.withColumn("_n", F.row_number().over(
        Window.partitionBy("id").orderBy(F.col("batch_id").desc(), F.col("attempt")))).where("_n = 1")
        .select(*SMS_COLUMNS))
    return base_logs.select(*SMS_COLUMNS).join(newest.select("id"), "id", "left_anti").unionByName(newest)
