"""Rate limiting over log files that collectors deliver late.

Requests are decided as their lines arrive: by file, then line, then request id.
A client's lines can come in any order of time, so each micro-batch is sorted by
client and arrival and folded in one pass over bounded pieces; no client's lines
are gathered.  The window that each client has open goes on to the next batch.

A batch writes its decisions and the open windows to folders of their own, and is
finished once one small file names that attempt.  A batch that runs again after a
failure leaves the earlier attempt unread, or does nothing if that had finished.

    <home>/decisions/batch_id=N/attempt=A    decided requests
    <home>/windows/A                         open window of every client after the batch
    <home>/finished/batch_id=N               the attempt that counts

The next batch reads only the newest windows; older ones may be deleted at any time.
"""

from __future__ import annotations

import uuid
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from epiflow import schemas
from epiflow.operators.rate_limit import DEFAULT_LIMIT, DEFAULT_WINDOW_SECONDS, fold_windows
from epiflow.plans.requests import client_key

ARRIVAL = ["file_no", "line_no", "request_id"]
DECISIONS = "request_id long, client_key string, allowed boolean, window_start timestamp"
WINDOWS = "client_key string, window_start timestamp, taken long"
IS_LINE = -1  # in column taken, which counts the allowed requests of an open window


def read_lines_stream(spark: SparkSession, source_dir: str, file_glob: str = "*.parquet",
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Files are read in the order in which they were written."""
    reader = spark.readStream.schema(schemas.REQUEST_LOG_FILES).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def decide(lines: DataFrame, windows: DataFrame, limit: int, window_seconds: float) -> DataFrame:
    """Decide ``lines`` in order of arrival, given the ``windows`` that clients have open."""
    window_us = int(round(window_seconds * 1_000_000))
    waiting = lines.select(client_key().alias("client_key"), *ARRIVAL, F.unix_micros("received_at").alias("t_us"),
                           F.lit(IS_LINE).cast("long").alias("taken"))
    known = windows.select("client_key", *[F.lit(0).cast("long").alias(c) for c in ARRIVAL],
                           F.unix_micros("window_start").alias("t_us"), "taken")
    # a client's open window comes before its lines
    ordered = waiting.unionByName(known).repartition("client_key").sortWithinPartitions("client_key", F.desc("taken"), *ARRIVAL)

    def fold(batches):
        carried: dict = {}
        for rows in batches:
            keys, times, taken = rows["client_key"].tolist(), rows["t_us"].to_numpy(), rows["taken"].to_numpy()
            allowed, starts = np.zeros(len(rows), dtype=bool), times.copy()
            for begin, end in pairwise([0, *np.flatnonzero(taken != IS_LINE), len(rows)]):
                if begin < end and taken[begin] != IS_LINE:
                    start = int(times[begin])
                    carried = {"key": keys[begin], "start": start, "reset": start + window_us, "count": int(taken[begin])}
                    begin += 1
                allowed[begin:end], starts[begin:end] = fold_windows(keys[begin:end], times[begin:end], limit, window_us, carried)
            yield pd.DataFrame({"request_id": rows["request_id"], "client_key": keys, "allowed": allowed,
                                "start_us": starts})[taken == IS_LINE]

    decided = ordered.select("client_key", "request_id", "t_us", "taken").mapInPandas(
        fold, "request_id long, client_key string, allowed boolean, start_us long")
    return decided.select("request_id", "client_key", "allowed", F.timestamp_micros("start_us").alias("window_start"))


def open_windows(decisions: DataFrame, windows: DataFrame) -> DataFrame:
    """The newest window of every client with its allowed requests, after ``decisions``."""
    counted = decisions.groupBy("client_key", "window_start").agg(F.count_if("allowed").alias("taken"))
    total = counted.unionByName(windows).groupBy("client_key", "window_start").agg(F.sum("taken").alias("taken"))
    newest = total.groupBy("client_key").agg(F.max(F.struct("window_start", "taken")).alias("newest"))
    return newest.select("client_key", "newest.*")


def finished_attempt(spark: SparkSession, home: str, batch_id: int) -> str | None:
    try:
        row = spark.read.schema("attempt string").parquet(f"{home}/finished/batch_id={batch_id}").first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return row and row.attempt


def start(lines: DataFrame, home: str, limit: int = DEFAULT_LIMIT, window_seconds: float = DEFAULT_WINDOW_SECONDS,
          available_now: bool = True, processing_time: str = "1 minute") -> StreamingQuery:
    """Decide all lines that arrive; everything, progress included, is kept below ``home``."""
    if limit < 1 or window_seconds <= 0:
        raise ValueError("limit must be >= 1 and window_seconds > 0")

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if finished_attempt(spark, home, batch_id):
            return
        before = finished_attempt(spark, home, batch_id - 1)
        windows = spark.read.schema(WINDOWS).parquet(f"{home}/windows/{before}") if before else spark.createDataFrame([], WINDOWS)
        attempt = f"a{uuid.uuid4().hex}"
        path = f"{home}/decisions/batch_id={batch_id}/attempt={attempt}"
        decide(batch, windows, limit, window_seconds).write.parquet(path)
        open_windows(spark.read.schema(DECISIONS).parquet(path), windows).write.parquet(f"{home}/windows/{attempt}")
        spark.createDataFrame([(attempt,)], "attempt string").coalesce(1).write.mode("append").parquet(
            f"{home}/finished/batch_id={batch_id}")

    writer = lines.writeStream.foreachBatch(apply).option("checkpointLocation", f"{home}/checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)).start()


def read_decisions(spark: SparkSession, home: str) -> DataFrame:
    """One row per request of all finished batches."""
    finished = spark.read.schema("attempt string, batch_id long").parquet(f"{home}/finished")
    decisions = spark.read.schema(f"{DECISIONS}, batch_id long, attempt string").parquet(f"{home}/decisions")
    return decisions.join(finished, ["batch_id", "attempt"], "left_semi").drop("batch_id", "attempt")
