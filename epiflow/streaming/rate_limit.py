"""Rate limiting over the request log read as a stream.

Requests are decided in arrival order (request id order) with each
client's window state (start, reset, count) kept in the state store by
``applyInPandasWithState``; the state survives restarts through the
checkpoint and is never evicted.  Inside a micro-batch the rows of a client
are sorted by request id before the fold, so the decisions equal one fold
over the whole log in request id order, whatever the batch boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from epiflow.operators.rate_limit import DEFAULT_LIMIT, DEFAULT_WINDOW_SECONDS, fold_windows
from epiflow.plans.requests import client_key

OUTPUT_SCHEMA = "request_id long, client_key string, allowed boolean, window_start_us long"
STATE_SCHEMA = "start_us long, reset_us long, count long"


def decisions(log_stream: DataFrame, limit: int = DEFAULT_LIMIT,
              window_seconds: float = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    from epiflow.sources import ship_library
    ship_library(log_stream.sparkSession)
    window_us = int(round(window_seconds * 1_000_000))
    staged = log_stream.select("request_id", client_key().alias("client_key"),
                               F.unix_micros("received_at").alias("t_us"))

    def decide(key: tuple, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(batches), ignore_index=True).sort_values("request_id", kind="stable")
        carried = {"key": key[0]}
        if state.exists:
            start_us, reset_us, count = state.get
            carried.update(start=int(start_us), reset=int(reset_us), count=int(count))
        allowed, starts = fold_windows([key[0]] * len(rows), rows["t_us"].to_numpy(), limit, window_us, carried)
        state.update((carried["start"], carried["reset"], carried["count"]))
        yield pd.DataFrame({"request_id": rows["request_id"].to_numpy(), "client_key": key[0],
                            "allowed": allowed, "window_start_us": starts})

    decided = staged.groupBy("client_key").applyInPandasWithState(
        decide, OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)
    return decided.select("request_id", "client_key", "allowed",
                          F.timestamp_micros("window_start_us").alias("window_start"))


def start(log_stream: DataFrame, out_dir: str, checkpoint: str, limit: int = DEFAULT_LIMIT,
          window_seconds: float = DEFAULT_WINDOW_SECONDS, available_now: bool = True,
          processing_time: str | None = None) -> StreamingQuery:
    writer = (decisions(log_stream, limit, window_seconds).writeStream.format("parquet")
              .outputMode("append").option("path", out_dir).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    return writer.start()
