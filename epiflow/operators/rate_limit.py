"""Fixed-window rate limiting as a distributed fold.

The rule: per client, requests are taken in order; a request at time t opens
a new window when the client has none or t > reset (so a request exactly at
reset still belongs to the old window), with reset = t + window and count 1.
Otherwise it is allowed while count < limit (count + 1) and rejected after
that; rejected requests never move a window.

Windows are anchored at each client's own first request, not at the epoch,
so ``F.window`` does not express it, and the decision for a request depends
on every earlier request of its client: it is a fold.  The fold runs where
the data already sits: the log is hash-partitioned by client and sorted by
(client, time, id) inside each partition, then one pass of ``mapInPandas``
carries O(1) state (current client, window start, reset, count) through the
sorted Arrow batches.  No client's requests are ever gathered into a list.
Times cross into Python as epoch microseconds, which keeps the fold
independent of the session time zone.

Hot clients (more requests than a threshold; found first by one count per
client, at most rows / threshold of them) are split before the fold: a
request that comes more than one window after the previous request of its
client always opens a new window, whatever happened before, so a client's
requests fall into independent segments at such gaps.  Gaps are found per (client, day) with a window
function, segment numbers are made continuous with per-day offsets computed
on a table of one row per client and day, and the fold runs per (client,
segment).  A busy gateway with idle periods is thereby spread over many
tasks.

A segment that is still large (an unbroken stream of requests) goes through
a block-parallel fold instead: its time line is cut into blocks of a fixed
number of window lengths.  The state entering a block is either "no open
window" or an open window started by one of the requests in the last window
length of the previous block, so each block is folded once per possible
entry state (vectorised, linear in the block's rows), giving a table from
entry to exit state.  A parallel prefix over those tables (joins, log2 of the
number of blocks deep) fixes the true entry of every block, and each block
is then folded again from its true entry, all blocks in parallel.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_LIMIT = 100
DEFAULT_WINDOW_SECONDS = 60


def fold_windows(keys: list, times_us: np.ndarray, limit: int, window_us: int, state: dict):
    """Decide a run of requests in which each key's stand together; ``state`` carries
    over between runs.  Goes from window to window, not from request to request."""
    n = len(keys)
    allowed = np.zeros(n, dtype=bool)
    starts = np.empty(n, dtype=np.int64)
    edges = [0, *(i for i in range(1, n) if keys[i] != keys[i - 1]), n] if n else []
    for begin, end in pairwise(edges):
        if "key" not in state or state["key"] != keys[begin]:
            state.clear()
            state["key"] = keys[begin]
        # a late request belongs to the open window, so only new highest times can open one
        highest = np.maximum.accumulate(times_us[begin:end])
        at = begin
        while at < end:
            if state.get("reset") is None or times_us[at] > state["reset"]:
                start = int(times_us[at])
                state.update(start=start, reset=start + window_us, count=0)
            after = begin + int(np.searchsorted(highest, state["reset"], side="right"))
            taken = min(limit - state["count"], after - at)
            allowed[at:at + taken] = True
            starts[at:after] = state["start"]
            state["count"] += taken
            at = after
    return allowed, starts


DAY_US = 86_400 * 1_000_000


def gap_segments(df: DataFrame, key: str, t_us: str, order: str, gap_us: int) -> DataFrame:
    """Add ``_seg``: per ``key``, the number of gaps longer than ``gap_us``
    before each row (rows in order of ``t_us``, ``order``).  Computed per
    (key, day) plus per-day offsets, so no key is gathered whole."""
    from pyspark.sql import Window
    local_w = Window.partitionBy(key, "_day").orderBy(t_us, order)
    x = (df.withColumn("_day", F.floor(F.col(t_us) / DAY_US))
         .withColumn("_prev", F.lag(t_us).over(local_w)))
    x = x.withColumn("_local_gaps", F.sum(
        (F.col("_prev").isNotNull() & (F.col(t_us) - F.col("_prev") > gap_us)).cast("int")).over(
        local_w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    per_day = x.groupBy(key, "_day").agg(F.min(t_us).alias("_first"), F.max(t_us).alias("_last"),
                                         F.max("_local_gaps").alias("_day_gaps"))
    days_w = Window.partitionBy(key).orderBy("_day")
    prev_last = F.lag("_last").over(days_w)
    per_day = per_day.withColumn("_opens", (prev_last.isNull() | (F.col("_first") - prev_last > gap_us)).cast("int"))
    per_day = per_day.withColumn("_before", F.coalesce(F.sum(F.col("_opens") + F.col("_day_gaps")).over(
        days_w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return (x.join(per_day.select(key, "_day", "_opens", "_before"), [key, "_day"])
            .withColumn("_seg", (F.col("_before") + F.col("_opens") + F.col("_local_gaps")).cast("bigint"))
            .drop("_day", "_prev", "_local_gaps", "_opens", "_before"))


HOT_SEGMENT_ROWS = 2_000_000
BLOCK_WINDOWS = 64
NO_ENTRY = -(2**63)


def _block_exits(entry_t: np.ndarray, t: np.ndarray, window_us: int,
                 block_end: int) -> tuple[np.ndarray, np.ndarray]:
    """For each entry (an open window started at ``entry_t``, or ``NO_ENTRY`` for no
    open window), the index of the last window start inside the block (-1
    when none) and whether that window is still open at the block's end."""
    n = len(t)
    fresh = entry_t == NO_ENTRY
    # first request that opens a new window after the entry's window
    cur = np.where(fresh, 0, np.searchsorted(t, entry_t + window_us, side="right"))
    last = np.full(len(entry_t), -1, dtype=np.int64)
    active = cur < n
    while active.any():
        idx = np.nonzero(active)[0]
        last[idx] = cur[idx]
        cur[idx] = np.searchsorted(t, t[cur[idx]] + window_us, side="right")
        active = cur < n
    open_at_end = (last >= 0) & (t[np.maximum(last, 0)] + window_us >= block_end)
    return last, open_at_end


def _compose_up(level: DataFrame, meta: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Entry-to-exit tables of ranges twice as long: range Q joins ranges 2Q
    and 2Q+1; the exit of the left part is the entry of the right part when
    the two are adjacent blocks (else the right part starts with no open
    window)."""
    keys = ["_k", "_seg", "_Q"]
    left = level.where(F.col("_q") % 2 == 0).withColumn("_Q", F.col("_q") / 2)
    right = level.where(F.col("_q") % 2 == 1).withColumn("_Q", (F.col("_q") - 1) / 2)
    left_meta = meta.where(F.col("_q") % 2 == 0).select(
        "_k", "_seg", (F.col("_q") / 2).cast("bigint").alias("_Q"),
        F.col("_first").alias("_lf"), F.col("_last").alias("_ll"))
    right_meta = meta.where(F.col("_q") % 2 == 1).select(
        "_k", "_seg", ((F.col("_q") - 1) / 2).cast("bigint").alias("_Q"),
        F.col("_first").alias("_rf"), F.col("_last").alias("_rl"))
    left = left.withColumn("_Q", F.col("_Q").cast("bigint"))
    right = right.withColumn("_Q", F.col("_Q").cast("bigint"))
    has_right = F.col("_rf").isNotNull()
    joined = left.join(left_meta, keys).join(right_meta, keys, "left")
    joined = joined.withColumn("_re", F.when(
        has_right & (F.col("_rf") == F.col("_ll") + 1) & (F.col("exit_o") != NO_ENTRY), F.col("exit_o"))
        .otherwise(F.lit(NO_ENTRY)))
    right_rows = right.select("_k", "_seg", "_Q", F.col("entry_o").alias("_re"),
                              F.col("exit_o").alias("_ro"), F.col("exit_t").alias("_rt"),
                              F.col("exit_count").alias("_rc"))
    composed = joined.join(right_rows, keys + ["_re"], "left")
    missing = has_right & F.col("_ro").isNull()
    composed = composed.select(
        "_k", "_seg", F.col("_Q").alias("_q"), "entry_o",
        F.when(missing, F.raise_error(F.lit("rate-limit block tables do not chain")))
        .when(has_right, F.col("_ro")).otherwise(F.col("exit_o")).alias("exit_o"),
        F.when(has_right, F.col("_rt")).otherwise(F.col("exit_t")).alias("exit_t"),
        F.when(has_right, F.col("_rc")).otherwise(F.col("exit_count")).alias("exit_count"))
    new_meta = left_meta.join(right_meta, keys, "left").select(
        "_k", "_seg", F.col("_Q").alias("_q"), F.col("_lf").alias("_first"),
        F.coalesce("_rl", "_ll").alias("_last"))
    return composed, new_meta


def _true_entries(table: DataFrame) -> DataFrame:
    """The state entering every block of every hot segment, by a parallel
    prefix over the blocks' entry-to-exit tables: an up-sweep composes the
    tables of ranges of 2, 4, 8, ... blocks, a down-sweep hands each range
    its entry (a segment starts with no open window).  Every step is a join
    of small tables, checkpointed to the shared folder, so no segment is ever
    gathered into one task; a segment of m blocks takes about 2 log2(m)
    steps."""
    from pyspark.sql import Window

    blocks = table.select("_k", "_seg", "_block").distinct()
    blocks = blocks.withColumn("_q", (F.row_number().over(
        Window.partitionBy("_k", "_seg").orderBy("_block")) - 1).cast("bigint")).checkpoint()
    level = table.join(blocks, ["_k", "_seg", "_block"]).select(
        "_k", "_seg", "_q", "entry_o", "exit_o", "exit_t", "exit_count").checkpoint()
    meta = blocks.select("_k", "_seg", "_q", F.col("_block").alias("_first"),
                         F.col("_block").alias("_last")).checkpoint()
    top = blocks.agg(F.max("_q")).first()[0]
    if top is None:
        # hot clients whose segments are all small: nothing takes this path
        return blocks.select("_k", "_seg", "_block", F.lit(NO_ENTRY).alias("start_t"),
                             F.lit(0).cast("bigint").alias("start_count"))
    blocks_max = top + 1
    levels = [(level, meta)]
    while (1 << (len(levels) - 1)) < blocks_max:
        level, meta = _compose_up(*levels[-1])
        levels.append((level.checkpoint(), meta.checkpoint()))

    fresh = [F.lit(NO_ENTRY).alias("entry_o"), F.lit(NO_ENTRY).alias("start_t"),
             F.lit(0).cast("bigint").alias("start_count")]
    entries = levels[-1][1].select("_k", "_seg", "_q", *fresh)
    for level, meta in reversed(levels[:-1]):
        keys = ["_k", "_seg", "_q"]
        parent = entries.withColumnRenamed("_q", "_Q")
        left = parent.select("_k", "_seg", (F.col("_Q") * 2).alias("_q"), "entry_o", "start_t", "start_count")
        through_left = (parent.select("_k", "_seg", (F.col("_Q") * 2).alias("_q"), "entry_o")
                        .join(level, keys + ["entry_o"])
                        .join(meta.select("_k", "_seg", "_q", F.col("_last").alias("_ll")), keys)
                        .select("_k", "_seg", (F.col("_q") + 1).alias("_q"), "exit_o", "exit_t", "exit_count", "_ll"))
        right = (through_left.join(meta.select("_k", "_seg", "_q", F.col("_first").alias("_rf")), keys)
                 .select("_k", "_seg", "_q",
                         *[F.when((F.col("_rf") == F.col("_ll") + 1) & (F.col("exit_o") != NO_ENTRY), F.col(c))
                           .otherwise(d).alias(a)
                           for c, d, a in (("exit_o", F.lit(NO_ENTRY), "entry_o"),
                                           ("exit_t", F.lit(NO_ENTRY), "start_t"),
                                           ("exit_count", F.lit(0).cast("bigint"), "start_count"))]))
        entries = left.unionByName(right).checkpoint()
    return entries.join(blocks, ["_k", "_seg", "_q"]).select("_k", "_seg", "_block", "start_t", "start_count")


def _hot_segment_decisions(staged: DataFrame, limit: int, window_us: int) -> DataFrame:
    """Block-parallel fold of large (key, segment) runs; see the module notes.
    ``staged`` carries ``_bw``, the block length in windows of its segment."""
    from epiflow.sources import shared_dir
    shared_dir(staged.sparkSession)
    block_us = F.col("_bw") * F.lit(window_us)
    rows = staged.withColumn("_block", F.floor(F.col("_t") / block_us).cast("bigint"))
    tail = rows.where(F.col("_t") >= (F.col("_block") + 1) * block_us - window_us)
    candidates = tail.select("_k", "_seg", "_bw", (F.col("_block") + 1).alias("_block"), "_t", "_o",
                             F.lit(1).alias("_kind"))
    phase_a_in = rows.select("_k", "_seg", "_bw", "_block", "_t", "_o", F.lit(0).alias("_kind")).unionByName(
        candidates)
    table_schema = ("_k string, _seg long, _block long, entry_o long, entry_t long, entry_count long, "
                    "exit_o long, exit_t long, exit_count long")
    table_schema_cols = [c.split()[0] for c in table_schema.split(", ")]

    def block_table(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["_t", "_o"], kind="stable")
        main = pdf[pdf["_kind"] == 0]
        cand = pdf[pdf["_kind"] == 1]
        k, seg, block = pdf["_k"].iloc[0], pdf["_seg"].iloc[0], int(pdf["_block"].iloc[0])
        block_end = (block + 1) * int(pdf["_bw"].iloc[0]) * window_us
        t = main["_t"].to_numpy(dtype=np.int64)
        o = main["_o"].to_numpy(dtype=np.int64)
        ct = cand["_t"].to_numpy(dtype=np.int64)
        # requests of a candidate's window before this block: from it to the end
        ccount = np.minimum(limit, len(ct) - np.arange(len(ct)))
        entry_t = np.concatenate([[NO_ENTRY], ct])
        entry_o = np.concatenate([[NO_ENTRY], cand["_o"].to_numpy(dtype=np.int64)])
        entry_count = np.concatenate([[0], ccount])
        if len(t) == 0:
            return pd.DataFrame(columns=table_schema_cols)
        last, open_end = _block_exits(entry_t, t, window_us, block_end)
        # requests of the exit window inside this block, capped at the limit
        exit_count = np.where(open_end, np.minimum(limit, len(t) - last), 0)
        return pd.DataFrame({
            "_k": k, "_seg": seg, "_block": block,
            "entry_o": entry_o, "entry_t": entry_t, "entry_count": entry_count,
            "exit_o": np.where(open_end, o[np.maximum(last, 0)], NO_ENTRY),
            "exit_t": np.where(open_end, t[np.maximum(last, 0)], NO_ENTRY),
            "exit_count": exit_count,
        })

    table = phase_a_in.groupBy("_k", "_seg", "_block").applyInPandas(block_table, table_schema)

    entries = _true_entries(table.checkpoint())
    carry_cols = [c for c in staged.columns if c not in ("_k", "_seg", "_t", "_o", "_bw")]
    out_schema = T.StructType(rows.schema.fields + [
        T.StructField("start_t", T.LongType()), T.StructField("start_count", T.LongType()),
        T.StructField("_allowed", T.BooleanType()), T.StructField("_start", T.LongType())])

    def refold(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["_t", "_o"], kind="stable")
        start_t, count = int(pdf["start_t"].iloc[0]), int(pdf["start_count"].iloc[0])
        state = {"key": pdf["_k"].iloc[0]}
        if start_t != NO_ENTRY:
            state.update(start=start_t, reset=start_t + window_us, count=count)
        allowed, starts = fold_windows([state["key"]] * len(pdf), pdf["_t"].to_numpy(), limit, window_us, state)
        return pdf.assign(_allowed=allowed, _start=starts)

    joined = rows.join(entries, ["_k", "_seg", "_block"])
    decided = joined.groupBy("_k", "_seg", "_block").applyInPandas(refold, out_schema)
    return decided.select("_k", "_seg", "_t", "_o", *carry_cols, "_allowed", "_start")


def _plain_fold(staged: DataFrame, limit: int, window_us: int) -> DataFrame:
    """The fold over (key, segment) runs, one sorted pass per partition."""
    staged = staged.repartition("_k", "_seg").sortWithinPartitions("_k", "_seg", "_t", "_o")
    out_schema = T.StructType(staged.schema.fields + [
        T.StructField("_allowed", T.BooleanType()),
        T.StructField("_start", T.LongType()),
    ])

    def fold(batches):
        state: dict = {}
        for pdf in batches:
            allowed, starts = fold_windows(list(zip(pdf["_k"], pdf["_seg"])), pdf["_t"].to_numpy(),
                                           limit, window_us, state)
            yield pdf.assign(_allowed=allowed, _start=pd.Series(starts, index=pdf.index))

    return staged.mapInPandas(fold, out_schema)


def hot_keys(staged: DataFrame, hot_key_rows: int) -> list:
    """Keys with more than ``hot_key_rows`` rows.  There are at most
    rows / hot_key_rows of them, so the list is small by construction; it is
    found by one partial-aggregated count over the key column."""
    counts = staged.groupBy("_k").agg(F.count(F.lit(1)).alias("_n"))
    return [r["_k"] for r in counts.where(F.col("_n") > hot_key_rows).select("_k").collect()]


def fixed_window_decisions(df: DataFrame, key: str, time_col: str, order_col: str,
                           limit: int = DEFAULT_LIMIT,
                           window_seconds: float = DEFAULT_WINDOW_SECONDS,
                           carry: tuple[str, ...] = (),
                           hot_key_rows: int | None = HOT_SEGMENT_ROWS,
                           block_windows: int | None = None) -> DataFrame:
    """Add ``allowed`` and ``window_start`` to every row of ``df``.

    ``key`` identifies the client, rows of a client are decided in order of
    (``time_col``, ``order_col``); ``carry`` columns pass through unchanged,
    so callers need no join back to the input.  Clients with more than
    ``hot_key_rows`` requests are split at idle gaps, and their segments that
    are still larger go through the block-parallel fold; ``None`` folds every
    client in one sequence.  Blocks span ``block_windows`` window lengths
    (64 by default), so every group of the block path holds the requests of
    one block at most, whatever the size of the segment."""
    if limit < 1 or window_seconds <= 0:
        raise ValueError("limit must be >= 1 and window_seconds > 0")
    from epiflow.sources import ship_library
    ship_library(df.sparkSession)
    window_us = int(round(window_seconds * 1_000_000))
    staged = df.select(F.col(key).alias("_k"), F.unix_micros(F.col(time_col)).alias("_t"),
                       F.col(order_col).alias("_o"), *carry)
    hot = hot_keys(staged, hot_key_rows) if hot_key_rows is not None else []
    if not hot:
        decided = _plain_fold(staged.withColumn("_seg", F.lit(0).cast("bigint")), limit, window_us)
    else:
        is_hot = F.coalesce(F.col("_k").isin(hot), F.lit(False))
        cold = _plain_fold(staged.where(~is_hot).withColumn("_seg", F.lit(0).cast("bigint")), limit, window_us)
        segmented = gap_segments(staged.where(is_hot), "_k", "_t", "_o", window_us)
        sizes = segmented.groupBy("_k", "_seg").agg(F.count(F.lit(1)).alias("_n"))
        bw = F.lit(block_windows if block_windows is not None else BLOCK_WINDOWS)
        # at most (rows / hot_key_rows) segments are large: a bounded broadcast
        big = F.broadcast(sizes.where(F.col("_n") > hot_key_rows).select("_k", "_seg", bw.cast("bigint").alias("_bw")))
        small = _plain_fold(segmented.join(big.select("_k", "_seg"), ["_k", "_seg"], "left_anti"), limit, window_us)
        blocked = _hot_segment_decisions(segmented.join(big, ["_k", "_seg"]), limit, window_us)
        decided = cold.unionByName(small).unionByName(blocked)
    return decided.select(
        F.col("_k").alias(key), F.timestamp_micros("_t").alias(time_col),
        F.col("_o").alias(order_col), *carry,
        F.col("_allowed").alias("allowed"),
        F.timestamp_micros("_start").alias("window_start"),
    )
