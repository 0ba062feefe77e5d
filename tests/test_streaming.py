import os

import numpy as np
import pytest
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from epiflow.plans import messaging, requests
from epiflow.streaming import late_rate_limit, rate_limit, redact, sms_delivery


def _split(src: str, out_dir: str, order_col: str, parts: int) -> list[str]:
    """Write the table as several files, in order of ``order_col``."""
    table = pq.read_table(src)
    df = table.to_pandas().sort_values(order_col)
    os.makedirs(out_dir, exist_ok=True)
    names = []
    bounds = np.linspace(0, len(df), parts + 1).astype(int)
    for i, (lo, hi) in enumerate(zip(bounds[:-1], bounds[1:])):
        chunk = df.iloc[lo:hi]
        name = f"part-{i:03d}.parquet"
        pq.write_table(pa.Table.from_pandas(chunk, schema=table.schema, preserve_index=False),
                       os.path.join(out_dir, name))
        names.append(name)
    return names


def _stage(src_files: str, live: str, names: list[str]) -> None:
    os.makedirs(live, exist_ok=True)
    for n in names:
        os.link(os.path.join(src_files, n), os.path.join(live, n))


def test_sms_stream_equals_batch_fold_across_restarts(spark, sf001, scratch):
    files = os.path.join(scratch, "files")
    names = _split(f"{sf001}/sms_delivery_reports.parquet", files, "received_seq", 6)
    live = os.path.join(scratch, "live")
    logs = spark.read.parquet(f"{sf001}/sms_logs.parquet")
    updates, ckpt = os.path.join(scratch, "updates"), os.path.join(scratch, "ckpt")
    for batch in (names[:2], names[2:5], names[5:]):          # stop and restart twice
        _stage(files, live, batch)
        stream = sms_delivery.read_reports_stream(spark, live, max_files_per_trigger=1)
        sms_delivery.start(stream, logs, updates, ckpt).awaitTermination()
    # a restart with nothing new changes nothing
    sms_delivery.start(sms_delivery.read_reports_stream(spark, live), logs, updates, ckpt).awaitTermination()
    got = sms_delivery.current_log(spark, logs, updates)
    want = messaging.sms_delivery_apply(logs, spark.read.parquet(f"{sf001}/sms_delivery_reports.parquet"))
    assert got.count() == logs.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_redact_stream_writes_each_line_once(spark, sf001, scratch):
    files = os.path.join(scratch, "files")
    names = _split(f"{sf001}/request_log.parquet", files, "request_id", 5)
    live, out, ckpt = (os.path.join(scratch, x) for x in ("live", "out", "ckpt"))
    for batch in (names[:3], names[3:]):
        _stage(files, live, batch)
        redact.start(redact.read_log_stream(spark, live, max_files_per_trigger=2), out, ckpt).awaitTermination()
    got = redact.read_output(spark, out)
    want = requests.redact_secrets(spark.read.parquet(f"{sf001}/request_log.parquet"))
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def _fold_in_id_order(log: pd.DataFrame, limit: int, window_s: int) -> dict:
    key = log.ip.combine_first(log.remote_address).fillna("unknown")
    t = [ts.value // 1000 for ts in log.received_at]
    state, out = {}, {}
    for rid, k, ti in sorted(zip(log.request_id, key, t)):
        s = state.get(k)
        if s is None or ti > s[1]:
            s = [ti, ti + window_s * 1_000_000, 1]
            out[rid] = (True, s[0])
        elif s[2] >= limit:
            out[rid] = (False, s[0])
        else:
            s[2] += 1
            out[rid] = (True, s[0])
        state[k] = s
    return out


def test_rate_limit_stream_equals_fold_in_request_order(spark, sf001, scratch):
    files = os.path.join(scratch, "files")
    names = _split(f"{sf001}/request_log.parquet", files, "request_id", 4)
    live, out, ckpt = (os.path.join(scratch, x) for x in ("live", "out", "ckpt"))
    for batch in (names[:1], names[1:]):
        _stage(files, live, batch)
        log = redact.read_log_stream(spark, live, max_files_per_trigger=1)
        rate_limit.start(log, out, ckpt, limit=2, window_seconds=3600).awaitTermination()
    got = {r.request_id: (r.allowed, r.window_start) for r in spark.read.parquet(out).collect()}
    want = _fold_in_id_order(pd.read_parquet(f"{sf001}/request_log.parquet"), 2, 3600)
    assert set(got) == set(want)
    for rid, (allowed, start_us) in want.items():
        assert got[rid][0] == allowed, rid
        assert int(pd.Timestamp(got[rid][1]).value // 1000) == start_us, rid


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_registered_streams_end_at_their_batch_twins(spark, folder):
    from epiflow import entrypoints
    sf001 = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = entrypoints.stream_sms_delivery(spark, sf001)
    want = entrypoints.sms_delivery_apply(spark, sf001)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    got = entrypoints.stream_redact_secrets(spark, sf001)
    want = entrypoints.redact_secrets(spark, sf001)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    got = {r.request_id: r.allowed for r in entrypoints.stream_rate_limit(spark, sf001).collect()}
    want = _fold_in_id_order(pd.read_parquet(f"{sf001}/request_log.parquet"), 100, 60)
    assert got == {rid: allowed for rid, (allowed, _) in want.items()}


def test_registered_streams_read_folders_of_part_files(spark, sf001, scratch):
    from epiflow import entrypoints
    for name, order in (("request_log", "request_id"), ("request_log_files", "request_id"),
                        ("sms_delivery_reports", "received_seq"), ("sms_logs", "id")):
        _split(f"{sf001}/{name}.parquet", os.path.join(scratch, f"{name}.parquet"), order, 3)
    for stream in (entrypoints.stream_rate_limit, entrypoints.stream_rate_limit_late,
                   entrypoints.stream_redact_secrets, entrypoints.stream_sms_delivery):
        got, want = stream(spark, scratch), stream(spark, sf001)
        assert got.count() == want.count() > 0, stream.__name__
        assert got.exceptAll(want).count() == 0, stream.__name__


def _fold_in_arrival_order(lines: pd.DataFrame, limit: int, window_s: int) -> dict:
    lines = lines.sort_values(["file_no", "line_no", "request_id"])
    decided = _fold_in_id_order(lines.assign(request_id=range(len(lines))), limit, window_s)
    return {lines.request_id.iloc[place]: decision for place, decision in decided.items()}


@pytest.mark.parametrize("limit, window_s, parts", [(2, 3600, 5), (100, 60, 2)])
def test_late_lines_are_decided_as_they_arrive(spark, sf001, scratch, limit, window_s, parts):
    lines = pd.read_parquet(f"{sf001}/request_log_files.parquet", columns=["file_no", "line_no", "request_id", "ip", "remote_address", "received_at"])
    files = os.path.join(scratch, "files")
    os.makedirs(files)
    table = pq.read_table(f"{sf001}/request_log_files.parquet").sort_by([(c, "ascending") for c in ("file_no", "line_no", "request_id")])
    bounds = np.linspace(0, len(table), parts + 1).astype(int)      # cuts through files of the collectors
    names = [f"part-{i}.parquet" for i in range(parts)]
    for i, (name, lo, hi) in enumerate(zip(names, bounds[:-1], bounds[1:])):
        pq.write_table(table.slice(lo, hi - lo), os.path.join(files, name))
        os.utime(os.path.join(files, name), (1_700_000_000 + i, 1_700_000_000 + i))
    live, home = os.path.join(scratch, "live"), os.path.join(scratch, "home")
    for batch in (names[:1], names[1:], []):                        # stop and restart twice
        _stage(files, live, batch)
        stream = late_rate_limit.read_lines_stream(spark, live, max_files_per_trigger=1)
        late_rate_limit.start(stream, home, limit, window_s).awaitTermination()
    # what an attempt that failed half-way left behind is not read
    spark.createDataFrame([(1, "x", True, None)], late_rate_limit.DECISIONS).write.parquet(f"{home}/decisions/batch_id=0/attempt=failed")
    found = late_rate_limit.read_decisions(spark, home).toPandas()
    got = {rid: (ok, at.value // 1000) for rid, ok, at in zip(found.request_id, found.allowed, found.window_start)}
    assert len(found) == len(got) and got == _fold_in_arrival_order(lines, limit, window_s)
    assert not all(ok for ok, _ in got.values())
