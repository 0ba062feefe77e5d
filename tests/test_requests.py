import datetime as dt
import json

import pytest

from epiflow import entrypoints
from epiflow.operators.rate_limit import fixed_window_decisions
from epiflow.plans import requests, users

ORACLE_QUERIES = ["app_id_class", "json_unwrap", "request_rate_limit", "request_traffic_daily"]


def _log(spark, rows):
    from epiflow import schemas
    base = {f.name: None for f in schemas.REQUEST_LOG.fields}
    return spark.createDataFrame([{**base, **r} for r in rows], schemas.REQUEST_LOG)


def test_json_unwrap_job(spark):
    # made-up bodies for the test, one of them deliberately broken
    rows = [
        {"request_id": 1, "received_at": None, "method": "POST", "path": "/x", "body": ' {"k": [1, {"z": null}]} '},
        {"request_id": 2, "method": "POST", "path": "/x", "body": json.dumps(json.dumps({"a": True}))},
        {"request_id": 3, "method": "POST", "path": "/x", "body": "{broken"},
        {"request_id": 4, "method": "POST", "path": "/x", "body": None},
        {"request_id": 5, "method": "POST", "path": "/x", "body": "42"},
    ]
    import datetime as dt
    for r in rows:
        r["received_at"] = dt.datetime(2026, 1, 1)
    out = {r.request_id: (r.kind, r.decoded) for r in requests.json_unwrap(_log(spark, rows)).collect()}
    assert out == {1: ("object", '{"k":[1,{"z":null}]}'), 2: ("object", '{"a":true}'),
                   3: ("string", '"{broken"'), 5: ("number", "42")}


def test_redacted_log_never_holds_raw_secrets(spark, sf001):
    df = entrypoints.redact_secrets(spark, sf001)
    assert "body" not in df.columns
    kinds = entrypoints.json_unwrap(spark, sf001).where("kind in ('object', 'array')")
    structured = df.join(kinds, "request_id", "left_semi")
    assert structured.where(structured.body_redacted.rlike("s3cret-|Bearer ")).count() == 0
    # text that does not decode to an object or array is kept as it was
    assert df.where(df.body_redacted.isNotNull()).count() == kinds.count() + df.join(
        kinds, "request_id", "left_anti").where("body_redacted is not null").count()


def test_rate_limit_window_boundaries(spark):
    import datetime as dt
    t0 = dt.datetime(2026, 1, 1, 0, 0, 0)
    rows = [
        (1, t0, "a"), (2, t0 + dt.timedelta(seconds=10), "a"), (3, t0 + dt.timedelta(seconds=20), "a"),
        # exactly at reset: still the old window, and over the limit
        (4, t0 + dt.timedelta(seconds=60), "a"),
        (5, t0 + dt.timedelta(seconds=60, microseconds=1), "a"),
        (6, t0, "b"),
    ]
    df = spark.createDataFrame(rows, "request_id long, received_at timestamp, client_key string")
    out = {r.request_id: (r.allowed, r.window_start) for r in
           fixed_window_decisions(df, "client_key", "received_at", "request_id", limit=2,
                                  window_seconds=60).collect()}
    assert out[1] == (True, t0) and out[2] == (True, t0)
    assert out[3] == (False, t0) and out[4] == (False, t0)
    assert out[5] == (True, t0 + dt.timedelta(seconds=60, microseconds=1))
    assert out[6] == (True, t0)


def test_rate_limit_does_not_depend_on_partitioning(spark, sf001):
    log = spark.read.parquet(f"{sf001}/request_log.parquet")
    a = requests.request_rate_limit(log.repartition(7), limit=3, window_seconds=600)
    b = requests.request_rate_limit(log.coalesce(1), limit=3, window_seconds=600)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_gap_split_equals_unsplit_fold(spark):
    import datetime as dt
    import random
    rng = random.Random(7)
    t0 = dt.datetime(2026, 3, 1)
    rows, rid = [], 0
    # made-up traffic: one hot client in bursts across days, a few quiet ones,
    # ties on time and bursts that cross midnight
    for burst in range(60):
        start = t0 + dt.timedelta(hours=7 * burst, seconds=rng.randint(0, 3000))
        for _ in range(rng.randint(5, 40)):
            rid += 1
            rows.append((rid, start + dt.timedelta(seconds=rng.randint(0, 150)), "hot"))
    for c in range(5):
        for _ in range(30):
            rid += 1
            rows.append((rid, t0 + dt.timedelta(minutes=rng.randint(0, 20000)), f"c{c}"))
    df = spark.createDataFrame(rows, "request_id long, received_at timestamp, client_key string").repartition(5)
    split = fixed_window_decisions(df, "client_key", "received_at", "request_id", limit=7, window_seconds=60,
                                   hot_key_rows=50)
    whole = fixed_window_decisions(df, "client_key", "received_at", "request_id", limit=7, window_seconds=60,
                                   hot_key_rows=None)
    assert split.exceptAll(whole).count() == 0 and whole.exceptAll(split).count() == 0
    from epiflow.operators.rate_limit import gap_segments
    from pyspark.sql import functions as F
    staged = df.select("client_key", F.unix_micros("received_at").alias("t"), "request_id")
    segs = gap_segments(staged, "client_key", "t", "request_id", 60_000_000)
    assert segs.where("client_key = 'hot'").select("_seg").distinct().count() >= 30


@pytest.mark.parametrize("block_windows", [1, 3, 50, None])
def test_block_parallel_fold_equals_sequential_fold(spark, block_windows):
    import datetime as dt
    import random
    rng = random.Random(block_windows)
    t0 = dt.datetime(2026, 3, 1)
    rows, t = [], t0
    # made-up unbroken stream of one client (no gap longer than the window),
    # with ties on time, plus a quiet client
    for rid in range(1, 3000):
        t = t + dt.timedelta(milliseconds=rng.choice([0, 5, 400, 900, 2000, 7000]))
        rows.append((rid, t, "gateway"))
    rows += [(10_000 + i, t0 + dt.timedelta(minutes=3 * i), "quiet") for i in range(40)]
    df = spark.createDataFrame(rows, "request_id long, received_at timestamp, client_key string").repartition(4)
    blocked = fixed_window_decisions(df, "client_key", "received_at", "request_id", limit=4, window_seconds=10,
                                     hot_key_rows=100, block_windows=block_windows)
    plain = fixed_window_decisions(df, "client_key", "received_at", "request_id", limit=4, window_seconds=10,
                                   hot_key_rows=None)
    assert blocked.count() == len(rows)
    assert blocked.exceptAll(plain).count() == 0 and plain.exceptAll(blocked).count() == 0


def test_block_path_on_the_request_log(spark, sf001):
    log = spark.read.parquet(f"{sf001}/request_log.parquet")
    keyed = log.select("request_id", "received_at", requests.client_key().alias("client_key"))
    forced = fixed_window_decisions(keyed, "client_key", "received_at", "request_id", limit=2,
                                    window_seconds=3600, hot_key_rows=2, block_windows=2)
    plain = fixed_window_decisions(keyed, "client_key", "received_at", "request_id", limit=2,
                                   window_seconds=3600, hot_key_rows=None)
    assert forced.exceptAll(plain).count() == 0 and plain.exceptAll(forced).count() == 0


def test_app_id_classes(spark):
    import datetime as dt
    # made-up header values for the test
    values = ["dashboard", " dashboard ", " dashboard　", "Dashboard", "admin", "", None, "dash board"]
    rows = [{"request_id": i, "received_at": dt.datetime(2026, 1, 1), "method": "GET", "path": "/", "app_id": v}
            for i, v in enumerate(values)]
    got = [r.app_class for r in requests.app_id_class(_log(spark, rows)).orderBy("request_id").collect()]
    assert got == ["dashboard", "dashboard", "dashboard"] + ["unknown"] * 5


def test_route_templates(spark):
    cases = [("/api/users/usr_1/deactivate", "/api/users/:id/deactivate"), ("/api/users", "/api/users"),
             ("/api/users/me", "/api/users/me"), ("/api/users/meet", "/api/users/:id"),
             ("/api/notifications/me/read-all", "/api/notifications/me/read-all"),
             ("/api/notifications/n1/read", "/api/notifications/:id/read"), ("/api/usersX/1", "/api/usersX/1"),
             ("/health", "/health")]
    df = spark.createDataFrame([(i, p) for i, (p, _) in enumerate(cases)], "i int, path string")
    got = [r.route for r in df.select("i", requests.route_template().alias("route")).orderBy("i").collect()]
    assert got == [want for _, want in cases]


def test_unknown_fields_never_matter(spark):
    # made-up bodies: fields that no job reads, with a number and a nesting beyond what Spark itself parses
    odd = ['"n": ' + "9" * 1500, '"deep": ' + "[" * 1200 + "]" * 1200, '"deep": ' + "[" * 200_000 + "]" * 200_000, '"x": 1e999']
    rows = [(i, None, "POST", "/api/users", '{"name": "Ann", "email": "ann@example.org", %s}' % o) for i, o in enumerate(odd)]
    rows.append((9, None, "POST", "/api/users", '{"name": %s, "email": "ann@example.org"}' % ("9" * 1500)))
    log = spark.createDataFrame(rows, "request_id long, received_at timestamp, method string, path string, body string")
    found = {r.request_id: (r.valid, r.errors) for r in users.user_validate(log).collect()}
    assert found == {**{i: (True, []) for i in range(len(odd))}, 9: (False, ["name"])}


@pytest.mark.parametrize("hot_key_rows", [None, 50])
def test_rate_limit_of_early_dates(spark, hot_key_rows):
    # made-up requests before and after 1970, decided alike by every path
    t0 = dt.datetime(1969, 12, 31, 23, 50)
    times = [t0 + dt.timedelta(seconds=2 * i + i % 3) for i in range(600)]
    log = spark.createDataFrame([(i, t, "a") for i, t in enumerate(times)], "request_id long, received_at timestamp, client_key string")
    found = {r.request_id: (r.allowed, r.window_start) for r in fixed_window_decisions(
        log, "client_key", "received_at", "request_id", limit=7, window_seconds=60, hot_key_rows=hot_key_rows, block_windows=2).collect()}
    start = count = None
    for i, t in sorted(enumerate(times), key=lambda x: (x[1], x[0])):
        if start is None or t > start + dt.timedelta(seconds=60):
            start, count = t, 0
        count += 1
        assert found[i] == (count <= 7, start)
