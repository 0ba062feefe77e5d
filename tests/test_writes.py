import datetime as dt

import pytest
from pyspark.sql import functions as F

from epiflow import entrypoints
from epiflow.plans import writes


def test_delete_cascade_publishes_all_tables_together(spark, sf001, scratch):
    paths = writes.run_user_delete_cascade(spark, sf001, scratch)
    assert writes.latest_tables(spark, scratch) == paths
    summary = spark.read.parquet(paths["user_delete_summary"])
    deleted = [r.id for r in summary.collect()]
    users = spark.read.parquet(paths["app_users"])
    sessions = spark.read.parquet(paths["auth_sessions"])
    accounts = spark.read.parquet(paths["auth_accounts"])
    assert users.where(F.col("id").isin(deleted)).count() == 0
    assert sessions.where(F.col("userId").isin(deleted)).count() == 0
    assert accounts.where(F.col("userId").isin(deleted) | F.col("accountId").isin(deleted)).count() == 0
    before = spark.read.parquet(f"{sf001}/auth_sessions.parquet").count()
    removed = summary.agg(F.sum("sessions_removed")).collect()[0][0]
    assert sessions.count() == before - removed


def test_notification_replay_keeps_keys_unique(spark, sf001, scratch):
    paths = writes.run_notification_requests(spark, sf001, scratch)
    table = spark.read.parquet(paths["notifications"])
    assert table.select("id").distinct().count() == table.count()
    created = entrypoints.notification_create_batch(spark, sf001).count()
    deleted = spark.read.parquet(f"{sf001}/notifications.parquet").count() + created - table.count()
    assert deleted >= 0
    assert table.where("deliveryChannel is null or read is null").count() == 0


def test_merge_rows_and_defaults(spark):
    t = dt.datetime(2026, 1, 1)
    base = spark.createDataFrame([("a", 1), ("b", 2)], "id string, v int")
    changed = spark.createDataFrame([("b", 20), ("c", 30)], "id string, v int")
    assert sorted(map(tuple, writes.merge_rows(base, changed).collect())) == [("a", 1), ("b", 20), ("c", 30)]
    rows = spark.createDataFrame([("n1", "u", "alert", "x", "m", t, t, t)],
                                 "id string, recipientId string, type string, title string, message string, "
                                 "sentAt timestamp, createdAt timestamp, updatedAt timestamp")
    filled = writes.with_defaults(rows, "notifications").collect()[0]
    assert filled.read is False and filled.deliveryChannel == "inApp" and filled.link is None


def test_every_replay_publishes_consistent_tables(spark, sf001, scratch):
    import datetime as dt

    from epiflow import schemas
    from epiflow.plans import users as U
    runs = {name[len("run_"):]: getattr(writes, name) for name in dir(writes)
            if name.startswith("run_") and name != "run_admin_upsert"}
    for job, run in sorted(runs.items()):
        out = f"{scratch}/{job}"
        paths = run(spark, sf001, out)
        assert writes.latest_tables(spark, out) == paths, job
        for table, path in paths.items():
            df = spark.read.parquet(path)
            if table in schemas.OPERATIONAL_TABLES:
                assert df.columns == [f.name for f in schemas.OPERATIONAL_TABLES[table].fields], (job, table)
                assert df.select("id").distinct().count() == df.count(), (job, table)
                if table == "auth_accounts":
                    keys = df.select("providerId", "userId")
                    assert keys.distinct().count() == keys.count(), (job, "one account per provider and user")
    # made-up administrator seeds for the test
    seeds = spark.createDataFrame([(1, "Admin One", " ADMIN.one@Example.org ", "pw-123456789"),
                                   (2, "Admin Two", "admin.one@example.org", "pw-987654321")],
                                  "position int, full_name string, email string, password string")
    paths = writes.run_admin_upsert(spark, sf001, f"{scratch}/admin", seeds, dt.datetime(2026, 7, 24))
    report = spark.read.parquet(paths["admin_seed_report"]).collect()
    assert [(r.email, r.created) for r in report] == [("admin.one@example.org", True)]
    users = spark.read.parquet(paths["app_users"])
    seeded = users.where("email = 'admin.one@example.org'").collect()
    assert len(seeded) == 1 and seeded[0].name == "Admin Two" and seeded[0].role == "admin"
    accounts = spark.read.parquet(paths["auth_accounts"]).where(f"userId = '{seeded[0].id}'").collect()
    assert len(accounts) == 1 and accounts[0].providerId == U.CREDENTIAL_PROVIDER
    assert "pw-" not in accounts[0].password


def test_upload_inventory_registers_files_without_reading_them(spark, scratch):
    import os

    from epiflow.plans import media
    from epiflow.sources import upload_inventory
    folder = os.path.join(scratch, "uploads")
    os.makedirs(os.path.join(folder, "2026"))
    # made-up stored files for the test
    for name, size in [("a.PNG", 10), ("b.pdf", 2000), ("2026/c.bin", 5)]:
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(b"x" * size)
    up = upload_inventory(spark, folder, uploaded_by="usr_1")
    rows, refused = media.media_register(up)
    got = {r.filename: (r.mimeType, r.size, r.path, r.tags) for r in rows.collect()}
    assert got == {"a.PNG": ("image/png", 10, "/uploads/a.PNG", []),
                   "b.pdf": ("application/pdf", 2000, "/uploads/b.pdf", []),
                   "c.bin": ("application/octet-stream", 5, "/uploads/c.bin", [])}
    assert refused.count() == 0
    import contextlib
    import io
    import re
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        up.explain()
    read_schema = re.search(r"ReadSchema: (struct<[^\n]*>)", buf.getvalue()).group(1)
    assert "content" not in read_schema and "length" in read_schema


def test_replays_into_one_folder_build_on_each_other(spark, sf001, scratch):
    off = writes.run_user_deactivate(spark, sf001, scratch)
    banned = spark.read.parquet(off["app_users"]).where("banned").count()
    writes.run_credential_upsert(spark, sf001, scratch)
    on = writes.run_user_me_patch(spark, sf001, scratch)
    assert spark.read.parquet(on["app_users"]).where("banned").count() == banned
    assert writes.latest_tables(spark, scratch)["app_users"] == on["app_users"]
    first = writes.run_notification_requests(spark, sf001, scratch)
    again = spark.read.parquet(writes.run_notification_requests(spark, sf001, scratch)["notifications"])
    assert again.count() == again.select("id").distinct().count() > 0
    assert first["notifications"] != writes.latest_tables(spark, scratch)["notifications"]


@pytest.mark.parametrize("job, name", [("run_notification_requests", "notifications"), ("run_user_requests", "app_users")])
def test_each_request_is_applied_once(spark, sf001, scratch, job, name):
    first, second = (spark.read.parquet(getattr(writes, job)(spark, sf001, scratch)[name]) for _ in range(2))
    assert first.exceptAll(second).isEmpty() and second.exceptAll(first).isEmpty()
    assert not first.exceptAll(spark.read.parquet(f"{sf001}/{name}.parquet").select(first.columns)).isEmpty()


def test_accounts_keep_their_tokens(spark):
    import json

    from epiflow import schemas
    from epiflow.plans import users as U
    t = dt.datetime(2026, 1, 1)

    def rows(name, *given):
        schema = schemas.ALL_TABLES[name]
        return spark.createDataFrame([{f.name: None for f in schema.fields} | g for g in given], schema)
    people = rows("app_users", {"id": "u1", "email": "a@x.org", "createdAt": t})
    # the token and the password are made up for this test
    account = rows("auth_accounts", {"id": "a1", "userId": "u1", "accountId": "u1", "providerId": "credential",
                                     "accessToken": "kept", "scope": "all", "createdAt": t})
    log = rows("request_log", {"request_id": 1, "received_at": t, "method": "PATCH", "path": "/api/users/u1/password",
                               "body": json.dumps({"password": "long-enough-1"})})
    seeds = spark.createDataFrame([(1, "Ann", "a@x.org", "long-enough-2")], "position int, full_name string, email string, password string")
    for after in (U.credential_upsert(log, people, account)["accounts"],
                  U.admin_upsert(people, account, seeds, F.lit(t))["accounts"]):
        row = after.first()
        assert (row.id, row.accessToken, row.scope) == ("a1", "kept", "all")
