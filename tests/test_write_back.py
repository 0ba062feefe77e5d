"""Write-back of message logs and media, and loading under keys, against plain replays."""

import re

import pytest

from epiflow import entrypoints
from epiflow.plans import catalog, writes
from epiflow.plans.media import MEDIA_COLUMNS
from epiflow.sources import read_table


@pytest.fixture(params=["sf0.01", "odd"])
def folder(sf001, request):
    return sf001.replace("sf0.01", request.param)


def rows_of(spark, folder, name):
    return [r.asDict() for r in read_table(spark, folder, name).collect()]


def test_answers_applied_one_by_one(spark, folder):
    logs = {(c, r["id"]): r for c in ("sms", "mail") for r in rows_of(spark, folder, f"{c}_logs")}
    for a in sorted(rows_of(spark, folder, "send_results"), key=lambda a: a["result_seq"]):
        row = logs.get((a["channel"], a["log_id"]))
        if row is None:
            continue
        row.update(updatedAt=a["received_at"], status="failed" if a["error"] is not None else "sent")
        if a["error"] is not None:
            row["error"] = a["error"]
            continue
        if a["channel"] == "sms" and a["provider_status"] in ("Failed", "Rejected"):
            row.update(status="failed", error=a["provider_status"])
        if a["provider_message_id"] is not None and (a["channel"] == "mail" or a["provider_message_id"]):
            row["providerMessageId"] = a["provider_message_id"]
    found = {(r.channel, r.id): tuple(r)[2:] for r in entrypoints.send_results_apply(spark, folder).collect()}
    assert found == {k: (r["status"], r["providerMessageId"], r["error"], r["updatedAt"]) for k, r in logs.items()}


def test_uploads_and_deletions_applied_one_by_one(spark, folder, scratch):
    table = {r["id"]: r | {"tags": r["tags"] or []} for r in rows_of(spark, folder, "media")}
    refused, missing = set(), set()
    for line in sorted(rows_of(spark, folder, "request_log_files"), key=lambda r: r["request_id"]):
        if line["action"] == "delete" and table.pop(line["media_id"], None) is None:
            missing.add(line["request_id"])
        if line["action"] == "upload":
            if any(line[c] is None for c in ("filename", "originalName", "mimeType", "size", "uploadedBy")) or line["size"] > 26_214_400:
                refused.add(line["request_id"])
            else:
                at = line["received_at"]
                table[f"new:{line['request_id']}"] = line | {"path": f"/uploads/{line['filename']}", "tags": line["tags"] or [], "createdAt": at, "updatedAt": at}
    columns = [c for c in MEDIA_COLUMNS if c != "id"]
    found = entrypoints.media_requests_apply(spark, folder).collect()
    assert {r.ref: tuple(r[c] for c in columns) for r in found} == {ref: tuple(r[c] for c in columns) for ref, r in table.items()}
    paths = writes.run_media_requests(spark, folder, scratch)
    out = {name: spark.read.parquet(path) for name, path in paths.items()}
    assert {r.request_id for r in out["media_refused"].collect()} == refused
    assert {r.request_id for r in out["media_not_found"].collect()} == missing
    ids = [r.id for r in out["media"].collect()]
    assert len(set(ids)) == len(ids) == len(table)
    new = [i for i in ids if i not in table]
    assert new and all(re.fullmatch("[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}", i) for i in new)
    again = spark.read.parquet(writes.run_media_requests(spark, folder, scratch)["media"])
    assert again.exceptAll(out["media"]).isEmpty() and again.count() == len(ids)


def test_rows_loaded_one_by_one(spark, folder):
    expected, people = {}, set()
    for name, key in (("app_users", ("email",)), ("auth_accounts", ("providerId", "userId")), ("auth_sessions", ("token",)), ("media", None)):
        seen, counts = set(), dict.fromkeys(("loaded", "duplicate", "orphan"), 0)
        for r in sorted(rows_of(spark, folder, name), key=lambda r: (r["createdAt"], r["id"])):
            value = tuple(r[c] for c in key) if key and None not in [r[c] for c in key] else None
            kind = "duplicate" if value in seen else "orphan" if name.startswith("auth") and r["userId"] not in people else "loaded"
            counts[kind] += 1
            if kind == "loaded":
                seen |= {value} - {None}
                people |= {r["id"]} if name == "app_users" else set()
        expected[name] = (sum(counts.values()), *counts.values())
    found = {r.table_name: tuple(r)[1:] for r in entrypoints.operational_load(spark, folder).collect()}
    assert len(found) == 7 and {n: found[n] for n in expected} == expected
    database = catalog.database_for(f"{folder}/loaded")
    assert all(spark.table(f"{database}.{n}").count() == counts[1] for n, counts in found.items())
    assert spark.table(f"{database}.refused_rows").count() == sum(c[2] + c[3] for c in found.values())
    assert spark.table(f"{database}.media").where("tags is null").isEmpty()


def test_admin_routes(spark, folder):
    roles = {r["id"]: r["role"] for r in rows_of(spark, folder, "app_users")}
    expected = {}
    for r in rows_of(spark, folder, "request_log"):
        parts, method = r["path"].split("/"), r["method"]
        named = len(parts) > 3 and parts[3] not in ("", "me")
        if parts[:2] == ["", "api"] and parts[2] in ("users", "notifications") and (
                len(parts) == 3 and method in ("GET", "POST") or len(parts) == 4 and named and method in ("GET", "PATCH", "DELETE")
                or len(parts) == 5 and named and parts[2] == "users" and method == "POST" and parts[4] in ("deactivate", "activate", "password")):
            expected[r["request_id"]] = (roles.get(r["user_id"]), roles.get(r["user_id"]) == "admin")
    found = {r.request_id: (r.role, r.allowed) for r in entrypoints.admin_access_audit(spark, folder).collect()}
    assert found == expected
