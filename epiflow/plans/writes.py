"""Persisting job results: snapshots, published together.

A job computes all its result tables first, writes each to a fresh snapshot
folder, and only then publishes a manifest naming those folders.  Readers
resolve a table through the newest manifest, so the tables a job changes
switch together or not at all (a failed job leaves no manifest), and a
re-run of a failed job simply writes new snapshots.

``run_*`` functions apply one logged-request replay to a warehouse folder
and publish its outputs under ``out_dir``: the changed tables and the side
outputs (quarantined, refused or unmatched requests).
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiflow import schemas
from epiflow.plans import media, messaging, notifications, requests, timeline, user_timeline, users
from epiflow.sources import read_table


def merge_rows(table: DataFrame, changed: DataFrame, key: str = "id") -> DataFrame:
    """The table with rows of ``changed`` replacing those with the same key
    and new keys appended (an upsert by key)."""
    cols = table.columns
    return table.join(changed.select(key), key, "left_anti").select(*cols).unionByName(changed.select(*cols))


def with_defaults(df: DataFrame, name: str) -> DataFrame:
    """Fill the declared column defaults of table ``name`` where values are
    null, and add missing declared columns as nulls."""
    schema = schemas.ALL_TABLES[name]
    defaults = schemas.TABLE_KEYS.get(name, {}).get("defaults", {})
    out = []
    for f in schema.fields:
        c = F.col(f.name) if f.name in df.columns else F.lit(None)
        if f.name in defaults:
            d = defaults[f.name]
            c = F.coalesce(c, F.array().cast(f.dataType) if isinstance(d, list) else F.lit(d))
        out.append(c.cast(f.dataType).alias(f.name))
    return df.select(*out)


def publish(spark: SparkSession, out_dir: str, tables: dict[str, DataFrame], job: str) -> dict[str, str]:
    """Write every table to a new snapshot folder, then the manifest."""
    root = out_dir.rstrip("/")
    # runs are numbered, so their order never depends on a clock
    run_id = f"{1 + max([0, *(int(m['run'].split('-')[0]) for m in manifests(spark, out_dir))]):010d}-{uuid.uuid4().hex[:8]}"
    paths = {}
    for name, df in tables.items():
        path = f"{root}/{name}/snapshot={run_id}"
        df.write.mode("errorifexists").parquet(path)
        paths[name] = path
    manifest = json.dumps({"job": job, "run": run_id, "tables": paths}, sort_keys=True)
    spark.createDataFrame([(manifest,)], "manifest string").coalesce(1).write.mode("errorifexists").text(
        f"{root}/_manifests/{run_id}")
    return paths


def manifests(spark: SparkSession, out_dir: str) -> list[dict]:
    """The manifests of all runs published below a folder; none if there is no folder yet."""
    try:
        lines = spark.read.text(f"{out_dir.rstrip('/')}/_manifests/*").collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return [json.loads(line.value) for line in lines]


def latest_tables(spark: SparkSession, out_dir: str) -> dict[str, str]:
    """Table name -> snapshot path, from all published manifests (newest run
    wins per table)."""
    newest: dict[str, str] = {}
    for manifest in sorted(manifests(spark, out_dir), key=lambda m: m["run"]):
        newest |= manifest["tables"]
    return newest


def _read(spark: SparkSession, data_dir: str, out_dir: str, name: str) -> DataFrame:
    """A table as the last replay into ``out_dir`` left it, or else the original one."""
    published = latest_tables(spark, out_dir).get(name)
    return spark.read.schema(schemas.ALL_TABLES[name]).parquet(published) if published else read_table(spark, data_dir, name)


def run_sms_delivery_apply(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    logs, reports = _read(spark, data_dir, out_dir, "sms_logs"), _read(spark, data_dir, out_dir, "sms_delivery_reports")
    return publish(spark, out_dir, {
        "sms_logs": messaging.sms_delivery_apply(logs, reports),
        "sms_delivery_unmatched": messaging.delivery_report_unmatched(reports, logs),
    }, "sms_delivery_apply")


def run_redact_secrets(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    return publish(spark, out_dir, {"request_log_shareable": requests.redact_secrets(
        _read(spark, data_dir, out_dir, "request_log"))}, "redact_secrets")


def not_applied(spark: SparkSession, data_dir: str, out_dir: str, job: str, path: str) -> tuple[DataFrame, DataFrame]:
    """(requests below ``path`` that the job has not applied yet, ids of all it has applied after this run).

    The ids are published with the tables that the requests changed, so a request
    is applied once, whatever fails between two runs."""
    log = _read(spark, data_dir, out_dir, "request_log").where(F.col("path").startswith(path))
    published = latest_tables(spark, out_dir).get(f"{job}_applied")
    ids = log.select("request_id")
    if published:
        applied = spark.read.schema(ids.schema).parquet(published)
        log = log.join(applied, "request_id", "left_anti")
        ids = applied.unionByName(log.select("request_id"))
    return log, ids


def run_notification_requests(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """All notification requests not applied yet, in one order, and one notifications snapshot."""
    job = "notification_requests"
    log, applied = not_applied(spark, data_dir, out_dir, job, notifications.BASE_PATH)
    out = timeline.notification_replay(log, _read(spark, data_dir, out_dir, "notifications"))
    return publish(spark, out_dir, {"notifications": with_defaults(out["table"], "notifications"), "notification_quarantine": out["quarantine"],
                                    "notification_not_found": out["not_found"], f"{job}_applied": applied}, job)


def run_user_requests(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """All user requests not applied yet, in one order; users, accounts and sessions are published together."""
    job = "user_requests"
    log, applied = not_applied(spark, data_dir, out_dir, job, users.USERS_PATH)
    out = user_timeline.user_replay(log, *[_read(spark, data_dir, out_dir, name) for name in ("app_users", "auth_accounts", "auth_sessions")])
    return publish(spark, out_dir, {"app_users": out["users"], "auth_accounts": out["accounts"], "auth_sessions": out["sessions"],
                                    "user_requests_refused": out["refused"], "user_requests_unknown": out["unknown"], f"{job}_applied": applied}, job)


def run_send_results(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Both message logs are published together."""
    out = messaging.send_results_apply(*[_read(spark, data_dir, out_dir, name) for name in ("send_results", "sms_logs", "mail_logs")])
    return publish(spark, out_dir, {"sms_logs": out["sms_logs"], "mail_logs": out["mail_logs"], "send_results_unmatched": out["unmatched"]}, "send_results")


def run_media_requests(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """All logged uploads and deletions not applied yet."""
    job = "media_requests"
    lines = _read(spark, data_dir, out_dir, "request_log_files").where(F.col("action").isNotNull())
    ids, published = lines.select("request_id"), latest_tables(spark, out_dir).get(f"{job}_applied")
    if published:
        lines = lines.join(spark.read.schema(ids.schema).parquet(published), "request_id", "left_anti")
    out = media.media_requests_apply(lines, _read(spark, data_dir, out_dir, "media"), uuid.uuid4().hex)
    return publish(spark, out_dir, {"media": with_defaults(out["table"], "media"), "media_refused": out["refused"],
                                    "media_not_found": out["not_found"], f"{job}_applied": ids}, job)


def run_user_validate(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    checked = users.validated_requests(_read(spark, data_dir, out_dir, "request_log"))
    rejected = checked.where(~F.col("valid")).select("request_id", "received_at", "route", "errors", requests.quarantined_body().alias("body_json"))
    return publish(spark, out_dir, {"user_request_quarantine": rejected}, "user_validate")


def run_user_create_batch(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    u, a = _read(spark, data_dir, out_dir, "app_users"), _read(spark, data_dir, out_dir, "auth_accounts")
    out = users.user_create_batch(_read(spark, data_dir, out_dir, "request_log"), u)
    return publish(spark, out_dir, {
        "app_users": u.unionByName(with_defaults(out["users"].drop("request_id", "has_password"), "app_users")),
        "auth_accounts": a.unionByName(out["accounts"]),
        "user_invitations": out["invite"],
        "user_create_quarantine": out["quarantine"],
    }, "user_create_batch")


def run_user_patch(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    u = _read(spark, data_dir, out_dir, "app_users")
    out = users.user_patch(_read(spark, data_dir, out_dir, "request_log"), u)
    return publish(spark, out_dir, {"app_users": merge_rows(u, out["users"]),
                                    "user_patch_refused": out["refused"],
                                    "user_patch_unknown": out["unknown"]}, "user_patch")


def run_user_me_patch(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    u = _read(spark, data_dir, out_dir, "app_users")
    changed = users.user_me_patch(_read(spark, data_dir, out_dir, "request_log"), u)
    return publish(spark, out_dir, {"app_users": merge_rows(u, changed)}, "user_me_patch")


def _apply_ban_changes(u: DataFrame, changes: DataFrame) -> DataFrame:
    c = changes.select("id", *[F.col(x).alias(f"_{x}") for x in ("banned", "banReason", "banExpires", "updatedAt")])
    j = u.join(c, "id", "left")
    hit = F.col("_updatedAt").isNotNull()
    return j.select(*[F.when(hit, F.col(f"_{x}")).otherwise(F.col(x)).alias(x)
                      if x in ("banned", "banReason", "banExpires", "updatedAt") else F.col(x)
                      for x in users.USER_COLUMNS])


def run_user_deactivate(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    u = _read(spark, data_dir, out_dir, "app_users")
    out = users.user_deactivate(_read(spark, data_dir, out_dir, "request_log"), u, _read(spark, data_dir, out_dir, "auth_sessions"))
    return publish(spark, out_dir, {"app_users": _apply_ban_changes(u, out["changes"]),
                                    "auth_sessions": out["sessions"],
                                    "user_deactivate_unknown": out["unknown"]}, "user_deactivate")


def run_user_activate(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    u = _read(spark, data_dir, out_dir, "app_users")
    out = users.user_activate(_read(spark, data_dir, out_dir, "request_log"), u)
    return publish(spark, out_dir, {"app_users": _apply_ban_changes(u, out["changes"]),
                                    "user_activate_unknown": out["unknown"]}, "user_activate")


def run_user_delete_cascade(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """The three tables are published by one manifest: all three or none."""
    out = users.user_delete_cascade(_read(spark, data_dir, out_dir, "request_log"), _read(spark, data_dir, out_dir, "app_users"),
                                    _read(spark, data_dir, out_dir, "auth_accounts"), _read(spark, data_dir, out_dir, "auth_sessions"))
    return publish(spark, out_dir, {"app_users": out["users"], "auth_accounts": out["accounts"],
                                    "auth_sessions": out["sessions"], "user_delete_summary": out["summary"],
                                    "user_delete_unknown": out["unknown"]}, "user_delete_cascade")


def run_credential_upsert(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    out = users.credential_upsert(_read(spark, data_dir, out_dir, "request_log"), _read(spark, data_dir, out_dir, "app_users"),
                                  _read(spark, data_dir, out_dir, "auth_accounts"))
    return publish(spark, out_dir, {"auth_accounts": out["accounts"],
                                    "credential_unknown": out["unknown"]}, "credential_upsert")


def run_admin_upsert(spark: SparkSession, data_dir: str, out_dir: str, seeds: DataFrame,
                     as_of: dt.datetime) -> dict[str, str]:
    out = users.admin_upsert(_read(spark, data_dir, out_dir, "app_users"), _read(spark, data_dir, out_dir, "auth_accounts"), seeds,
                             F.lit(as_of).cast("timestamp"))
    return publish(spark, out_dir, {"app_users": out["users"], "auth_accounts": out["accounts"],
                                    "admin_seed_report": out["report"]}, "admin_upsert")

