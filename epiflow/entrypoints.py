"""One function per query: ``(spark, data_dir) -> DataFrame``.

Each loads the tables it needs from ``data_dir`` with their declared schemas
and returns the result of the library job as a DataFrame.  Most are fully
lazy.  A few look at the data while building their plan: the rate-limit
queries count requests per client to find hot clients, the admin edit
replay decides dependent e-mail changes in checkpointed rounds, the catalogue
queries read Parquet footers, and the streams run until the tables are
consumed before returning the resulting table.  Parameters keep their
documented defaults; call the functions of ``epiflow.plans`` directly to
pass others.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiflow.plans import metrics
from epiflow.sources import read_table, stream_path


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


# --- dashboard metrics ---

def last_updated(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.last_updated(
        _t(spark, data_dir, "report_case_investigation"),
        _t(spark, data_dir, "report_contact_registration"),
        _t(spark, data_dir, "report_lab_result"),
        _t(spark, data_dir, "report_screening"),
        _t(spark, data_dir, "report_treatment_outcome"),
    )


def metrics_history(spark: SparkSession, data_dir: str) -> DataFrame:
    from epiflow.plans import history
    return history.metrics_history(*[_t(spark, data_dir, f"report_{name}") for name in (
        "case_investigation", "contact_registration", "lab_result", "screening", "treatment_outcome")])


def lab_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.lab_summary(_t(spark, data_dir, "report_lab_result"))


def lab_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.lab_trend(_t(spark, data_dir, "report_lab_result"))


def lab_patients_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.lab_patients_approx(_t(spark, data_dir, "report_lab_result"))


def case_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.case_summary(
        _t(spark, data_dir, "report_case_investigation"),
        _t(spark, data_dir, "report_treatment_outcome"),
        _t(spark, data_dir, "report_contact_registration"),
    )


def case_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.case_trend(
        _t(spark, data_dir, "report_case_investigation"),
        _t(spark, data_dir, "report_treatment_outcome"),
    )


def poe_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.poe_summary(_t(spark, data_dir, "report_screening"))


def poe_by_point(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.poe_by_point(_t(spark, data_dir, "report_screening"))


def poe_point_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.poe_point_totals(_t(spark, data_dir, "report_screening"))


def geography_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.geography_by_county(
        _t(spark, data_dir, "report_case_investigation"),
        _t(spark, data_dir, "report_treatment_outcome"),
    )


def county_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.county_totals(
        _t(spark, data_dir, "report_case_investigation"),
        _t(spark, data_dir, "report_treatment_outcome"),
    )


def gold_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.gold_coverage(
        _t(spark, data_dir, "report_case_investigation"),
        _t(spark, data_dir, "report_lab_result"),
        _t(spark, data_dir, "report_screening"),
    )


def _metric_set(spark: SparkSession, data_dir: str):
    from epiflow.plans.payload import Metrics
    return Metrics(
        _t(spark, data_dir, "report_case_investigation"),
        _t(spark, data_dir, "report_contact_registration"),
        _t(spark, data_dir, "report_lab_result"),
        _t(spark, data_dir, "report_screening"),
        _t(spark, data_dir, "report_treatment_outcome"),
    )


def metrics_long(spark: SparkSession, data_dir: str) -> DataFrame:
    from epiflow.plans.payload import metrics_long as long_form
    return long_form(_metric_set(spark, data_dir))


def metrics_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    from epiflow.plans.payload import metrics_payload as payload
    return payload(_metric_set(spark, data_dir))


# --- request log ---

def app_id_class(spark: SparkSession, data_dir: str) -> DataFrame:
    from epiflow.plans import requests
    return requests.app_id_class(_t(spark, data_dir, "request_log"))


def json_unwrap(spark: SparkSession, data_dir: str) -> DataFrame:
    from epiflow.plans import requests
    return requests.json_unwrap(_t(spark, data_dir, "request_log"))


def redact_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    from epiflow.plans import requests
    return requests.redact_secrets(_t(spark, data_dir, "request_log"))


def request_rate_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    from epiflow.plans import requests
    return requests.request_rate_limit(_t(spark, data_dir, "request_log"))


def request_traffic_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    from epiflow.plans import requests
    return requests.request_traffic_daily(_t(spark, data_dir, "request_log"))


# --- notifications ---

DEFAULT_NOTIFICATION_SEARCH = None


def notification_page(spark: SparkSession, data_dir: str) -> DataFrame:
    from epiflow.plans import notifications as N
    return N.notification_page(_t(spark, data_dir, "notifications"))


def notification_search(spark: SparkSession, data_dir: str) -> DataFrame:
    from epiflow.plans import notifications as N
    return N.notification_search(_t(spark, data_dir, "notifications"), DEFAULT_NOTIFICATION_SEARCH)


def notification_inbox(spark: SparkSession, data_dir: str) -> DataFrame:
    from epiflow.plans import notifications as N
    return N.notification_inbox(_t(spark, data_dir, "notifications"))


def notification_inbox_unread(spark: SparkSession, data_dir: str) -> DataFrame:
    from epiflow.plans import notifications as N
    return N.notification_inbox_unread(_t(spark, data_dir, "notifications"))


def notification_unread_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    from epiflow.plans import notifications as N
    return N.notification_unread_counts(_t(spark, data_dir, "notifications"))


def notification_create_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    from epiflow.plans import notifications as N
    return N.notification_create_batch(_t(spark, data_dir, "request_log"),
                                       _t(spark, data_dir, "notifications"))[0]


def notification_mark_read(spark: SparkSession, data_dir: str) -> DataFrame:
    from epiflow.plans import notifications as N
    return N.notification_mark_read(_t(spark, data_dir, "request_log"),
                                    _t(spark, data_dir, "notifications"))[0]


def notification_mark_all_read(spark: SparkSession, data_dir: str) -> DataFrame:
    from epiflow.plans import notifications as N
    return N.notification_mark_all_read(_t(spark, data_dir, "request_log"),
                                        _t(spark, data_dir, "notifications"))[0]


def notification_patch(spark: SparkSession, data_dir: str) -> DataFrame:
    from epiflow.plans import notifications as N
    return N.notification_patch(_t(spark, data_dir, "request_log"),
                                _t(spark, data_dir, "notifications"))[0]


def notification_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    from epiflow.plans import notifications as N
    return N.notification_delete(_t(spark, data_dir, "request_log"),
                                 _t(spark, data_dir, "notifications"))[0]


def notification_search_text(spark: SparkSession, data_dir: str, search: str = "ALERT_") -> DataFrame:
    from epiflow.plans import notifications as N
    return N.notification_search_all(_t(spark, data_dir, "notifications"), search)


def place_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    from epiflow.plans import notifications as N
    return N.place_notifications(*[_t(spark, data_dir, name) for name in ("report_case_investigation", "report_screening", "notifications")])


def notification_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    from epiflow.plans.timeline import notification_replay as replay
    return replay(_t(spark, data_dir, "request_log"), _t(spark, data_dir, "notifications"))["table"].drop("id")


# --- users ---

def user_page_search(spark: SparkSession, data_dir: str, search: str = "AD", status: str = "active") -> DataFrame:
    from epiflow.plans import users as U
    return U.user_search_all(_t(spark, data_dir, "app_users"), search, status)


def user_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    from epiflow.plans.user_timeline import user_replay as replay
    return replay(*[_t(spark, data_dir, name) for name in ("request_log", "app_users", "auth_accounts", "auth_sessions")])["summary"]


def user_serialize(spark: SparkSession, data_dir: str) -> DataFrame:
    from epiflow.plans import users as U
    return U.serialize(_t(spark, data_dir, "app_users"))


def email_normalise(spark: SparkSession, data_dir: str) -> DataFrame:
    from epiflow.plans import users as U
    return U.email_normalise(_t(spark, data_dir, "app_users"))


def role_normalise(spark: SparkSession, data_dir: str) -> DataFrame:
    from epiflow.plans import users as U
    return U.role_normalise(_t(spark, data_dir, "app_users"))


def user_page(spark: SparkSession, data_dir: str) -> DataFrame:
    from epiflow.plans import users as U
    return U.user_page(_t(spark, data_dir, "app_users"))


def email_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    from epiflow.plans import users as U
    return U.email_conflicts(_t(spark, data_dir, "app_users"))


def user_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    from epiflow.plans import users as U
    return U.user_validate(_t(spark, data_dir, "request_log"))


def user_create_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    from epiflow.plans import users as U
    return U.user_create_batch(_t(spark, data_dir, "request_log"), _t(spark, data_dir, "app_users"))["users"]


def user_patch(spark: SparkSession, data_dir: str) -> DataFrame:
    from epiflow.plans import users as U
    return U.user_patch(_t(spark, data_dir, "request_log"), _t(spark, data_dir, "app_users"))["users"]


def user_me_patch(spark: SparkSession, data_dir: str) -> DataFrame:
    from epiflow.plans import users as U
    return U.user_me_patch(_t(spark, data_dir, "request_log"), _t(spark, data_dir, "app_users"))


def user_deactivate(spark: SparkSession, data_dir: str) -> DataFrame:
    from epiflow.plans import users as U
    return U.user_deactivate(_t(spark, data_dir, "request_log"), _t(spark, data_dir, "app_users"),
                             _t(spark, data_dir, "auth_sessions"))["changes"]


def user_activate(spark: SparkSession, data_dir: str) -> DataFrame:
    from epiflow.plans import users as U
    return U.user_activate(_t(spark, data_dir, "request_log"), _t(spark, data_dir, "app_users"))["changes"]


def user_delete_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    from epiflow.plans import users as U
    return U.user_delete_cascade(_t(spark, data_dir, "request_log"), _t(spark, data_dir, "app_users"),
                                 _t(spark, data_dir, "auth_accounts"),
                                 _t(spark, data_dir, "auth_sessions"))["summary"]


def credential_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    from epiflow.plans import users as U
    return U.credential_upsert(_t(spark, data_dir, "request_log"), _t(spark, data_dir, "app_users"),
                               _t(spark, data_dir, "auth_accounts"))["result"]


# --- message logs ---

def sms_delivery_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    from epiflow.plans import messaging as M
    return M.sms_delivery_apply(_t(spark, data_dir, "sms_logs"), _t(spark, data_dir, "sms_delivery_reports"))


def delivery_report_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    from epiflow.plans import messaging as M
    return M.delivery_report_unmatched(_t(spark, data_dir, "sms_delivery_reports"), _t(spark, data_dir, "sms_logs"))


def phone_normalise(spark: SparkSession, data_dir: str) -> DataFrame:
    from epiflow.plans import messaging as M
    return M.phone_normalise(_t(spark, data_dir, "sms_logs"))


# --- catalogue ---

def gold_table_list(spark: SparkSession, data_dir: str) -> DataFrame:
    from epiflow.plans import catalog
    return catalog.gold_table_list(spark, data_dir)


def gold_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    from epiflow.plans import catalog
    return catalog.check_gold_schema(spark, data_dir)


def ensure_operational_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    from epiflow.plans import catalog
    return catalog.ensure_operational_tables(spark, catalog.database_for(data_dir), existing_dir=data_dir)


# --- streams (each runs until the tables are consumed, then returns the
# resulting table; progress is kept under the shared checkpoint folder) ---

# Version of the folder layout a stream keeps under the shared folder; a
# layout change gets a new version, so progress in an older layout is never
# resumed by code that reads another one.
STREAM_LAYOUT = "v2"


def _stream_home(spark: SparkSession, name: str, data_dir: str) -> str:
    import hashlib

    from epiflow.sources import shared_dir
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/streams/{name}/{STREAM_LAYOUT}/{tag}"


def stream_sms_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    from epiflow.streaming import sms_delivery
    home = _stream_home(spark, "stream_sms_delivery", data_dir)
    logs = _t(spark, data_dir, "sms_logs")
    reports = sms_delivery.read_reports_stream(spark, stream_path(data_dir, "sms_delivery_reports"), "*")
    sms_delivery.start(reports, logs, f"{home}/updates", f"{home}/checkpoint").awaitTermination()
    return sms_delivery.current_log(spark, logs, f"{home}/updates")


def stream_redact_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    from epiflow.streaming import redact
    home = _stream_home(spark, "stream_redact_secrets", data_dir)
    log = redact.read_log_stream(spark, stream_path(data_dir, "request_log"), "*")
    redact.start(log, f"{home}/output", f"{home}/checkpoint").awaitTermination()
    return redact.read_output(spark, f"{home}/output")


def stream_rate_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    from epiflow.streaming import rate_limit, redact
    home = _stream_home(spark, "stream_rate_limit", data_dir)
    log = redact.read_log_stream(spark, stream_path(data_dir, "request_log"), "*")
    rate_limit.start(log, f"{home}/output", f"{home}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{home}/output")


def stream_rate_limit_late(spark: SparkSession, data_dir: str) -> DataFrame:
    from epiflow.sources import prepare
    from epiflow.streaming import late_rate_limit
    prepare(spark)
    home = _stream_home(spark, "stream_rate_limit_late", data_dir)
    lines = late_rate_limit.read_lines_stream(spark, stream_path(data_dir, "request_log_files"), "*")
    late_rate_limit.start(lines, home).awaitTermination()
    return late_rate_limit.read_decisions(spark, home)


# --- write-back of logs and media, loading, access ---

def send_results_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """State of every message of both logs after all answers of the providers."""
    from epiflow.plans import messaging
    out = messaging.send_results_apply(*[_t(spark, data_dir, name) for name in ("send_results", "sms_logs", "mail_logs")])
    sms, mail = (out[f"{channel}_logs"].select(F.lit(channel).alias("channel"), "id", "status", "providerMessageId", "error", "updatedAt")
                 for channel in messaging.CHANNELS)
    return sms.unionByName(mail)


def media_requests_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    from epiflow.plans import media
    lines, stored = _t(spark, data_dir, "request_log_files"), _t(spark, data_dir, "media")
    return media.media_requests_apply(lines, stored, uuid.uuid4().hex)["table"].drop("id")


def operational_load(spark: SparkSession, data_dir: str) -> DataFrame:
    from epiflow.plans import catalog, loading
    from epiflow.sources import shared_dir
    database = catalog.database_for(f"{data_dir}/loaded")
    # a new folder wherever the catalogue is new: files of another session's tables may lie in the usual one
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{shared_dir(spark)}/loaded/{uuid.uuid4().hex}'")
    return loading.operational_load(spark, data_dir, database)


def admin_access_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    from epiflow.plans import requests
    return requests.admin_access_audit(_t(spark, data_dir, "request_log"), _t(spark, data_dir, "app_users"))


def record_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    from epiflow.plans import catalog, lookup
    from epiflow.sources import shared_dir
    database = catalog.database_for(f"{data_dir}/by-key")
    tables = {name: _t(spark, data_dir, name) for name in ("app_users", "notifications", "media")}
    lookup.store_records(spark, tables, database, f"{shared_dir(spark)}/by-key/{uuid.uuid4().hex}")
    return lookup.record_lookup(spark, _t(spark, data_dir, "request_log"), _t(spark, data_dir, "request_log_files"), database)


# --- surveillance ---

def outbreak_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    from epiflow.plans import surveillance
    return surveillance.outbreak_signals(_t(spark, data_dir, "report_case_investigation"), _t(spark, data_dir, "report_screening"))


def lab_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    from epiflow.plans import surveillance
    return surveillance.lab_nowcast(_t(spark, data_dir, "report_lab_result"))


def report_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned report tables to the shared folder and return the names of places."""
    from epiflow import schemas
    from epiflow.plans import conform, writes
    from epiflow.sources import shared_dir
    cleaned = conform.report_conform({name: _t(spark, data_dir, name) for name in schemas.REPORT_TABLES})
    paths = writes.publish(spark, f"{shared_dir(spark)}/conformed/{uuid.uuid4().hex}", cleaned, "report_conform")
    return spark.read.parquet(paths["place_names"])
