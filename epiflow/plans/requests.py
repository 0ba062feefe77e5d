"""Jobs over the API request log.

The log holds one row per request with its raw body text.  These jobs decode
and mask bodies, classify requests, audit them against the rate limit and
summarise daily traffic; they also extract the typed requests that the
service-table jobs (users, notifications) replay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiflow.functions.common import trim_unicode
from epiflow.functions.json_body import body_fields, decode_body, redact_body
from epiflow.functions.json_fields import as_variant
from epiflow.operators.rate_limit import (
    DEFAULT_LIMIT,
    DEFAULT_WINDOW_SECONDS,
    fixed_window_decisions,
)

# Application ids the service recognises in its app-id header.
KNOWN_APP_IDS = ("dashboard",)

LOG_COLUMNS = ["request_id", "received_at", "ip", "remote_address", "method", "path",
               "app_id", "user_id", "user_agent"]


def client_key() -> Column:
    return F.coalesce(F.col("ip"), F.col("remote_address"), F.lit("unknown"))


def app_class() -> Column:
    trimmed = trim_unicode("app_id")
    return F.when(trimmed.isin(*KNOWN_APP_IDS), trimmed).otherwise(F.lit("unknown"))


def route_template() -> Column:
    """Path with the id segment after /api/users/ or /api/notifications/
    replaced by ':id' (the segment 'me' is kept)."""
    return F.regexp_replace(F.col("path"), r"^(/api/(?:users|notifications)/)(?!me(?:/|$))[^/]+", "$1:id")


def app_id_class(log: DataFrame) -> DataFrame:
    return log.select("request_id", "app_id", app_class().alias("app_class"))


def json_unwrap(log: DataFrame) -> DataFrame:
    return (log.where(F.col("body").isNotNull())
            .select("request_id", decode_body("body").alias("d"))
            .select("request_id", "d.kind", "d.decoded"))


def redact_secrets(log: DataFrame) -> DataFrame:
    """Shareable log: every column but the raw body, plus the masked body."""
    return log.select(*LOG_COLUMNS, redact_body("body").alias("body_redacted"))


def request_rate_limit(log: DataFrame, limit: int = DEFAULT_LIMIT,
                       window_seconds: float = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    keyed = log.select("request_id", "received_at", client_key().alias("client_key"))
    decided = fixed_window_decisions(keyed, "client_key", "received_at", "request_id",
                                     limit, window_seconds)
    return decided.select("request_id", "client_key", "allowed", "window_start")


def request_traffic_daily(log: DataFrame, limit: int = DEFAULT_LIMIT,
                          window_seconds: float = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    """Requests, distinct clients and rate-limited requests per day, method,
    route and application class.  The grouping columns ride along through the
    rate-limit fold, so the decisions need no join back to the log."""
    keyed = log.select(
        "request_id", "received_at", client_key().alias("client_key"),
        F.to_date("received_at").alias("day"), "method",
        route_template().alias("route"), app_class().alias("app_class"),
    )
    decided = fixed_window_decisions(keyed, "client_key", "received_at", "request_id",
                                     limit, window_seconds,
                                     carry=("day", "method", "route", "app_class"))
    return (decided.groupBy("day", "method", "route", "app_class")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count_distinct("client_key").alias("clients"),
                 F.count_if(~F.col("allowed")).cast("bigint").alias("rejected")))


# --- typed requests for the jobs that replay the log ---

def last_segment() -> Column:
    return F.element_at(F.split(F.col("path"), "/"), -1)


def segment_from_end(n: int) -> Column:
    """The n-th path segment counted from the end (1 = last)."""
    return F.element_at(F.split(F.col("path"), "/"), -n)


def with_decoded_body(requests: DataFrame) -> DataFrame:
    """Add ``body_kind`` and, where the decoded body is a JSON object, the
    fields that jobs read as the VARIANT ``body`` (else NULL).  The logged text
    stays as ``body_text``."""
    d = requests.withColumnRenamed("body", "body_text").withColumn("_d", body_fields("body_text"))
    return (d.withColumn("body_kind", F.col("_d.kind"))
            .withColumn("body", as_variant(F.col("_d.fields")))
            .drop("_d"))


def quarantined_body() -> Column:
    """The body as a quarantine may show it: masked, and null if it does not
    decode to an object or array, as a broken text may hold secrets anywhere."""
    return F.when(F.col("body_kind").isin("object", "array"), redact_body("body_text"))


# methods and path patterns of the routes that only administrators may call
ADMIN_ROUTES = [
    (("GET", "POST"), r"^/api/(users|notifications)\z"),
    (("GET", "PATCH", "DELETE"), r"^/api/(users|notifications)/(?!me\z)[^/]+\z"),
    (("POST",), r"^/api/users/(?!me/)[^/]+/(deactivate|activate|password)\z"),
]


def admin_access_audit(log: DataFrame, users: DataFrame) -> DataFrame:
    """Every request on an admin-only route with the stored role of its user, and whether that allows it."""
    on_route = F.lit(False)
    for methods, pattern in ADMIN_ROUTES:
        on_route = on_route | (F.col("method").isin(*methods) & F.col("path").rlike(pattern))
    roles = users.select(F.col("id").alias("user_id"), "role")
    return log.where(on_route).join(roles, "user_id", "left").select(
        "request_id", "received_at", "method", "path", "user_id", "role", F.coalesce(F.col("role") == "admin", F.lit(False)).alias("allowed"))
