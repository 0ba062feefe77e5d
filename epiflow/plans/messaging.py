"""SMS and mail logs: delivery callbacks, send results, phone numbers.

Delivery callbacks and send results are folded per key with ``max_by``
aggregates before they meet the log: each column takes the value of the
last event that sets it (events in arrival order), computed by partial
aggregation, so a message with many callbacks is no hot spot, and a
message id carried by several log rows gets the folded values on every
row without any fan-out of the callbacks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SMS_COLUMNS = ["id", "recipientPhone", "message", "provider", "providerMessageId", "status",
               "deliveryStatus", "deliveredAt", "error", "createdAt", "updatedAt"]
MAIL_COLUMNS = ["id", "recipientEmail", "subject", "html", "text", "provider", "providerMessageId",
                "status", "deliveryStatus", "deliveredAt", "error", "createdAt", "updatedAt"]

# Provider statuses of delivery callbacks (exact case) and the log status they set.
DELIVERED_STATUSES = ("Success",)
FAILED_STATUSES = ("Failed", "Rejected")

COUNTRY_PREFIX = "254"


def _nonblank(c: str) -> Column:
    return F.col(c).isNotNull() & (F.col(c) != "")


def applicable_reports(reports: DataFrame) -> DataFrame:
    return reports.where(_nonblank("id") & _nonblank("status"))


def fold_delivery_reports(reports: DataFrame) -> DataFrame:
    """One row per provider message id with the value each log column takes
    after all of its callbacks (NULL where no callback sets it)."""
    seq = F.col("received_seq")
    status = F.col("status")
    delivered = status.isin(*DELIVERED_STATUSES)
    failed = status.isin(*FAILED_STATUSES)
    return applicable_reports(reports).groupBy(F.col("id").alias("providerMessageId")).agg(
        F.max_by(status, seq).alias("_delivery_status"),
        F.max_by(F.col("received_at"), seq).alias("_updated_at"),
        F.max_by(F.when(delivered, F.lit("delivered")).otherwise(F.lit("failed")),
                 F.when(delivered | failed, seq)).alias("_status"),
        F.max_by(F.col("received_at"), F.when(delivered, seq)).alias("_delivered_at"),
        F.max_by(F.coalesce(F.col("failureReason"), status), F.when(failed, seq)).alias("_error"),
    )


def sms_delivery_apply(logs: DataFrame, reports: DataFrame) -> DataFrame:
    """The SMS log after all delivery callbacks: one row per log row."""
    folded = fold_delivery_reports(reports)
    return apply_folded(logs, folded)


def apply_folded(logs: DataFrame, folded: DataFrame) -> DataFrame:
    joined = logs.select(*SMS_COLUMNS).join(folded, "providerMessageId", "left")
    return joined.select(
        "id", "recipientPhone", "message", "provider", "providerMessageId",
        F.coalesce("_status", "status").alias("status"),
        F.coalesce("_delivery_status", "deliveryStatus").alias("deliveryStatus"),
        F.coalesce("_delivered_at", "deliveredAt").alias("deliveredAt"),
        F.coalesce("_error", "error").alias("error"),
        "createdAt",
        F.coalesce("_updated_at", "updatedAt").alias("updatedAt"),
    )


def delivery_report_unmatched(reports: DataFrame, logs: DataFrame) -> DataFrame:
    """Callbacks that change nothing, with the reason."""
    missing = ~(_nonblank("id") & _nonblank("status"))
    known = logs.where(F.col("providerMessageId").isNotNull()).select(
        F.col("providerMessageId").alias("id")).distinct()
    base = reports.select("received_seq", "received_at", "id", "status")
    no_match = base.where(~missing).join(known, "id", "left_anti").select(
        "received_seq", "received_at", "id", "status", F.lit("no_match").alias("reason"))
    return base.where(missing).withColumn("reason", F.lit("missing")).unionByName(no_match)


def normalise_phone(c: str | Column) -> Column:
    """'+254…': ASCII digits only; a leading 0 is replaced by the country
    prefix, a number without it gets it prepended."""
    digits = F.regexp_replace(F.col(c) if isinstance(c, str) else c, "[^0-9]", "")
    national = (F.when(digits.startswith(COUNTRY_PREFIX), digits)
                .when(digits.startswith("0"), F.concat(F.lit(COUNTRY_PREFIX), F.substring(digits, 2, 1 << 30)))
                .otherwise(F.concat(F.lit(COUNTRY_PREFIX), digits)))
    return F.concat(F.lit("+"), national)


def phone_normalise(logs: DataFrame) -> DataFrame:
    return logs.select("id", "recipientPhone", normalise_phone("recipientPhone").alias("phone"))


def apply_send_results(logs: DataFrame, results: DataFrame, columns: list[str]) -> DataFrame:
    """Send results (log_id, seq, status, providerMessageId, error, at) folded
    into a message log: status replaced by the last result's, message id and
    error by the last one given, updatedAt by the last result's time."""
    seq = F.col("seq")
    folded = results.groupBy(F.col("log_id").alias("id")).agg(
        F.max_by(F.col("status"), seq).alias("_status"),
        F.max_by(F.col("providerMessageId"), F.when(F.col("providerMessageId").isNotNull(), seq)).alias("_pmid"),
        F.max_by(F.col("error"), F.when(F.col("error").isNotNull(), seq)).alias("_error"),
        F.max_by(F.col("at"), seq).alias("_at"),
    )
    joined = logs.select(*columns).join(folded, "id", "left")
    replaced = {
        "status": F.coalesce("_status", "status"),
        "providerMessageId": F.coalesce("_pmid", "providerMessageId"),
        "error": F.coalesce("_error", "error"),
        "updatedAt": F.coalesce("_at", "updatedAt"),
    }
    return joined.select(*[replaced[c].alias(c) if c in replaced else F.col(c) for c in columns])


def sms_log_status(logs: DataFrame, results: DataFrame) -> DataFrame:
    return apply_send_results(logs, results, SMS_COLUMNS)


def mail_log_status(logs: DataFrame, results: DataFrame) -> DataFrame:
    return apply_send_results(logs, results, MAIL_COLUMNS)


FAILED_SENDS = ("Failed", "Rejected")
CHANNELS = ("sms", "mail")


def answers(results: DataFrame, channel: str) -> DataFrame:
    """What the providers answered on one channel, as changes to its log.  A send
    that failed itself says nothing about the provider's message id."""
    sms = channel == "sms"
    refused = F.col("provider_status").isin(*FAILED_SENDS) if sms else F.lit(False)
    message_id = F.col("provider_message_id")
    return results.where(F.col("channel") == channel).select(
        "log_id", F.col("result_seq").alias("seq"), F.col("received_at").alias("at"),
        F.when(F.col("error").isNotNull() | refused, "failed").otherwise("sent").alias("status"),
        F.when(F.col("error").isNull() & (message_id != "" if sms else F.lit(True)), message_id).alias("providerMessageId"),
        F.coalesce("error", F.when(refused, F.col("provider_status"))).alias("error"))


def send_results_apply(results: DataFrame, sms_logs: DataFrame, mail_logs: DataFrame) -> dict[str, DataFrame]:
    """Both message logs after all answers, and the answers that name no row of them (``unmatched``)."""
    logs = {"sms": (sms_logs, SMS_COLUMNS), "mail": (mail_logs, MAIL_COLUMNS)}
    rows = [log.select(F.lit(channel).alias("channel"), F.col("id").alias("log_id")) for channel, (log, _) in logs.items()]
    return {f"{channel}_logs": apply_send_results(log, answers(results, channel), columns) for channel, (log, columns) in logs.items()} | {
        "unmatched": results.join(rows[0].unionByName(rows[1]), ["channel", "log_id"], "left_anti").select(*results.columns)}
