"""Declared schemas of every table the library reads or writes.

Tables are always read with these schemas, never inferred, so a scan over
thousands of files does not open every footer and a drifted file fails loudly
instead of silently changing a metric.  Types follow the warehouse report layer:
timestamps are instants (read as UTC), dates are calendar dates, measures are
32-bit integers that are summed into 64-bit totals.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
L = T.LongType()
D = T.DateType()
TS = T.TimestampType()
B = T.BooleanType()


def _struct(*fields: tuple) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


REPORT_SCREENING = _struct(
    ("screening_key", L), ("source_system", S), ("source_record_id", S),
    ("surveillance_pathway", S), ("screening_date", D), ("screening_datetime", TS),
    ("reporting_date", D), ("point_of_entry", S), ("reporting_point_of_entry", S),
    ("screening_outcome", S), ("reporting_screening_category", S),
    ("reporting_epi_year", I), ("reporting_epi_week", I), ("reporting_epi_week_label", S),
    ("total_screening_count", I), ("normal_screening_count", I),
    ("flagged_screening_count", I), ("suspected_screening_count", I),
    ("probable_screening_count", I), ("unknown_screening_count", I),
)

REPORT_LAB_RESULT = _struct(
    ("lab_result_key", L), ("source_system", S), ("source_record_id", S),
    ("subject_identifier", S), ("case_identifier", S), ("specimen_identifier", S),
    ("collection_date", D), ("result_datetime", TS), ("reporting_collection_date", D),
    ("reporting_result_date", D), ("reporting_result_epi_week_end_date", D),
    ("reporting_collection_epi_week_end_date", D), ("requesting_facility_mfl", S),
    ("testing_laboratory_code", S), ("testing_laboratory_name", S), ("test_code", S),
    ("test_name", S), ("specimen_type", S), ("result_category", S),
    ("turnaround_time_hours", I), ("turnaround_time_band", S),
    ("total_test_count", I), ("positive_test_count", I), ("negative_test_count", I),
    ("inconclusive_test_count", I), ("other_result_count", I),
    ("unknown_result_count", I), ("result_available_count", I),
    ("result_not_available_count", I),
)

REPORT_CASE_INVESTIGATION = _struct(
    ("case_investigation_key", L), ("source_system", S), ("source_record_id", S),
    ("investigation_date", D), ("investigation_datetime", TS), ("reporting_date", D),
    ("disease", S), ("reporting_county", S), ("reporting_subcounty", S),
    ("health_facility", S), ("initial_classification", S), ("final_classification", S),
    ("reporting_case_classification", S), ("investigation_status", S),
    ("sample_collected_flag", B), ("specimen_identifier", S),
    ("source_final_laboratory_result", S), ("reporting_epi_year", I),
    ("reporting_epi_week", I), ("reporting_epi_week_label", S),
    ("reporting_epi_week_end_date", D), ("total_investigation_count", I),
    ("final_suspected_count", I), ("final_probable_count", I),
    ("final_confirmed_count", I), ("final_discarded_count", I),
    ("final_unknown_count", I), ("sample_collected_count", I),
    ("sample_not_collected_count", I),
)

REPORT_CONTACT_REGISTRATION = _struct(
    ("contact_registration_key", L), ("source_system", S), ("source_record_id", S),
    ("registration_date", D), ("registration_datetime", TS), ("disease", S),
    ("reporting_county", S), ("reporting_subcounty", S), ("health_facility", S),
    ("initial_classification", S), ("final_classification", S),
    ("reporting_epi_year", I), ("reporting_epi_week", I), ("reporting_epi_week_label", S),
    ("total_contact_registration_count", I), ("sampled_contact_count", I),
)

REPORT_TREATMENT_OUTCOME = _struct(
    ("treatment_outcome_key", L), ("source_system", S), ("source_record_id", S),
    ("reporting_date", D), ("outcome_date", D), ("outcome_recorded_datetime", TS),
    ("treatment_outcome", S), ("outcome_validation_status", S),
    ("final_classification", S), ("final_laboratory_result", S),
    ("reporting_county", S), ("reporting_subcounty", S), ("health_facility", S),
    ("reporting_epi_year", I), ("reporting_epi_week", I), ("reporting_epi_week_label", S),
    ("total_treatment_outcome_count", I), ("alive_count", I), ("recovered_count", I),
    ("deceased_count", I), ("on_treatment_count", I), ("transferred_count", I),
    ("lost_to_follow_up_count", I), ("unknown_outcome_count", I),
)

APP_USERS = _struct(
    ("id", S), ("name", S), ("email", S), ("emailVerified", B), ("image", S),
    ("role", S), ("banned", B), ("banReason", S), ("banExpires", TS),
    ("createdAt", TS), ("updatedAt", TS),
)

AUTH_ACCOUNTS = _struct(
    ("id", S), ("userId", S), ("accountId", S), ("providerId", S), ("password", S),
    ("accessToken", S), ("refreshToken", S), ("idToken", S),
    ("accessTokenExpiresAt", TS), ("refreshTokenExpiresAt", TS), ("scope", S),
    ("createdAt", TS), ("updatedAt", TS),
)

AUTH_SESSIONS = _struct(
    ("id", S), ("userId", S), ("token", S), ("expiresAt", TS), ("ipAddress", S),
    ("userAgent", S), ("createdAt", TS), ("updatedAt", TS),
)

AUTH_VERIFICATIONS = _struct(
    ("id", S), ("identifier", S), ("value", S), ("expiresAt", TS),
    ("createdAt", TS), ("updatedAt", TS),
)

NOTIFICATIONS = _struct(
    ("id", S), ("recipientId", S), ("type", S), ("title", S), ("message", S),
    ("read", B), ("link", S), ("deliveryChannel", S), ("sentAt", TS),
    ("createdAt", TS), ("updatedAt", TS),
)

MEDIA = _struct(
    ("id", S), ("filename", S), ("originalName", S), ("mimeType", S), ("size", I),
    ("path", S), ("uploadedBy", S), ("tags", T.ArrayType(S)),
    ("createdAt", TS), ("updatedAt", TS),
)

SMS_LOGS = _struct(
    ("id", S), ("recipientPhone", S), ("message", S), ("provider", S),
    ("providerMessageId", S), ("status", S), ("deliveryStatus", S),
    ("deliveredAt", TS), ("error", S), ("createdAt", TS), ("updatedAt", TS),
)

MAIL_LOGS = _struct(
    ("id", S), ("recipientEmail", S), ("subject", S), ("html", S), ("text", S),
    ("provider", S), ("providerMessageId", S), ("status", S), ("deliveryStatus", S),
    ("deliveredAt", TS), ("error", S), ("createdAt", TS), ("updatedAt", TS),
)

SMS_DELIVERY_REPORTS = _struct(
    ("received_seq", L), ("received_at", TS), ("id", S), ("status", S),
    ("phoneNumber", S), ("networkCode", S), ("failureReason", S),
)

REQUEST_LOG = _struct(
    ("request_id", L), ("received_at", TS), ("ip", S), ("remote_address", S),
    ("method", S), ("path", S), ("app_id", S), ("user_id", S), ("user_agent", S),
    ("body", S),
)

# Request lines as log collectors deliver them, with uploads and deletions of media.
REQUEST_LOG_FILES = _struct(
    ("request_id", L), ("file_no", L), ("line_no", L), ("received_at", TS), ("ip", S), ("remote_address", S),
    ("action", S), ("media_id", S), ("filename", S), ("originalName", S), ("mimeType", S), ("uploadedBy", S),
    ("size", L), ("tags", T.ArrayType(S)),
)

# What the providers answered to messages sent.
SEND_RESULTS = _struct(
    ("result_seq", L), ("channel", S), ("log_id", S), ("received_at", TS), ("provider_status", S),
    ("provider_message_id", S), ("error", S),
)

# The five report tables the dashboard metrics are computed from.
REPORT_TABLES: dict[str, T.StructType] = {
    "report_case_investigation": REPORT_CASE_INVESTIGATION,
    "report_contact_registration": REPORT_CONTACT_REGISTRATION,
    "report_lab_result": REPORT_LAB_RESULT,
    "report_screening": REPORT_SCREENING,
    "report_treatment_outcome": REPORT_TREATMENT_OUTCOME,
}

# Tables of the dashboard service and its message logs.
OPERATIONAL_TABLES: dict[str, T.StructType] = {
    "app_users": APP_USERS,
    "auth_accounts": AUTH_ACCOUNTS,
    "auth_sessions": AUTH_SESSIONS,
    "auth_verifications": AUTH_VERIFICATIONS,
    "notifications": NOTIFICATIONS,
    "media": MEDIA,
    "mail_logs": MAIL_LOGS,
    "sms_logs": SMS_LOGS,
}

# Inputs that arrive from outside: provider callbacks and the API request log.
EVENT_TABLES: dict[str, T.StructType] = {
    "sms_delivery_reports": SMS_DELIVERY_REPORTS,
    "request_log": REQUEST_LOG,
    "request_log_files": REQUEST_LOG_FILES,
    "send_results": SEND_RESULTS,
}

ALL_TABLES: dict[str, T.StructType] = {**REPORT_TABLES, **OPERATIONAL_TABLES, **EVENT_TABLES}

# Primary key, unique keys and column defaults of the operational tables.
# Defaults are applied only where a value is null.
TABLE_KEYS: dict[str, dict] = {
    "app_users": {"primary": ["id"], "unique": [["email"]],
                  "defaults": {"emailVerified": False, "role": "user", "banned": False}},
    "auth_accounts": {"primary": ["id"], "unique": [["providerId", "userId"]], "defaults": {}},
    "auth_sessions": {"primary": ["id"], "unique": [["token"]], "defaults": {}},
    "auth_verifications": {"primary": ["id"], "unique": [], "defaults": {}},
    "notifications": {"primary": ["id"], "unique": [],
                      "defaults": {"read": False, "deliveryChannel": "inApp"}},
    "media": {"primary": ["id"], "unique": [], "defaults": {"tags": []}},
    "mail_logs": {"primary": ["id"], "unique": [],
                  "defaults": {"provider": "smtp", "status": "pending"}},
    "sms_logs": {"primary": ["id"], "unique": [],
                 "defaults": {"provider": "africastalking", "status": "pending"}},
}
