import json
import os
import shutil

import pytest

from epiflow import entrypoints
from epiflow.plans import catalog


def _copy_reports(src: str, dst: str, skip: tuple[str, ...] = ()) -> None:
    os.makedirs(dst, exist_ok=True)
    for name in ("report_case_investigation", "report_contact_registration", "report_lab_result",
                 "report_screening", "report_treatment_outcome"):
        if name not in skip:
            shutil.copy(os.path.join(src, f"{name}.parquet"), os.path.join(dst, f"{name}.parquet"))


def test_table_list_and_schema_report(spark, sf001):
    names = [r.table_name for r in entrypoints.gold_table_list(spark, sf001).collect()]
    assert names == sorted(names) and len(names) == 5
    report = entrypoints.gold_schema_check(spark, sf001)
    rows = report.collect()
    assert all(r.matches for r in rows)
    lab_nulls = {r.column_name: r.null_rows for r in rows if r.table_name == "report_lab_result"}
    assert lab_nulls["lab_result_key"] == 0 and lab_nulls["reporting_result_date"] > 0


def test_missing_table_is_not_listed_and_fails_the_check(spark, sf001, scratch):
    _copy_reports(sf001, scratch, skip=("report_screening",))
    names = [r.table_name for r in entrypoints.gold_table_list(spark, scratch).collect()]
    assert "report_screening" not in names and len(names) == 4
    with pytest.raises(catalog.SchemaMismatch):
        entrypoints.gold_schema_check(spark, scratch)
    report = catalog.gold_schema_check(spark, scratch)
    missing = report.where("table_name = 'report_screening'").collect()
    assert missing and all(r.found_type is None and not r.matches and r.null_rows is None for r in missing)


def test_retyped_column_fails_the_check(spark, sf001, scratch):
    _copy_reports(sf001, scratch, skip=("report_treatment_outcome",))
    df = spark.read.parquet(f"{sf001}/report_treatment_outcome.parquet")
    df.withColumn("deceased_count", df.deceased_count.cast("string")).write.parquet(
        f"{scratch}/report_treatment_outcome.parquet")
    with pytest.raises(catalog.SchemaMismatch, match="deceased_count"):
        entrypoints.gold_schema_check(spark, scratch)


def test_operational_tables_created_once(spark, sf001):
    db = "ops_test_" + os.urandom(3).hex()
    first = {r.table_name: r.action for r in catalog.ensure_operational_tables(spark, db, sf001).collect()}
    assert first["notifications"] == "registered" and set(first.values()) <= {"registered", "created"}
    second = {r.table_name: r.action for r in catalog.ensure_operational_tables(spark, db, sf001).collect()}
    assert set(second.values()) == {"exists"}
    assert spark.table(f"{db}.notifications").count() == spark.read.parquet(f"{sf001}/notifications.parquet").count()
    assert spark.table(f"{db}.media").count() == spark.read.parquet(f"{sf001}/media.parquet").count()


def test_payload_document_keeps_explicit_nulls(spark, sf001):
    row = entrypoints.metrics_payload(spark, sf001).collect()[0]
    doc = json.loads(row.json)
    assert doc["cases"]["admitted"] is None and "admitted" in doc["cases"]
    assert doc["poe"]["uniqueTravelers"] is None
    assert len(doc["poe"]["byPoe"]) == 20 and len(doc["geography"]["byCounty"]) == 20
    screened = [p["screened"] for p in doc["poe"]["byPoe"]]
    assert screened == sorted(screened, reverse=True)
    dates = [p["date"] for p in doc["labs"]["trend"]]
    assert dates == sorted(dates)
    assert doc["meta"]["provenance"]["readiness"]["source"] == "pending"


def test_metrics_long_agrees_with_the_queries(spark, sf001):
    long = {r.path: r for r in entrypoints.metrics_long(spark, sf001).collect()}
    lab = entrypoints.lab_summary(spark, sf001).collect()[0]
    assert long["lab_summary.tests_done"].value == str(lab.tests_done)
    assert long["lab_summary.positivity_pct"].value is None
    assert long["lab_summary.positivity_pct"].number == pytest.approx(lab.positivity_pct)
    assert long["lab_summary.available"].value == "true"
    week = entrypoints.case_trend(spark, sf001).collect()[-1]
    key = f"case_trend[{week.epi_year}-{week.epi_week}]"
    assert long[f"{key}.total_cases"].number == week.total_cases
    assert f"{key}.epi_year" not in long
    assert long["provenance[poe].source"].value == "live"


def test_payload_has_the_dashboards_fields(spark, sf0001):
    doc = json.loads(entrypoints.metrics_payload(spark, sf0001).first().json)
    assert {"newTested24h", "patientsTested", "trend"} <= set(doc["labs"])
    assert {"newCases24h", "latestCases", "latestCaseDate", "testedCases", "last24hWindowEnd"} <= set(doc["cases"])
    assert doc["cases"]["latestCaseDate"] == doc["cases"]["last24hWindowEnd"][:10]
    assert {"latestScreened", "latestAlerts", "note"} <= set(doc["poe"])
    assert set(doc["geography"]["byCounty"][0]) == {
        "county", "totalCases", "confirmed", "deaths", "screened", "screeningRecords", "labTests", "laboratoryPositivityRate"}
