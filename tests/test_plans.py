"""Physical-plan guards: the laboratory metrics filter on the test code in
the Parquet scan, metrics read only report tables, scans read only the
columns a query needs, and the one-row anchor is the only broadcast."""

import contextlib
import io
import re

import pytest

from epiflow import entrypoints

REPORT_TABLES = {"report_case_investigation", "report_contact_registration", "report_lab_result",
                 "report_screening", "report_treatment_outcome"}
METRICS = ["last_updated", "lab_summary", "lab_trend", "case_summary", "case_trend", "poe_summary",
           "poe_by_point", "geography_by_county", "metrics_long"]


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", ["lab_summary", "lab_trend", "last_updated", "lab_patients_approx"])
def test_lab_queries_push_the_test_code_into_the_scan(spark, sf001, name):
    plan = _plan(getattr(entrypoints, name)(spark, sf001))
    lab_scans = [b for b in plan.split("Scan parquet") if "report_lab_result.parquet" in b.split("\n\n")[0]]
    assert lab_scans
    for block in lab_scans:
        assert "EqualTo(test_code,86518-8)" in block.split("\n\n")[0]


@pytest.mark.parametrize("name", METRICS)
def test_metrics_read_only_report_tables(spark, sf001, name):
    plan = _plan(getattr(entrypoints, name)(spark, sf001))
    tables = set(re.findall(r"/([a-z_]+)\.parquet\]", plan))
    assert tables and tables <= REPORT_TABLES


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(entrypoints.poe_by_point(spark, sf001))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    cols = {c.split(":")[0] for s in schemas for c in s.split(",")}
    assert cols == {"point_of_entry", "reporting_point_of_entry", "total_screening_count",
                    "flagged_screening_count", "suspected_screening_count", "probable_screening_count"}


def test_only_one_row_anchors_are_broadcast(spark, sf001):
    plan = _plan(entrypoints.case_summary(spark, sf001))
    nodes = re.findall(r"\(\d+\) BroadcastExchange\n(.*?)\n\n", plan, re.S)
    assert nodes
    # only nested-loop broadcasts of one-row aggregates, no hashed side of a data join
    assert all("IdentityBroadcastMode" in n for n in nodes)
