import datetime as dt

import pytest
from pyspark.sql import functions as F

from epiflow import entrypoints, schemas
from epiflow.plans import metrics


def test_patients_estimate_within_five_percent(spark, sf001):
    exact = entrypoints.lab_summary(spark, sf001).first().patients_tested
    assert abs(entrypoints.lab_patients_approx(spark, sf001).first()[0] - exact) <= 0.05 * exact


def test_point_totals_reconcile_with_summary(spark, sf001):
    totals = entrypoints.poe_point_totals(spark, sf001).agg(
        F.sum("screened"), F.sum("alerts"), F.sum("suspected")).collect()[0]
    summary = entrypoints.poe_summary(spark, sf001).collect()[0]
    assert tuple(totals) == (summary.total_screened, summary.alerts, summary.suspected)


def test_county_totals_reconcile_with_case_summary(spark, sf001):
    totals = entrypoints.county_totals(spark, sf001).agg(
        F.sum("total_cases"), F.sum("confirmed"), F.sum("deaths")).collect()[0]
    summary = entrypoints.case_summary(spark, sf001).collect()[0]
    assert tuple(totals) == (summary.total_cases, summary.confirmed, summary.deaths)


def _lab_rows(spark, rows):
    from epiflow import schemas
    base = {f.name: None for f in schemas.REPORT_LAB_RESULT.fields}
    data = [{**base, **r} for r in rows]
    return spark.createDataFrame(data, schemas.REPORT_LAB_RESULT)


def test_window_boundary_is_open_at_start(spark):
    import datetime as dt
    m = dt.datetime(2026, 7, 23, 12, 0, 0)
    rows = [
        {"lab_result_key": 1, "test_code": "86518-8", "result_datetime": m, "total_test_count": 1},
        # exactly 24 hours before the newest event: outside the window
        {"lab_result_key": 2, "test_code": "86518-8", "result_datetime": m - dt.timedelta(hours=24),
         "total_test_count": 1},
        {"lab_result_key": 3, "test_code": "86518-8",
         "result_datetime": m - dt.timedelta(hours=24) + dt.timedelta(microseconds=1), "total_test_count": 1},
        # padded code is another code
        {"lab_result_key": 4, "test_code": "86518-8 ", "result_datetime": m + dt.timedelta(hours=1),
         "total_test_count": 1},
    ]
    out = metrics.lab_summary(_lab_rows(spark, rows)).collect()[0]
    assert out.tests_done == 3
    assert out.tests_24h == 2


def test_turnaround_rounds_half_away_from_zero(spark):
    rows = [
        {"lab_result_key": 1, "test_code": "86518-8", "turnaround_time_hours": 36},   # 1.5 days
        {"lab_result_key": 2, "test_code": "86518-8", "turnaround_time_hours": -72},
    ]
    # mean = -18 h = -0.75 days -> -0.8
    out = metrics.lab_summary(_lab_rows(spark, rows)).collect()[0]
    assert out.avg_tat_days == -0.8
    out = metrics.lab_summary(_lab_rows(spark, rows[:1])).collect()[0]
    assert out.avg_tat_days == 1.5


def test_empty_tables_give_zero_totals(spark):
    out = metrics.lab_summary(_lab_rows(spark, [])).collect()[0]
    assert out.available is False and out.tests_done == 0 and out.avg_tat_days is None
    assert out.positivity_pct == 0.0 and out.tests_24h == 0


def test_iso_week_saturday(spark):
    from epiflow.functions.common import iso_week_saturday
    df = spark.createDataFrame([(2026, 28), (2026, 1), (2020, 53), (2026, 53)], "y int, w int")
    got = [str(r[0]) for r in df.select(iso_week_saturday("y", "w")).collect()]
    assert got == ["2026-07-11", "2026-01-03", "2021-01-02", "2027-01-02"]


def _rows(spark, schema, rows):
    return spark.createDataFrame([{f.name: None for f in schema.fields} | r for r in rows], schema)


NOON = dt.datetime(2026, 7, 23, 12)
DAY = dt.date(2026, 7, 20)


def test_lab_totals(spark):
    test = {"test_code": "86518-8", "total_test_count": 1, "result_datetime": NOON, "positive_test_count": 0,
            "negative_test_count": 0, "inconclusive_test_count": 0}
    out = metrics.lab_summary(_rows(spark, schemas.REPORT_LAB_RESULT, [
        test | {"subject_identifier": "p1", "positive_test_count": 1, "reporting_result_date": DAY},
        test | {"subject_identifier": "p1", "negative_test_count": 1, "reporting_result_date": DAY},
        test | {"subject_identifier": "p2", "negative_test_count": 1},
        test | {"subject_identifier": "p3", "test_code": "other", "positive_test_count": 1},
    ])).first()
    assert (out.tests_done, out.positive, out.negative, out.patients_tested, out.tests_24h) == (3, 1, 2, 2, 3)
    assert out.available and out.positivity_pct == pytest.approx(33.3, abs=0.05)


def _screenings(spark):
    return _rows(spark, schemas.REPORT_SCREENING, [
        {"reporting_point_of_entry": "North", "total_screening_count": 5, "flagged_screening_count": 2,
         "screening_datetime": NOON, "reporting_date": DAY},
        {"reporting_point_of_entry": "North", "total_screening_count": 1, "suspected_screening_count": 1,
         "probable_screening_count": 0,
         "screening_datetime": NOON - dt.timedelta(hours=24), "reporting_date": DAY - dt.timedelta(days=1)},
        {"reporting_point_of_entry": "Unknown", "total_screening_count": 9, "screening_datetime": NOON - dt.timedelta(days=9)},
    ])


def test_screening_totals(spark):
    out = metrics.poe_summary(_screenings(spark)).first()
    assert (out.total_screened, out.alerts, out.suspected, out.screened_24h, out.alerts_24h) == (15, 2, 1, 5, 2)
    assert (out.first_screening, out.last_screening) == ("2026-07-19", "2026-07-20")


def test_points_of_entry(spark):
    rows = [(r.name, r.screened, r.alerts, r.suspected, r.unknown) for r in metrics.poe_by_point(_screenings(spark)).collect()]
    assert rows == [("Unknown", 9, 0, 0, True), ("North", 6, 2, 1, False)]
    assert [r.name for r in metrics.poe_by_point(_screenings(spark), top=1).collect()] == ["Unknown"]
    assert metrics.poe_point_totals(_screenings(spark)).count() == 2


def test_counties_and_weeks_join_cases_with_outcomes(spark):
    week = {"reporting_epi_year": 2026, "reporting_epi_week": 28, "reporting_epi_week_label": "2026-W28"}
    cases = _rows(spark, schemas.REPORT_CASE_INVESTIGATION, [
        week | {"reporting_county": "Kisumu", "total_investigation_count": 3, "final_confirmed_count": 1,
                "reporting_epi_week_end_date": dt.date(2026, 7, 18)},
        week | {"reporting_county": "", "total_investigation_count": 1, "final_suspected_count": 1}])
    outcomes = _rows(spark, schemas.REPORT_TREATMENT_OUTCOME, [
        week | {"reporting_county": "Busia", "deceased_count": 2},
        {"reporting_county": "Kisumu", "deceased_count": 1}])
    counties = {r.county: (r.total_cases, r.confirmed, r.deaths) for r in metrics.county_totals(cases, outcomes).collect()}
    assert counties == {"Kisumu": (3, 1, 1), "Not recorded": (1, 0, 0), "Busia": (0, 0, 2)}
    assert [r.county for r in metrics.geography_by_county(cases, outcomes, top=1).collect()] == ["Kisumu"]
    weeks = metrics.case_trend(cases, outcomes).collect()
    assert [(r.label, r.total_cases, r.suspected, r.confirmed, r.deaths) for r in weeks] == [("2026-W28", 4, 1, 1, 2)]


def test_lab_results_by_period(spark):
    test = {"test_code": "86518-8", "total_test_count": 1}
    week, collected, day = dt.date(2026, 7, 18), dt.date(2026, 7, 11), dt.date(2026, 7, 14)
    rows = metrics.lab_trend(_rows(spark, schemas.REPORT_LAB_RESULT, [
        test | {"reporting_result_epi_week_end_date": week, "reporting_collection_epi_week_end_date": collected, "positive_test_count": 1},
        test | {"reporting_collection_epi_week_end_date": collected, "reporting_result_date": day, "negative_test_count": 1},
        test | {"reporting_result_date": day, "reporting_collection_date": week, "positive_test_count": 2},
        test | {"reporting_collection_date": week, "total_test_count": 4},
        test | {"test_code": "86574-1", "reporting_result_date": day},
        test,  # no date at all: in no period
    ])).collect()
    assert [tuple(r) for r in rows] == [("2026-07-11", 1, 0, 1), ("2026-07-14", 1, 2, 0), ("2026-07-18", 5, 1, 0)]


def test_case_totals(spark):
    early, late = NOON - dt.timedelta(hours=24), NOON - dt.timedelta(hours=23)
    case = {"total_investigation_count": 1}
    cases = _rows(spark, schemas.REPORT_CASE_INVESTIGATION, [
        case | {"investigation_datetime": NOON, "final_confirmed_count": 1, "specimen_identifier": "s", "sample_collected_count": 1},
        case | {"investigation_datetime": early, "final_confirmed_count": 1, "specimen_identifier": "  "},
        case | {"investigation_datetime": late, "final_suspected_count": 1, "source_final_laboratory_result": "\t"},
        case | {"reporting_date": dt.date(2026, 7, 1), "final_probable_count": 1, "source_final_laboratory_result": "positive"},
        {"total_investigation_count": None}])
    # the newest outcome is older than the newest case: its own 24 hours count
    outcomes = _rows(spark, schemas.REPORT_TREATMENT_OUTCOME, [
        {"outcome_recorded_datetime": early, "deceased_count": 2, "recovered_count": 1},
        {"outcome_date": dt.date(2026, 7, 22), "deceased_count": 1},
        {"reporting_date": dt.date(2026, 7, 2), "deceased_count": 5, "recovered_count": 3}])
    contacts = _rows(spark, schemas.REPORT_CONTACT_REGISTRATION, [{"total_contact_registration_count": 4}, {}])
    out = metrics.case_summary(cases, outcomes, contacts).first()
    assert (out.total_cases, out.suspected, out.probable, out.confirmed) == (4, 1, 1, 2)
    assert (out.deaths, out.recoveries, out.contacts_listed) == (8, 4, 4)
    assert (out.tested, out.with_specimen_id) == (2, 1)
    assert (out.cases_24h, out.confirmed_24h, out.deaths_24h, out.recoveries_24h) == (2, 1, 3, 1)
    assert out.window_end == "2026-07-23T12:00:00"


def test_newest_day_of_all_tables(spark):
    tables = [_rows(spark, schema, rows) for schema, rows in (
        (schemas.REPORT_CASE_INVESTIGATION, [{"investigation_datetime": dt.datetime(2026, 7, 3, 23, 59)}]),
        (schemas.REPORT_CONTACT_REGISTRATION, [{"registration_date": dt.date(2026, 7, 4)}]),
        (schemas.REPORT_LAB_RESULT, [{"test_code": "other", "result_datetime": NOON}, {"test_code": "86518-8", "collection_date": dt.date(2026, 7, 5)}]),
        (schemas.REPORT_SCREENING, []), (schemas.REPORT_TREATMENT_OUTCOME, [{}]))]
    assert metrics.last_updated(*tables).first()[0] == "2026-07-05T00:00:00.000Z"
    empty = [t.limit(0) for t in tables]
    assert metrics.last_updated(*empty, as_of=F.lit(NOON).cast("timestamp")).first()[0] == "2026-07-23T12:00:00.000Z"


def test_coverage(spark):
    cases = _rows(spark, schemas.REPORT_CASE_INVESTIGATION, [{"reporting_date": DAY}, {"reporting_date": dt.date(1900, 1, 1)}, {}])
    lab = _rows(spark, schemas.REPORT_LAB_RESULT, [{"test_code": "86518-8", "reporting_result_date": DAY}, {"test_code": "other"}])
    found = metrics.gold_coverage(cases, lab, _screenings(spark).limit(0)).collect()
    assert [tuple(r) for r in found] == [
        ("report_case_investigation", 3, dt.date(1900, 1, 1), DAY), ("report_lab_result", 1, DAY, DAY), ("report_screening", 0, None, None)]
