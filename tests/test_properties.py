"""Laws the jobs must keep whatever the data: folds do not depend on
partitioning or input order, sums over the parts equal the totals, and the
rate-limit fold equals a direct replay of the rule on random inputs."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from epiflow import entrypoints
from epiflow.operators.rate_limit import fixed_window_decisions
from epiflow.plans import messaging, metrics

T0 = dt.datetime(2026, 1, 1)


def _replay(rows, limit, window_s):
    out, state = {}, {}
    for rid, t, k in sorted(rows, key=lambda r: (r[2], r[1], r[0])):
        s = state.get(k)
        if s is None or t > s[1]:
            s = [t, t + dt.timedelta(seconds=window_s), 1]
            out[rid] = (True, s[0])
        elif s[2] >= limit:
            out[rid] = (False, s[0])
        else:
            s[2] += 1
            out[rid] = (True, s[0])
        state[k] = s
    return out


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.integers(0, 400), st.sampled_from(["a", "b", "c"])), min_size=1, max_size=60),
       st.integers(1, 4), st.sampled_from([1, 5, 30]), st.sampled_from([None, 3]))
def test_rate_limit_fold_equals_replay(spark, events, limit, window_s, hot_rows):
    # made-up request times (seconds after a fixed start), with ties
    rows = [(i, T0 + dt.timedelta(seconds=s), k) for i, (s, k) in enumerate(events)]
    df = spark.createDataFrame(rows, "request_id long, received_at timestamp, client_key string")
    got = {r.request_id: (r.allowed, r.window_start) for r in fixed_window_decisions(
        df, "client_key", "received_at", "request_id", limit=limit, window_seconds=window_s,
        hot_key_rows=hot_rows, block_windows=2).collect()}
    assert got == _replay(rows, limit, window_s)


def test_delivery_fold_ignores_partitioning_and_order(spark, sf001):
    logs = spark.read.parquet(f"{sf001}/sms_logs.parquet")
    reports = spark.read.parquet(f"{sf001}/sms_delivery_reports.parquet")
    a = messaging.sms_delivery_apply(logs, reports)
    b = messaging.sms_delivery_apply(logs.repartition(5), reports.orderBy(F.rand(3)).repartition(7))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_trend_sums_stay_within_totals(spark, sf001):
    summary = entrypoints.case_summary(spark, sf001).collect()[0]
    trend = entrypoints.case_trend(spark, sf001).agg(F.sum("total_cases"), F.sum("deaths")).collect()[0]
    assert trend[0] <= summary.total_cases and trend[1] <= summary.deaths
    assert summary.cases_24h <= summary.total_cases and summary.deaths_24h <= summary.deaths
    lab = entrypoints.lab_summary(spark, sf001).collect()[0]
    lab_trend = entrypoints.lab_trend(spark, sf001).agg(F.sum("tests")).collect()[0][0]
    assert lab.tests_24h <= lab.tests_done and lab_trend <= lab.tests_done


def test_trend_sums_equal_totals_when_every_week_is_known(spark, sf001):
    cases = spark.read.parquet(f"{sf001}/report_case_investigation.parquet").where(
        "reporting_epi_year is not null and reporting_epi_week is not null")
    outcomes = spark.read.parquet(f"{sf001}/report_treatment_outcome.parquet").where(
        "reporting_epi_year is not null and reporting_epi_week is not null")
    contacts = spark.read.parquet(f"{sf001}/report_contact_registration.parquet")
    summary = metrics.case_summary(cases, outcomes, contacts).collect()[0]
    trend = metrics.case_trend(cases, outcomes).agg(F.sum("total_cases"), F.sum("confirmed"),
                                                   F.sum("deaths")).collect()[0]
    assert tuple(trend) == (summary.total_cases, summary.confirmed, summary.deaths)


def test_repeated_rows_count_each_time(spark, sf001):
    screening = spark.read.parquet(f"{sf001}/report_screening.parquet")
    once = metrics.poe_summary(screening).collect()[0]
    twice = metrics.poe_summary(screening.unionByName(screening)).collect()[0]
    assert twice.total_screened == 2 * once.total_screened and twice.alerts == 2 * once.alerts
    assert twice.first_screening == once.first_screening




json_values = st.recursive(
    st.none() | st.booleans() | st.integers(-10**6, 10**6) | st.floats(allow_nan=False, allow_infinity=False)
    | st.text(max_size=8),
    lambda children: st.lists(children, max_size=4) | st.dictionaries(st.text(max_size=10), children, max_size=4),
    max_leaves=20)


def test_iso_week_saturday_matches_the_calendar(spark):
    import datetime as dt_

    from epiflow.functions.common import iso_week_saturday
    pairs = [(y, w) for y in range(1900, 2101) for w in range(1, 54)
             if w <= dt_.date(y, 12, 28).isocalendar()[1]]
    df = spark.createDataFrame(pairs, "y int, w int")
    got = {(r.y, r.w): r.d for r in df.select("y", "w", iso_week_saturday("y", "w").alias("d")).collect()}
    assert all(got[(y, w)] == dt_.date.fromisocalendar(y, w, 6) for y, w in pairs)
