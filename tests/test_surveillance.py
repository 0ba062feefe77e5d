"""Signals, nowcast and conformed names against plain Python over the same rows."""

import datetime as dt
import math
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from epiflow import entrypoints
from epiflow.plans import surveillance
from epiflow.sources import read_table

DAY = dt.timedelta(days=1)
FOLDERS = pytest.mark.parametrize("name", ["sf0.01", "odd"])


def rows_of(spark, folder, name, *columns):
    return read_table(spark, folder, name).select(*columns).collect()


@FOLDERS
def test_signals_equal_a_recount(spark, sf001, name):
    folder, daily = sf001.replace("sf0.01", name), Counter()
    for r in rows_of(spark, folder, "report_case_investigation", "reporting_date", "reporting_county", "total_investigation_count"):
        daily["county", r[1] or "Not recorded", r[0]] += r[2] or 0
    for r in rows_of(spark, folder, "report_screening", "reporting_date", "reporting_point_of_entry", "point_of_entry", "flagged_screening_count"):
        daily["point_of_entry", r[1] or r[2] or "Not recorded", r[0]] += r[3] or 0
    found = {(r.kind, r.place, r.date): r for r in entrypoints.outbreak_signals(spark, folder).collect()}
    assert set(found) == {key for key, n in daily.items() if n > 0 and key[2]}
    for (kind, place, date), r in found.items():
        past = [daily.get((kind, place, date - i * DAY), 0) for i in range(3, 10)]
        mean = Fraction(sum(past), 7)
        variance = sum((n - mean) ** 2 for n in past) / 6
        above = r.daily_count - mean
        assert r.daily_count == daily[kind, place, date]
        assert math.isclose(r.baseline_mean, mean) and math.isclose(r.baseline_sd, math.sqrt(variance), abs_tol=1e-12)
        assert r.signal == (above > 0 and above**2 > 9 * variance)
    assert len({r.signal for r in found.values()}) == 2


def nowcast(rows):
    """Straight from the definition: growth of positives from one delay to the next."""
    known, reported = defaultdict(Counter), Counter()
    answered = [(c, (r - c).days, p or 0) for c, r, p in rows if r and r >= c]
    for c, d, p in answered:
        known[c][d] += p
        reported[c] += p
    newest, longest = max((c + d * DAY for c, d, _ in answered), default=None), max((d for _, d, _ in answered), default=0)

    def total(k, delay):
        return sum(p for c, cells in known.items() if c + k * DAY <= newest for d, p in cells.items() if d <= delay)
    growth = {k: total(k, k) / total(k, k - 1) if total(k, k - 1) > 0 else 1 for k in range(1, longest + 1)}
    return {c: (reported[c], reported[c] * math.prod(g for k, g in growth.items() if c + k * DAY > newest)) for c in {r[0] for r in rows}}


@FOLDERS
def test_nowcast_equals_its_definition(spark, sf001, name):
    folder = sf001.replace("sf0.01", name)
    rows = [r[1:] for r in rows_of(spark, folder, "report_lab_result", "test_code", "reporting_collection_date", "reporting_result_date", "positive_test_count")
            if r[0] == "86518-8" and r[1]]
    found = {r.collection_date: (r.reported, r.expected) for r in entrypoints.lab_nowcast(spark, folder).collect()}
    expected = nowcast(rows)
    assert set(found) == set(expected)
    for day, (reported, total) in expected.items():
        assert found[day][0] == reported and math.isclose(found[day][1], total, rel_tol=1e-9)


def test_nowcast_without_results(spark):
    day = dt.date(2026, 3, 1)
    lab = spark.createDataFrame([("86518-8", day, None, None)], "test_code string, reporting_collection_date date, reporting_result_date date, positive_test_count int")
    assert [tuple(r) for r in surveillance.lab_nowcast(lab).collect()] == [(day, 0, 0.0)]
    assert surveillance.lab_nowcast(lab.limit(0)).collect() == []
