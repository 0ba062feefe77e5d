"""Dashboard history against a recount of every day, and positions against a plain sort."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from epiflow import entrypoints

TABLES = {
    "case_investigation": (["investigation_datetime", "reporting_date"], {"total_cases": "total_investigation_count", "confirmed": "final_confirmed_count"},
                           ("cases_24h", "total_investigation_count")),
    "treatment_outcome": (["outcome_recorded_datetime", "outcome_date", "reporting_date"], {"deaths": "deceased_count", "recoveries": "recovered_count"},
                          ("deaths_24h", "deceased_count")),
    "contact_registration": (["registration_datetime", "registration_date"], {"contacts_listed": "total_contact_registration_count"}, None),
    "lab_result": (["result_datetime", "reporting_result_date", "collection_date"], {"tests_done": "total_test_count", "positive": "positive_test_count"},
                   ("tests_24h", "total_test_count")),
    "screening": (["screening_datetime", "reporting_date"], {"total_screened": "total_screening_count", "alerts": "flagged_screening_count"},
                  ("screened_24h", "total_screening_count")),
}


def moment(row, columns):
    found = next((row[c] for c in columns if row[c] is not None), None)
    return dt.datetime(found.year, found.month, found.day) if type(found) is dt.date else found


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_history_equals_recount(spark, sf001, name):
    folder, events = sf001.replace("sf0.01", name), {}
    for table, (times, _, _) in TABLES.items():
        rows = [r.asDict() for r in spark.read.parquet(f"{folder}/report_{table}.parquet").collect()]
        rows = [r for r in rows if table != "lab_result" or r["test_code"] == "86518-8"]
        events[table] = [(moment(r, times), r) for r in rows if moment(r, times)]
    expected = {}
    for day in {at.date() for rows in events.values() for at, _ in rows}:
        end, out = dt.datetime.combine(day, dt.time()) + dt.timedelta(days=1), {}
        for table, (_, totals, recent) in TABLES.items():
            rows = [(at, r) for at, r in events[table] if at < end]
            newest = max((at for at, _ in rows), default=None)
            out |= {n: sum(r[c] or 0 for _, r in rows) for n, c in totals.items()}
            if recent:
                out[recent[0]] = sum(r[recent[1]] or 0 for at, r in rows if at > newest - dt.timedelta(hours=24))
        expected[day] = out
    found = {r.date: {k: v for k, v in r.asDict().items() if k != "date"} for r in entrypoints.metrics_history(spark, folder).collect()}
    assert found == expected


def test_last_day_equals_the_summaries(spark, sf001):
    last = entrypoints.metrics_history(spark, sf001).orderBy(F.desc("date")).first()
    assert last.tests_24h == entrypoints.lab_summary(spark, sf001).first().tests_24h
    assert last.total_cases == entrypoints.case_summary(spark, sf001).first().total_cases


def test_search_lists_every_match(spark, sf001):
    found = sorted(entrypoints.notification_search_text(spark, sf001).collect(), key=lambda r: r.position)
    table = spark.read.parquet(f"{sf001}/notifications.parquet").collect()
    matches = sorted((r for r in table if "alert" in r.title.lower()[:-1]), key=lambda r: r.id)
    matches.sort(key=lambda r: r.sentAt, reverse=True)
    assert [(r.id, r.position, r.page, r.total) for r in found] == [(r.id, i + 1, i // 20 + 1, len(matches)) for i, r in enumerate(matches)]
    people = sorted(entrypoints.user_page_search(spark, sf001).collect(), key=lambda r: r.position)
    users = [r for r in spark.read.parquet(f"{sf001}/app_users.parquet").collect()
             if not r.banned and any(x and "ad" in x.lower() for x in (r.name, r.email, r.role))]
    users = sorted(sorted(users, key=lambda r: r.id), key=lambda r: r.createdAt, reverse=True)
    assert [(r.id, r.page) for r in people] == [(r.id, i // 20 + 1) for i, r in enumerate(users)]
