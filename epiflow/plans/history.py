"""The dashboard's totals as they stood at the end of every day.

Each report table is reduced to one row per day, and totals are running sums
over those.  The newest event so far lies on the last day with events, so its
24 hours cover that day and a part of the one before: only this part needs the
events themselves, compared with the newest event of the following day.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epiflow.functions.common import sum0
from epiflow.plans import metrics as M


def daily(table: DataFrame, event: Column, totals: dict[str, str], recent: dict[str, str]) -> DataFrame:
    """One row per day with events: running totals of the measures ``totals`` (new name
    to column), and of ``recent`` the sums over the 24 hours up to the day's newest event."""
    events = table.select(event.alias("at"), *set(totals.values()) | set(recent.values())).where(F.col("at").isNotNull()).withColumn(
        "date", F.to_date("at"))
    days = events.groupBy("date").agg(F.max("at").alias("newest"), *[sum0(c).alias(f"_{n}") for n, c in {**totals, **recent}.items()])
    so_far = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = days.select("date", *[F.sum(f"_{n}").over(so_far).alias(n) for n in totals], *[F.col(f"_{n}") for n in recent])
    if not recent:
        return running
    # one row per calendar day at most, however many events there are
    following = F.broadcast(days.select(F.date_sub("date", 1).alias("date"), F.date_add("date", 0).alias("next_date"), F.col("newest").alias("next_newest")))
    before = events.join(following, "date").where(F.col("at") > F.col("next_newest") - F.expr("INTERVAL 24 HOURS")).groupBy(
        F.col("next_date").alias("date")).agg(*[sum0(c).alias(f"_before_{n}") for n, c in recent.items()])
    return running.join(before, "date", "left").select(
        "date", *totals, *[(F.col(f"_{n}") + F.coalesce(f"_before_{n}", F.lit(0))).alias(n) for n in recent])


def metrics_history(cases: DataFrame, contacts: DataFrame, lab: DataFrame, screening: DataFrame, outcomes: DataFrame) -> DataFrame:
    """One row per day on which any table has an event, with all totals at its end and
    the 24-hour changes up to each table's newest event so far; 0 before a table's first."""
    tables = [
        daily(cases, M.case_event_time(), {"total_cases": "total_investigation_count", "confirmed": "final_confirmed_count"},
              {"cases_24h": "total_investigation_count"}),
        daily(outcomes, M.outcome_event_time(), {"deaths": "deceased_count", "recoveries": "recovered_count"}, {"deaths_24h": "deceased_count"}),
        daily(contacts, M.contact_event_time(), {"contacts_listed": "total_contact_registration_count"}, {}),
        daily(M.evd_tests(lab), M.lab_event_time(), {"tests_done": "total_test_count", "positive": "positive_test_count"},
              {"tests_24h": "total_test_count"}),
        daily(screening, M.screening_event_time(), {"total_screened": "total_screening_count", "alerts": "flagged_screening_count"},
              {"screened_24h": "total_screening_count"}),
    ]
    names = [c for t in tables for c in t.columns if c != "date"]
    every_day = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables).groupBy("date").agg(*[F.max(c).alias(c) for c in names])
    # a day without events of a table shows what its last one left
    so_far = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    order = [*[c for c in names if not c.endswith("_24h")], *[c for c in names if c.endswith("_24h")]]
    return every_day.select("date", *[F.coalesce(F.last(c, ignorenulls=True).over(so_far), F.lit(0)).cast("bigint").alias(c) for c in order])
