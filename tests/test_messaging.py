import datetime as dt

import pytest
from pyspark.sql import functions as F

from epiflow import entrypoints, schemas
from epiflow.plans import messaging as M
from epiflow.plans import sql as reference_sql

from .compare import assert_same, duck

ORACLE = ["sms_delivery_apply", "delivery_report_unmatched", "phone_normalise"]


@pytest.mark.parametrize("name", ORACLE)
def test_matches_reference_sql(spark, sf001, name):
    assert_same(getattr(entrypoints, name)(spark, sf001), duck(sf001), reference_sql.load(name))


@pytest.mark.parametrize("name", ORACLE)
def test_odd_tables(spark, odd_dir, name):
    assert_same(getattr(entrypoints, name)(spark, odd_dir), duck(odd_dir), reference_sql.load(name))


def _rows(spark, schema, rows):
    base = {f.name: None for f in schema.fields}
    return spark.createDataFrame([{**base, **r} for r in rows], schema)


def test_each_column_keeps_its_own_last_value(spark):
    # made-up log rows and callbacks for the test
    t = dt.datetime(2026, 1, 1)
    logs = _rows(spark, schemas.SMS_LOGS, [
        {"id": "a", "recipientPhone": "0700", "message": "m", "provider": "p", "providerMessageId": "M1",
         "status": "sent", "createdAt": t, "updatedAt": t},
        # the same message id on a second log row
        {"id": "b", "recipientPhone": "0700", "message": "m", "provider": "p", "providerMessageId": "M1",
         "status": "sent", "createdAt": t, "updatedAt": t},
    ])
    reports = _rows(spark, schemas.SMS_DELIVERY_REPORTS, [
        {"received_seq": 1, "received_at": t + dt.timedelta(hours=1), "id": "M1", "status": "Success"},
        {"received_seq": 2, "received_at": t + dt.timedelta(hours=2), "id": "M1", "status": "Failed",
         "failureReason": ""},
        {"received_seq": 3, "received_at": t + dt.timedelta(hours=3), "id": "M1", "status": "Buffered"},
        {"received_seq": 4, "received_at": t + dt.timedelta(hours=4), "id": "M1", "status": ""},
    ])
    out = {r.id: r for r in M.sms_delivery_apply(logs, reports).collect()}
    for r in out.values():
        assert r.status == "failed" and r.error == "" and r.deliveryStatus == "Buffered"
        assert r.deliveredAt == t + dt.timedelta(hours=1) and r.updatedAt == t + dt.timedelta(hours=3)


def test_phone_rule_is_idempotent(spark, sf001):
    out = entrypoints.phone_normalise(spark, sf001)
    again = out.select("id", M.normalise_phone("phone").alias("again"))
    assert out.join(again, "id").where("phone <> again or not phone rlike '^[+]254[0-9]*$'").count() == 0


def test_phone_rule_edge_cases(spark):
    # made-up phone numbers for the test
    cases = [("0712 345 678", "+254712345678"), ("254712345678", "+254712345678"),
             ("+254 712-345-678", "+254712345678"), ("712345678", "+254712345678"),
             ("", "+254"), ("n/a", "+254"), ("٠٧١٢", "+254"), ("00254", "+2540254")]
    df = spark.createDataFrame([(i, raw) for i, (raw, _) in enumerate(cases)], "id string, recipientPhone string")
    got = [r.phone for r in M.phone_normalise(df).orderBy(F.col("id").cast("int")).collect()]
    assert got == [want for _, want in cases]
