"""Lookups by key and many searches at once, against plain Python over the same rows."""

import re
import uuid
from collections import Counter

import pytest

from epiflow import entrypoints
from epiflow.operators import text_search
from epiflow.plans import lookup


def rows_of(spark, folder, name):
    return spark.read.parquet(f"{folder}/{name}.parquet").collect()


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_every_named_record_is_looked_up(spark, sf001, name):
    folder = sf001.replace("sf0.01", name)
    named = Counter()
    for r in rows_of(spark, folder, "request_log"):
        parts = (r.path or "").split("/")
        if parts[:2] == ["", "api"] and len(parts) > 3 and parts[2] in ("users", "notifications") and parts[3] not in ("", "me"):
            named[parts[2][:-1], parts[3]] += 1
    named.update(("media", r.media_id) for r in rows_of(spark, folder, "request_log_files") if r.media_id is not None)
    stored = {(kind, r.id): (r[label], r.createdAt, r.updatedAt)
              for kind, (table, label) in lookup.KINDS.items() for r in rows_of(spark, folder, table)}
    expected = {(*key, n, key in stored, *stored.get(key, (None,) * 3)) for key, n in named.items()}
    found = [tuple(r) for r in entrypoints.record_lookup(spark, folder).collect()]
    assert len(found) == len(expected) and set(found) == expected
    assert {r[3] for r in found} == {True, False}


def test_one_key_reads_one_bucket(spark, sf0001, scratch, capsys):
    tables = {name: spark.read.parquet(f"{sf0001}/{name}.parquet") for name in ("app_users", "notifications", "media")}
    database = f"lookup_{uuid.uuid4().hex}"
    lookup.store_records(spark, tables, database, scratch)
    some = tables["notifications"].first()
    record = lookup.find_record(spark, database, "notification", some.id)
    inbox = lookup.notifications_of(spark, database, some.recipientId)
    # plans state the buckets to read only if every scan keeps its buckets
    spark.conf.set("spark.sql.sources.bucketing.autoBucketedScan.enabled", "false")
    try:
        for df in (record, inbox):
            df.select("*").explain("formatted")
            assert "SelectedBucketsCount: 1 out of 8" in capsys.readouterr().out
    finally:
        spark.conf.unset("spark.sql.sources.bucketing.autoBucketedScan.enabled")
    assert record.first().found and record.first().record.title == some.title
    assert {r.id for r in inbox.collect()} == {r.id for r in tables["notifications"].collect() if r.recipientId == some.recipientId}
    unknown = lookup.find_record(spark, database, "user", f"{some.id} ").collect()
    assert [(r.found, r.record) for r in unknown] == [(False, None)]


def contains(title, search):
    wild = {"%": ".*", "_": "."}
    return re.search("".join(wild.get(c, re.escape(c)) for c in search.lower()), title.lower(), re.S) is not None


@pytest.mark.parametrize("broadcast_characters", [0, text_search.BROADCAST_CHARACTERS])
def test_searches_equal_a_scan_for_each(spark, monkeypatch, broadcast_characters):
    monkeypatch.setattr(text_search, "BROADCAST_CHARACTERS", broadcast_characters)
    titles = ["Alert for Soko Kuu Airport", "soko kuu", "a", "", None, "50% of beds", "back\\slash", "line\nbreak", "Élan ÉCOLE", "ab ab ab", "soko kuu"]
    searches = ["soko kuu", "soko kuu airport", "a", "ab", "%", "_", "a%t", "s_ko", "0% o", "k\\s", "e_b", "école", "zzz", "", None, "__", "b a"]
    rows = spark.createDataFrame(list(enumerate(titles)), "id int, title string")
    found = text_search.search_all(rows, "title", spark.createDataFrame([(s,) for s in searches], "search string"), "search").collect()
    expected = [(s, i) for s in searches if s is not None for i, t in enumerate(titles) if t is not None and contains(t, s)]
    assert sorted((r.search, r.id) for r in found) == sorted(expected)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_places_find_their_notifications(spark, sf001, name):
    folder = sf001.replace("sf0.01", name)
    places = {p for r in rows_of(spark, folder, "report_case_investigation") for p in (r.reporting_county, r.reporting_subcounty, r.health_facility)}
    places |= {r[0] for r in spark.read.parquet(f"{folder}/report_screening.parquet").select("reporting_point_of_entry").distinct().collect()}
    places = {p.strip().lower() for p in places if p and p.strip()}
    titles = rows_of(spark, folder, "notifications")
    expected = sorted((p, r.id, r.title) for p in places for r in titles if contains(r.title, p))
    found = entrypoints.place_notifications(spark, folder).collect()
    assert sorted((r.place, r.id, r.title) for r in found) == expected and expected
