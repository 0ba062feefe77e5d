"""The notifications table after all logged requests, each on the state before it.

Requests of all kinds are applied in one order (received_at, request_id).
Only two things depend on that order across kinds: whether a notification is
still there, and whether it is unread when its recipient marks everything
read.  So the replay needs no loop over requests:

* Fields of a notification are the last ones given, as one aggregate.
* What was last said about ``read`` by a request naming the notification
  decides, unless it is false: then the notification waits for the next
  mark-all-read request of whoever holds it from then on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epiflow.functions import json_fields as J
from epiflow.plans import notifications as N

ORDER = "struct<received_at:timestamp,request_id:bigint>"
FIELDS = [*N.PATCH_STRING_FIELDS, "read", "sentAt"]


def _at() -> Column:
    return F.struct("received_at", "request_id").alias("at")


def naming_requests(log: DataFrame) -> DataFrame:
    """Requests that name one notification, in one shape: request_id, received_at, at,
    notification_id, deletes, and the fields that each gives."""
    nothing = {c: F.lit(None).cast("string") for c in N.PATCH_STRING_FIELDS} | {
        "read": F.lit(None).cast("boolean"), "sentAt": F.lit(None).cast("timestamp")}

    def shaped(requests: DataFrame, deletes: bool, **given: Column) -> DataFrame:
        return requests.select("request_id", "received_at", _at(), "notification_id", F.lit(deletes).alias("deletes"),
                               *[c.alias(name) for name, c in (nothing | given).items()])
    patches = N.patch_requests(log).where(F.col("body_kind") == "object")
    body = F.col("body")
    return (shaped(N.mark_read_requests(log), False, read=F.lit(True))
            .unionByName(shaped(N.delete_requests(log), True))
            .unionByName(shaped(patches, False, **{c: J.string_field(body, c) for c in N.PATCH_STRING_FIELDS},
                                read=J.boolean_field(body, "read"), sentAt=J.iso_timestamp_field(body, "sentAt"))))


def _marked(waiting: DataFrame, marks: DataFrame) -> DataFrame:
    """(ref, at): the first mark-all-read request that meets each unread notification.

    ``waiting`` has ref, holder, since and until: who holds the notification
    between which requests; until is null for the last holder."""
    met = N.next_requests(waiting.select("ref", "holder", "since", "until"), marks)
    return (met.where(F.col("next").isNotNull() & (F.col("until").isNull() | (F.col("next") < F.col("until"))))
            .groupBy("ref").agg(F.min("next").alias("marked")))


def notification_replay(log: DataFrame, table: DataFrame) -> dict[str, DataFrame]:
    """``table``: all notifications at the end, with ref (the stored id, or 'new:' and
    the request_id) and the id to store; ``not_found``: requests that named no
    notification existing then; ``quarantine``: refused create requests."""
    named = naming_requests(log)
    created, quarantine = N.notification_create_batch(log, table)
    stored = table.select(*N.COLUMNS)

    # the stored notifications that requests name, found without shuffling the table
    known = stored.select("id").join(named.select(F.col("notification_id").alias("id")).distinct(), "id", "left_semi")
    edits = named.join(known.select(F.col("id").alias("notification_id")), "notification_id")
    gone = edits.where("deletes").groupBy("notification_id").agg(F.min("at").alias("gone"))
    judged = named.join(known.select(F.col("id").alias("notification_id"), F.lit(True).alias("known")), "notification_id", "left").join(
        gone, "notification_id", "left")
    not_found = judged.where(F.col("known").isNull() | (F.col("at") > F.col("gone"))).select("request_id", "received_at", "notification_id")

    def last(c: str) -> Column:
        return F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("at")))
    changes = edits.groupBy(F.col("notification_id").alias("id")).agg(
        F.bool_or("deletes").alias("deleted"), F.max("at").alias("changed"), F.max(F.when(F.col("read").isNotNull(), F.col("at"))).alias("said"),
        *[last(c).alias(f"_{c}") for c in FIELDS])
    kept = stored.join(changes, "id", "left").where(~F.coalesce("deleted", F.lit(False)))
    begin = F.struct(F.col("createdAt").alias("received_at"), F.lit(-1).cast("bigint").alias("request_id"))
    rows = kept.select(
        F.col("id").alias("ref"), *[F.coalesce(f"_{c}", c).alias(c) if c in FIELDS else F.col(c) for c in N.COLUMNS],
        F.col("recipientId").alias("first_holder"), "changed", F.greatest(F.coalesce("said", begin), begin).alias("since")).unionByName(
        created.select(F.concat(F.lit("new:"), F.col("request_id")).alias("ref"), *N.COLUMNS, F.col("recipientId").alias("first_holder"),
                       F.lit(None).cast(ORDER).alias("changed"), F.struct(F.col("createdAt").alias("received_at"), "request_id").alias("since")))

    # who holds each unread notification, from when on: the first holder until a request hands it over
    unread = rows.where(~F.col("read")).select("ref", "first_holder", "since")
    handed = edits.where(F.col("recipientId").isNotNull()).select(F.col("notification_id").alias("ref"), F.col("recipientId").alias("holder"), "at")
    start = F.lit(None).cast(ORDER)
    holders = unread.select("ref", F.col("first_holder").alias("holder"), start.alias("at"), "since").unionByName(
        handed.join(unread.select("ref", "since"), "ref").select("ref", "holder", "at", "since"))
    until = F.lead("at").over(Window.partitionBy("ref").orderBy(F.col("at").asc_nulls_first()))
    waiting = (holders.withColumn("until", until).where(F.col("until").isNull() | (F.col("until") > F.col("since")))
               .withColumn("since", F.greatest("at", "since")))
    marked = _marked(waiting, N.read_all_requests(log))

    result = rows.join(marked, "ref", "left")
    changed = F.greatest("changed", "marked")
    final = result.select("ref", *[
        (F.col("read") | F.col("marked").isNotNull()).alias("read") if c == "read"
        else F.coalesce(changed["received_at"], F.col("updatedAt")).alias("updatedAt") if c == "updatedAt"
        else F.col(c) for c in N.COLUMNS])
    return {"table": final, "not_found": not_found, "quarantine": quarantine}
