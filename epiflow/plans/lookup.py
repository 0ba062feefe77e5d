"""Single records by id, without reading their whole table.

Tables are stored in buckets of their key.  A search for one key reads one bucket,
and within it only the row groups that can hold the key, as rows are sorted.  A
search for many keys moves only the keys: the stored table is joined where it lies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 1_000_000
FEWEST_BUCKETS = 8

# kind of record -> (table, column that names it to people)
KINDS = {"user": ("app_users", "name"), "notification": ("notifications", "title"), "media": ("media", "originalName")}
BY_RECIPIENT = "notifications_by_recipient"


def store_by_key(table: DataFrame, key: str, name: str, folder: str) -> None:
    """Keep ``table`` as catalogue table ``name`` in buckets of ``key``, with its files in the new
    folder ``folder``.  An older table of that name is replaced, its files stay.

    A key with very many rows is written by several tasks, as several files of its bucket."""
    buckets = max(FEWEST_BUCKETS, table.count() // ROWS_PER_BUCKET)
    (table.hint("rebalance", buckets, key).write.bucketBy(buckets, key).sortBy(key)
     .option("path", folder).mode("overwrite").saveAsTable(name))


def store_records(spark: SparkSession, tables: dict[str, DataFrame], database: str, folder: str) -> None:
    """Store users, notifications and media by id, and notifications by recipient as well."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for name, _ in KINDS.values():
        store_by_key(tables[name], "id", f"{database}.{name}", f"{folder}/{name}")
    store_by_key(tables["notifications"], "recipientId", f"{database}.{BY_RECIPIENT}", f"{folder}/{BY_RECIPIENT}")


def find_record(spark: SparkSession, database: str, kind: str, record_id: str) -> DataFrame:
    """One row: ``id``, ``found`` and the record with exactly this id, null if there is none."""
    stored = spark.table(f"{database}.{KINDS[kind][0]}").where(F.col("id") == record_id)
    asked = spark.range(1).select(F.lit(record_id).alias("id"))
    record = stored.select("id", F.struct("*").alias("record"))
    return asked.join(record, "id", "left").select("id", F.col("record").isNotNull().alias("found"), "record")


def notifications_of(spark: SparkSession, database: str, recipient: str) -> DataFrame:
    return spark.table(f"{database}.{BY_RECIPIENT}").where(F.col("recipientId") == recipient)


def named_records(log: DataFrame, lines: DataFrame) -> DataFrame:
    """Kind and id of every record that requests name, with the number of requests."""
    segment = F.regexp_extract("path", r"^/api/(user|notification)s/([^/]+)", 2)
    kind = F.regexp_extract("path", r"^/api/(user|notification)s/([^/]+)", 1)
    in_paths = log.select(kind.alias("kind"), segment.alias("id")).where("id not in ('', 'me')")
    media = lines.where("media_id is not null").select(F.lit("media").alias("kind"), F.col("media_id").alias("id"))
    return in_paths.unionByName(media).groupBy("kind", "id").agg(F.count("*").alias("requests"))


def record_lookup(spark: SparkSession, log: DataFrame, lines: DataFrame, database: str) -> DataFrame:
    """Every record that requests name, as stored in ``database``; ``found`` is false for unknown ids."""
    named, out = named_records(log, lines), None
    for kind, (name, label) in KINDS.items():
        stored = spark.table(f"{database}.{name}").select(
            "id", F.lit(True).alias("found"), F.col(label).alias("label"), "createdAt", "updatedAt")
        found = named.where(F.col("kind") == kind).join(stored, "id", "left").select(
            "kind", "id", "requests", F.coalesce("found", F.lit(False)).alias("found"), "label", "createdAt", "updatedAt")
        out = found if out is None else out.unionByName(found)
    return out
