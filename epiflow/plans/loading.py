"""Loading table files into catalogue tables under their declared keys and links.

Parquet tables enforce nothing, so the rules are applied on the way in: a row
that repeats a unique key of a loaded row, or belongs to no loaded user, is
refused.  A refused row blocks no later one, so the first row of a key is looked
for among those that can be loaded.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiflow import schemas
from epiflow.plans.catalog import ensure_operational_tables
from epiflow.plans.writes import with_defaults
from epiflow.sources import read_table

# users first, as others belong to them
LOADED = ["app_users", "auth_accounts", "auth_sessions", "notifications", "sms_logs", "mail_logs", "media"]
OWNED = ("auth_accounts", "auth_sessions")
REFUSED = "refused_rows"


def judged(table: DataFrame, unique: list[str], users: DataFrame | None) -> DataFrame:
    """Add ``refused``: duplicate, orphan or null.  Rows enter in order of createdAt, then
    id; keys with a null repeat nothing; ``users`` has the ids that rows may belong to."""
    owner = F.lit(True)
    if users is not None:
        table = table.join(users.select(F.col("id").alias("userId"), F.lit(True).alias("_owner")), "userId", "left")
        owner = F.col("_owner").isNotNull()
    repeats = F.lit(False)
    if unique:
        order = F.struct("createdAt", "id")
        first = table.where(owner).groupBy(*unique).agg(F.min(order).alias("_first"))
        table = table.join(first, unique, "left")
        repeats = F.coalesce(order > F.col("_first"), F.lit(False))
    return table.withColumn("refused", F.when(repeats, "duplicate").when(~owner, "orphan")).drop("_owner", "_first")


def operational_load(spark: SparkSession, data_dir: str, database: str) -> DataFrame:
    """Load all operational tables into ``database``, which holds them and the ids of
    refused rows afterwards, and count what became of their rows.  Earlier content is replaced."""
    ensure_operational_tables(spark, database)
    counts, refusals = [], []
    for name in LOADED:
        unique = next(iter(schemas.TABLE_KEYS[name]["unique"]), [])
        rows = judged(read_table(spark, data_dir, name), unique, spark.table(f"{database}.app_users") if name in OWNED else None)
        with_defaults(rows.where("refused is null"), name).write.insertInto(f"{database}.{name}", overwrite=True)
        refusals.append(rows.where("refused is not null").select(F.lit(name).alias("table_name"), "id", F.col("refused").alias("reason")))
        counts.append(rows.agg(F.count("*").alias("input_rows"), F.count_if(F.col("refused").isNull()).alias("loaded_rows"),
                               *[F.count_if(F.coalesce(F.col("refused") == reason, F.lit(False))).alias(f"{reason}_rows") for reason in ("duplicate", "orphan")])
                      .select(F.lit(name).alias("table_name"), "*"))
    reduce(DataFrame.unionByName, refusals).write.mode("overwrite").saveAsTable(f"{database}.{REFUSED}")
    return reduce(DataFrame.unionByName, counts)
