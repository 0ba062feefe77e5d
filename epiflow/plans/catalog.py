"""The warehouse catalogue: which report tables exist, whether they match
their declared schemas, and creation of the operational tables.

Schema facts come from Parquet footers (metadata only); the only data read
is one aggregation per table that counts nulls of every declared column in a
single pass.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from epiflow import schemas
from epiflow.sources import table_path, use_utc


class SchemaMismatch(Exception):
    """A declared column is missing or stored with another type."""


def _stored_schema(spark: SparkSession, data_dir: str, name: str) -> T.StructType | None:
    try:
        return spark.read.parquet(table_path(data_dir, name)).schema
    except AnalysisException:
        return None


def gold_table_list(spark: SparkSession, data_dir: str) -> DataFrame:
    names = [n for n in sorted(schemas.REPORT_TABLES) if _stored_schema(spark, data_dir, n) is not None]
    schema = T.StructType([T.StructField("table_name", T.StringType(), False)])
    return spark.createDataFrame([(n,) for n in names], schema).orderBy("table_name")


def _type_name(dt: T.DataType) -> str:
    return dt.simpleString().lower()


def stored_schemas(spark: SparkSession, data_dir: str) -> dict[str, T.StructType | None]:
    """The stored schema of every report table (None when missing), read
    from Parquet footers once."""
    return {table: _stored_schema(spark, data_dir, table) for table in schemas.REPORT_TABLES}


def schema_mismatches(spark: SparkSession, data_dir: str,
                      stored: dict[str, T.StructType | None] | None = None) -> list[tuple[str, str, str, str | None]]:
    """(table, column, declared, found) for every declared column that is
    missing or of another type; found is None for a missing column or table."""
    stored = stored if stored is not None else stored_schemas(spark, data_dir)
    bad = []
    for table, declared in schemas.REPORT_TABLES.items():
        found = {f.name: _type_name(f.dataType) for f in stored[table].fields} if stored[table] else {}
        for f in declared.fields:
            want = _type_name(f.dataType)
            if found.get(f.name) != want:
                bad.append((table, f.name, want, found.get(f.name)))
    return bad


def _sql_text(value: str | None) -> str:
    return "CAST(NULL AS STRING)" if value is None else "'" + value.replace("'", "\\'") + "'"


def gold_schema_check(spark: SparkSession, data_dir: str,
                      stored: dict[str, T.StructType | None] | None = None) -> DataFrame:
    """One row per declared (table, column) with the stored type and the
    number of null rows: per table one aggregation (null counts of every
    present column in a single pass), unpivoted into report rows."""
    use_utc(spark)
    stored_all = stored if stored is not None else stored_schemas(spark, data_dir)
    parts = []
    for table, declared in schemas.REPORT_TABLES.items():
        found_schema = stored_all[table]
        found = {f.name: _type_name(f.dataType) for f in found_schema.fields} if found_schema else {}
        present = [f.name for f in declared.fields if f.name in found]
        if present:
            df = spark.read.schema(found_schema).parquet(table_path(data_dir, table))
            counts = df.agg(*[F.expr(f"count_if(`{c}` IS NULL)").alias(c) for c in present])
        else:
            counts = spark.range(1).select()
        rows = ", ".join(
            f"{_sql_text(table)}, {_sql_text(f.name)}, {_sql_text(_type_name(f.dataType))}, "
            f"{_sql_text(found.get(f.name))}, "
            + (f"CAST(`{f.name}` AS BIGINT)" if f.name in found else "CAST(NULL AS BIGINT)")
            for f in declared.fields)
        parts.append(counts.selectExpr(
            f"stack({len(declared.fields)}, {rows}) AS (table_name, column_name, declared_type, found_type, null_rows)"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "table_name", "column_name", "declared_type", "found_type",
        F.coalesce(F.col("found_type") == F.col("declared_type"), F.lit(False)).alias("matches"),
        "null_rows")


def check_gold_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """``gold_schema_check`` that fails the run when a declared column is
    missing or of another type (checked on footers before any data is read)."""
    stored = stored_schemas(spark, data_dir)
    bad = schema_mismatches(spark, data_dir, stored)
    if bad:
        listed = "; ".join(f"{t}.{c}: declared {d}, found {f or 'nothing'}" for t, c, d, f in bad)
        raise SchemaMismatch(listed)
    return gold_schema_check(spark, data_dir, stored)


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def ensure_operational_tables(spark: SparkSession, database: str, existing_dir: str | None = None) -> DataFrame:
    """Create every operational table in ``database`` unless it exists.

    A table already stored as ``<existing_dir>/<name>.parquet`` is registered
    over its files (nothing is rewritten); a missing one is created empty with
    its declared columns.  Keys and defaults are kept as table properties,
    since Parquet tables have no constraints; the jobs apply the defaults
    where values are null.  Existing catalogue entries are left untouched."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    rows = []
    for name, schema in schemas.OPERATIONAL_TABLES.items():
        keys = schemas.TABLE_KEYS[name]
        props = {"primary_key": ",".join(keys["primary"]),
                 "unique_keys": ";".join(",".join(u) for u in keys["unique"]),
                 "defaults": json.dumps(keys["defaults"], sort_keys=True)}
        prop_sql = ", ".join(f"'{k}' = '{v}'" for k, v in props.items())
        full = f"`{database}`.`{name}`"
        if spark.catalog.tableExists(f"{database}.{name}"):
            action, location = "exists", None
        else:
            location = None
            if existing_dir is not None and _stored_schema(spark, existing_dir, name) is not None:
                location = table_path(existing_dir, name)
            where = f" LOCATION '{location}'" if location else ""
            spark.sql(f"CREATE TABLE IF NOT EXISTS {full} ({_ddl(schema)}) USING parquet{where} "
                      f"TBLPROPERTIES ({prop_sql})")
            action = "registered" if location else "created"
        rows.append((name, action, location, props["primary_key"], props["unique_keys"], props["defaults"]))
    return spark.createDataFrame(rows, "table_name string, action string, location string, primary_key string, "
                                       "unique_keys string, defaults string")


def database_for(data_dir: str) -> str:
    """A catalogue database name of its own for each warehouse folder."""
    return "operational_" + hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:10]
