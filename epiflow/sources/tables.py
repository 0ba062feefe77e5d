"""Reading and writing the tables of one warehouse folder.

Every table is one Parquet dataset ``<data_dir>/<name>.parquet`` (a file or a
folder of part files).  Reads always use the declared schema, so the scan
prunes columns and pushes filters straight into Parquet, and no schema
inference touches the files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from epiflow import schemas

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "8m"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_path(data_dir: str, name: str) -> str:
    """The path of one table as a pattern, under which a stream finds it both as
    a single file and as a folder of part files."""
    return f"{data_dir.rstrip('/')}/{name}[.]parquet"


def use_utc(spark: SparkSession) -> None:
    """Every job in the library computes in UTC: dates are read as 00:00 UTC
    and instants are written as UTC text."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one table with its declared schema."""
    prepare(spark)
    return spark.read.schema(schemas.ALL_TABLES[name]).parquet(table_path(data_dir, name))


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], schemas.ALL_TABLES[name])


def write_snapshot(df: DataFrame, out_dir: str, name: str) -> str:
    """Write ``df`` as a new snapshot folder of table ``name`` and return its path.

    A snapshot is written to a fresh folder and only then announced, so a
    reader never sees a half-written table and a failed job leaves the
    previous snapshot in place (the job is simply re-run)."""
    path = f"{out_dir.rstrip('/')}/{name}/snapshot={uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return path


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder of the cluster, if one is configured."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables
    (``spark.checkpoint.dir``).  Only when the session names none, as in a
    local test session, a folder of its own is created and set."""
    existing = checkpoint_dir(spark)
    if existing:
        return existing.rstrip("/")
    import tempfile
    local = tempfile.mkdtemp(prefix="epiflow-checkpoints-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def ship_library(spark: SparkSession) -> None:
    """Make the library importable in the Python workers, once per context.

    Pandas UDFs and grouped-map functions refer to library modules, which a
    worker must import; on a cluster (or from another working directory)
    the package is not on the workers' path unless it is shipped.  The
    package is zipped and added with ``addPyFile``, which sends it to every
    executor, including ones that join later."""
    sc = spark.sparkContext
    if getattr(sc, "_epiflow_shipped", False):
        return
    import os
    import tempfile
    import zipfile

    import epiflow
    root = os.path.dirname(os.path.abspath(epiflow.__file__))
    fd, path = tempfile.mkstemp(prefix="epiflow-", suffix=".zip")
    with os.fdopen(fd, "wb") as raw, zipfile.ZipFile(raw, "w", zipfile.ZIP_DEFLATED) as z:
        for dirpath, _, files in os.walk(root):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(dirpath, name)
                    z.write(full, os.path.relpath(full, os.path.dirname(root)))
    sc.addPyFile(path)
    sc._epiflow_shipped = True


def bound_batches(spark: SparkSession) -> None:
    """Rows travel to the Python workers in batches of little more than ``BATCH_BYTES``,
    unless the session has a size of its own.

    With Spark's 64 MB, long texts take much memory in every executor and in
    each of its workers, which keep it while they wait for more work."""
    spark.conf.set(BATCH_SETTING, spark.conf.get(BATCH_SETTING, BATCH_BYTES))


def prepare(spark: SparkSession) -> None:
    """UTC session time zone, batches of bounded size and the library shipped to the workers."""
    use_utc(spark)
    bound_batches(spark)
    ship_library(spark)
