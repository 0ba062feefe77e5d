"""Session settings the jobs are designed for.

The library never changes these on its own (apart from the UTC time zone,
which the loader enforces); pass them when building the session, for
example ``SparkSession.builder.config(map=cluster_settings())``.
"""

from __future__ import annotations

# Adaptive execution re-plans at run time: it coalesces small shuffle
# partitions, splits skewed ones in joins, and turns a join side that turns
# out small into a broadcast, with the size measured rather than guessed.
ADAPTIVE = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
}

# Scans: large input splits for wide Parquet tables, vectorised reads.
SCANS = {
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.parquet.enableVectorizedReader": "true",
}

# Streams keep per-key state without a time limit (delivery callbacks,
# rate-limit windows); RocksDB keeps it off the JVM heap.
STREAMING = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

COMMON = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "10000",
}


def cluster_settings(shuffle_partitions: int = 4000) -> dict[str, str]:
    """Settings for a large cluster; ``shuffle_partitions`` is the initial
    count that adaptive execution coalesces down from."""
    return {**COMMON, **ADAPTIVE, **SCANS, **STREAMING,
            "spark.sql.shuffle.partitions": str(shuffle_partitions)}


def local_settings(cores: int = 8) -> dict[str, str]:
    return {**COMMON, **ADAPTIVE, "spark.sql.shuffle.partitions": str(cores), "spark.ui.enabled": "false"}
