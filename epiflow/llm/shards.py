"""Sharding through fixed virtual slots.

Every record hashes into one of a few thousand virtual slots, which never
change.  A small versioned table maps slots to shards; balancing the shards,
or adding one, edits that table and moves whole slots, so most records stay
where they are.  Bytes are summed per slot before any decision, so only the
slot table (one row per slot) ever reaches the driver."""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SLOTS = 8192
RECORD_OVERHEAD = 8

MAP_SCHEMA = "version int, virtual_slot int, shard int"


def record_size(text: Column) -> Column:
    """Bytes that a record takes: its UTF-8 text and a fixed header."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + F.lit(RECORD_OVERHEAD)


def with_slot(records: DataFrame, *keys: Column, slots: int = SLOTS) -> DataFrame:
    return records.withColumn("virtual_slot", F.pmod(F.xxhash64(*keys), F.lit(slots)).cast("int"))


def slot_loads(records: DataFrame) -> dict[int, int]:
    """Bytes per occupied slot: at most one row per slot, whatever the table's size."""
    rows = records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes")).collect()
    return {r["virtual_slot"]: r["bytes"] for r in rows}


def first_map(loads: dict[int, int], shards: int, slots: int = SLOTS) -> dict[int, int]:
    """Deal the slots out, largest first, each to the lightest shard so far."""
    heap = [(0, s) for s in range(shards)]
    out = {}
    for slot in sorted(range(slots), key=lambda s: (-loads.get(s, 0), s)):
        load, shard = heapq.heappop(heap)
        out[slot] = shard
        heapq.heappush(heap, (load + loads.get(slot, 0), shard))
    return out


def rebalanced(slot_map: dict[int, int], loads: dict[int, int], shards: int, tolerance: float = 0.01) -> dict[int, int]:
    """Edit a map for ``shards`` shards: slots leave the heaviest shard for the
    lightest until both are within ``tolerance`` of the mean (or no single
    slot brings them closer).  Slots of shards that are gone are dealt first."""
    out = dict(slot_map)
    held: dict[int, list[int]] = {s: [] for s in range(shards)}
    total = dict.fromkeys(range(shards), 0)

    def put(slot: int, shard: int) -> None:
        out[slot] = shard
        held[shard].append(slot)
        total[shard] += loads.get(slot, 0)

    homeless = [s for s, shard in slot_map.items() if shard >= shards]
    for slot, shard in slot_map.items():
        if shard < shards:
            put(slot, shard)
    for slot in sorted(homeless, key=lambda s: -loads.get(s, 0)):
        put(slot, min(total, key=total.__getitem__))
    mean = sum(total.values()) / shards
    while True:
        high, low = max(total, key=total.__getitem__), min(total, key=total.__getitem__)
        gap = total[high] - total[low]
        fitting = [s for s in held[high] if 0 < loads.get(s, 0) < gap]
        if gap <= tolerance * mean or not fitting:
            return out
        slot = min(fitting, key=lambda s: (abs(gap / 2 - loads[s]), s))
        held[high].remove(slot)
        total[high] -= loads[slot]
        put(slot, low)


def store_map(spark: SparkSession, path: str, slot_map: dict[int, int], version: int) -> None:
    """Add one version of the map; earlier versions stay readable."""
    rows = [(version, slot, shard) for slot, shard in sorted(slot_map.items())]
    spark.createDataFrame(rows, MAP_SCHEMA).coalesce(1).write.mode("append").parquet(path)


def load_map(spark: SparkSession, path: str, version: int | None = None) -> dict[int, int]:
    """One version of a stored map, the newest by default."""
    stored = spark.read.schema(MAP_SCHEMA).parquet(path)
    version = stored.agg(F.max("version")).first()[0] if version is None else version
    return {r["virtual_slot"]: r["shard"] for r in stored.where(F.col("version") == version).collect()}


def place(records: DataFrame, slot_map: dict[int, int], order: list[str]) -> DataFrame:
    """Add ``shard`` and ``slot``, the record's gapless place in its shard.

    Places are numbered within each virtual slot and moved up by the rows of
    the slots before it, so no task holds a whole shard.  The joined table
    has one row per virtual slot."""
    spark = records.sparkSession
    shards = spark.createDataFrame(sorted(slot_map.items()), "virtual_slot int, shard int")
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (records.groupBy("virtual_slot").agg(F.count("*").alias("n"))
               .join(F.broadcast(shards), "virtual_slot")
               .select("virtual_slot", "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")))
    within = Window.partitionBy("virtual_slot").orderBy(*order)
    return (records.withColumn("place", F.row_number().over(within) - 1)
            .join(F.broadcast(offsets), "virtual_slot")
            .withColumn("slot", (F.col("place") + F.col("offset")).cast("long"))
            .drop("place", "offset"))


def shard_documents(docs: DataFrame, map_path: str, shards: int = 24) -> DataFrame:
    """Spread documents over ``shards`` shards of nearly equal bytes.

    The slot map is stored under ``map_path`` as version 1.  Null texts count
    as empty; null ids, repeated ids and repeated rows are placed like any
    other row; an empty table gives an empty result.  Only ``doc_id`` and
    ``text`` are read, other columns are ignored."""
    records = docs.select("doc_id", record_size(F.col("text")).alias("size"),
                          F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"))
    records = with_slot(records, F.col("doc_id"), F.col("text_crc32"))
    store_map(docs.sparkSession, map_path, first_map(slot_loads(records), shards), version=1)
    placed = place(records, load_map(docs.sparkSession, map_path), ["doc_id", "text_crc32", "size"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")
