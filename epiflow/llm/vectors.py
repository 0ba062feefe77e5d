"""Near-duplicates among embedding vectors by p-stable hashing.

Normalised vectors are projected on random directions; a projection divided into
cells of ``WIDTH`` gives near vectors the same number more often than far ones.
Several such numbers make the key of one table, and two vectors are compared
when they share a key in any of the tables.  The more vectors a label has, the
more numbers make a key, so that strangers seldom meet, and the more tables there
are, so that a pair just as similar as ``LEAST`` is still found with a chance of
``FOUND``; closer pairs are found almost surely.

Whatever meets is compared exactly.  Equal vectors count as one."""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, erf, exp, log, pi, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiflow.llm.meetings import link_classes
from epiflow.llm.words import mix

LEAST = 0.93
FOUND = 0.99
WIDTH = 2.0
STRANGERS = 0.1  # vectors at right angles that share a key, on average


def same_cell(distance: float) -> float:
    """How likely one projection puts two vectors of this distance into the same cell."""
    cells = WIDTH / distance
    return erf(cells / sqrt(2)) - 2 / (sqrt(2 * pi) * cells) * (1 - exp(-cells * cells / 2))


def plan(vectors: int) -> tuple[int, int]:
    """Projections per key, and number of tables, for so many vectors of one label."""
    width = max(1, ceil(log(max(vectors, 1) / STRANGERS) / -log(same_cell(sqrt(2)))))
    return width, ceil(log(1 - FOUND) / log(1 - same_cell(sqrt(2 - 2 * LEAST)) ** width))


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite component, and not only zeros."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit(vectors: list[np.ndarray]) -> np.ndarray:
    found = np.stack(vectors).astype(np.float64)
    found /= np.abs(found).max(1, keepdims=True)  # so that squares neither overflow nor vanish
    return found / np.sqrt(np.einsum("ij,ij->i", found, found))[:, None]


def table_keys(vectors: np.ndarray, width: int, tables: int) -> np.ndarray:
    """One 32-bit key per vector and table."""
    random = np.random.Generator(np.random.PCG64(vectors.shape[1]))
    directions = random.standard_normal((vectors.shape[1], width * tables))
    cells = np.floor(vectors @ directions / WIDTH + random.random(width * tables)).astype(np.int64).view(np.uint64)
    keys = np.full((len(vectors), tables), vectors.shape[1], np.uint64)
    for column in range(width):
        keys = mix(keys * np.uint64(31) + cells[:, column::width])
    return (keys >> np.uint64(32)).astype(np.uint32)


def _with_keys(nodes: DataFrame, width: int, tables: int) -> DataFrame:
    """node, label, vector (packed doubles of length 1) and keys (packed)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            given = [np.array(v, np.float64) for v in batch["embedding"].to_pylist()]
            vectors, keys = [b""] * len(given), [b""] * len(given)
            for size in {len(v) for v in given}:
                own = [i for i, v in enumerate(given) if len(v) == size]
                made = unit([given[i] for i in own])
                for i, v, k in zip(own, made, table_keys(made, width, tables), strict=True):
                    vectors[i], keys[i] = v.tobytes(), k.tobytes()
            yield pa.RecordBatch.from_arrays([batch["node"], batch["label"], pa.array(vectors, pa.binary()), pa.array(keys, pa.binary())],
                                             names=["node", "label", "vector", "keys"])
    return nodes.select("node", F.xxhash64("label", F.size("embedding")).alias("label"), "embedding").mapInArrow(
        run, "node long, label long, vector binary, keys binary")


def _buckets(keyed: DataFrame) -> DataFrame:
    """(bucket, at, node) for every table ``at``; a bucket is one key of one table within one label and vector length."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = np.stack([np.frombuffer(k.as_buffer(), np.uint32) for k in batch["keys"]]).astype(np.uint64)
            label = mix(batch["label"].to_numpy().view(np.uint64))[:, None]
            at = np.broadcast_to(np.arange(keys.shape[1], dtype=np.int16), keys.shape)
            bucket = mix(mix(keys << np.uint64(16) | at.astype(np.uint64)) + label)
            yield pa.RecordBatch.from_pydict({"bucket": bucket.ravel().view(np.int64), "at": at.ravel(),
                                              "node": np.repeat(batch["node"].to_numpy(), keys.shape[1])})
    return keyed.select("node", "label", "keys").mapInArrow(run, "bucket long, at short, node long")


def _read(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Vectors and keys; shorter vectors, which are in buckets of their own, are filled up with zeros."""
    sizes = pc.binary_length(rows["vector"]).to_numpy() // 8
    vectors = np.zeros((len(sizes), sizes.max()))
    vectors[np.arange(vectors.shape[1]) < sizes[:, None]] = np.frombuffer(b"".join(rows["vector"].to_pylist()))
    return vectors, np.frombuffer(b"".join(rows["keys"].to_pylist()), np.uint32).reshape(len(sizes), -1)


def similar_vectors(vectors: DataFrame, folder: str) -> DataFrame:
    """One row per row of ``vectors`` (vec_id, embedding, label): vec_id, n_links (other
    vectors of the same label with a cosine of at least 0.93), component_id (the
    smallest vec_id that links lead to) and kept (whether that is the row's own).

    Vectors without label or direction (null, empty, only zeros, or with a null or
    non-finite component) link with nothing, and vectors of different length not
    with each other.  Repeated rows are vectors of their own.  Other columns are
    not read.  Intermediate tables are kept below ``folder``."""
    spark = vectors.sparkSession

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    given = vectors.select("vec_id", "embedding", "label").withColumn(
        "node", F.when(F.col("label").isNotNull() & usable(F.col("embedding")), F.xxhash64("label", "embedding")))
    nodes = given.where("node is not null").groupBy("node").agg(
        F.first("label").alias("label"), F.first("embedding").alias("embedding"), F.count("*").alias("copies"), F.min("vec_id").alias("first_id"))
    nodes = stored(nodes, "vectors")
    largest = nodes.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    keyed = stored(_with_keys(nodes, *plan(largest)), "keys")
    totals = link_classes(nodes.select("node", "copies", "first_id"), keyed.select("node", "vector", "keys"), _buckets(keyed), _read,
                          lambda some, others: some @ others.T >= LEAST, folder)
    return given.select("vec_id", "node").join(totals, "node", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")).withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
