"""Comparing everything that meets in hashed buckets, without listing pairs.

Nodes are distinct things to compare.  Each has one bucket in every table, and
two nodes are compared if they share one.  Crowded buckets are dealt into parts,
two of which meet at a time, so no task holds more than two parts.  A task returns
how many links every node has and which groups the links form."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiflow.llm.components import component_labels

PART_NODES = 2048
GROUP_ROWS = 20_000
BLOCK = 256


def cells_of(buckets: DataFrame) -> DataFrame:
    """(cell, at, part, node) from (bucket, at, node), where ``at`` is the table: all
    buckets with more than one node, crowded ones as pairs of parts."""
    parts = F.ceil(F.col("held") / PART_NODES)
    held = buckets.groupBy("bucket").agg(F.count("*").alias("held")).where("held > 1").select("bucket", parts.alias("parts"))
    dealt = buckets.join(held, "bucket").withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")))
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    return met.select(F.xxhash64("bucket", F.greatest("part", "other"), F.least("part", "other")).alias("cell"), "at", "part", "node")


def _grouped(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """For each of ``size`` places, the smallest place that the links (a, b) lead to."""
    label = np.arange(size)
    while True:
        before = label.copy()
        np.minimum.at(label, a, before[b])
        np.minimum.at(label, b, before[a])
        label = label[label]
        if (label == before).all():
            return label


def _compared(table: pa.Table, read: Callable, alike: Callable) -> pa.Table:
    """Links within each cell: (node, links, near), where near is the first node of the group
    that the links make.  A pair that meets in several tables counts in the first."""
    table = table.take(pa.array(np.argsort(table["cell"].to_numpy(), kind="stable")))
    cell, at, part, node, copies = (table[c].to_numpy() for c in ("cell", "at", "part", "node", "copies"))
    first = np.flatnonzero(np.diff(cell, prepend=~cell[:1]))
    all_values, all_keys = read(table)
    out = []
    for i, j in zip(first.tolist(), [*first[1:].tolist(), len(cell)], strict=True):
        values, keys = all_values[i:j], all_keys[i:j, :at[i]]
        own, mixed, pairs = part[i:j], part[i:j].min() < part[i:j].max(), []
        for begin in range(0, j - i, BLOCK):
            a, b = np.nonzero(alike(values[begin:begin + BLOCK], values))
            a += begin
            fits = (a < b) & ((own[a] != own[b]) | (not mixed))
            a, b = a[fits], b[fits]
            for some in range(0, len(a), 1 << 16):
                x, y = a[some:some + (1 << 16)], b[some:some + (1 << 16)]
                new = ~(keys[x] == keys[y]).any(1)
                pairs.append((x[new], y[new]))
        if pairs:
            a, b = map(np.concatenate, zip(*pairs, strict=True))
            links = np.bincount(a, copies[i:j][b], j - i) + np.bincount(b, copies[i:j][a], j - i)
            linked = np.flatnonzero(links)
            out.append((node[i:j][linked], links[linked].astype(np.int64), node[i:j][_grouped(a, b, j - i)[linked]]))
    columns = map(np.concatenate, zip(*out, strict=True)) if out else [np.zeros(0, np.int64)] * 3
    return pa.table(dict(zip(("node", "links", "near"), columns, strict=True)))


def link_classes(nodes: DataFrame, values: DataFrame, buckets: DataFrame, read: Callable, alike: Callable, folder: str) -> DataFrame:
    """(node, n_links, component_id) of all ``nodes`` (node, copies, first_id).

    ``values`` has every node with what ``read`` takes: from a table of nodes it
    gives their values and their keys, one column per table.  ``alike`` tells
    which of some values link with which of others.  Copies of one node link with
    each other; component_id is the smallest first_id that links lead to."""
    spark = nodes.sparkSession
    cells_of(buckets).write.parquet(f"{folder}/cells")
    cells = spark.read.parquet(f"{folder}/cells")
    groups = cells.count() // GROUP_ROWS + 1
    cells.join(values.join(nodes.select("node", "copies"), "node"), "node").groupBy(F.pmod("cell", F.lit(groups)).alias("group")).applyInArrow(
        lambda table: _compared(table, read, alike), "node long, links long, near long").write.parquet(f"{folder}/links")
    found = spark.read.parquet(f"{folder}/links")
    labels = component_labels(found.select(F.col("node").alias("a"), F.col("near").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    joined = nodes.join(links, "node", "left").join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    smallest = joined.groupBy("label").agg(F.min("first_id").alias("component_id"))
    return joined.join(smallest, "label").select("node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
