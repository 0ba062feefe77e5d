"""Connected components of a large set of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def component_labels(links: DataFrame) -> DataFrame:
    """(node, label) for every linked node: the label is the component's smallest node.

    ``links`` has the columns a and b.  Each round hangs every neighbour on the
    smallest node near it, first the larger neighbours, then the smaller ones,
    until all nodes of a component hang on one; the number of rounds grows
    with the logarithm of the component's size.  All steps are joins and minima,
    so a node with very many links needs no task of its own."""
    pairs = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    seen = None
    while (now := pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != seen:
        seen = now
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        hung = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = hung.groupBy("a").agg(F.min("b").alias("least"))
        pairs = (hung.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .unionByName(least.select("a", F.col("least").alias("b"))).distinct().checkpoint())
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("label")).unionByName(
        pairs.select(F.col("b").alias("node"), F.col("b").alias("label"))).distinct()
