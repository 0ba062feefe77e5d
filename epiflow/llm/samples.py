"""Bounded training samples and fixed splits by document id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAINS = 1 << 20


def fold(doc_id: Column, folds: int) -> Column:
    """Which of ``folds`` parts a document belongs to, by its id alone."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(0)).cast("int")


def sampled_ids(labelled: DataFrame, label: str, per_label: int) -> tuple[DataFrame, dict]:
    """About ``per_label`` distinct ids of every label value, never more than
    twice as many, and how many rows each value has in all.

    ``labelled`` has doc_id and the label; only these narrow columns are read."""
    known = labelled.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", label)
    totals = {r[0]: r[1] for r in known.groupBy(label).count().collect()}
    grain = F.pmod(F.xxhash64(F.col("doc_id"), F.lit(5)), F.lit(GRAINS))
    picked = None
    for value, total in sorted(totals.items()):
        share = known.where((F.col(label) == value) & (grain < int(GRAINS * min(1.0, per_label / total)) + 1))
        part = share.dropDuplicates(["doc_id"]).limit(2 * per_label)
        picked = part if picked is None else picked.unionByName(part)
    return (known.limit(0) if picked is None else picked), totals
