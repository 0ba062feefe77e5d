"""Token counts per document in flat token files.

A flat file is nothing but 16- or 32-bit token ids, with an end-of-document
id after every document and no index.  Files are read in blocks, each block
is searched for separators with one vectorised comparison, and a prefix scan
over the small per-block summaries stitches documents that cross blocks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epiflow.llm.files import file_system, listed

BLOCK_TOKENS = 1 << 21
BLOCK_SCHEMA = "file string, block int, block_start long, block_end long, last_end long, ends array<long>"


def plan_blocks(spark: SparkSession, folder: str, token_bytes: int, block_tokens: int, suffix: str) -> DataFrame:
    """One row per block of every file.  The driver lists files only; blocks
    are laid out by Spark, and each is a task's unit of work."""
    files = spark.createDataFrame(listed(folder, (suffix,)), "file string, size long")
    tokens = F.col("size") / token_bytes
    last = F.ceil(tokens / block_tokens).cast("int") - 1
    blocks = files.where("size > 0").select("file", tokens.cast("long").alias("tokens"),
                                            F.explode(F.sequence(F.lit(0), last)).alias("block"))
    start = F.col("block").cast("long") * block_tokens
    return blocks.select("file", "block", start.alias("start"), F.least(start + block_tokens, "tokens").alias("end"))


def separators(folder: str, eod: int, token_type: str):
    """A function for mapInArrow: the places just after each separator of a block."""
    scheme = folder.partition("://")[0] + "://" if "://" in folder and not folder.startswith("file:") else ""
    width = np.dtype(token_type).itemsize

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                system, path = file_system(scheme + row["file"])
                with system.open_input_file(path) as f:
                    f.seek(row["start"] * width)
                    tokens = np.frombuffer(f.read((row["end"] - row["start"]) * width), token_type)
                ends = np.flatnonzero(tokens == eod) + row["start"] + 1
                yield pa.RecordBatch.from_arrays([
                    pa.array([row["file"]]), pa.array([row["block"]], pa.int32()), pa.array([row["start"]], pa.int64()),
                    pa.array([row["end"]], pa.int64()), pa.array([int(ends[-1]) if len(ends) else None], pa.int64()),
                    pa.array([ends], pa.list_(pa.int64()))],
                    names=["file", "block", "block_start", "block_end", "last_end", "ends"])
    return scan


def document_token_counts(spark: SparkSession, folder: str, eod: int, token_type: str = "<u2",
                          block_tokens: int = BLOCK_TOKENS, suffix: str = ".tokens") -> DataFrame:
    """One row per document: file, doc_no (from 0 in each file), start and n_tokens.

    Separators are not counted.  Two separators in a row enclose an empty
    document; tokens after a file's last separator form a last document;
    empty files have none."""
    width = np.dtype(token_type).itemsize
    plan = plan_blocks(spark, folder, width, block_tokens, suffix)
    found = plan.repartition(F.col("file"), F.col("block")).mapInArrow(separators(folder, eod, token_type), BLOCK_SCHEMA)
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    file_end = Window.partitionBy("file")
    stitched = found.select(
        "file", "block_end", "ends",
        F.coalesce(F.max("last_end").over(before), F.lit(0)).alias("carry"),
        F.coalesce(F.sum(F.size("ends")).over(before), F.lit(0)).alias("docs_before"),
        F.max("block_end").over(file_end).alias("tokens"))
    open_end = (F.col("block_end") == F.col("tokens")) & (
        F.coalesce(F.try_element_at("ends", F.lit(-1)), F.col("carry")) < F.col("tokens"))
    # an unfinished last document ends where a separator after it would
    closed = F.when(open_end, F.concat("ends", F.array(F.col("tokens") + 1))).otherwise(F.col("ends"))
    documents = stitched.withColumn("ends", closed).select("file", "carry", "docs_before", "ends", F.posexplode("ends").alias("i", "end"))
    start = F.when(F.col("i") == 0, F.col("carry")).otherwise(F.get("ends", F.col("i") - 1))
    return documents.select("file", (F.col("docs_before") + F.col("i")).cast("long").alias("doc_no"),
                            start.alias("start"), (F.col("end") - start - 1).alias("n_tokens"))
