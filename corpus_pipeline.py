"""From raw documents to tokens for training, in five stages.

Each stage takes (spark, docs, data_dir) and works on all that the one before
it kept.  ``run`` writes every stage's result to the cluster's shared folder and reads
it back, so a lost executor costs at most the stage that it was working on.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiflow.llm import bpe, jaccard, language, phrase_index, toxicity
from epiflow.llm.entrypoints import default_vocabulary, load, new_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model, trained on the labelled ones, does not reject."""
    model = toxicity.train(docs, load(spark, data_dir, "labels"))
    return toxicity.with_toxicity(docs, model).where(F.col("score") < toxicity.THRESHOLD).select(docs.columns)


def drop_wordless(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in which some language can be told."""
    labelled = language.with_language(docs, language.train(docs))
    return labelled.where(~F.col("lang_pred").eqNullSafe(language.UNKNOWN)).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every class of near-duplicates, the one with the smallest doc_id."""
    classes = jaccard.similar_documents(docs, new_folder(spark, "similar"))
    keyed = docs.withColumn("doc_key", F.xxhash64("doc_id", "text"))
    return keyed.join(classes.where("is_first").select("doc_key"), "doc_key", "left_semi").dropDuplicates(["doc_key"]).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without any passage of a benchmark item."""
    found = phrase_index.contamination(docs, load(spark, data_dir, "benchmark"), new_folder(spark, "phrase-index"))
    keyed = docs.withColumn("doc_key", phrase_index.document_key())
    return keyed.join(found.where("contaminated").select("doc_key"), "doc_key", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents with their token ids."""
    return bpe.with_tokens(docs, bpe.corpus_codec(docs, default_vocabulary()))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_wordless),
    ("near-duplicates", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = load(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = new_folder(spark, f"pipeline-{name}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])
