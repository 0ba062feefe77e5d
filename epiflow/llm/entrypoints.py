"""The operators of this package as functions (spark, data_dir) -> DataFrame."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from epiflow.llm import alignment, bpe, jaccard, language, phrase_index, shards, toxicity, vectors, warc
from epiflow.sources.tables import prepare, shared_dir, table_path


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    prepare(spark)
    return spark.read.parquet(table_path(data_dir, name))


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A path below the cluster's shared folder that no other run uses."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents spread over 24 shards of nearly equal bytes."""
    return shards.shard_documents(load(spark, data_dir, "documents"), new_folder(spark, "slot-map"))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written as WARC archives and read back."""
    return warc.archive_pages(load(spark, data_dir, "pages"), new_folder(spark, "archives"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and offending sentences of all documents."""
    return toxicity.score_documents(load(spark, data_dir, "documents"), load(spark, data_dir, "labels"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main language and language spans of all documents."""
    return language.label_documents(load(spark, data_dir, "documents"))


def document_tokens(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Sub-word tokens of all documents, encoded and decoded; the vocabulary file
    is ``word_bpe_49k.json`` in the folder TOKENIZER_DIR names unless given."""
    return bpe.encode_documents(load(spark, data_dir, "documents"), vocabulary or default_vocabulary())


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_alignment(spark: SparkSession, data_dir: str, vocabularies: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers line up in all documents; the folder of
    their files is the one that TOKENIZER_DIR names unless given."""
    folder = vocabularies or os.environ["TOKENIZER_DIR"]
    aligner = alignment.load_aligner(os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    return alignment.align_documents(load(spark, data_dir, "documents"), aligner, new_folder(spark, "alignment"))


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and how many of their words."""
    return phrase_index.contamination(load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark"),
                                      new_folder(spark, "phrase-index")).drop("doc_key")


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-duplicates that each embedding vector belongs to."""
    return vectors.similar_vectors(load(spark, data_dir, "embeddings"), new_folder(spark, "vectors"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to."""
    return jaccard.similar_documents(load(spark, data_dir, "documents"), new_folder(spark, "similar")).drop("doc_key", "is_first")
