"""Benchmark decontamination with a positional inverted index.

Training texts are indexed by word: a posting says which document has the
word, and at which place.  A test phrase is found by taking the postings of
its two rarest words, moving each place back by the word's offset in the
phrase, and keeping the starts that both lists agree on.  Postings of a
phrase's rarest word also carry the words around it, against which the whole
phrase is compared at the end.

Only words that some phrase needs as its rarest or second rarest are indexed,
so the index stays far smaller than the texts.  Everything is expressed in
Spark's own functions."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WINDOW_WORDS = 10
# a broadcast block of terms takes some 100 MB at most; more terms are looked up block by block
BLOCK_TERMS = 1_000_000


def words(text: Column) -> Column:
    """Runs of digits, ASCII letters and characters beyond ASCII, with A-Z in lower case."""
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.octet_length(text) == F.char_length(text)
    low = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.array_remove(F.split(low, r"[\x00-/:-`{-\x7F]+"), "")


def phrases(items: DataFrame, length: int = WINDOW_WORDS) -> DataFrame:
    """All different runs of ``length`` words of the test items: phrase_id, words, items.

    An item of fewer words is one phrase; one without words has none."""
    split = items.select(F.col("item_id").cast("string").alias("item_id"), words(F.col("text")).alias("w")).where(F.size("w") > 0)
    start = F.explode(F.sequence(F.lit(1), F.greatest(F.size("w") - length + 1, F.lit(1))))
    return (split.select("item_id", "w", start.alias("at"))
            .select("item_id", F.slice("w", F.col("at"), F.lit(length)).alias("words"))
            .groupBy("words").agg(F.collect_set("item_id").alias("items"))
            .withColumn("phrase_id", F.xxhash64("words")))


def _blocks(terms: DataFrame) -> list[DataFrame]:
    """The terms in as many parts as it takes for each to be broadcast."""
    n = -(-terms.count() // BLOCK_TERMS)
    part = F.pmod(F.xxhash64("term"), F.lit(max(n, 1)))
    return [F.broadcast(terms.where(part == i)) for i in range(max(n, 1))]


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def term_counts(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """How often each term stands in all documents."""
    tokens = docs.select(F.explode(words(F.col("text"))).alias("term"))
    return _union([tokens.join(block, "term").groupBy("term").agg(F.count("*").alias("n")) for block in _blocks(terms)])


def rarest_terms(phrase_table: DataFrame, counts: DataFrame) -> DataFrame:
    """Each phrase with its two rarest places: (term, offset) as ``first`` and ``second``.

    Phrases with a word that no document has are left out.  Phrases of one
    word have that word twice."""
    each = phrase_table.select("phrase_id", F.posexplode("words").alias("offset", "term"), F.size("words").alias("size"))
    ranked = (each.join(counts, "term").groupBy("phrase_id", "size")
              .agg(F.sort_array(F.collect_list(F.struct("n", "term", "offset"))).alias("places"))
              .where(F.size("places") == F.col("size")))
    return phrase_table.join(ranked.select(
        "phrase_id", F.get("places", F.lit(0)).alias("first"),
        F.coalesce(F.get("places", F.lit(1)), F.get("places", F.lit(0))).alias("second")), "phrase_id")


def document_key() -> Column:
    """Tells documents apart even where ids repeat or are null."""
    return F.xxhash64("doc_id", "text")


def build_index(docs: DataFrame, planned: DataFrame, path: str, around: int = WINDOW_WORDS) -> DataFrame:
    """Store the postings (term, doc_key, place, context) that the planned phrases
    need, and return them.  ``context`` holds the words around a place that is
    some phrase's rarest, from ``around - 1`` words before it."""
    terms = (planned.select(F.col("first.term").alias("term"), F.lit(True).alias("rarest"))
             .unionByName(planned.select(F.col("second.term").alias("term"), F.lit(False).alias("rarest")))
             .groupBy("term").agg(F.max("rarest").alias("rarest")))
    tokens = docs.select(document_key().alias("doc_key"), words(F.col("text")).alias("w")).select(
        "doc_key", "w", F.posexplode("w").alias("place", "term"))
    begin = F.greatest(F.col("place") - around + 1, F.lit(0))
    context = F.when(F.col("rarest"), F.slice("w", begin + 1, F.col("place") - begin + around))
    _union([tokens.join(block, "term").select("term", "doc_key", "place", context.alias("context")) for block in _blocks(terms)]
           ).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def phrase_matches(index: DataFrame, planned: DataFrame) -> DataFrame:
    """Where phrases stand: phrase_id, doc_key, start and length in words."""
    def starts(rank: str, *more: str) -> DataFrame:
        """The posting list of each phrase's first or second rarest word, moved to the phrase's start."""
        wanted = planned.select("phrase_id", f"{rank}.term", f"{rank}.offset", *(["words"] if more else []))
        return index.join(wanted, "term").select(
            "phrase_id", "doc_key", (F.col("place") - F.col("offset")).alias("start"), *more)
    found = starts("first", "offset", "place", "words", "context").where("start >= 0")
    # the context begins around - 1 words before the place, or with the text
    begin = F.col("offset") - F.least(F.col("place"), F.lit(WINDOW_WORDS - 1))
    exact = F.slice("context", 1 - begin, F.size("words")) == F.col("words")
    both = found.join(starts("second"), ["phrase_id", "doc_key", "start"], "left_semi")
    return both.where(exact).select("phrase_id", "doc_key", "start", F.size("words").alias("length")).distinct()


def proximity_matches(index: DataFrame, planned: DataFrame, within: int = 20) -> DataFrame:
    """Documents in which a phrase's two rarest words stand at most ``within``
    words apart, in any order: phrase_id, doc_key and the nearest distance.

    Places are compared with the nearest posting before and after them only."""
    lists = [index.join(planned.select("phrase_id", f"{rank}.term"), "term").select(
        "phrase_id", "doc_key", "place", F.lit(rank == "first").alias("is_first")) for rank in ("first", "second")]
    ordered = Window.partitionBy("phrase_id", "doc_key").orderBy("place", "is_first")
    last_second = F.last(F.when(~F.col("is_first"), F.col("place")), ignorenulls=True).over(ordered)
    last_first = F.last(F.when(F.col("is_first"), F.col("place")), ignorenulls=True).over(ordered)
    apart = F.col("place") - F.when(F.col("is_first"), last_second).otherwise(last_first)
    return (lists[0].unionByName(lists[1]).select("phrase_id", "doc_key", apart.alias("apart"))
            .where(F.col("apart") <= within).groupBy("phrase_id", "doc_key").agg(F.min("apart").alias("distance")))


def contamination(docs: DataFrame, items: DataFrame, folder: str) -> DataFrame:
    """What each document shares with test items; the index is kept below ``folder``.

    Returns doc_id, doc_key, n_words, n_hit (words inside any matching phrase),
    n_items, items_sha256 (of the item ids, sorted as text and joined by
    commas) and contaminated.  Null texts have no words; repeated rows get
    equal results; without items or documents nothing is contaminated.  Only
    doc_id and text are read."""
    spark = docs.sparkSession
    phrases(items).write.parquet(f"{folder}/phrases")
    phrase_table = spark.read.parquet(f"{folder}/phrases")
    terms = phrase_table.select(F.explode("words").alias("term")).distinct()
    rarest_terms(phrase_table, term_counts(docs, terms)).write.parquet(f"{folder}/planned")
    planned = spark.read.parquet(f"{folder}/planned")
    index = build_index(docs, planned, f"{folder}/postings")
    matches = phrase_matches(index, planned)
    end = F.col("start") + F.col("length")
    covered = F.max(end).over(Window.partitionBy("doc_key").orderBy("start", end).rowsBetween(Window.unboundedPreceding, -1))
    new_words = F.greatest(end - F.greatest("start", F.coalesce(covered, F.lit(0))), F.lit(0))
    hits = matches.select("doc_key", "phrase_id", new_words.alias("new")).join(planned.select("phrase_id", "items"), "phrase_id")
    found = hits.groupBy("doc_key").agg(F.sum("new").alias("n_hit"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    none = F.array().cast("array<string>")
    counted = docs.select("doc_id", document_key().alias("doc_key"), F.size(words(F.col("text"))).cast("long").alias("n_words"))
    return counted.join(found, "doc_key", "left").select(
        "doc_id", "doc_key", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.size(F.coalesce("items", none)).cast("long").alias("n_items"),
        F.sha2(F.array_join(F.coalesce("items", none), ","), 256).alias("items_sha256"), F.col("n_hit").isNotNull().alias("contaminated"))
