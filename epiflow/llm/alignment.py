"""Alignment of two tokenizers over a corpus.

Both tokenizers cut the same bytes.  Wherever a token of each ends at the same
byte, the text is cut into groups, and the two tokens that end there are
linked.  How often two ids are linked in the whole corpus tells which ids
stand for each other.

The counting is external:

* Tasks collect (pair of ids, document, times) records up to a bounded number,
  sort them by pair and document, and write them as a compressed run for each
  of ``RADIX`` partitions of the second tokenizer's ids.
* A heap merges the runs of a partition, ``FAN_IN`` at a time, and counts every
  pair.  Pairs come ordered by the second tokenizer's id, so the highest count
  of an id is known as soon as its pairs end.
* The counts then stream past the runs again, and every document gets its share.

Linked tokens end together, so one's bytes are the end of the other's: however
large the corpus, there are no more pairs than the vocabularies have such ends."""

from __future__ import annotations

import heapq
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epiflow.llm.words import spread, text_groups

RADIX = 16
FAN_IN = 128
RUN_LINKS = 1_500_000
RUN_DOCS = 1 << 18
KNOWN_CHARS = 4_000_000
ID_BITS = 22

# both tokenizers cut before a single blank between two words, and neither merges across it
_CUT = re.compile(r"(?<=\S) (?=\S)")

_RUN_COLUMNS = ["pairs", "totals", "holders", "places", "times"]


def _byte_level() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: visible
    Latin-1 characters stand for themselves, the others follow from U+0100 on."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(0x100 + i): b for i, b in enumerate(rest)}


@dataclass
class Aligned:
    """Texts cut by both tokenizers; those that one of them does not keep byte by byte have no tokens."""
    n_a: np.ndarray
    n_b: np.ndarray
    groups: list[str]
    """Of every text the groups of token ids, such as ``12,7|90;5|3``."""
    links: np.ndarray
    """The linked pairs of ids of all texts, one text after the other."""
    n_links: np.ndarray


class Aligner:
    """Two tokenizers, given as the contents of a byte-level BPE file and of a sentence piece model."""

    def __init__(self, byte_level: str, pieces: bytes):
        self.contents = byte_level, pieces
        self.first = tokenizers.Tokenizer.from_str(byte_level)
        self.first.encode_special_tokens = True
        self.first.no_truncation()
        self.first.no_padding()
        self.second = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        values = _byte_level()
        names = self.first.get_vocab(with_added_tokens=True)
        self.first_bytes = [b""] * (max(names.values()) + 1)
        for name, number in names.items():
            self.first_bytes[number] = bytes(values[c] for c in name) if all(c in values for c in name) else name.encode()
        self.second_bytes = [self._piece_bytes(i) for i in range(self.second.vocab_size())]
        texts = [b"%d," % i for i in range(max(len(self.first_bytes), len(self.second_bytes)))]
        self.digits = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])
        self.first_sizes, self.second_sizes = (np.array([len(x) for x in names]) for names in (self.first_bytes, self.second_bytes))
        self._forget()

    def __reduce__(self) -> tuple:
        return Aligner, self.contents

    def _piece_bytes(self, number: int) -> bytes:
        piece = self.second.id_to_piece(number)
        return bytes([int(piece[3:5], 16)]) if self.second.is_byte(number) else piece.replace("▁", " ").encode()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.held = 0
        self.text, self.links = np.zeros(0, np.uint8), np.zeros(0, np.uint64)
        # by word: tokens of both, whether the bytes agree, and its ranges of the text and the links
        self.table = np.zeros((0, 7), np.int64)

    def _learn(self, words: list[str]) -> None:
        """Encode words with both tokenizers and cut them into groups."""
        whole = [(" " + w).encode() for w in words]
        ids, first, kept = [], [], np.ones(len(words), bool)
        for encoded, names, lengths in (
                ([e.ids for e in self.first.encode_batch([" " + w for w in words], add_special_tokens=False)], self.first_bytes, self.first_sizes),
                (self.second.encode(words, num_threads=1), self.second_bytes, self.second_sizes)):
            flat = list(chain.from_iterable(encoded))
            ends = np.cumsum([0, *map(len, encoded)])
            numbers = np.array(flat, np.int64)
            sizes = lengths[numbers]
            joined = b"".join([names[x] for x in flat])
            kept &= [joined[i:j] == w for (i, j), w in zip(pairwise(np.append(0, np.cumsum(sizes))[ends].tolist()), whole, strict=True)]
            ids.append((numbers, sizes))
            first.append(ends)
        # without the words that differ, both sequences cut the same bytes
        n_a, n_b = (np.where(kept, np.diff(ends), 0) for ends in first)
        (a, ends_a), (b, ends_b) = ((flat[own], np.cumsum(sizes[own])) for (flat, sizes), own in zip(
            ids, (np.repeat(kept, np.diff(ends)) for ends in first), strict=True))
        last_a = np.flatnonzero(np.isin(ends_a, ends_b, assume_unique=True))
        last_b = np.flatnonzero(np.isin(ends_b, ends_a, assume_unique=True))
        # a group's tokens of the first kind stand before those of the second
        at_a = np.arange(len(a)) + np.append(0, last_b + 1)[np.searchsorted(last_a, np.arange(len(a)))]
        at_b = np.arange(len(b)) + np.append(last_a + 1, 0)[np.searchsorted(last_b, np.arange(len(b)))]
        order = np.empty(len(a) + len(b), np.int64)
        order[at_a], order[at_b] = a, b
        digits, starts = self.digits
        lengths = np.diff(starts)[order]
        text, ends = digits[spread(starts[order], lengths)], np.append(0, np.cumsum(lengths))
        text[ends[at_a[last_a] + 1] - 1], text[ends[at_b[last_b] + 1] - 1] = ord("|"), ord(";")
        text_cuts = ends[np.cumsum(np.append(0, n_a + n_b))]
        link_cuts = np.searchsorted(last_b, np.cumsum(np.append(0, n_b)))
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words)), strict=True))
        self.held += sum(map(len, words))
        self.table = np.concatenate([self.table, np.stack([
            n_a, n_b, kept, text_cuts[:-1] + len(self.text), np.diff(text_cuts), link_cuts[:-1] + len(self.links), np.diff(link_cuts)], axis=1)])
        self.text = np.concatenate([self.text, text])
        self.links = np.concatenate([self.links, (b[last_b] << ID_BITS | a[last_a]).astype(np.uint64)])

    def align(self, texts: list[str | None]) -> Aligned:
        """Align whole texts, word by word; every word is encoded once and then remembered for a while."""
        cut = [_CUT.split(t) if t else [] for t in texts]
        if self.held > KNOWN_CHARS:
            self._forget()
        flat = list(chain.from_iterable(cut))
        if new := [w for w in dict.fromkeys(flat) if w not in self.known]:
            self._learn(new)
        rows = self.table[np.fromiter(map(self.known.__getitem__, flat), np.int64, len(flat))]
        ends = np.cumsum([0, *map(len, cut)])

        def by_text(column: np.ndarray) -> np.ndarray:
            return np.diff(np.append(0, np.cumsum(column))[ends])
        kept = by_text(rows[:, 2]) == np.diff(ends)
        rows[~np.repeat(kept, np.diff(ends))] = 0
        text = self.text[spread(rows[:, 3], rows[:, 4])].tobytes().decode()
        cuts = np.append(0, np.cumsum(by_text(rows[:, 4]))).tolist()
        return Aligned(by_text(rows[:, 0]), by_text(rows[:, 1]), [text[i:max(i, j - 1)] for i, j in pairwise(cuts)],
                       self.links[spread(rows[:, 5], rows[:, 6])], by_text(rows[:, 6]))


def with_groups(docs: DataFrame, aligner: Aligner) -> DataFrame:
    """Add ``token_groups``, the aligned token ids of the column ``text``.

    Null and empty texts, and texts that a tokenizer does not keep byte by
    byte, have the empty string.  A column of that name in the input is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(aligner)
    kept = docs.drop("token_groups")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            found = [groups for part in text_groups(texts) for groups in shared.value.align(texts[part.start:part.stop]).groups]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.string())], names=[*batch.schema.names, "token_groups"])
    return kept.mapInArrow(run, T.StructType([*kept.schema, T.StructField("token_groups", T.StringType())]))


def _packed(values: np.ndarray) -> bytes:
    return zstandard.compress(np.diff(values.astype(np.int64), prepend=0).tobytes())


def _unpacked(data: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(zstandard.decompress(data), np.int64))


class _Run:
    """Records of some documents, written as one compressed run per partition."""

    def __init__(self) -> None:
        self.name, self.docs, self.links, self.pairs, self.counts = uuid.uuid4().hex, 0, 0, [], []

    def add(self, pairs: np.ndarray, counts: np.ndarray) -> None:
        self.pairs.append(pairs)
        self.counts.append(counts)
        self.docs += len(counts)
        self.links += len(pairs)

    def rows(self) -> dict[str, list]:
        pairs, place = np.concatenate(self.pairs), np.repeat(np.arange(self.docs), np.concatenate(self.counts))
        # documents are few enough to be told apart by the bits that the two ids leave
        distinct, number = np.unique(pairs, return_inverse=True)
        records, times = np.unique(number.astype(np.int64) * self.docs + place, return_counts=True)
        number, place = np.divmod(records, self.docs)
        radix = (distinct >> np.uint64(ID_BITS)) % np.uint64(RADIX)
        out: dict[str, list] = {c: [] for c in ("radix", *_RUN_COLUMNS)}
        for part in np.unique(radix).tolist():
            own, inside = radix == part, radix[number] == part
            totals = np.bincount(number[inside], times[inside], len(distinct)).astype(np.int64)[own]
            holders = np.bincount(number[inside], minlength=len(distinct))[own]
            columns = distinct[own], totals, holders, place[inside], times[inside]
            for name, value in zip(out, (part, *map(_packed, columns)), strict=True):
                out[name].append(value)
        return out


def write_runs(docs: DataFrame, aligner: Aligner, path: str) -> DataFrame:
    """Encode all documents once and write two kinds of rows below ``path``:

    * one per document: run, place (its number within the run), doc_id, n_a, n_b,
      n_groups and groups_sha256;
    * one per run and partition (``radix``), with the packed records."""
    shared = docs.sparkSession.sparkContext.broadcast(aligner)
    source = docs.select("doc_id", F.col("text").cast("string"))
    counts = ["place", "n_a", "n_b", "n_groups"]
    described = T.StructType([T.StructField("run", T.StringType()), source.schema["doc_id"], *(T.StructField(c, T.LongType()) for c in counts),
                              T.StructField("groups_sha256", T.StringType()), T.StructField("radix", T.LongType()),
                              *(T.StructField(c, T.BinaryType()) for c in _RUN_COLUMNS)])

    def batch_of(id_type: pa.DataType, rows: int, columns: dict) -> pa.RecordBatch:
        types = {"run": pa.string(), "doc_id": id_type, **dict.fromkeys([*counts, "radix"], pa.int64()), "groups_sha256": pa.string(),
                 **dict.fromkeys(_RUN_COLUMNS, pa.binary())}
        return pa.RecordBatch.from_arrays([columns[f] if isinstance(columns.get(f), pa.Array) else pa.array(columns.get(f, [None] * rows), types[f])
                                           for f in described.names], names=described.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, id_type = _Run(), pa.int64()

        def finished() -> Iterator[pa.RecordBatch]:
            if now.links:
                rows = now.rows()
                yield batch_of(id_type, len(rows["radix"]), {"run": [now.name] * len(rows["radix"]), **rows})

        for batch in batches:
            texts, id_type = batch["text"].to_pylist(), batch["doc_id"].type
            for part in text_groups(texts):
                made = shared.value.align(texts[part.start:part.stop])
                yield batch_of(id_type, len(part), {
                    "run": [now.name] * len(part), "place": range(now.docs, now.docs + len(part)), "doc_id": batch["doc_id"].slice(part.start, len(part)),
                    "n_a": made.n_a, "n_b": made.n_b, "n_groups": made.n_links,
                    "groups_sha256": [sha256(g.encode()).hexdigest() if g else "" for g in made.groups]})
                now.add(made.links, made.n_links)
                if now.links > RUN_LINKS or now.docs > RUN_DOCS:
                    yield from finished()
                    now = _Run()
        yield from finished()
    source.mapInArrow(run, described).write.parquet(path)
    return docs.sparkSession.read.schema(described).parquet(path)


def _merged(table: pa.Table) -> pa.Table:
    """Merge runs of one partition: every pair once, with the sum of its totals."""
    runs = [zip(*(_unpacked(row[c]).tolist() for c in ("pairs", "totals")), strict=True) for row in table.select(["pairs", "totals"]).to_pylist()]
    pairs, totals = [], []
    for pair, same in groupby(heapq.merge(*runs), itemgetter(0)):
        pairs.append(pair)
        totals.append(sum(n for _, n in same))
    return pa.table({"radix": table["radix"][:1], "run": pa.array([uuid.uuid4().hex]),
                     **{c: pa.array([_packed(np.array(x))], pa.binary()) for c, x in (("pairs", pairs), ("totals", totals))}})


def merged_counts(runs: DataFrame, folder: str) -> DataFrame:
    """One row per partition with all its pairs and their corpus-wide totals, merged ``FAN_IN`` runs at a time."""
    spark = runs.sparkSession
    now = runs.where("radix is not null").select("radix", "run", "pairs", "totals")
    left, step = now.select("run").distinct().count(), 0
    while left > 1 or not step:
        left, step = -(-left // FAN_IN), step + 1
        part = F.pmod(F.xxhash64("run"), F.lit(max(left, 1)))
        now.groupBy("radix", part.alias("part")).applyInArrow(
            lambda table: _merged(table), "radix long, run string, pairs binary, totals binary").write.parquet(f"{folder}/merged-{step}")
        now = spark.read.parquet(f"{folder}/merged-{step}")
    return now.select("radix", F.col("pairs").alias("all_pairs"), F.col("totals").alias("all_totals"))


def _best(pairs: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Which pairs have the highest total of their second id; pairs are ordered by it."""
    first = np.flatnonzero(np.diff(pairs >> ID_BITS, prepend=-1))
    if not len(first):
        return np.zeros(0, bool)
    return totals == np.repeat(np.maximum.reduceat(totals, first), np.diff(np.append(first, len(pairs))))


def pair_counts(merged: DataFrame) -> DataFrame:
    """(a_id, b_id, links, is_best): how often two ids end together in the corpus,
    and whether no other id of the first tokenizer does so more often with b_id."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                pairs, totals = _unpacked(row["all_pairs"]), _unpacked(row["all_totals"])
                yield pa.RecordBatch.from_pydict({"a_id": pairs & ((1 << ID_BITS) - 1), "b_id": pairs >> ID_BITS, "links": totals, "is_best": _best(pairs, totals)})
    return merged.mapInArrow(run, "a_id long, b_id long, links long, is_best boolean")


def _shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the counts add up to for each document.  Rows of one run follow one another, so most of it is summed here."""
    name, best, sums = None, np.zeros(0, np.int64), np.zeros(0, np.int64)

    def shares() -> Iterator[pa.RecordBatch]:
        held = np.flatnonzero(sums)
        if len(held):
            yield pa.RecordBatch.from_pydict({"run": [name] * len(held), "place": held, "n_best": best[held], "count_sum": sums[held]})

    for row in chain.from_iterable(batch.to_pylist() for batch in batches):
        if row["run"] != name:
            yield from shares()
            name, best, sums = row["run"], np.zeros(0, np.int64), np.zeros(0, np.int64)
        pairs, holders, places, times, known, totals = (_unpacked(row[c]) for c in ("pairs", "holders", "places", "times", "all_pairs", "all_totals"))
        at = np.repeat(np.searchsorted(known, pairs), holders)
        grown = max(len(sums), int(places.max()) + 1)
        best, sums = (np.concatenate([x, np.zeros(grown - len(x), np.int64)]) for x in (best, sums))
        np.add.at(sums, places, totals[at] * times)
        np.add.at(best, places, _best(known, totals)[at] * times)
    yield from shares()


def align_documents(docs: DataFrame, aligner: Aligner, folder: str) -> DataFrame:
    """One row per document: doc_id, n_a and n_b (tokens of both tokenizers),
    n_groups, n_links, n_best (links whose pair is the most frequent one of its
    second id), count_sum (sum of the links' corpus-wide counts) and groups_sha256.

    Null and empty texts, and texts that a tokenizer does not keep byte by byte,
    have zeros and an empty string.  Repeated rows count each time; columns other
    than doc_id and text are not read.  Intermediate tables are kept below ``folder``."""
    written = write_runs(docs, aligner, f"{folder}/runs")
    counts = merged_counts(written, folder)
    # the counts are bounded by the vocabularies, so every task can hold them
    runs = written.where("radix is not null").select("run", "radix", "pairs", "holders", "places", "times").join(F.broadcast(counts), "radix")
    shares = runs.drop("radix").mapInArrow(_shares, "run string, place long, n_best long, count_sum long")
    total = shares.groupBy("run", "place").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return written.where("radix is null").join(total, ["run", "place"], "left").select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256")


def load_aligner(byte_level: str, pieces: str) -> Aligner:
    """The tokenizers of a byte-level BPE file and of a sentence piece model."""
    with open(byte_level, encoding="utf-8") as a, open(pieces, "rb") as b:
        return Aligner(a.read(), b.read())
