"""Fingerprints that estimate edit distance.

A text is embedded by random walks over its characters that all texts share:
at every step the walk writes the character it stands on, and a random bit,
given by the step and the character, says whether it moves on.  After an edit
two walks soon meet again, so a small edit distance becomes a small Hamming
distance between what they write.  One walk runs through each whole text, so
texts that differ by an insertion meet again, however long they are; many texts
walk at once.

The fingerprint keeps ``SAMPLES`` of the written characters.  Each sample reads
the place with the smallest random rank among all places of the embedding, so
texts of nearly equal length are read at nearly the same places."""

from __future__ import annotations

import functools
from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epiflow.llm.meetings import link_classes
from epiflow.llm.words import mix

STRETCH = 1024  # steps that are walked before their samples are read
FEW_WALKS = 32
SAMPLES = 128
BATCH_CHARS = 4_000_000
CHANCE = 0.14  # how often samples of unrelated texts agree
STRANGERS = 0.1  # unrelated documents that share a band, on average
FOUND = 0.99


@functools.lru_cache(maxsize=128)
def _walk_bits(stretch: int) -> np.ndarray:
    """For every step of a stretch, 256 random bits: whether a character class moves on.  The end of a text never does."""
    # all stretches are parts of one random sequence, which gives eight bytes a draw
    random = np.random.Generator(np.random.PCG64(11).advance(stretch * STRETCH * 256 // 8))
    bits = random.integers(0, 2, (STRETCH, 256), dtype=np.uint8)
    bits[:, 0] = 0
    return bits


@functools.cache
def _sample_places() -> list[np.ndarray]:
    """For every sample, the ever higher places that hold the lowest rank so
    far: the last one below n is the place read in an embedding of n steps."""
    random = np.random.Generator(np.random.PCG64(13))
    places = []
    for _ in range(SAMPLES):
        at, rank, own = 0, random.random(), [0]
        while at < 1 << 48:
            at += int(random.geometric(max(rank, 1e-16)))
            rank *= random.random()
            own.append(at)
        places.append(np.array(own, np.int64))
    return places


def _classes(texts: list[str]) -> np.ndarray:
    """Characters of all texts as classes from 1 to 255 (ASCII stays distinct from
    letters beyond it), with a 0 after each text."""
    points = np.frombuffer("\0".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    beyond = ((points * np.uint32(2654435761)) >> np.uint32(25)) | np.uint32(128)
    classes = np.where((points > 0) & (points < 128), points, beyond).astype(np.uint8)
    classes[np.cumsum([len(t) + 1 for t in texts]) - 1] = 0
    return classes


def _walk(chars: np.ndarray, at: np.ndarray, stretch: int, steps: int) -> np.ndarray:
    """What the walks standing at ``at`` write in the first steps of a stretch, one row per step; moves ``at`` along."""
    bits = _walk_bits(stretch)[:steps]
    written = np.empty((steps, len(at)), np.uint8)
    if len(at) > FEW_WALKS:
        for moves, row in zip(bits, written, strict=True):
            np.take(chars, at, out=row, mode="clip")
            at += moves[row]
        return written
    rows = [moves.tobytes() for moves in bits]
    for i, here in enumerate(at.tolist()):
        ahead, place, seen = chars[here:here + steps + 1].tobytes(), 0, bytearray()
        for moves in rows:
            char = ahead[place]
            seen.append(char)
            place += moves[char]
        written[:, i] = np.frombuffer(seen, np.uint8)
        at[i] += place
    return written


def _sketch_some(texts: list[str]) -> list[str]:
    chars = _classes(texts)
    lengths = np.array([len(t) for t in texts], np.int64)
    # longest texts first, so that those still walking stay together; n characters are read for 2n steps
    order = np.argsort(-lengths, kind="stable")
    steps = 2 * lengths[order]
    at = (np.cumsum(lengths + 1) - lengths - 1)[order]
    walking = np.count_nonzero(steps)
    places = np.stack([p[np.searchsorted(p, steps[:walking]) - 1] for p in _sample_places()], axis=1)
    stretches = (places // STRETCH).astype(np.int32)
    found = np.zeros((len(texts), SAMPLES), np.uint8)
    for begin in range(0, int(steps.max()), STRETCH):
        walking = np.count_nonzero(steps > begin)
        written = _walk(chars, at[:walking], begin // STRETCH, min(STRETCH, int(steps[0]) - begin))
        text, sample = np.nonzero(stretches[:walking] == begin // STRETCH)
        found[text, sample] = written[places[text, sample] - begin, text]
    samples = np.empty_like(found)
    samples[order] = found
    return [f"{n:x}:{samples[i].tobytes().hex()}" if n else "0:" for i, n in enumerate(lengths.tolist())]


def sketches(texts: list[str | None]) -> list[str]:
    """Fingerprints of whole texts; null counts as empty, equal texts have equal ones."""
    out = [""] * len(texts)
    group: list[int] = []
    size = 0
    # texts of similar length walk together
    order = sorted(range(len(texts)), key=lambda i: len(texts[i] or ""))
    for i in order:
        group.append(i)
        size += len(texts[i] or "")
        if size > BATCH_CHARS or i == order[-1]:
            for j, made in zip(group, _sketch_some([texts[j] or "" for j in group]), strict=True):
                out[j] = made
            group, size = [], 0
    return out


def likeness(a: str, b: str) -> float:
    """Share of samples that read the same place and found the same character."""
    if a == b:
        return 1.0
    n, _, x = a.partition(":")
    m, _, y = b.partition(":")
    if not x or not y:
        return 0.0
    same = np.frombuffer(bytes.fromhex(x), np.uint8) == np.frombuffer(bytes.fromhex(y), np.uint8)
    if n != m:
        same &= _places_of(2 * int(n, 16)) == _places_of(2 * int(m, 16))
    return float(same.mean())


@functools.lru_cache(maxsize=4096)
def _places_of(steps: int) -> np.ndarray:
    return np.array([p[np.searchsorted(p, steps) - 1] for p in _sample_places()])


def with_fingerprints(docs: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Replace text columns by their fingerprints: ``columns`` maps each text
    column to the name of its fingerprint.  Other columns stay as they are."""
    kept = [c for c in docs.columns if c not in columns]
    schema = T.StructType([*(docs.schema[c] for c in kept), *(T.StructField(n, T.StringType()) for n in columns.values())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [pa.array(sketches(batch[c].to_pylist()), pa.string()) for c in columns]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), *made], names=[*kept, *columns.values()])

    return docs.select(*kept, *(F.col(c).cast("string").alias(c) for c in columns)).mapInArrow(run, schema)


@F.pandas_udf(T.DoubleType())
def fingerprint_likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """Estimated share of the longer text that both have in common, from 0 to 1."""
    return pd.Series([likeness(x, y) for x, y in zip(a, b, strict=True)], dtype=float)


def read_samples(fingerprints: list[str]) -> np.ndarray:
    """Per fingerprint and sample, one number for the place that was read and the character found there."""
    parts = [x.partition(":") for x in fingerprints]
    steps = np.array([2 * int(n, 16) for n, _, _ in parts])
    places = np.stack([np.searchsorted(p, steps) for p in _sample_places()], axis=1).astype(np.uint16)
    found = np.frombuffer(bytes.fromhex("".join(x or "00" * SAMPLES for _, _, x in parts)), np.uint8).reshape(-1, SAMPLES)
    return places << np.uint16(8) | found


def bands(documents: int, least: float) -> tuple[int, int]:
    """Samples per band, and number of bands: strangers seldom agree in a band of so many
    documents, while fingerprints just as alike as ``least`` do in one of them with a chance of ``FOUND``."""
    width = max(1, ceil(log(max(documents, 1) / STRANGERS) / -log(CHANCE)))
    return width, ceil(log(1 - FOUND) / log(1 - least ** width))


def band_keys(samples: np.ndarray, width: int, count: int) -> np.ndarray:
    """One key per fingerprint and band; every band draws its own samples."""
    random = np.random.Generator(np.random.PCG64(17))
    keys = np.broadcast_to(np.arange(1, count + 1, dtype=np.uint64), (len(samples), count))
    drawn = np.stack([random.choice(SAMPLES, width, replace=False) for _ in range(count)], axis=1)
    for row in drawn:
        keys = mix(keys * np.uint64(31) + samples[:, row])
    return keys


def _equal_samples(some: np.ndarray, others: np.ndarray) -> np.ndarray:
    return np.stack([np.count_nonzero(others == row, axis=1) for row in some])


def near_classes(sketched: DataFrame, folder: str, least: float = 0.75) -> DataFrame:
    """(doc_id, n_near, near_class) of all documents: how many others have a fingerprint
    that is at least this much alike, and the smallest doc_id that such links lead to.

    ``sketched`` has doc_id and fingerprint; other columns are not read.
    Documents meet where they agree in a whole band of samples, and all that
    meet are compared.  Equal fingerprints, those of empty texts too, always
    link.  Repeated rows are documents of their own, and an empty table gives none.
    Intermediate tables are kept below ``folder``."""
    spark = sketched.sparkSession
    named = sketched.select("doc_id", "fingerprint", F.xxhash64("fingerprint").alias("node"))
    nodes = named.groupBy("node").agg(F.first("fingerprint").alias("fingerprint"), F.count("*").alias("copies"), F.min("doc_id").alias("first_id"))
    nodes.write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")
    width, count = bands(nodes.count(), least)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                keys = band_keys(read_samples(batch["fingerprint"].to_pylist()), width, count)
                yield pa.RecordBatch.from_pydict({"bucket": keys.ravel().view(np.int64), "node": np.repeat(batch["node"].to_numpy(), count),
                                                  "at": np.tile(np.arange(count, dtype=np.int16), len(keys))})

    def read(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        samples = read_samples(rows["fingerprint"].to_pylist())
        return samples, band_keys(samples, width, count)
    buckets = nodes.where("fingerprint != '0:'").select("node", "fingerprint").mapInArrow(run, "bucket long, node long, at short")
    classes = link_classes(nodes.select("node", "copies", "first_id"), nodes.select("node", "fingerprint"), buckets, read,
                           lambda some, others: _equal_samples(some, others) >= least * SAMPLES, folder)
    return named.select("doc_id", "node").join(classes, "node").select("doc_id", F.col("n_links").alias("n_near"), F.col("component_id").alias("near_class"))
