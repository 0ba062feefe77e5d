"""Exact Jaccard join of shingle sets by partitions of the universe.

All shingles are dealt by their hash into segments.  If two sets differ in few
shingles, then by the pigeonhole principle some segments hold the same subset
of both, or subsets that differ in one shingle.  So each set is indexed by its
subsets, and in some segments also by each subset with one shingle left out.

* Sets of similar size share a band, with its own number of segments; a set is
  also indexed in the next band if larger partners can be there.
* Of two similar sets the larger one searches.  It needs only so many segments
  that they cannot all be spoilt, and takes the cheapest: those with most rare
  shingles, which few other sets share.  Empty and common subsets are left alone.
* Every candidate is verified on the full sets.

Equal sets count as one node from the start.  Keys travel in packed arrays,
one row per batch and bucket, and are matched there with numpy.  An entry has
8 bytes: 30 bits of the key, a tag of 32 bits for the set and two flags.  Sets
with equal tags are told apart when candidates are looked up."""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator
from itertools import chain
from math import exp

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epiflow.llm.components import component_labels
from epiflow.llm.words import mix, shingle_set, spread

NUMERATOR, DENOMINATOR = 75, 100  # sets link when 100 * intersection >= 75 * union
BAND_RATIO = 1.4
SMALL_SUBSET_COST = 5
SPARE = 1.12
LEAST_OPEN = 4
BUCKET_KEYS = 250_000
COMMON_SHARE = 0.001
MOST_COMMON = 500_000
GROUP_SHINGLES = 1_000_000
FEW_SEARCHERS = 8
PART_SETS = 2048
STEP_WORDS = 1 << 20  # of bitmaps that are compared at once
BROADCAST_NODES = 4_000_000  # ids of 8 bytes
PROBES, WHOLE = np.uint64(1), np.uint64(2)
TAG = 0xFFFFFFFF  # the bits of a node that its index entries hold


def most_different(size: int, partner: int | None = None) -> int:
    """In how many shingles a set can differ from a linked one that is no larger (or of a given size)."""
    together = size + (size if partner is None else partner)
    return together * (DENOMINATOR - NUMERATOR) // (DENOMINATOR + NUMERATOR)


@functools.cache
def bands() -> list[tuple[int, int]]:
    """Smallest and largest set size of each band."""
    out, low = [], 1
    while low < 1 << 40:
        high = max(low, int(low * BAND_RATIO) - 1)
        out.append((low, high))
        low = high + 1
    return out


@functools.cache
def _band_starts() -> np.ndarray:
    return np.array([low for low, _ in bands()])


@functools.cache
def allocation(band: int) -> tuple[int, int]:
    """Number of segments of a band, and how many of them are indexed with one shingle left out.

    The choice with the lowest cost: keys stored per set, and a penalty for
    small subsets, which many sets share.  An indexed segment can withstand no
    difference, one with left-out shingles can withstand one; together they must
    withstand what the band's largest sets can differ in, empty segments not counted."""
    low, high = bands()[band]
    needed = most_different(high) + 1
    best = None
    for segments in range(max(1, needed // 2), 2 * needed + 2):
        mean = (low + high) / 2 / segments
        filled = 1 - exp(-mean)
        open_ones = max(0, int(np.ceil(SPARE * needed / filled)) - segments)
        if open_ones <= segments:
            # short sets add few keys in all, so they can afford larger subsets
            cost = segments + open_ones * (1 + mean) + (SMALL_SUBSET_COST + 200 / low) * segments * exp(-0.75 * mean)
            if best is None or cost < best[0]:
                best = (cost, segments, open_ones)
    return (best[1], best[2]) if best else (1, 1)


@functools.cache
def _salts(band: int) -> np.ndarray:
    """A number for each segment of a band, which keeps its keys apart from all others."""
    return mix(np.arange(allocation(band)[0], dtype=np.uint64) + np.uint64(band << 40))


def _segment_keys(shingles: np.ndarray, mixed: np.ndarray, sums: np.ndarray, band: int, search: bool, rare: np.ndarray) -> np.ndarray:
    """The index keys of one set in one band; the two lowest bits say whether the
    key is searched for and whether it stands for a whole subset.  ``mixed`` are the
    scrambled shingles, ``sums`` their running sums from 0 on, and ``rare`` tells
    which shingles are not in the list of common ones."""
    segments, open_ones = allocation(band)
    at = (((shingles >> np.uint64(32)) * np.uint64(segments)) >> np.uint64(32)).astype(np.int64)
    sizes = np.bincount(at, minlength=segments)
    ends = np.cumsum(sizes)
    salted = sums[ends] - sums[ends - sizes] + _salts(band)
    depth = np.zeros(segments, np.int64)
    if search:
        # the subsets that fewest sets share come first, until together they withstand every allowed difference
        needed = most_different(len(shingles)) + 1
        is_open = np.arange(segments) < open_ones
        for least in (LEAST_OPEN, 1, 0):
            # small subsets are opened, and empty ones used, only by sets that cannot do without
            can = (np.minimum(sizes, 1) if least else 1) + (is_open & (sizes >= least))
            if can.sum() >= needed:
                break
        order = np.argsort(-4 * np.bincount(at[rare], minlength=segments) - sizes, kind="stable")
        taken = np.cumsum(can[order])
        chosen = order[:np.searchsorted(taken, needed) + 1]
        depth[chosen] = can[chosen]
    whole = (mix(salted) & ~np.uint64(3)) | WHOLE | (depth > 0).astype(np.uint64)
    inner = at[:ends[open_ones - 1] if open_ones else 0]  # shingles are sorted, so those of the first segments come first
    less = (mix(salted[inner] - mixed[:len(inner)]) & ~np.uint64(3)) | (depth[inner] > 1).astype(np.uint64)
    return np.concatenate([whole, less])


def set_keys(shingles: np.ndarray, common: np.ndarray) -> np.ndarray:
    """All index keys of one set: it searches in its own band, and is only found in
    the ones above.  ``common`` are sorted shingles that many sets have."""
    rare = common[np.minimum(np.searchsorted(common, shingles), len(common) - 1)] != shingles if len(common) else np.ones(len(shingles), bool)
    size = len(shingles)
    own = int(np.searchsorted(_band_starts(), size, side="right")) - 1
    top = int(np.searchsorted(_band_starts(), size * DENOMINATOR // NUMERATOR, side="right")) - 1
    mixed = mix(shingles)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mixed)])
    return np.concatenate([_segment_keys(shingles, mixed, sums, band, band == own, rare) for band in range(own, top + 1)])


def set_number(shingles: np.ndarray) -> int:
    """One number for a whole set; equal sets have equal ones."""
    return int(mix(mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))[None])[0].view(np.int64)) if len(shingles) else 0


def with_key(docs: DataFrame) -> DataFrame:
    """doc_id, text and a key that tells documents apart even where ids repeat or are null."""
    return docs.select("doc_id", F.col("text").cast("string"), F.xxhash64("doc_id", "text").alias("doc_key"))


def parities(shingles: np.ndarray) -> bytes:
    """A bitmap in which every shingle flips one bit, of two to four bits per shingle.

    Two sets differ in at least as many shingles as their bitmaps differ in bits,
    so most candidates can be ruled out without the sets themselves."""
    bits = 1 << max(6, (2 * len(shingles)).bit_length())
    flips = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(flips.astype(bool), bitorder="little").tobytes()


def folded(bitmap: np.ndarray, words: int) -> np.ndarray:
    """A bitmap as if it had been made with fewer bits."""
    while len(bitmap) > words:
        bitmap = bitmap[:len(bitmap) // 2] ^ bitmap[len(bitmap) // 2:]
    return bitmap


@F.pandas_udf(T.BooleanType())
def _may_link(a: pd.Series, b: pd.Series, together: pd.Series) -> pd.Series:
    """False where the bitmaps alone show that two sets differ too much."""
    def check(x: bytes, y: bytes, n: int) -> bool:
        p, q = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
        words = min(len(p), len(q))
        return int(np.bitwise_count(folded(p, words) ^ folded(q, words)).sum()) <= most_different(n, 0)
    return pd.Series([check(*x) for x in zip(a, b, together, strict=True)], dtype=bool)


def document_sets(docs: DataFrame) -> DataFrame:
    """doc_id, doc_key, n_shingles and node, the number of the document's shingle set
    (null if empty).  The first row of every batch also has the batch's common shingles."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t.as_py()) for t in batch["text"]]
            found, count = np.unique(np.concatenate([np.zeros(0, np.uint64), *sets]), return_counts=True)
            common = found[count >= max(4, COMMON_SHARE * len(sets))].view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["doc_key"], pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([set_number(s) if len(s) else None for s in sets], pa.int64()),
                 pa.array([parities(s) if len(s) else None for s in sets], pa.binary()),
                 pa.array([common if i == 0 else None for i in range(len(sets))], pa.list_(pa.int64()))],
                names=["doc_id", "doc_key", "n_shingles", "node", "bitmap", "common"])
    numbers = [*(T.StructField(c, T.LongType()) for c in ("doc_key", "n_shingles", "node")),
               T.StructField("bitmap", T.BinaryType()), T.StructField("common", T.ArrayType(T.LongType()))]
    return with_key(docs).mapInArrow(run, T.StructType([docs.schema["doc_id"], *numbers]))


def common_shingles(sets: DataFrame) -> np.ndarray:
    """The shingles that are common in most batches of documents, ``MOST_COMMON`` at most, sorted.

    They only guide which segments are searched, never what is found."""
    counted = sets.where("common is not null").select(F.explode("common").alias("s")).groupBy("s").count()
    top = counted.orderBy(F.desc("count"), "s").limit(MOST_COMMON).toPandas()["s"]
    return np.sort(top.to_numpy(np.int64).view(np.uint64))


def _packed_keys(docs: DataFrame, buckets: int, common: np.ndarray) -> DataFrame:
    """All index keys, as rows of (bucket, entries) with packed 64-bit numbers: key, tag of the node, flags."""
    shared = docs.sparkSession.sparkContext.broadcast(common)

    def packed(sets: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        keys = [set_keys(s, shared.value) for s in sets.values()]
        tags = np.repeat(np.array(list(sets), np.int64).view(np.uint64) & np.uint64(TAG), [len(k) for k in keys])
        keys = np.concatenate(keys)
        bucket = ((keys >> np.uint64(34)) % np.uint64(buckets)).astype(np.int32)
        order = np.argsort(bucket, kind="stable")
        found, first = np.unique(bucket[order], return_index=True)
        ends = [*first[1:].tolist(), len(order)]
        # the bits of a key that chose its bucket fall off
        entries = ((keys >> np.uint64(2) << np.uint64(34)) | (tags << np.uint64(2)) | (keys & (PROBES | WHOLE)))[order]
        yield pa.RecordBatch.from_arrays(
            [pa.array(found, pa.int32()), pa.array([entries[a:b].tobytes() for a, b in zip(first.tolist(), ends, strict=True)], pa.binary())],
            names=["bucket", "entries"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets: dict[int, np.ndarray] = {}
        held = 0
        for batch in batches:
            for text in batch["text"]:
                shingles = shingle_set(text.as_py())
                if len(shingles) and (node := set_number(shingles)) not in sets:
                    sets[node] = shingles
                    held += len(shingles)
                if held > GROUP_SHINGLES:
                    yield from packed(sets)
                    sets, held = {}, 0
        if sets:
            yield from packed(sets)
    return docs.select(F.col("text").cast("string")).mapInArrow(run, "bucket int, entries binary")


def _matched(table: pa.Table) -> pa.Table:
    """Candidates within one bucket, by their tags: (a, b) for pairs, and (a, null, key)
    for the members of keys that more than ``FEW_SEARCHERS`` sets search for."""
    keys = np.sort(np.concatenate([np.frombuffer(x.as_buffer(), np.uint64) for x in table["entries"]]))
    owner = keys >> np.uint64(2)
    keys = np.bitwise_or.reduceat(keys, np.flatnonzero(np.diff(owner, prepend=~owner[:1]) != 0))
    place, nodes = keys >> np.uint64(34), (keys >> np.uint64(2) & np.uint64(TAG)).astype(np.int64)
    new = np.flatnonzero(np.diff(place, prepend=~place[:1]))
    count = np.diff(np.append(new, len(place)))
    useful = (count > 1) & (np.bitwise_or.reduceat(keys, new) & PROBES > 0)
    start, count = new[useful], count[useful]
    inside = spread(start, count)
    group = np.repeat(np.arange(len(start)), count)
    searching = keys[inside] & PROBES > 0
    searchers = np.bincount(group[searching], minlength=len(start))
    # few searchers: each with all others; many: the smallest node with all others, the rest is settled later
    crowded = searchers > FEW_SEARCHERS
    left = np.where(crowded[group], np.arange(len(inside)) == np.searchsorted(group, group), searching)
    a = np.repeat(inside[left], count[group[left]])
    b = spread(start[group[left]], count[group[left]])
    fits = (a != b) & ((keys[a] | keys[b]) & WHOLE > 0)
    ends = np.sort(np.stack([nodes[a[fits]], nodes[b[fits]]]), axis=0)
    ends = np.unique(ends, axis=1) if ends.shape[1] else ends
    rest = inside[crowded[group]]
    n, m = ends.shape[1], len(rest)
    shared = (table["bucket"][0].as_py() << 30) + place[rest].astype(np.int64)
    return pa.table({
        "a": np.concatenate([ends[0], nodes[rest]]), "b": pa.array(np.concatenate([ends[1], np.zeros(m, np.int64)]), mask=np.arange(n + m) >= n),
        "shared": pa.array(np.concatenate([np.zeros(n, np.int64), shared]), mask=np.arange(n + m) < n),
        "searches": np.concatenate([np.zeros(n, bool), keys[rest] & PROBES > 0])})


def _sets_of(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """(node, shingles) of the wanted sets (node, doc_key), each taken from its document."""
    wanted = F.broadcast(wanted) if wanted.count() <= BROADCAST_NODES else wanted

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["node"], pa.array([shingle_set(t.as_py()).tobytes() for t in batch["text"]], pa.binary())],
                                             names=["node", "shingles"])
    return with_key(docs).join(wanted, "doc_key").select("node", "text").mapInArrow(run, "node long, shingles binary")


@F.pandas_udf(T.BooleanType())
def _linked(a: pd.Series, b: pd.Series) -> pd.Series:
    """Whether two packed sets are similar enough."""
    def check(x: bytes, y: bytes) -> bool:
        both = len(np.intersect1d(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), assume_unique=True))
        return DENOMINATOR * both >= NUMERATOR * ((len(x) + len(y)) // 8 - both)
    return pd.Series([check(x, y) for x, y in zip(a, b, strict=True)], dtype=bool)


def _tag() -> Column:
    return F.col("node").bitwiseAND(F.lit(TAG))


def _possible(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The pairs (a, b) of nodes that sizes and bitmaps do not rule out, among those with
    the tags in ``pairs`` (a, b) and those with equal tags, which the index cannot tell apart."""
    alike = nodes.groupBy(_tag().alias("a")).count().where("count > 1").select("a", F.col("a").alias("b"))
    a, b = (nodes.select(_tag().alias(c), F.col("node").alias(f"node_{c}"), F.col("n").alias(f"n_{c}"), F.col("bitmap").alias(f"bits_{c}"))
            for c in "ab")
    near = DENOMINATOR * F.least("n_a", "n_b") >= NUMERATOR * F.greatest("n_a", "n_b")
    found = pairs.unionByName(alike).join(a, "a").join(b, "b").where(
        "a != b or node_a < node_b").where(near & _may_link("bits_a", "bits_b", F.col("n_a") + F.col("n_b")))
    return found.select(F.least("node_a", "node_b").alias("a"), F.greatest("node_a", "node_b").alias("b"))


def _verified(pairs: DataFrame, docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The pairs (a, b) of sets that link, by the sets themselves."""
    wanted = pairs.select("a").unionByName(pairs.select(F.col("b").alias("a"))).distinct()
    shingles = _sets_of(docs, nodes.join(wanted, nodes["node"] == wanted["a"]).select("node", "first.doc_key"))
    x, y = (shingles.select(F.col("node").alias(c), F.col("shingles").alias(f"set_{c}")) for c in "ab")
    return pairs.join(x, "a").join(y, "b").where(_linked("set_a", "set_b")).select("a", "b")


def _crossing(rows: pa.Table, nearest: bool) -> pa.Table:
    """Of the sets that meet, the pairs in different components that their bitmaps do not rule out.

    The rows of a meeting follow one another, those of sets that search first.  In it,
    sets of side 0 are compared with those of side 1, sets of side 2 with each other;
    sets that do not search only with those that do.  With ``nearest``, each compared set
    names just its nearest partner."""
    meeting, node, label, size, searches, side = (rows[c].to_numpy() for c in ("meeting", "a", "label", "n", "searches", "side"))
    packed = rows["bitmap"].to_pylist()
    words = np.array([len(x) for x in packed]) // 8
    flat, begin = np.frombuffer(b"".join(packed), np.uint64), np.cumsum(words) - words

    def bitmaps(of: np.ndarray, width: int) -> np.ndarray:
        out = flat[begin[of][:, None] + np.arange(width)]
        wide = np.flatnonzero(words[of] > width)  # sets of similar size: twice as wide at most
        out[wide] ^= flat[begin[of[wide]][:, None] + np.arange(width, 2 * width)]
        return out

    first = np.flatnonzero(np.diff(meeting, prepend=~meeting[:1]))
    held = np.diff(np.append(first, len(meeting)))
    searchers = np.add.reduceat(searches.astype(np.int64), first)
    start, held = np.repeat(first, held), np.where(searches, np.repeat(held, held), np.repeat(searchers, held))
    compared = np.flatnonzero(side != 1)
    step = np.cumsum((held * words)[compared]) // STEP_WORDS
    found = [np.zeros((2, 0), np.int64)]
    for some in np.split(compared, np.flatnonzero(np.diff(step)) + 1):
        a, b = np.repeat(some, held[some]), spread(start[some], held[some])
        most = (size[a] + size[b]) * (DENOMINATOR - NUMERATOR) // (DENOMINATOR + NUMERATOR)
        fits = (np.abs(size[a] - size[b]) <= most) & (label[a] != label[b]) & (side[b] != 0)
        a, b, most = a[fits], b[fits], most[fits]
        apart, narrow = np.zeros(len(a), np.int64), np.minimum(words[a], words[b])
        for width in np.unique(narrow).tolist():
            own = np.flatnonzero(narrow == width)
            apart[own] = np.bitwise_count(bitmaps(a[own], width) ^ bitmaps(b[own], width)).sum(1, dtype=np.int64)
        near = np.flatnonzero(apart <= most)
        if nearest:
            near = near[np.lexsort((apart[near], a[near]))]
            near = near[np.diff(a[near], prepend=-1) > 0]
        found.append(np.sort(np.stack([node[a[near]], node[b[near]]]), axis=0))
    ends = np.unique(np.concatenate(found, axis=1), axis=1)
    return pa.table({"a": ends[0], "b": ends[1]})


def _unsettled(members: DataFrame, labels: DataFrame, nodes: DataFrame, nearest: bool) -> DataFrame:
    """Pairs in different components among the sets that share a crowded key, all or only the nearest.

    The sets in a key's largest component and those outside it are dealt into
    parts of some ``PART_SETS`` each.  Every part from outside meets every other
    part, two at a time, so no meeting holds more than two parts.  Where one part is
    not enough, the sets that search, often few, have parts of their own, and parts
    without any do not meet.  Small meetings are compared together, up to as many sets."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: list[pa.RecordBatch] = []
        for batch in chain(batches, [None]):
            held = rest if batch is None else [*rest, batch]
            if not held:
                continue
            rows = pa.Table.from_batches(held)
            # the last meeting may go on in the next batch
            ends = (np.flatnonzero(np.diff(rows["meeting"].to_numpy())) + 1).tolist()
            begin = end = 0
            for after in [*ends, len(rows)] if batch is None else ends:
                if after - begin > 2 * PART_SETS and end > begin:
                    yield from _crossing(rows.slice(begin, end - begin), nearest).to_batches()
                    begin = end
                end = after
            if end > begin:
                yield from _crossing(rows.slice(begin, end - begin), nearest).to_batches()
            rest = rows.slice(end).to_batches()

    labelled = members.join(labels, members["a"] == labels["node"], "left").select(
        "shared", "a", "searches", F.coalesce("label", "a").alias("label"))
    held = labelled.groupBy("shared", "label").agg(F.count("*").alias("held"), F.count_if("searches").alias("searching"))
    largest = held.groupBy("shared").agg(
        F.max_by(F.struct("label", "held", "searching"), F.struct("held", "label")).alias("home"),
        F.sum("held").alias("held"), F.sum("searching").alias("searching"), F.count("*").alias("labels")).where("labels > 1")

    def parts(name: str, held: Column, searching: Column) -> dict[str, Column]:
        """How many parts a side has, and how many of them, the first ones, may hold sets that search."""
        one = held <= PART_SETS
        active = F.when(one, 1).otherwise(F.ceil(searching / PART_SETS)).cast("int")
        return {f"{name}_active": active, f"{name}_parts": active + F.when(one, 0).otherwise(F.ceil((held - searching) / PART_SETS)).cast("int")}
    sides = largest.select("shared", F.col("home.label").alias("largest"), *(c.alias(name) for name, c in {
        **parts("home", F.col("home.held"), F.col("home.searching")),
        **parts("guest", F.col("held") - F.col("home.held"), F.col("searching") - F.col("home.searching"))}.items()))
    full = nodes.select(F.col("node").alias("a"), "n", "bitmap")
    guest = F.col("label") != F.col("largest")
    active, count = (F.when(guest, F.col(f"guest_{c}")).otherwise(F.col(f"home_{c}")) for c in ("active", "parts"))
    idle = ~F.col("searches") & (count > active)
    mixed = labelled.join(sides, "shared").withColumn("own", (
        F.when(idle, active + F.pmod(F.xxhash64("a"), count - active)).otherwise(F.pmod(F.xxhash64("a"), active))).cast("int"))

    def meetings(name: str, part: Callable[[Column], Column], other: Callable[[Column], Column], side: Callable[[Column], Column]) -> Column:
        partners = F.when(own < active, F.col(f"{name}_parts")).otherwise(F.col(f"{name}_active"))
        return F.transform(F.slice(F.sequence(F.lit(0), partners), F.lit(1), partners), lambda x: F.struct(
            part(x).alias("part"), other(x).alias("other"), side(x).alias("side")))
    own = F.col("own")
    # parts of the largest component count from 0 up, parts from outside, where they are the other one, from -1 down
    at_home = meetings("guest", lambda x: x, lambda x: own, lambda x: F.lit(1))
    visits = meetings("home", lambda x: own, lambda x: x, lambda x: F.lit(0))
    outside = meetings("guest", lambda x: F.greatest(own, x), lambda x: -1 - F.least(own, x),
                       lambda x: F.when(own == x, 2).when(own > x, 0).otherwise(1))
    met = mixed.withColumn("met", F.explode(F.when(guest, F.concat(visits, outside)).otherwise(at_home)))
    meeting = F.xxhash64("shared", "met.part", "met.other").alias("meeting")
    return (met.select(meeting, "met.side", "a", "label", "searches").join(full, "a").repartition("meeting").sortWithinPartitions("meeting", F.desc("searches"))
            .mapInArrow(run, "a long, b long").distinct())


def similar_documents(docs: DataFrame, folder: str) -> DataFrame:
    """One row per document: doc_id, doc_key, n_shingles, component_id and is_first,
    which is true for one document of every class (and for repeated rows of it).

    Two documents link when they share at least 75 % of all their five-word
    shingles; component_id is the smallest doc_id that links lead to.  Null,
    empty and blank texts have no shingles and link with nothing, texts of
    fewer than five words are one shingle, and equal texts always link.
    Intermediate tables are kept below ``folder``."""
    spark = docs.sparkSession

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    sets = stored(document_sets(docs), "sets")
    nodes = stored(sets.where("node is not null").groupBy("node").agg(
        F.first("n_shingles").alias("n"), F.first("bitmap").alias("bitmap"), F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "doc_key")).alias("first")), "nodes")
    total = nodes.agg(F.sum("n")).first()[0] or 0
    found = stored(_packed_keys(docs, max(1, total // BUCKET_KEYS), common_shingles(sets)).groupBy("bucket").applyInArrow(
        _matched, "a long, b long, shared long, searches boolean"), "candidates")
    pairs = stored(_possible(found.where("b is not null").select("a", "b").distinct(), nodes), "pairs")
    links = stored(_verified(pairs, docs, nodes), "links")
    labels = stored(component_labels(links), "labels")
    # in keys that many sets search for, only one set was compared with all others; compare the rest where it may
    # still matter: first the nearest ones, which joins most of a group of near copies, then all that are still apart
    members = (found.where("shared is not null").select(F.col("a").alias("tag"), "shared", "searches")
               .join(nodes.select(_tag().alias("tag"), F.col("node").alias("a")), "tag").drop("tag"))
    for step, nearest in (("nearest", True), ("apart", False)):
        left = stored(_unsettled(members, labels, nodes, nearest), f"{step}-pairs")
        more = stored(_verified(left, docs, nodes), f"{step}-links")
        if not more.isEmpty():
            links = links.unionByName(more)
            labels = stored(component_labels(links), f"{step}-labels")
    named = nodes.join(labels, "node", "left").select("node", "first", F.coalesce("label", "node").alias("label"))
    smallest = named.groupBy("label").agg(F.min("first").alias("smallest"))
    classes = stored(named.join(smallest, "label").select("node", "smallest"), "classes")
    return sets.join(classes, "node", "left").select(
        "doc_id", "doc_key", "n_shingles", F.coalesce("smallest.doc_id", "doc_id").alias("component_id"),
        F.coalesce(F.col("smallest.doc_key") == F.col("doc_key"), F.lit(True)).alias("is_first"))
