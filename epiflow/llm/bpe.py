"""Sub-word encoding with a compiled lexicon of frequent words.

The words that a corpus uses most are compiled, with their token ids, into a
minimal acyclic transducer: words share their beginnings and their endings,
and the numbers along a word's path add up to its place in the list of ids.
The transducer and the merge rules are one flat file that every Python worker
maps into memory.  Words that are not in the lexicon are merged by the rules,
many words at once, so every text gets exactly the ids of the vocabulary's own
encoder.

Vocabularies are the JSON files of the ``tokenizers`` library with byte-level
BPE, a word-end suffix, and lower-casing normalisation."""

from __future__ import annotations

import functools
import hashlib
import itertools
import json
import os
import re
import tempfile
import unicodedata
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiflow.llm.words import spread

LEXICON_WORDS = 60_000
LEAST_SHARE = 1e-5
GROUP_CHARS = 1_000_000

# white space as the vocabularies define it, which is less than what \s matches in Python
BLANKS = r"\t-\r \x85\xa0  -     　"
WORD_PARTS = regex.compile(r"\p{L}+|\p{N}|'s|'t|'re|'ve|'m|'ll|'d|[^" + BLANKS + r"\p{L}\p{N}]+")
# the same for texts in Latin letters alone, where plain character ranges are much faster
LATIN_LETTERS, LATIN_NUMBERS = r"a-zA-Zªµº\xc0-\xd6\xd8-\xf6\xf8-ɏ", r"0-9²³¹\xbc-\xbe"
LATIN_PARTS = re.compile(f"[{LATIN_LETTERS}]+|[{LATIN_NUMBERS}]|'s|'t|'re|'ve|'m|'ll|'d|[^\t-\r \x85\xa0{LATIN_LETTERS}{LATIN_NUMBERS}]+")
BEYOND_LATIN = re.compile("[^\0-ɏ]")


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


@dataclass
class Words:
    """Many byte strings in one array."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, strings: pa.StringArray) -> Words:
        _, offsets, data = strings.buffers()
        if not len(strings):
            return cls(np.zeros(1, np.uint8), np.zeros(0, np.int64), np.zeros(0, np.int64))
        places = np.frombuffer(offsets, np.int32)[strings.offset:strings.offset + len(strings) + 1].astype(np.int64)
        return cls(np.frombuffer(data, np.uint8), places[:-1], places[1:])

    def only(self, chosen: np.ndarray) -> Words:
        return Words(self.data, self.starts[chosen], self.ends[chosen])


class PairTable:
    """Looks up many pairs of small integers at once: two hash tables of places
    in the list of known pairs, the second for those that clash in the first."""

    def __init__(self, keys: np.ndarray, first: np.ndarray, second: np.ndarray, factor: int):
        self.keys, self.first, self.second, self.factor = keys, first, second, np.uint64(factor)

    @staticmethod
    def _places(keys: np.ndarray, factor: np.uint64, size: int) -> np.ndarray:
        return ((keys * factor) >> np.uint64(65 - size.bit_length())).astype(np.int64)

    @classmethod
    def build(cls, left: np.ndarray, right: np.ndarray) -> PairTable:
        keys = (np.asarray(left, np.uint64) << np.uint64(32)) | np.asarray(right, np.uint64)
        keys = np.append(keys, np.uint64(0xFFFFFFFFFFFFFFFF))  # what empty places point to
        size = 1 << max(int(len(keys)).bit_length() + 3, 8)
        number, factor = np.arange(len(keys) - 1, dtype=np.int32), 0x9E3779B97F4A7C15
        first = np.full(size, len(keys) - 1, np.int32)
        at = cls._places(keys[:-1], np.uint64(factor), size)
        first[at] = number
        clashing = number[first[at] != number]
        while True:
            factor = (factor * 6364136223846793005 + 1442695040888963407) & 0xFFFFFFFFFFFFFFFF | 1
            second = np.full(size, len(keys) - 1, np.int32)
            at = cls._places(keys[clashing], np.uint64(factor), size)
            second[at] = clashing
            if (second[at] == clashing).all():
                return cls(keys, first, second, factor)
            size *= 2

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The place of each pair in the list of known pairs, or -1."""
        keys = (left.astype(np.uint64) << np.uint64(32)) | right.astype(np.uint64)
        found = self.first[self._places(keys, np.uint64(0x9E3779B97F4A7C15), len(self.first))]
        missed = np.flatnonzero(self.keys[found] != keys)
        if len(missed):
            again = self.second[self._places(keys[missed], self.factor, len(self.second))]
            found[missed] = np.where(self.keys[again] == keys[missed], again, -1)
        return found


def minimal_automaton(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Arcs (state, byte, target, output) and final states of the smallest
    automaton of the sorted ``words``; outputs along a word's path, plus its
    rank among words that end earlier on it, add up to the word's number."""
    states: list[tuple[bool, tuple]] = []
    counts: list[int] = []
    known: dict[tuple, int] = {}

    def frozen(node: list) -> int:
        """The number of the state equal to ``node``; equal endings become one state."""
        form = (node[0], tuple(node[1].items()))
        if form not in known:
            known[form] = len(states)
            states.append(form)
            counts.append(node[0] + sum(counts[t] for t in node[1].values()))
        return known[form]

    path: list[list] = [[False, {}]]
    last = b""
    for word in words:
        shared = len(os.path.commonprefix([last, word]))
        for i in range(len(last), shared, -1):
            path[i - 1][1][last[i - 1]] = frozen(path.pop())
        path += [[False, {}] for _ in word[shared:]]
        path[-1][0] = True
        last = word
    for i in range(len(last), 0, -1):
        path[i - 1][1][last[i - 1]] = frozen(path.pop())
    root = frozen(path[0])
    arcs = []
    for state, (final, targets) in enumerate(states):
        before = int(final)
        for byte, target in targets:
            arcs.append((state, byte, target, before))
            before += counts[target]
    final = np.array([*(s[0] for s in states), root], np.int64)  # the start state stands last
    return np.array(arcs, np.int64).reshape(-1, 4), final


class Codec:
    """Encodes and decodes texts.  All tables are numpy arrays, which may be mapped from a file."""

    def __init__(self, arrays: dict[str, np.ndarray]):
        self.arrays = arrays
        self.merges = PairTable(*(arrays[f"merge_{x}"] for x in ("keys", "first", "second")), int(arrays["factors"][0]))
        self.arcs = PairTable(*(arrays[f"arc_{x}"] for x in ("keys", "first", "second")), int(arrays["factors"][1]))
        self.tokens = arrays["tokens"].tobytes().decode().split("\n")
        self.special: dict[str, int] = json.loads(arrays["special"].tobytes())
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

    @classmethod
    def from_vocabulary(cls, path: str, words: list[str] = ()) -> Codec:
        """Read a vocabulary and compile ``words`` into its lexicon."""
        with open(path, encoding="utf-8") as f:
            source = json.load(f)
        model, suffix = source["model"], source["model"]["end_of_word_suffix"]
        vocabulary = model["vocab"] | {t["content"]: t["id"] for t in source["added_tokens"]}
        tokens = [""] * (max(vocabulary.values()) + 1)
        for token, number in vocabulary.items():
            tokens[number] = token
        left, right = ([vocabulary[m[i]] for m in model["merges"]] for i in (0, 1))
        merges = PairTable.build(left, right)
        arrays = {
            "merge_keys": merges.keys, "merge_first": merges.first, "merge_second": merges.second,
            "merged": np.array([vocabulary[a + b] for a, b in model["merges"]], np.int32),
            "bytes": np.array([[vocabulary[c], vocabulary[c + suffix]] for c in byte_characters()], np.int32),
            "tokens": np.frombuffer("\n".join(tokens).encode(), np.uint8),
            "special": np.frombuffer(json.dumps({t["content"]: t["id"] for t in source["added_tokens"]}).encode(), np.uint8),
        }
        arrays |= cls._lexicon([], np.zeros(0, np.int32), np.zeros(1, np.int64), merges.factor)
        if not words:
            return cls(arrays)
        plain = cls(arrays)
        chosen = sorted({p.encode() for w in words for p in WORD_PARTS.findall(w)})
        ids, counts = plain.merge(Words.of(pa.array([w.decode() for w in chosen], pa.string())))
        return cls(arrays | cls._lexicon(chosen, ids, np.concatenate([[0], np.cumsum(counts)]), merges.factor))

    @staticmethod
    def _lexicon(words: list[bytes], ids: np.ndarray, offsets: np.ndarray, merge_factor: np.uint64) -> dict[str, np.ndarray]:
        arcs, final = minimal_automaton(words)
        table = PairTable.build(arcs[:, 0], arcs[:, 1])
        return {"arc_keys": table.keys, "arc_first": table.first, "arc_second": table.second, "arc_target": arcs[:, 2].copy(),
                "arc_output": arcs[:, 3].copy(), "final": final, "word_ids": ids, "word_offsets": offsets,
                "factors": np.array([merge_factor, table.factor], np.uint64)}

    def save(self, path: str) -> None:
        """Write all tables to one file: a line that says where each stands, then the tables."""
        places, at = {}, 0
        for name, array in self.arrays.items():
            places[name] = [at, array.dtype.str, list(array.shape)]
            at += -(-array.nbytes // 64) * 64
        with open(path, "wb") as f:
            head = json.dumps(places).encode()
            f.write(head.ljust(-(-(len(head) + 1) // 64) * 64 - 1) + b"\n")
            for array in self.arrays.values():
                f.write(array.tobytes().ljust(-(-array.nbytes // 64) * 64, b"\0"))

    @classmethod
    def mapped(cls, path: str) -> Codec:
        """Open a saved codec without reading it: pages load when they are first used."""
        with open(path, "rb") as f:
            places = json.loads(f.readline())
            start = f.tell()
        raw = np.memmap(path, np.uint8, "r")
        size = {n: int(np.prod(shape)) * np.dtype(kind).itemsize for n, (_, kind, shape) in places.items()}
        return cls({n: np.asarray(raw[start + at:start + at + size[n]]).view(kind).reshape(shape)
                    for n, (at, kind, shape) in places.items()})

    def merge(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words, one after the other, and how many each word has.

        Every round applies, in each word, its best merge rule wherever it fits."""
        lengths = words.ends - words.starts
        data = words.data[spread(words.starts, lengths)]
        last = np.cumsum(lengths) - 1
        symbols = self.arrays["bytes"][data, 0]
        symbols[last] = self.arrays["bytes"][data[last], 1]
        owner = np.repeat(np.arange(len(lengths)), lengths)
        finished = [(owner[:0], symbols[:0])]
        none = np.int32(0x7FFFFFFF)
        while len(symbols):
            rank = np.full(len(symbols), none, np.int32)
            inner = np.flatnonzero(owner[1:] == owner[:-1])
            found = self.merges.find(symbols[inner], symbols[inner + 1])
            rank[inner] = np.where(found < 0, none, found)
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            best = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.append(first, len(owner))))
            done = best == none
            finished.append((owner[done], symbols[done]))
            symbols, owner, rank, best = symbols[~done], owner[~done], rank[~done], best[~done]
            at = np.flatnonzero(rank == best)
            # of overlapping fits ("aaa"), every other one from the left counts
            run = np.flatnonzero(np.diff(at, prepend=-2) != 1)
            at = at[(np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))) % 2 == 0]
            symbols[at] = self.arrays["merged"][rank[at]]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            symbols, owner = symbols[keep], owner[keep]
        owner, symbols = (np.concatenate(x) for x in zip(*finished, strict=True))
        return symbols[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(lengths))

    def look_up(self, words: Words) -> np.ndarray:
        """The number of each word in the lexicon, or -1; all words take each step together."""
        lengths = words.ends - words.starts
        state = np.full(len(lengths), self.arrays["final"][-1])
        number = np.zeros(len(lengths), np.int64)
        walking, step = np.arange(len(lengths)), 0
        while len(walking := walking[lengths[walking] > step]):
            arc = self.arcs.find(state[walking], words.data[words.starts[walking] + step])
            state[walking[arc < 0]] = -1
            walking, arc = walking[arc >= 0], arc[arc >= 0]
            state[walking] = self.arrays["arc_target"][arc]
            number[walking] += self.arrays["arc_output"][arc]
            step += 1
        return np.where((state >= 0) & (self.arrays["final"][state] == 1), number, -1)

    def parts(self, text: str) -> list[str]:
        """What the merge rules see as words, in normal form; special tokens stand after a line feed."""
        if "<" in text and self.special_pattern:
            cut = self.special_pattern.split(text)
            if len(cut) > 1:
                return [x for i, part in enumerate(cut) for x in (["\n" + part] if i % 2 else self.parts(part))]
        if not unicodedata.is_normalized("NFC", text):
            text = unicodedata.normalize("NFC", text)
        text = text.replace("Σ", "σ").lower()  # capital sigma never becomes the word-final form
        return (WORD_PARTS if BEYOND_LATIN.search(text) else LATIN_PARTS).findall(text)

    def encode_texts(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts, one after the other, and how many each text has."""
        parts = [self.parts(t or "") for t in texts]
        coded = pa.array(itertools.chain.from_iterable(parts), pa.string()).dictionary_encode()
        words = Words.of(coded.dictionary)
        number = self.look_up(words)
        unseen = number < 0
        merged, merged_counts = self.merge(words.only(unseen))
        lexicon, offsets = self.arrays["word_ids"], self.arrays["word_offsets"]
        pool = np.concatenate([lexicon, merged])
        starts, counts = offsets[number], offsets[number + 1 - unseen] - offsets[number]
        starts[unseen] = len(lexicon) + np.cumsum(merged_counts) - merged_counts
        counts[unseen] = merged_counts
        for token, i in self.special.items():
            at = pc.index(coded.dictionary, "\n" + token).as_py()
            if at >= 0:
                starts[at], counts[at] = len(pool), 1
                pool = np.append(pool, np.int32(i))
        code = coded.indices.to_numpy()
        before = np.concatenate([[0], np.cumsum(counts[code])])
        bounds = before[np.concatenate([[0], np.cumsum([len(p) for p in parts], dtype=np.int64)])]
        return pool[spread(starts[code], counts[code])], np.diff(bounds)

    def written(self, ids: np.ndarray, counts: np.ndarray, names: Words) -> Iterator[memoryview]:
        """For every text, one at a time, the names of its tokens joined by one blank."""
        ends = np.cumsum(counts).tolist()
        for start, end in itertools.pairwise([0, *ends]):
            starts = names.starts[ids[start:end]]
            yield memoryview(names.data[spread(starts, names.ends[ids[start:end]] - starts)])[:-1]

    @functools.cached_property
    def numbers(self) -> Words:
        return Words.of(pa.array([f"{i} " for i in range(len(self.tokens))]))

    @functools.cached_property
    def names(self) -> Words:
        return Words.of(pa.array([f"{t} " for t in self.tokens]))

    def encode(self, text: str | None) -> list[int]:
        return self.encode_texts([text])[0].tolist()

    def decode(self, ids: list[int]) -> str:
        """Tokens joined by blanks, as vocabularies without a decoder of their own are read."""
        return " ".join(self.tokens[i] for i in ids)


def frequent_words(docs: DataFrame, most: int = LEXICON_WORDS) -> list[str]:
    """The words used most in all documents, ``most`` at most.

    Every batch of rows reports the words that make up at least
    ``LEAST_SHARE`` of it; a word with that share of the corpus has it in some batch."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = pc.list_flatten(pc.utf8_split_whitespace(pc.utf8_lower(batch["text"])))
            found = pc.value_counts(pc.utf8_trim(words, characters=".,;:!?|$%&*#()\"'"))
            enough = found.filter(pc.and_(pc.greater_equal(found.field("counts"), max(2, int(len(words) * LEAST_SHARE))),
                                          pc.less(pc.binary_length(found.field("values")), 100)))
            yield pa.RecordBatch.from_arrays([enough.field("values"), enough.field("counts")], names=["word", "n"])
    counted = docs.select(F.col("text").cast("string")).where("text is not null").mapInArrow(count, "word string, n long")
    top = counted.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(most)
    return [r["word"] for r in top.collect()]


def ship(spark: SparkSession, codec: Codec) -> str:
    """Send a codec to all executors, those that join later too; returns its file's name."""
    name = f"codec-{uuid.uuid4().hex}"
    kept = os.path.join(tempfile.mkdtemp(prefix="epiflow-codec-"), name)  # served from here for the session's life
    codec.save(kept)
    spark.sparkContext.addFile(kept)
    return name


@functools.lru_cache(maxsize=1)
def shipped(name: str) -> Codec:
    return Codec.mapped(SparkFiles.get(name))


def corpus_codec(docs: DataFrame, vocabulary: str) -> str:
    """A codec with the frequent words of ``docs``, ready on all executors."""
    return ship(docs.sparkSession, Codec.from_vocabulary(vocabulary, frequent_words(docs)))


def with_tokens(docs: DataFrame, codec: str, ids: bool = True) -> DataFrame:
    """Add n_tokens, ids_sha256, decoded_sha256 and, unless ``ids`` is false, token_ids.

    Null texts count as empty and have no tokens.  Columns of the input named
    like the new ones are replaced."""
    new = {"n_tokens": "long", "ids_sha256": "string", "decoded_sha256": "string"} | ({"token_ids": "array<int>"} if ids else {})
    kept = [c for c in docs.columns if c not in new]
    schema = docs.select(*kept).limit(0).withColumns({c: F.lit(None).cast(t) for c, t in new.items()}).schema

    def groups(texts: pa.Array) -> Iterator[list[str | None]]:
        """Texts in groups of bounded size, so that working arrays stay small."""
        group, size = [], 0
        for text in texts:
            group.append(text.as_py())
            size += len(group[-1] or "")
            if size > GROUP_CHARS:
                yield group
                group, size = [], 0
        if group:
            yield group

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shipped(codec)
        for batch in batches:
            at = 0
            for group in groups(batch["text"]):
                tokens, counts = own.encode_texts(group)
                digests = [pa.array([hashlib.sha256(x).hexdigest() for x in own.written(tokens, counts, names)], pa.string())
                           for names in (own.numbers, own.names)]
                lists = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32), tokens)
                part = batch.slice(at, len(group))
                yield pa.RecordBatch.from_arrays([*(part[c] for c in kept), pa.array(counts, pa.int64()), *digests, *([lists] if ids else [])],
                                                 names=[*kept, *new])
                at += len(group)

    return docs.select(*kept).mapInArrow(run, schema)


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Number of tokens and digests of the ids and of the decoded text of every document."""
    codec = corpus_codec(docs, vocabulary)
    return with_tokens(docs.select("doc_id", "text"), codec, ids=False).drop("text")
