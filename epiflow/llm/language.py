"""Language of every word, and so of mixed-language texts.

The script of a word's first letter narrows the candidate languages, byte
n-grams score the word in each of them, and the Viterbi path through all
words, with a penalty for every switch, gives spans of one language.  All
documents of a batch take each step of the path together.

The n-gram tables are fitted on a bounded sample (``PER_LANGUAGE`` documents
of each language)."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiflow.llm.samples import fold, sampled_ids
from epiflow.llm.words import pieces, text_groups, word_bounds

PER_LANGUAGE = 1000
SWITCH_PENALTY = 12.0
TABLE_BITS = 17
GROUP_CHARS = 4_000_000  # texts whose words take each step of the path together
UNKNOWN = "und"

# first code points of runs of letters, and the script from there on
SCRIPTS = [(0x0, "latin"), (0x370, "greek"), (0x400, "cyrillic"), (0x530, "armenian"), (0x590, "hebrew"), (0x600, "arabic"),
           (0x900, "devanagari"), (0x980, "other indic"), (0xE00, "thai"), (0xE80, "other"), (0x10A0, "georgian"),
           (0x1100, "hangul"), (0x1200, "other"), (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "other"),
           (0x3040, "kana"), (0x3100, "other"), (0x3400, "han"), (0xA000, "other"), (0xAC00, "hangul"), (0xD7B0, "other")]
SCRIPT_STARTS = np.array([s for s, _ in SCRIPTS])
SCRIPT_NAMES = sorted({name for _, name in SCRIPTS})
SCRIPT_NUMBERS = np.array([SCRIPT_NAMES.index(name) for _, name in SCRIPTS])

_LETTER = np.zeros(256, bool)
_LETTER[[*range(ord("a"), ord("z") + 1), *range(128, 256)]] = True


def _word_scripts(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Script number of the first character of every word."""
    padded = np.append(data, np.zeros(3, np.uint8)).astype(np.int64)
    a, b, c = padded[starts], padded[starts + 1] & 63, padded[starts + 2] & 63
    point = np.where(a < 128, a, np.where(a < 224, (a & 31) << 6 | b, (a & 15) << 12 | b << 6 | c))
    return SCRIPT_NUMBERS[np.searchsorted(SCRIPT_STARTS, point, side="right") - 1]


def _grams(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Table places of the 3 and 4 bytes that start one byte before each place, so word edges count."""
    padded = np.concatenate([[32], np.where(_LETTER[data], data, 32), [32, 32, 32]]).astype(np.uint32)
    n = len(data)
    three = padded[:n] | padded[1:n + 1] << 8 | padded[2:n + 2] << 16
    four = three ^ padded[3:n + 3] << 24
    shift = np.uint32(32 - TABLE_BITS)
    return three * np.uint32(2654435761) >> shift, (four ^ np.uint32(0x5BD1E995)) * np.uint32(2246822519) >> shift


@dataclass
class Model:
    languages: list[str]
    three: np.ndarray
    four: np.ndarray
    candidates: np.ndarray
    """By script and language: 0 if the language is written in it, else a large penalty."""

    def word_scores(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Scores by word and language, and each word's start and end (bytes of the lower-case text)."""
        found, begins, ends, at = [], [], [], 0
        for piece in pieces(text.lower().encode("utf-8", "surrogatepass")):
            data = np.frombuffer(piece, np.uint8)
            start, end = word_bounds(data, _LETTER)
            if len(start):
                three, four = _grams(data)
                each = self.three[three] + self.four[four]
                total = np.add.reduceat(each, np.stack([start, end], 1).ravel()[:-1], axis=0)[::2]
                found.append(total + self.candidates[_word_scripts(data, start)])
                begins.append(start + at)
                ends.append(end + at)
            at += len(data)
        if not found:
            return np.zeros((0, len(self.languages)), np.float32), np.array([], np.int64), np.array([], np.int64)
        return np.concatenate(found), np.concatenate(begins), np.concatenate(ends)

    def label(self, texts: list[str | None]) -> list[tuple[str | None, float, list[dict]]]:
        """For each text its main language, that one's share of the letters, and its spans."""
        if not self.languages:
            return [(None if has_letter(t) else UNKNOWN, 0.0, []) for t in texts]
        scored = [self.word_scores(t or "") for t in texts]
        paths = viterbi([s[0] for s in scored], SWITCH_PENALTY)
        out = []
        for text, (_, begin, end), path in zip(texts, scored, paths, strict=True):
            if not has_letter(text):
                out.append((UNKNOWN, 0.0, []))
                continue
            if not len(path):
                out.append((self.languages[0], 1 / len(self.languages), []))
                continue
            letters = np.bincount(path, end - begin, len(self.languages))
            first = np.flatnonzero(np.diff(path, prepend=-1))
            last = np.append(first[1:], len(path)) - 1
            out.append((self.languages[int(letters.argmax())], float(letters.max() / letters.sum()), [
                {"lang": self.languages[path[i]], "first_word": int(i), "last_word": int(j)} for i, j in zip(first, last, strict=True)]))
        return out


def has_letter(text: str | None) -> bool:
    return bool(text) and (re.search("[A-Za-z]", text) is not None or any(c.isalpha() for c in text))


def viterbi(scores: list[np.ndarray], penalty: float) -> list[np.ndarray]:
    """The best label of every word of every text, when each change of label costs ``penalty``."""
    lengths = np.array([len(s) for s in scores])
    if not lengths.any():
        return [np.zeros(0, np.int64) for _ in scores]
    order = np.argsort(-lengths, kind="stable")
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    flat = np.concatenate(scores)
    # step by step through the words: the texts that are long enough come first
    longer = np.searchsorted(-lengths[order], -np.arange(lengths.max()), side="left")
    starts = offsets[:-1][order]
    switched = np.zeros(flat.shape, bool)
    best_before = np.zeros(len(flat), np.int8)
    total = np.zeros((len(scores), flat.shape[1]))
    for step, n in enumerate(longer):
        at = starts[:n] + step
        now = total[:n]
        top = now.argmax(1)
        changed = now[np.arange(n), top][:, None] - penalty
        switch = changed > now
        switched[at] = switch
        best_before[at] = top
        now = np.where(switch, changed, now) + flat[at]
        total[:n] = now - now.max(1, keepdims=True)
    label = total.argmax(1)
    path = np.zeros(len(flat), np.int64)
    for step in range(len(longer) - 1, -1, -1):
        n = longer[step]
        at, now = starts[:n] + step, label[:n]
        path[at] = now
        label[:n] = np.where(switched[at, now], best_before[at], now)
    return [path[a:b] for a, b in zip(offsets[:-1], offsets[1:], strict=True)]


def fit(texts: list[str], langs: list[str]) -> Model:
    languages = sorted(set(langs))
    size = 1 << TABLE_BITS
    three, four = (np.full((size, len(languages)), 0.1) for _ in range(2))
    scripts = np.zeros((len(SCRIPT_NAMES), len(languages)))
    for text, lang in zip(texts, langs, strict=True):
        own = languages.index(lang)
        for piece in pieces(text.lower().encode("utf-8", "surrogatepass")):
            data = np.frombuffer(piece, np.uint8)
            start, _ = word_bounds(data, _LETTER)
            if len(start):
                inside = _LETTER[data]
                for table, places in zip((three, four), _grams(data), strict=True):
                    table[:, own] += np.bincount(places[inside], minlength=size)
                scripts[:, own] += np.bincount(_word_scripts(data, start), minlength=len(SCRIPT_NAMES))
    if not languages:
        return Model(languages, three, four, scripts)
    tables = []
    for table in (three, four):
        log = np.log(table / table.sum(0))
        tables.append((log - log.mean(1, keepdims=True)).astype(np.float32) / 2)
    used = scripts > 0.01 * scripts.sum(0)
    candidates = np.where(used | ~used.any(1, keepdims=True), 0, -50.0).astype(np.float32)
    return Model(languages, *tables, candidates)


def train(docs: DataFrame, folds: int = 5, held_out: int = 0, per_language: int = PER_LANGUAGE) -> Model:
    """Fit a model on documents of known language outside the held-out part."""
    usable = docs.where(fold(F.col("doc_id"), folds) != held_out).select("doc_id", "lang")
    ids, totals = sampled_ids(usable, "lang", per_language)
    limit = 2 * per_language * max(len(totals), 1)  # the most ids there can be
    known = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id").where("text is not null")
    rows = {r["text"]: r["lang"] for r in known.select("text", "lang").limit(limit).toLocalIterator()}
    return fit(list(rows), list(rows.values()))


def with_language(docs: DataFrame, model: Model) -> DataFrame:
    """Add ``lang_pred``, its share of the letters (``lang_score``) and the ``lang_spans``.

    Null texts and texts without a letter are ``und`` with score 0.  If the model has
    seen no document of known language, all others are null.  Columns of the input named like the new ones are replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    new = ["lang_pred", "lang_score", "lang_spans"]
    kept = [c for c in docs.columns if c not in new]
    schema = docs.select(*kept).limit(0).withColumns({"lang_pred": F.lit(None).cast("string"), "lang_score": F.lit(0.0), "lang_spans": F.lit(None).cast(
        "array<struct<lang:string,first_word:long,last_word:long>>")}).schema
    spans = pa.list_(pa.struct([("lang", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole, part in ((b, part) for b in batches for part in text_groups(b["text"].to_pylist(), GROUP_CHARS)):
            batch = whole.slice(part.start, len(part))
            found = shared.value.label(batch["text"].to_pylist())
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in kept), *(pa.array(x, kind) for x, kind in zip(
                    zip(*found, strict=True), (pa.string(), pa.float64(), spans), strict=True))],
                names=[*kept, *new])

    return docs.select(*kept).mapInArrow(run, schema)


def label_documents(docs: DataFrame) -> DataFrame:
    """Main language of all documents by a model that has not seen a fifth of them (``held_out``)."""
    labelled = with_language(docs.select("doc_id", "text"), train(docs))
    return labelled.select("doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "lang_pred",
                           F.col("lang_score").alias("score"), F.col("lang_spans").alias("spans"))
