"""Document toxicity by multiple-instance learning.

Only whole documents are labelled, but a few sentences make one toxic.  Each
sentence gets a probability from its words and word beginnings; a document is
toxic unless all its sentences are clean (noisy-or).  Training against the
document labels through that formula tells which sentences are to blame, so
the model can also locate them.

The model is fitted on a bounded sample (``PER_LABEL`` documents of each
label) and then scores every sentence of every document."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiflow.llm.samples import fold, sampled_ids
from epiflow.llm.words import ByteHasher, mix, pieces, word_bounds

PER_LABEL = 3000
PREFIXES = (4, 5, 6, 7)
LEAST_DOCUMENTS = 4
SLOT_BITS = 20
THRESHOLD = 0.7
SCORE_SCHEMA = "score double, sentences array<struct<start:long,end:long,score:double>>"

_LETTER = np.zeros(256, bool)
_LETTER[[*range(ord("a"), ord("z") + 1), *range(128, 256)]] = True
_STOP = np.zeros(256, bool)
_STOP[[ord(c) for c in ".!?"]] = True
_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True


def lowered(text: str) -> str:
    """Lower case with every character kept in its place."""
    low = text.lower()
    return low if len(low) == len(text) else "".join(c.lower() if len(c.lower()) == 1 else c for c in text)


def sentence_features(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature hashes of all words, the sentence each belongs to, and the
    character at which every sentence starts (with the text's end at last).

    A sentence ends with a line or with . ! ? before white space."""
    features, owners, starts, chars, sentences = [], [], [], 0, 0
    for piece in pieces(lowered(text or "").encode("utf-8", "surrogatepass")):
        data = np.frombuffer(piece, np.uint8)
        after = np.append(_BLANK[data[1:]], True)
        cuts = np.flatnonzero((_STOP[data] & after) | (data == 10)) + 1
        begin, end = word_bounds(data, _LETTER)
        hasher, owner = ByteHasher(data), np.searchsorted(cuts, begin, side="right") + sentences
        features.append(hasher.ranges(begin, end))
        owners.append(owner)
        for n in PREFIXES:
            longer = end - begin > n
            features.append(mix(hasher.ranges(begin[longer], begin[longer] + n) + np.uint64(n)))
            owners.append(owner[longer])
        place = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        starts.append(chars + place[np.concatenate([[0], cuts])])
        chars += int(place[-1])
        sentences += len(cuts) + 1
    return np.concatenate(features), np.concatenate(owners), np.append(np.concatenate(starts), chars)


@dataclass
class Model:
    """Weights of the chosen features, in a table addressed by the features' upper bits."""

    keys: np.ndarray
    weights: np.ndarray
    bias: float

    def __post_init__(self):
        order = np.argsort(np.abs(self.weights), kind="stable")
        self.table = np.zeros(1 << SLOT_BITS, np.int32)
        self.table[(self.keys[order] >> np.uint64(64 - SLOT_BITS)).astype(np.int64)] = order

    def sentence_scores(self, features: np.ndarray, owners: np.ndarray, sentences: int) -> np.ndarray:
        if not len(self.keys):
            return sigmoid(np.full(sentences, self.bias))
        at = self.table[(features >> np.uint64(64 - SLOT_BITS)).astype(np.int64)]
        known = self.keys[at] == features
        return sigmoid(self.bias + np.bincount(owners[known], self.weights[at[known]], sentences))

    def score(self, text: str | None) -> tuple[float, list[dict]]:
        """The document's probability, and its sentences that are more likely toxic than not."""
        features, owners, starts = sentence_features(text)
        each = self.sentence_scores(features, owners, len(starts) - 1)
        blamed = np.flatnonzero(each >= 0.5)
        return float(-np.expm1(np.log1p(-each).sum())), [
            {"start": int(starts[i]), "end": int(starts[i + 1]), "score": float(each[i])} for i in blamed]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def chosen_features(texts: list[str], labels: np.ndarray) -> np.ndarray:
    """Features that stand in several toxic documents and clearly more often there than in clean ones."""
    seen = [np.concatenate([np.unique(sentence_features(t)[0]) for t, y in zip(texts, labels, strict=True) if y == kind] or [np.array([], np.uint64)])
            for kind in (1, 0)]
    toxic, in_toxic = np.unique(seen[0], return_counts=True)
    toxic, in_toxic = toxic[in_toxic >= LEAST_DOCUMENTS], in_toxic[in_toxic >= LEAST_DOCUMENTS]
    clean = np.sort(seen[1])
    in_clean = np.searchsorted(clean, toxic, side="right") - np.searchsorted(clean, toxic, side="left")
    odds = np.log((in_toxic + 0.5) / (labels.sum() + 1)) - np.log((in_clean + 0.5) / (len(labels) - labels.sum() + 1))
    return toxic[odds > 1.0]


def fit(texts: list[str], labels: list[int], clean_weight: float = 1.0, rounds: int = 400) -> Model:
    """Fit sentence weights to document labels through the noisy-or."""
    y = np.array(labels, float)
    if not y.any():
        return Model(np.array([], np.uint64), np.array([]), -12.0)
    keys = chosen_features(texts, y)
    column, row, sentence_of, sentences = [], [], [], 0
    for i, text in enumerate(texts):
        features, owners, starts = sentence_features(text)  # made anew: all at once would fill the driver
        at = np.minimum(np.searchsorted(keys, features), max(len(keys) - 1, 0))
        known = keys[at] == features if len(keys) else np.zeros(len(features), bool)
        pair = np.unique(np.stack([owners[known] + sentences, at[known]]), axis=1)
        row.append(pair[0])
        column.append(pair[1])
        sentence_of.append(np.full(len(starts) - 1, i))
        sentences += len(starts) - 1
    row, column, document = map(np.concatenate, (row, column, sentence_of))
    importance = np.where(y == 1, 1.0, clean_weight)
    weights = np.append(np.full(len(keys), 1.0), -7.0)  # the last one is the bias
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, rounds + 1):
        p = sigmoid(weights[-1] + np.bincount(row, weights[column], sentences))
        clean = np.exp(np.bincount(document, np.log1p(-np.minimum(p, 1 - 1e-9)), len(y)))
        blame = np.where(y == 1, -clean / np.maximum(1 - clean, 1e-9), 1.0) * importance
        slope = p * blame[document] / len(y)
        gradient = np.append(np.bincount(column, slope[row], len(keys)) + 1e-5 * weights[:-1], slope.sum())
        mean = 0.9 * mean + 0.1 * gradient
        spread = 0.99 * spread + 0.01 * gradient ** 2
        weights -= 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
    return Model(keys, weights[:-1], float(weights[-1]))


def train(docs: DataFrame, labels: DataFrame, folds: int = 3, held_out: int = 1, per_label: int = PER_LABEL) -> Model:
    """Fit a model on labelled documents outside the held-out part."""
    usable = labels.where(fold(F.col("doc_id"), folds) != held_out)
    ids, totals = sampled_ids(usable.select("doc_id", "toxic"), "toxic", per_label)
    texts = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id").where("text is not null")  # at most 4 x per_label ids
    rows = {r["text"]: int(r["toxic"]) for r in texts.select("text", "toxic").limit(4 * per_label).toLocalIterator()}
    made = sum(rows.values())
    share = (totals.get(0, 1) / max(len(rows) - made, 1)) / (totals.get(1, 1) / max(made, 1))
    return fit(list(rows), list(rows.values()), clean_weight=max(share, 1.0))


def with_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """Add ``score`` and the offending ``sentences`` (character spans) to documents.

    Null and empty texts get the score of an empty sentence, near 0.  Columns
    of the input named like the new ones are replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in docs.columns if c not in ("score", "sentences")]
    schema = docs.select(*kept).limit(0).withColumns(
        {"score": F.lit(0.0), "sentences": F.lit(None).cast("array<struct<start:long,end:long,score:double>>")}).schema
    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.score(t.as_py()) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in kept), pa.array([f[0] for f in found], pa.float64()), pa.array([f[1] for f in found], spans)],
                names=[*kept, "score", "sentences"])

    return docs.select(*kept).mapInArrow(run, schema)


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Toxicity of all documents by a model that has not seen a third of them (``held_out``)."""
    scored = with_toxicity(docs.select("doc_id", "text"), train(docs, labels))
    return scored.select("doc_id", (fold(F.col("doc_id"), 3) == 1).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "sentences")
