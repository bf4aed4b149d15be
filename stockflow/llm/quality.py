"""Document quality: logistic regression over hashed word n-grams.

Texts are split into words and runs of symbols. Single tokens and pairs of
neighbours are hashed into a fixed table of weights; a word that repeats the
last or the last but one token counts as a repeat mark, whatever the word. A document's score is
the logistic function of a sparse dot product with its n-gram frequencies.
Weights are learned with follow-the-regularised-leader updates (McMahan et al.,
2013) from labelled documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockflow.llm.columns import add_from_text, text_slices
from stockflow.llm.shipping import ready
from stockflow.llm.tokens import byte_values, mix, run_hashes, word_runs

BITS = 18
# Labelled documents used for training at most; the lowest id hashes are taken.
TRAINING_DOCUMENTS = 8_000
VALUES = byte_values()
REPEAT = np.uint64(0x5BD1E995)


def _classes() -> np.ndarray:
    """0: white space and control bytes, 1: letters and digits (all beyond ASCII), 2: symbols."""
    kinds = np.full(256, 2, np.uint8)
    kinds[:33] = 0
    kinds[127] = 0
    kinds[128:] = 1
    for low, high in ((48, 58), (65, 91), (97, 123)):
        kinds[low:high] = 1
    return kinds


CLASSES = _classes()


def features(data: np.ndarray, offsets: np.ndarray, bits: int = BITS) -> tuple[np.ndarray, np.ndarray]:
    """Table places of all n-grams of the texts, and where each text's places begin.

    A text of n tokens has 2n places: its tokens, and each with the one before
    it (the first with a start mark). Texts without tokens have none.
    """
    starts, ends, first = word_runs(data, offsets, CLASSES)
    words = run_hashes(data, starts, ends, VALUES)
    before = np.zeros_like(words)
    before[1:] = words[:-1]
    before[first[:-1][first[:-1] < len(words)]] = 0
    again = words == before
    again[2:] |= (words[2:] == words[:-2]) & (CLASSES[data[starts[2:]]] == 1)
    single = np.where(again, REPEAT, words)
    places = np.empty(2 * len(words), np.uint64)
    places[0::2] = single
    places[1::2] = mix(before * np.uint64(3) + single) ^ np.uint64(1)
    places[1::2][again] = REPEAT + np.uint64(2)
    return (mix(places) >> np.uint64(64 - bits)).astype(np.int32), 2 * first


class Leader:
    """Follow-the-regularised-leader weights for sparse inputs.

    ``rate`` and ``smooth`` set the per-weight learning rate; ``l1`` and ``l2``
    the penalties. Updates take a few documents at a time.
    """

    def __init__(self, size: int, rate: float = 0.5, smooth: float = 1.0, l1: float = 0.02, l2: float = 0.1):
        self.z, self.n = np.zeros(size + 1), np.zeros(size + 1)
        self.rate, self.smooth, self.l1, self.l2 = rate, smooth, l1, l2

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        w = -(z - np.sign(z) * self.l1) / ((self.smooth + np.sqrt(n)) / self.rate + self.l2)
        return np.where(np.abs(z) <= self.l1, 0.0, w)

    def learn(self, places: np.ndarray, counts: np.ndarray, labels: np.ndarray) -> None:
        """One update from documents whose places follow each other, ``counts[i]`` each."""
        bias = len(self.z) - 1
        rows = np.repeat(np.arange(len(counts)), counts)
        share = (SCALE / np.maximum(counts, 1))[rows]
        known, where = np.unique(places, return_inverse=True)
        w = self.weights(known)
        total = np.bincount(rows, w[where] * share, len(counts)) + self.weights(np.array([bias]))[0]
        miss = 1 / (1 + np.exp(-total)) - labels
        step = np.bincount(where, miss[rows] * share, len(known))
        self._add(known, w, step)
        self._add(np.array([bias]), self.weights(np.array([bias])), np.array([miss.sum()]))

    def _add(self, at: np.ndarray, w: np.ndarray, g: np.ndarray) -> None:
        grown = self.n[at] + g * g
        self.z[at] += g - (np.sqrt(grown) - np.sqrt(self.n[at])) / self.rate * w
        self.n[at] = grown


# n-gram frequencies of a document sum to this.
SCALE = 20.0


def fit(places: list[np.ndarray], labels: np.ndarray, bits: int = BITS, passes: int = 3, group: int = 16) -> np.ndarray:
    """Learn the weight table (the last entry is the bias) from one array of places per document."""
    leader = Leader(1 << bits)
    order = np.random.default_rng(1)
    for _ in range(passes):
        turn = order.permutation(len(places))
        for at in range(0, len(turn), group):
            chosen = turn[at : at + group]
            counts = np.array([len(places[i]) for i in chosen])
            leader.learn(np.concatenate([places[i] for i in chosen]), counts, labels[chosen])
    return leader.weights()


def scores(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Probability of the label 1 for every text; an empty text has that of the bias alone."""
    out = np.full(len(texts), weights[-1])
    bits = len(weights).bit_length() - 1
    for row, data, offsets in text_slices(texts):
        places, first = features(data, offsets, bits)
        sums = np.concatenate([[0.0], np.cumsum(weights[places])])
        counts = np.diff(first)
        out[row : row + len(counts)] += SCALE * (sums[first[1:]] - sums[first[:-1]]) / np.maximum(counts, 1)
    return 1 / (1 + np.exp(-np.clip(out, -30, 30)))


def train(docs: DataFrame, labels: DataFrame, usable: Column | None = None, limit: int = TRAINING_DOCUMENTS) -> np.ndarray:
    """Learn weights from ``docs`` (doc_id, text) and ``labels`` (doc_id, quality 0 or 1).

    At most ``limit`` labelled documents are used, chosen by a hash of their id.
    ``usable`` is a condition on doc_id that training rows must meet. Labels of
    other values are ignored. Without usable labels every score is 0.5.
    """
    ready(docs.sparkSession)
    wanted = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
    if usable is not None:
        wanted = wanted.where(usable)
    chosen = wanted.groupBy("doc_id").agg(F.max("quality").alias("__label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "__label")

    def make():
        def compute(texts: pa.Array) -> list[pa.Array]:
            found = []
            for _, data, offsets in text_slices(texts):
                places, first = features(data, offsets)
                found += [places[a:b].tobytes() for a, b in zip(first[:-1], first[1:])]
            return [pa.array(found, pa.binary())]

        return compute

    held = add_from_text(rows, "text", make, [T.StructField("__places", T.BinaryType())]).select("__label", "__places").toArrow()
    if not held.num_rows:
        return np.zeros((1 << BITS) + 1)
    return fit([np.frombuffer(x.as_py(), np.int32) for x in held["__places"]], held["__label"].to_numpy().astype(float))


def add_scores(docs: DataFrame, weights: np.ndarray, out: str = "score") -> DataFrame:
    """Add the quality score of every whole text in ``docs`` as column ``out``."""
    ready(docs.sparkSession)
    sent = docs.sparkSession.sparkContext.broadcast(weights)

    def make():
        return lambda texts: [pa.array(scores(texts, sent.value))]

    return add_from_text(docs, "text", make, [T.StructField(out, T.DoubleType())])


def held_out(doc_id: Column) -> Column:
    """A third of the ids, kept from training so that accuracy can be measured on them."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all ``documents``; labels of the held-out third are not learned from."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    weights = train(docs, spark.read.parquet(f"{folder}/labels.parquet"), ~held_out(F.col("doc_id")))
    scored = add_scores(docs.select("doc_id", "text"), weights)
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
