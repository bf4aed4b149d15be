"""Scoring documents by how well each word is predicted from both sides.

A small network sees the two words before and the two after a masked place and
predicts the class of the word there. Frequent words are classes of their own;
rarer ones share classes, inside which a word has its share of all occurrences
in the corpus. The sum of the conditional log-probabilities of all words is the
pseudo-log-likelihood of a document (Salazar et al., 2020).

Word counts and training cover the whole corpus. In each training round every
task improves its own copy of the network on every place of its documents, and
the copies are averaged, weighted by the places they saw.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockflow.llm.columns import add_from_text, text_slices
from stockflow.llm.quality import CLASSES
from stockflow.llm.shipping import ready
from stockflow.llm.tokens import byte_values, run_hashes, word_runs

# Words are counted by hash in a table of 2 ** BITS places.
BITS = 18
CLASS_COUNT = 256
# Classes that hold one frequent word each; the last class stands for "outside the text".
OWN = 191
SIDES = (-2, -1, 1, 2)
WIDTH = 24
ROUNDS = 2
BATCH = 2048
RATE = 0.5
HIGHEST = 40
ONES = np.ones(CLASS_COUNT, np.float32)
VALUES = byte_values(seed=11)


def word_places(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The count-table place of every word and symbol run, and each text's first."""
    starts, ends, first = word_runs(data, offsets, CLASSES)
    return (run_hashes(data, starts, ends, VALUES) >> np.uint64(64 - BITS)).astype(np.int32), first


class Vocabulary:
    """The class of each count-table place, and the log of its share in the class."""

    def __init__(self, counts: np.ndarray):
        order = np.argsort(-counts, kind="stable")
        self.classes = (OWN + np.arange(len(counts)) % (CLASS_COUNT - 1 - OWN)).astype(np.int16)
        self.classes[order[:OWN]] = np.arange(OWN)
        smoothed = counts + 1.0
        self.share = np.log(smoothed / np.bincount(self.classes, smoothed, CLASS_COUNT)[self.classes]).astype(np.float32)


def contexts(places: np.ndarray, first: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Classes of all words, and of their neighbours (one row per word); texts don't see each other."""
    n, reach = len(places), max(SIDES)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    padded = np.full(n + 2 * reach + reach * (len(first) - 1), CLASS_COUNT - 1, np.int16)
    at = np.arange(n) + reach * (text + 1)
    padded[at] = own = vocabulary.classes[places]
    return own, np.stack([padded[at + side] for side in SIDES], axis=1)


class Network:
    """Neighbour embeddings by side, summed and squashed, then one layer to class scores."""

    def __init__(self, parameters: np.ndarray | None = None):
        inputs, outputs = len(SIDES) * CLASS_COUNT * WIDTH, WIDTH * CLASS_COUNT
        if parameters is None:
            parameters = np.zeros(inputs + outputs + CLASS_COUNT, np.float32)
            parameters[: inputs + outputs] = np.random.default_rng(4).standard_normal(inputs + outputs) * 0.1
        self.parameters = np.array(parameters, np.float32)
        self.embed = self.parameters[:inputs].reshape(len(SIDES) * CLASS_COUNT, WIDTH)
        self.out = self.parameters[inputs : inputs + outputs].reshape(WIDTH, CLASS_COUNT)
        self.bias = self.parameters[inputs + outputs :]

    def forward(self, near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The hidden layer, and each class's chance times some factor per row; ``near`` has one row per side."""
        hidden = self.embed[near[0]]
        for side in range(1, len(SIDES)):
            hidden += self.embed[near[side] + side * CLASS_COUNT]
        np.tanh(hidden, out=hidden)
        # No score is above this, as hidden values lie between -1 and 1. Unless it is large, it stands in for each row's own maximum.
        highest = (np.abs(self.out).sum(axis=0) + self.bias).max()
        raised = hidden @ self.out
        raised += self.bias - highest
        if highest > HIGHEST:
            raised -= raised.max(axis=1, keepdims=True)
        return hidden, np.exp(raised, out=raised)

    def log_probability(self, own: np.ndarray, around: np.ndarray) -> np.ndarray:
        """Of every word's class, given its neighbours."""
        out = np.empty(len(own), np.float32)
        for at in range(0, len(own), BATCH):
            _, raised = self.forward(around[at : at + BATCH].T.astype(np.intp))
            chosen = raised[np.arange(len(raised)), own[at : at + BATCH]]
            out[at : at + BATCH] = np.log(np.maximum(chosen, np.finfo(np.float32).tiny)) - np.log(raised @ ONES)
        return out

    def learn(self, own: np.ndarray, around: np.ndarray) -> None:
        """Gradient steps on the cross-entropy of the masked words, ``BATCH`` at a time."""
        for at in range(0, len(own), BATCH):
            chosen, near = own[at : at + BATCH], around[at : at + BATCH].T.astype(np.intp)
            step = np.float32(RATE / len(chosen))
            hidden, raised = self.forward(near)
            raised *= (step / (raised @ ONES))[:, None]
            raised[np.arange(len(chosen)), chosen] -= step
            back = (raised @ self.out.T) * (1 - hidden * hidden)
            self.out -= hidden.T @ raised
            self.bias -= raised.sum(axis=0)
            # Changes are summed per class first; that is faster than subtracting them row by row.
            columns = back.T.astype(float)
            for side in range(len(SIDES)):
                change = [np.bincount(near[side], column, CLASS_COUNT) for column in columns]
                self.embed[side * CLASS_COUNT : (side + 1) * CLASS_COUNT] -= np.stack(change, axis=1)


def learn_all(network: Network, own: np.ndarray, around: np.ndarray, turn: int) -> None:
    """Train on every word, in random order, each masked while its neighbours are seen."""
    order = np.random.default_rng([turn, len(own)]).permutation(len(own))
    network.learn(own[order], around[order])


def count_words(docs: DataFrame) -> np.ndarray:
    """How often each place of the count table occurs in all of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << BITS, np.int64)
        for batch in batches:
            for _, data, offsets in text_slices(batch.column(0).fill_null("")):
                counts += np.bincount(word_places(data, offsets)[0], minlength=1 << BITS)
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["place", "n"])

    found = docs.select("text").mapInArrow(run, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << BITS, np.int64)
    counts[found["place"].to_numpy()] = found["n"].to_numpy()
    return counts


def _average(frame: pd.DataFrame) -> pd.DataFrame:
    weight = frame["weight"].sum()
    total = sum(np.frombuffer(p, np.float32) * (w / weight) for p, w in zip(frame["parameters"], frame["weight"]))
    return pd.DataFrame({"task": [frame["task"].min() // 64], "weight": [weight], "parameters": [total.astype(np.float32).tobytes()]})


def train(docs: DataFrame, vocabulary: Vocabulary, rounds: int = ROUNDS) -> Network:
    """Train the network on all words of all documents."""
    context = docs.sparkSession.sparkContext
    network = Network()
    for turn in range(rounds):
        sent = context.broadcast((vocabulary, network.parameters))

        def run(batches: Iterator[pa.RecordBatch], sent=sent, turn=turn) -> Iterator[pa.RecordBatch]:
            from pyspark import TaskContext

            vocabulary, parameters = sent.value
            local, seen = Network(parameters), 0
            for batch in batches:
                for _, data, offsets in text_slices(batch.column(0).fill_null("")):
                    own, around = contexts(*word_places(data, offsets), vocabulary)
                    learn_all(local, own, around, turn)
                    seen += len(own)
            if seen:
                task = TaskContext.get().partitionId()
                yield pa.RecordBatch.from_arrays([pa.array([task]), pa.array([float(seen)]), pa.array([local.parameters.tobytes()])], ["task", "weight", "parameters"])

        kinds = "task long, weight double, parameters binary"
        copies = docs.select("text").mapInArrow(run, kinds)
        # Copies are averaged 64 at a time, so no task or driver holds more of them.
        tasks = docs.rdd.getNumPartitions()
        while tasks > 1:
            copies = copies.groupBy(F.floor(F.col("task") / 64)).applyInPandas(_average, kinds)
            tasks = -(-tasks // 64)
        for row in copies.collect():
            network = Network(np.frombuffer(row.parameters, np.float32))
    return network


def add_likelihood(docs: DataFrame, vocabulary: Vocabulary, network: Network, prefix: str = "") -> DataFrame:
    """Add n_tokens and log_likelihood, the sum over all words of every whole text (0 for an empty one)."""
    ready(docs.sparkSession)
    sent = docs.sparkSession.sparkContext.broadcast((vocabulary, network.parameters))

    def make():
        vocabulary, parameters = sent.value
        network = Network(parameters)

        def compute(texts: pa.Array) -> list[pa.Array]:
            counts, sums = [], []
            for _, data, offsets in text_slices(texts):
                places, first = word_places(data, offsets)
                own, around = contexts(places, first, vocabulary)
                each = np.concatenate([[0.0], np.cumsum(network.log_probability(own, around) + vocabulary.share[places], dtype=np.float64)])
                counts.append(np.diff(first))
                sums.append(each[first[1:]] - each[first[:-1]])
            return [pa.array(np.concatenate(counts)), pa.array(np.concatenate(sums))]

        return compute

    fields = [T.StructField(f"{prefix}n_tokens", T.LongType()), T.StructField(f"{prefix}log_likelihood", T.DoubleType())]
    return add_from_text(docs, "text", make, fields)


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Pseudo-log-likelihood of every row of ``documents`` under a network trained on all of them."""
    ready(spark)
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    vocabulary = Vocabulary(count_words(docs))
    scored = add_likelihood(docs, vocabulary, train(docs, vocabulary))
    return scored.select("doc_id", "n_tokens", "log_likelihood", F.when(F.col("n_tokens") > 0, F.col("log_likelihood") / F.col("n_tokens")).alias("mean_log_likelihood"))
