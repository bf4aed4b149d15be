"""Pseudo-likelihood: natural order must beat shuffled words on unseen documents."""

import random

import numpy as np
import pyarrow as pa

from stockflow.llm.columns import text_slices
from stockflow.llm.likelihood import CLASS_COUNT, Network, Vocabulary, add_likelihood, contexts, count_words, document_likelihoods, learn_all, train, word_places

# Made-up sentences with a fixed word order.
NOUNS, VERBS = ["cat", "dog", "bird", "fish"], ["sees", "hears", "likes"]


def sentences(seed, n=40):
    rng = random.Random(seed)
    return " ".join(f"the {rng.choice(NOUNS)} {rng.choice(VERBS)} a {rng.choice(NOUNS)} ." for _ in range(n))


def test_unseen_text_scores_above_its_shuffled_words(spark):
    docs = spark.createDataFrame([(i, sentences(i)) for i in range(2000)], "doc_id long, text string")
    vocabulary = Vocabulary(count_words(docs))
    network = train(docs, vocabulary)
    pairs = []
    for i in range(5000, 5040):
        words = sentences(i).split()
        mixed = random.Random(i).sample(words, len(words))
        pairs += [(i, "real", " ".join(words)), (i, "mixed", " ".join(mixed))]
    got = {(r.doc_id, r.kind): r.log_likelihood for r in add_likelihood(spark.createDataFrame(pairs, "doc_id long, kind string, text string"), vocabulary, network).collect()}
    assert all(got[i, "real"] > got[i, "mixed"] for i in range(5000, 5040))


def test_sum_equals_one_word_at_a_time(spark):
    text = "One two, two three. Trois!"
    docs = spark.createDataFrame([(1, text), (2, None), (3, ""), (None, "x " * 300_000), (1, text)], "n_tokens long, text string")
    vocabulary, network = Vocabulary(count_words(docs)), Network()
    rows = add_likelihood(docs, vocabulary, network).collect()
    _, data, offsets = next(text_slices(pa.array([text])))
    own, around = contexts(*word_places(data, offsets), vocabulary)
    total = 0.0
    for i, (c, near) in enumerate(zip(own, around)):
        hidden = np.tanh(sum(network.embed[side * CLASS_COUNT + n].astype(float) for side, n in enumerate(near)))
        raised = hidden @ network.out + network.bias
        total += raised[c] - np.log(np.exp(raised).sum()) + vocabulary.share[word_places(data, offsets)[0][i]]
    assert [r.n_tokens for r in rows] == [8, 0, 0, 300_000, 8]
    assert abs(rows[0].log_likelihood - total) < 1e-3 and rows[1].log_likelihood == rows[2].log_likelihood == 0
    assert train(docs.limit(0), Vocabulary(count_words(docs.limit(0)))).parameters.any()


def test_every_word_is_a_target_in_each_round():
    class Recorder:
        def learn(self, own, around):
            seen.extend(zip(own.tolist(), around[:, 0].tolist()))

    for turn in range(2):
        seen = []
        learn_all(Recorder(), np.arange(5000), np.arange(5000)[:, None] + 1, turn)
        assert sorted(seen) == [(i, i + 1) for i in range(5000)]


def test_every_document_is_scored(spark, sf01):
    rows = document_likelihoods(spark, sf01)
    assert rows.count() == spark.read.parquet(f"{sf01}/documents.parquet").count() and rows.where("log_likelihood > 0").count() == 0
