"""Repeated strings against a table of all strings of the same length."""

import hashlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from stockflow.llm.repeats import remove_repeats, repeated_passages, repeated_starts


def plain(texts, length=200):
    """Bytes before, bytes removed, runs removed and what is left, for each text."""
    seen = Counter()
    for t in texts:
        seen.update(hash(t[i:i + length]) for i in range(len(t) - length + 1))
    for t in texts:
        gone = np.zeros(len(t) + 1, np.int64)
        for i in range(len(t) - length + 1):
            if seen[hash(t[i:i + length])] > 1:
                gone[i] += 1
                gone[i + length] -= 1
        gone = np.cumsum(gone[:-1]) > 0
        yield len(t), int(gone.sum()), int((np.diff(gone, prepend=False) & gone).sum()), bytes(np.frombuffer(t, np.uint8)[~gone])


@given(st.lists(st.text("ab", min_size=1, max_size=12).map(str.encode), min_size=1, max_size=6), st.integers(1, 6))
def test_interval_expansion(texts, length):
    seen = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    expect = [[i for i in range(len(t) - length + 1) if seen[t[i:i + length]] > 1] for t in texts]
    assert [s.tolist() for s in repeated_starts(texts, length)] == expect


def test_whole_table(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text").collect()
    expect = {r.doc_id: (n, gone, spans, hashlib.sha256(left).hexdigest()) for r, (n, gone, spans, left) in zip(docs, plain([(r.text or "").encode() for r in docs]))}
    got = {r.doc_id: tuple(r)[1:] for r in repeated_passages(spark, sf01).collect()}
    assert got == expect and sum(e[1] for e in expect.values())


@pytest.mark.parametrize("group", [2000, 3])
def test_odd_rows(spark, monkeypatch, group):
    monkeypatch.setattr("stockflow.llm.repeats.GROUP", group)
    monkeypatch.setattr("stockflow.llm.repeats.SENT_BYTES", 0 if group == 3 else 1 << 25)
    rng = np.random.default_rng(5)
    word = lambda n: "".join(rng.choice(list("abcdefgh é"), n))
    passage, exact = word(450), word(199)
    texts = [None, "", "short", "short", exact, exact, exact + "x", "a" * 500, "xy" * 150, word(300), "é" * 30_000]
    texts += [word(int(rng.integers(0, 90))) + passage[: int(rng.integers(190, 450))] + word(60) for _ in range(40)] + [word(250)] * 3
    docs = spark.createDataFrame([(i if i else None, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, kept string")
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeats(docs).collect()}
    assert got == {i if i else None: e for i, e in enumerate(plain([(t or "").encode() for t in texts]))}
    assert remove_repeats(docs.limit(0)).count() == 0
