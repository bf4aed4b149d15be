"""Secrets in texts. All credentials here are made up for the tests."""

import base64
import hashlib
import random
import re

import numpy as np

from stockflow.llm.credentials import HIGHEST, KINDS, find_secrets, scores, secret_places


def plain_spans(text):
    rules = {
        "assign": (r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 8),
        "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16),
        "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 32),
    }
    return sorted((m.start(), KINDS.index(k), m.end()) for k, (p, right) in rules.items() for m in re.finditer(p, text or "") if right(m))


def test_whole_table(spark, data_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet").collect()}
    rows = secret_places(spark, f"{data_dir}/sf0.1").collect()
    assert len(rows) == len(texts)
    added = 0
    for row in rows:
        spans = plain_spans(texts[row.doc_id])
        joined = ",".join(f"{KINDS[rank]}:{a}:{b}" for a, rank, b in spans)
        assert row.base_sha256 == hashlib.sha256(joined.encode()).hexdigest()
        assert [row[f"n_{k}"] for k in KINDS[:3]] == [sum(s[1] == i for s in spans) for i in range(3)]
        assert set(filter(None, joined.split(","))) <= set(row.spans.split(","))
        added += row.spans.count("random")
    assert added <= 5


def test_random_strings_are_told_from_words(spark):
    deal = random.Random(2)
    words = "the quick brown fox jumps over a lazy dog while seven wizards of internationalisation box with counterrevolutionaries".split()
    prose = lambda n: " ".join(deal.choice(words) for _ in range(n))
    made = lambda n: base64.b64encode(deal.randbytes(n)).decode().rstrip("=")
    texts = [f"é {prose(300)} {made(30)} {prose(50)} {'/usr/local/share/applications/settings-backup'} {'9' * 40}" for _ in range(400)]
    found = find_secrets(spark.createDataFrame(list(enumerate(texts)), "i long, text string")).collect()
    right = wrong = 0
    for row in found:
        for s in row.secrets:
            value = row.text[s.start : s.end]
            if s.kind == "random":
                right += len(value) == 40
                wrong += len(value) != 40 or value.isdigit()
    assert right >= 380 and wrong <= 4


def test_scores():
    deal = np.random.default_rng(1)
    hexes = np.frombuffer(b"0123456789abcdef", np.uint8)[deal.integers(0, 16, 64 * 2000)]
    value = scores(hexes, np.full(2000, 64))
    assert np.mean(value > HIGHEST) < 0.02
    ordered = np.frombuffer(b"0123456789abcdef" * 4 + b"0f" * 32 + b"1" * 64, np.uint8)
    value = scores(ordered, np.full(3, 64))
    assert (value[:2] > HIGHEST).all() and value[2] == np.inf


def test_odd_rows(spark, tmp_path):
    texts = [
        None, "", "é token: 'abcdefgh' PassWord =short, api_key=\"A.b-c=d/e+f\" toKen:x", "AKIA" + "B7" * 6 + " AKIA123", "0123456789abcdef" * 2 + "g",
        "token" + " " * 50_000 + "x", "secret=" * 5000, "f" * 100_000, "toKen=12345678", "password = tokens=abcdefgh",
    ]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(4, texts[4], "x"), (None, texts[4], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, secrets string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = secret_places(spark, str(tmp_path)).collect()
    assert len(got) == len(rows)
    for row in got:
        spans = plain_spans(texts[4 if row.doc_id is None else row.doc_id])
        assert row.spans == ",".join(f"{KINDS[rank]}:{a}:{b}" for a, rank, b in spans)
    assert find_secrets(docs.limit(0)).count() == 0 and find_secrets(docs).columns == docs.columns
