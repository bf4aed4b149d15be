"""Runs of repeated words against a comparison at every distance."""

import random

from stockflow.llm.periods import SHORTEST, collapse_runs


def plain_runs(words):
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        for i in range(period, len(words) + 1):
            if i == len(words) or words[i] != words[i - period]:
                if i - start >= max(SHORTEST, 3 * period):
                    found.setdefault((start, i - start), period)
                start = i - period + 1
    return sorted((start, period, length) for (start, length), period in found.items())


def check(row):
    words = [w for w in (row.text or "").translate(str.maketrans("\t\n\x0b\x0c\r", " " * 5)).split(" ") if w]
    runs = plain_runs(words)
    assert [(r.start, r.period, r.length) for r in row.runs] == runs, (row.text or "")[:300]
    dropped = {i for start, period, length in runs for i in range(start + period, start + length)}
    assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
    return len(runs)


def made_text(deal):
    """Pieces of few different words, some of them repeated, some built from repeats themselves."""
    out = []
    for _ in range(deal.randrange(1, 6)):
        piece = [deal.choice("ab") if deal.random() < 0.7 else deal.choice("cdefgh") for _ in range(deal.randrange(1, 60))]
        if deal.random() < 0.4:
            piece = piece[:3] * deal.randrange(1, 20) + piece[:5]
        times = deal.choice([1, 1, 2, 3, 3, 4, 9])
        piece = piece * times + piece[: deal.randrange(len(piece))]
        out += piece
    return deal.choice([" ", "\n", "  \t"]).join(out)


def test_all_runs(spark):
    deal = random.Random(11)
    texts = [made_text(deal) for _ in range(1500)]
    texts += [None, "", " \n ", "a", "a " * 23, "a " * 24, "é ß " * 30, ("x " * 400 + "y ") * 5, "a b " * 12 + "a b"]
    texts += [" ".join(str(i % p) for i in range(3 * p)) for p in range(1, 140)] + [" ".join(str(i % p) for i in range(3 * p - 1)) for p in range(8, 140)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    assert sum(check(row) for row in collapse_runs(docs).collect()) > 1000
    assert collapse_runs(docs.limit(0)).count() == 0
    assert collapse_runs(docs).columns == ["doc_id", "text", "runs", "collapsed"]


def test_long_text(spark):
    words = [str(i * i % 99_991) for i in range(60_000)]
    docs = spark.createDataFrame([(1, " ".join(words * 3)), (2, " ".join(["no"] * 300_000))], "doc_id long, text string")
    got = {r.doc_id: r for r in collapse_runs(docs).collect()}
    assert [tuple(r) for r in got[1].runs][-1][1:] == (180_000, 60_000)
    assert [tuple(r) for r in got[2].runs] == [(0, 300_000, 1)] and got[2].collapsed == "no"
