"""Benchmark matches against a plain search over word lists."""

import hashlib
import re

import pytest

from stockflow.llm.contamination import benchmark_hits, decontaminate, find_matches

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(doc, items, window=10):
    """Number of words, of hit words, and the items that occur."""
    w, hit, found = words(doc), set(), set()
    text = " " + " ".join(w) + " "
    for item_id, item in items:
        q = words(item)
        n = min(window, len(q))
        for j in range(len(q) - n + 1 if n else 0):
            if f" {' '.join(q[j:j + n])} " not in text:
                continue
            for i in range(len(w) - n + 1):
                if w[i:i + n] == q[j:j + n]:
                    hit.update(range(i, i + n))
                    found.add(item_id)
    return len(w), len(hit), found


def test_whole_tables_equal_plain_search(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text").collect()
    items = [tuple(r) for r in spark.read.parquet(f"{sf01}/benchmark.parquet").select("item_id", "text").collect()]
    got = {r.doc_id: r for r in benchmark_hits(spark, sf01).collect()}
    assert len(got) == len(docs) and any(r.contaminated for r in got.values())
    for doc_id, text in docs:
        n, hit, found = expected(text, items)
        digest = hashlib.sha256(",".join(sorted(map(str, found))).encode()).hexdigest()
        row = got[doc_id]
        assert (row.n_words, row.n_hit, row.n_items, row.items_sha256, row.contaminated) == (n, hit, len(found), digest, hit > 0)


@pytest.fixture
def items(spark):
    return spark.createDataFrame(
        [(1, " ".join(f"w{i}" for i in range(14))), (2, "Short one"), (3, None), (4, "!!"), (2, "Short one")], "item_id long, text string")


def test_odd_rows(spark, items, monkeypatch):
    long = " ".join(f"w{i}" for i in range(2, 14))
    rows = [(1, None), (2, ""), (3, "a SHORT, one b short one"), (4, f"x {long}; {long}"), (4, f"x {long}; {long}"),
            (None, "w0 w1 w2"), (6, "short"), (7, "one short " * 30_000 + "é")]
    docs = spark.createDataFrame([(*r, "kept") for r in rows], "doc_id long, text string, n_words string")
    expect = sorted((str(d), *expected(t, [(1, " ".join(f"w{i}" for i in range(14))), (2, "Short one")])[:2]) for d, t in rows)
    found = find_matches(docs, items).collect()
    assert sorted((str(r.doc_id), r.n_words, r.n_hit) for r in found) == expect
    match = next(r for r in found if r.doc_id == 4).matches
    assert [(m.item_id, m.word, m.words) for m in match] == [(1, 1, 12), (1, 13, 12)]
    # The same in several scans of few items each.
    monkeypatch.setattr("stockflow.llm.contamination.QUERY_CHARACTERS", 30)
    assert sorted((str(r.doc_id), r.n_words, r.n_hit) for r in find_matches(docs, items).collect()) == expect
    clean = decontaminate(docs, items)
    assert clean.columns == docs.columns
    assert sorted(str(r.doc_id) for r in clean.collect()) == ["1", "2", "6", "None"]


def test_empty_tables(spark, items):
    docs = spark.createDataFrame([(1, "short one")], "doc_id long, text string")
    assert find_matches(docs.limit(0), items).count() == 0
    assert find_matches(docs, items.limit(0)).first().n_hit == 0
