"""SimHash groups against a direct pairwise search."""

import re

import numpy as np
import pytest
import xxhash

from stockflow.llm.components import components
from stockflow.llm.fingerprints import fingerprint_groups, keep_first, near_copies, near_links


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(nodes, linked):
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in linked:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_whole_table(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text").collect()
    prints = {r.doc_id: plain_fingerprint(r.text) for r in docs}
    ids = sorted(prints)
    linked = [(a, b) for i, a in enumerate(ids) for b in ids[i + 1:] if (prints[a] ^ prints[b]).bit_count() <= 3]
    expect = plain_groups(ids, linked)
    got = fingerprint_groups(spark, sf01).collect()
    assert linked and len(got) == len(ids)
    assert {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in got} == {i: (prints[i], expect[i]) for i in ids}


@pytest.mark.parametrize("tile", [4096, 7])
def test_dense_fingerprints(spark, monkeypatch, tile):
    monkeypatch.setattr("stockflow.llm.fingerprints.TILE", tile)
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 1 << 63, 6, dtype=np.uint64)
    values = {0, (1 << 64) - 1}
    for c in centres:
        for _ in range(60):
            values.add(int(c) ^ sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 6), replace=False)))
    values = sorted(int(np.uint64(v).astype(np.int64)) for v in values)
    linked = [(a, b) for i, a in enumerate(values) for b in values[i + 1:] if ((a ^ b) & (1 << 64) - 1).bit_count() <= 3]
    expect = {n: g for n, g in plain_groups(values, linked).items() if any(n in pair for pair in linked)}
    found = components(near_links(spark.createDataFrame([(v,) for v in values], "fingerprint long")))
    assert {r.node: r.component for r in found.collect()} == expect


def test_long_chain_is_one_group(spark):
    links = spark.range(300).selectExpr("(id * 7919) % 301 as a", "((id + 1) * 7919) % 301 as b")
    found = components(links).collect()
    assert len(found) == 301 and {r.component for r in found} == {0}


def test_odd_rows(spark):
    text = " ".join(f"word{i}" for i in range(3000))
    rows = [(5, text), (2, text), (2, text), (None, text), (None, None), (None, " \t"), (7, "one"), (8, "Two words"), (9, "two WORDS")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id int, text string, fingerprint string")
    got = sorted((str(r.doc_id), str(r.component_id)) for r in near_copies(docs).collect())
    assert got == [("2", "2"), ("2", "2"), ("5", "2"), ("7", "7"), ("8", "8"), ("9", "8"), ("None", "2"), ("None", "None"), ("None", "None")]
    kept = keep_first(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["2", "7", "8", "None"]
    assert near_copies(docs.limit(0)).count() == keep_first(docs.limit(0)).count() == 0
