"""Token pieces and packing: exact ids, no gaps, few sequences."""

import os
import zlib
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stockflow.llm.bestfit import best_fit, least_bins, pack, pack_documents, packed_sequences, token_pieces, word_ids

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TOKENIZER = Tokenizer.from_file(VOCABULARY)


def check_layout(rows, length):
    by_sequence = defaultdict(list)
    for r in rows:
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for pieces in by_sequence.values():
        at = 0
        for offset, size in sorted(pieces):
            assert offset == at
            at += size
        assert at <= length
    return len(by_sequence)


def test_whole_table(spark, sf01):
    rows = packed_sequences(spark, sf01).collect()
    expect = {}
    for r in spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text").collect():
        ids = np.array(TOKENIZER.encode(r.text or "", add_special_tokens=False).ids + [1], "<u4")
        for piece, at in enumerate(range(0, len(ids), 4096)):
            part = ids[at:at + 4096]
            expect[r.doc_id, piece] = (at, len(part), zlib.crc32(part.tobytes()))
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in rows} == expect and len(rows) == len(expect)
    assert check_layout(rows, 4096) <= sum(r.length for r in rows) / 4096 * 1.01 + 1


@given(st.text())
@settings(max_examples=300, deadline=None)
def test_word_memory_gives_the_tokenizers_ids(text):
    found = np.frombuffer(word_ids(VOCABULARY).encode(text.encode()), "<u4")
    assert found.tolist() == TOKENIZER.encode(text, add_special_tokens=False).ids


@given(st.lists(st.integers(1, 20), max_size=9))
@settings(deadline=None)
def test_bound_never_exceeds_the_best_packing(sizes):
    def fewest(rest, bins):
        if not rest:
            return len(bins)
        best = 99
        for i, b in enumerate(bins):
            if b + rest[0] <= 20 and b not in bins[:i]:
                best = min(best, fewest(rest[1:], bins[:i] + [b + rest[0]] + bins[i + 1:]))
        return min(best, fewest(rest[1:], bins + [rest[0]]))

    sizes = sorted(sizes, reverse=True)
    best = fewest(sizes, [])
    assert least_bins(np.bincount(np.array(sizes, int), minlength=21), 20) <= best
    assert len(best_fit(np.array(sizes, np.int64), 20)[2]) >= best


def test_odd_rows_and_rounds(spark, monkeypatch):
    rows = [(1, None), (2, ""), (3, "word " * 30_000), (None, "a b"), (4, "same"), (4, "same")]
    docs = spark.createDataFrame([(*r, 5) for r in rows], "doc_id long, text string, offset int")
    packed = pack_documents(docs, VOCABULARY, 100).collect()
    assert len(packed) == 5 + 301 and sum(r.length for r in packed) == 30_001 + 1 + 1 + 3 + 2 + 2
    assert check_layout(packed, 100) == 301
    monkeypatch.setattr("stockflow.llm.bestfit.PACKED_AT_ONCE", 50)
    pieces = token_pieces(docs, VOCABULARY, 100, keep_ids=True)
    assert check_layout(pack(pieces, 100).collect(), 100) == 301
    assert pack_documents(docs.limit(0), VOCABULARY).count() == 0
