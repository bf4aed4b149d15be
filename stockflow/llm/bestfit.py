"""Packing tokenised documents into training sequences of a fixed length.

Documents become token pieces of at most the sequence length, and pieces are
packed best-fit decreasing inside partitions. A lower bound from dual feasible
functions certifies a partition whose number of sequences cannot be lowered;
the loosely filled sequences of all partitions give their pieces back, which
are dealt to fewer partitions and packed again, until one partition holds them.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm.shipping import ready

SEQUENCE = 4096
END_ID = 1
# Words whose token ids a task remembers; beyond it the memory starts anew.
REMEMBERED_WORDS = 1_000_000
# Pieces that one packing task takes.
PACKED_AT_ONCE = 200_000


def _byte_letters() -> dict[int, str]:
    """Byte-level vocabularies write a byte as this character: itself if printable, else one from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class WordIds(dict):
    """Token ids of a word without white space, as little-endian 32-bit integers.

    Tokens never cross white space in the vocabulary used here, so a text's ids
    are those of its words in order. Plain words go to the merge model directly;
    all others (digits, symbols, other scripts) through the whole tokenizer.
    """

    PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,]?)")

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.letters = _byte_letters()
        self.marks = {m: self.full(m) for m in ("", ".", ",")}

    def full(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        if plain := self.PLAIN.fullmatch(text):
            letters = plain[1].lower().encode().decode("latin-1").translate(self.letters)
            ids = [t.id for t in self.model.tokenize(letters)]
            found = struct.pack(f"<{len(ids)}I", *ids) + self.marks[plain[2]]
        else:
            found = self.full(text)
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = found
        return found

    def encode(self, text: bytes) -> bytes:
        return b"".join(map(self.__getitem__, text.split()))


_open: dict[str, WordIds] = {}


def word_ids(path: str) -> WordIds:
    """The word memory of this process; tasks that follow each other share it."""
    if path not in _open:
        _open[path] = WordIds(path)
    return _open[path]


PIECE_FIELDS = "piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, vocabulary: str, length: int = SEQUENCE, key: str = "doc_id", text: str = "text",
                 keep_ids: bool = False) -> DataFrame:
    """Tokenise every whole text, append the end id, and cut into pieces of at most ``length``.

    One row per piece: the key, piece number from 0, tokens of the document
    before it, length, CRC-32 of its ids, and with ``keep_ids`` the ids. A null
    or empty text is one piece that holds only the end id.
    """
    ready(docs.sparkSession)
    narrow = docs.select(F.col(key), F.col(text).alias("__text"))
    fields = PIECE_FIELDS + (", ids binary" if keep_ids else "")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = word_ids(vocabulary)
        last = struct.pack("<I", END_ID)
        for batch in batches:
            rows: list[tuple] = []
            for i, value in enumerate(batch.column(1).cast(pa.binary())):
                ids = known.encode(value.as_py() or b"") + last
                for piece, at in enumerate(range(0, len(ids), 4 * length)):
                    part = ids[at : at + 4 * length]
                    rows.append((i, piece, at // 4, len(part) // 4, zlib.crc32(part), *([part] if keep_ids else [])))
            if rows:
                at, piece, *rest = zip(*rows)
                arrays = [batch.column(0).take(pa.array(at)), pa.array(piece, pa.int32())]
                arrays += [pa.array(x, pa.binary() if isinstance(x[0], bytes) else pa.int64()) for x in rest]
                yield pa.RecordBatch.from_arrays(arrays, [key, *[f.split()[0] for f in fields.split(", ")]])

    kind = narrow.schema[key].dataType.simpleString()
    return narrow.mapInArrow(run, f"`{key}` {kind}, {fields}")


def least_bins(counts: np.ndarray, capacity: int) -> int:
    """A number of bins that no packing can beat; ``counts[l]`` pieces have length l.

    The best of three kinds of dual feasible functions: the plain sum, rounding
    down to k-ths (k up to 20), and counting pieces above ``capacity - e`` as
    full while leaving out those below e.
    """
    sizes = np.flatnonzero(counts)
    n = counts[sizes]
    best = -(-int((sizes * n).sum()) // capacity)
    for k in range(1, 21):
        scaled = (k + 1) * sizes
        exact = scaled % capacity == 0
        value = sum((Fraction(int(s) * int(m), capacity) for s, m in zip(sizes[exact], n[exact])), Fraction(0))
        value += Fraction(int(((scaled // capacity) * n)[~exact].sum()), k)
        best = max(best, -(-value.numerator // value.denominator))
    for e in sizes[2 * sizes <= capacity]:
        middle = (sizes >= e) & (sizes <= capacity - e)
        best = max(best, -(-(int((sizes * n)[middle].sum()) + capacity * int(n[sizes > capacity - e].sum())) // capacity))
    return best


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best-fit decreasing. Returns each piece's bin and offset, and each bin's free space.

    Open bins lie in stacks by free space; one big integer marks which stacks
    hold bins, so the tightest bin that fits is found by a shift.
    """
    bins, places = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    stacks: list[list[int]] = [[] for _ in range(capacity + 1)]
    marked, free = 0, []
    order = np.argsort(-lengths, kind="stable")
    for i, size in zip(order.tolist(), lengths[order].tolist()):
        fits = marked >> size
        if fits:
            space = size + (fits & -fits).bit_length() - 1
            b = stacks[space].pop()
            if not stacks[space]:
                marked ^= 1 << space
        else:
            b, space = len(free), capacity
            free.append(capacity)
        bins[i], places[i] = b, capacity - space
        free[b] = rest = space - size
        if rest:
            if not stacks[rest]:
                marked |= 1 << rest
            stacks[rest].append(b)
    return bins, places, np.array(free, np.int64)


def _settler(length: int, slack: float, first: int, last: bool):
    """The task that packs one partition and marks the sequences that stay."""

    def settle(frame: pd.DataFrame) -> pd.DataFrame:
        lengths = frame["length"].to_numpy()
        bins, places, free = best_fit(lengths, length)
        loose = free > slack * length
        if len(free) == least_bins(np.bincount(lengths, minlength=length + 1), length):
            loose &= free == free.max()
        frame["sequence_id"] = ((first + int(frame["__group"].iloc[0])) << 32) + bins
        frame["offset"] = places
        frame["__settled"] = last | ~loose[bins]
        return frame.drop(columns="__group")

    return settle


def pack(pieces: DataFrame, length: int = SEQUENCE, slack: float = 0.01) -> DataFrame:
    """Give every piece a ``sequence_id`` and an ``offset``; sequences have no gaps.

    Further columns pass through. ``pieces`` is read once per round, so pass a
    stored table. A partition whose count reaches its lower bound keeps all its
    sequences but the loosest; others give up every sequence with more than
    ``slack`` free. What was given up meets in a tenth of the partitions in the
    next round. The last round is one partition with what is left over by then.
    """
    spark = pieces.sparkSession
    ready(spark)
    names = [c for c in pieces.columns if c not in ("sequence_id", "offset", "__settled", "__group")]
    left = pieces.select(*names)
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in left.schema)
    done: DataFrame | None = None
    first, count = 0, left.count()
    groups = -(-count // PACKED_AT_ONCE)
    while count:
        last = groups == 1
        dealt = left.withColumn("__group", F.pmod(F.xxhash64(F.lit(first), *[F.col(c) for c in names]), F.lit(groups)).cast("int"))
        packed = dealt.groupBy("__group").applyInPandas(
            _settler(length, slack, first, last), f"{kinds}, sequence_id long, offset long, __settled boolean"
        ).checkpoint()
        kept = packed.where("__settled").drop("__settled")
        done = kept if done is None else done.unionByName(kept)
        first += groups
        left = packed.where("not __settled").select(*names)
        count = 0 if last else left.count()
        groups = max(1, min(-(-count // PACKED_AT_ONCE), groups // 10))
    return done if done is not None else left.selectExpr("*", "0L as sequence_id", "0L as offset")


def pack_documents(docs: DataFrame, vocabulary: str | None = None, length: int = SEQUENCE) -> DataFrame:
    """Tokenise and pack documents; one row per piece with its place in a sequence."""
    ready(docs.sparkSession)
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(token_pieces(docs, vocabulary, length).checkpoint(), length)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the whole ``documents`` table into sequences of 4,096 tokens."""
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"))
