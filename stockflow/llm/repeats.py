"""Removing long strings that occur more than once in a corpus, byte for byte.

Every byte string of ``LENGTH`` bytes is assigned to its anchor, the 32-byte
string in it with the smallest hash, wherever it occurs. Neighbouring strings
with one anchor form a piece; equal strings lie in pieces with an equal core.
So each group of pieces with one core can be examined apart from all others:

* pieces that are equal as a whole are only counted;
* groups of different pieces are joined to texts of bounded size. From the
  Burrows-Wheeler transform of such a text, common prefixes of neighbouring
  suffixes are derived by increasing value: intervals are extended backwards
  level by level, and what is still open at ``LENGTH`` repeats;
* groups too large for one text are counted string by string.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockflow.llm.columns import text_slices
from stockflow.llm.shipping import ready
from stockflow.llm.tokens import byte_values, run_hashes

LENGTH = 200
ANCHOR = 32
# Strings with one anchor are cut into pieces of at most this many starts.
CELL = 64
CORE = LENGTH - CELL + 1
# Different pieces with one core that may meet in one text.
GROUP = 2000
TEXT_BYTES = 1 << 20
# Ranges are sent to all tasks up to this size, and joined by a shuffle beyond.
SENT_BYTES = 32 << 20
VALUES = byte_values(lower=False, seed=3)


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbours, from running minima inside blocks."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """All pieces of the texts: text, first start in the text, number of starts, core hash, hash of the whole piece."""
    if len(data) < LENGTH:
        return (np.zeros(0, np.int64),) * 5
    at = np.arange(len(data) - ANCHOR + 1)
    bits = np.uint64(len(data).bit_length())
    hashes = run_hashes(data, at, at + ANCHOR, VALUES)
    anchor = (window_minima((hashes >> bits << bits) | at.astype(np.uint64), LENGTH - ANCHOR + 1) & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    start = np.arange(len(anchor))
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(anchor)]
    inside = start + LENGTH <= offsets[text + 1]
    cell = (anchor - start) // CELL
    core = np.where(inside, anchor - CELL * cell, -1)
    first = np.flatnonzero(np.diff(core, prepend=-2) != 0)
    size = np.diff(first, append=len(core))
    first, size = first[core[first] >= 0], size[core[first] >= 0]
    # A core is never shared by two runs of one text, so a run is a whole piece.
    core, text = core[first], text[first]
    whole = run_hashes(data, first, first + size - 1 + LENGTH, VALUES) ^ (core - first).astype(np.uint64)
    return text, first - offsets[text], size, run_hashes(data, core, core + CORE, VALUES).view(np.int64), whole.view(np.int64)


def repeated_starts(texts: list[bytes], length: int = LENGTH) -> list[np.ndarray]:
    """For each text, the starts of strings of ``length`` bytes that also start elsewhere in ``texts``."""
    sizes = np.array([len(t) for t in texts])
    ends = np.cumsum(sizes + 1) - 1
    joined = np.zeros(ends[-1] + 1, np.int64)
    keep = np.ones(len(joined), bool)
    keep[ends] = False
    joined[keep] = np.frombuffer(b"".join(texts), np.uint8) + np.int64(len(texts))
    joined[ends] = np.arange(len(texts))  # a different end mark for each text
    # Suffix array by doubling; end marks make all suffixes differ after the longest text.
    n, step = len(joined), 1
    rank = np.unique(joined, return_inverse=True)[1].astype(np.int64)
    while True:
        key = rank * (n + 1)
        key[: n - step] += rank[step:] + 1
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        new = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
        rank[order] = new
        if new[-1] == n - 1:
            break
        step *= 2
    before = joined[order - 1]  # the transform: the byte before each suffix
    target = rank[order - 1]
    by_byte = np.argsort(before, kind="stable")
    last = np.full(n, -1)
    same = before[by_byte[1:]] == before[by_byte[:-1]]
    last[by_byte[1:][same]] = by_byte[:-1][same]
    # Level 0: suffixes whose first byte differs from their neighbour's.
    fresh = np.ones(n, bool)
    fresh[1:] = joined[order[1:]] != joined[order[:-1]]
    open_ = ~fresh
    rows = np.flatnonzero(open_[target] & (last >= 0))
    for _ in range(1, length):
        # Extending backwards, a suffix is cut off one byte later than the rows between it and its last equal.
        passed = np.cumsum(fresh, dtype=np.int32)
        cut = passed[rows] != passed[last[rows]]
        fresh = np.zeros(n, bool)
        fresh[target[rows[cut]]] = True
        open_ &= ~fresh
        rows = rows[~cut]
        if not len(rows):
            break
    again = open_.copy()
    again[:-1] |= open_[1:]
    starts = np.sort(order[again])
    text = np.searchsorted(ends, starts)
    begin = ends - sizes
    return [s - begin[i] for i, s in enumerate(np.split(starts, np.searchsorted(text, np.arange(1, len(texts)))))]


def runs(starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last of every run of neighbouring numbers."""
    breaks = np.flatnonzero(np.diff(starts) != 1)
    return starts[np.concatenate([[0], breaks + 1])[: len(starts)]], starts[np.append(breaks, len(starts) - 1)[: len(starts)]]


def _examine(frame: pd.DataFrame) -> pd.DataFrame:
    """Which starts of the pieces repeat, as first and last of each run."""
    out = []
    for core, whole, copies, size, starts in zip(frame["core"], frame["whole"], frame["copies"], frame["size"], repeated_starts(list(frame["held"]))):
        if copies > 1:
            out.append((core, whole, 0, size - 1))
        elif len(starts):
            out += [(core, whole, a, b) for a, b in zip(*runs(starts))]
    return pd.DataFrame(out, columns=["core", "whole", "a", "b"])


def _all_pieces(docs: DataFrame, counted: bool) -> DataFrame:
    """The pieces of ``docs`` (key, text); equal ones of a slice once, with their number, if ``counted``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy()
            for row, data, offsets in text_slices(batch.column(1)):
                text, at, size, core, whole = pieces(data, offsets)
                copies = np.ones(len(text), np.int64)
                if counted and len(text):
                    _, first, copies = np.unique(core * np.int64(31) + whole, return_index=True, return_counts=True)
                    text, at, size, core, whole = (x[first] for x in (text, at, size, core, whole))
                columns = (core, whole, keys[row + text], at.astype(np.int32), size.astype(np.int32), copies)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["core", "whole", "key", "at", "size", "copies"])

    return docs.mapInArrow(run, "core long, whole long, key long, at int, size int, copies long")


def _cut(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """The bytes of the wanted pieces (core, whole, key, at, size), each once."""
    lists = wanted.groupBy("key").agg(F.collect_list(F.struct("core", "whole", "at", "size", "copies", "different")).alias("cuts"))
    joined = texts.join(_sendable(lists, wanted.count() * 48), "key").select(F.col("text").cast("binary").alias("text"), F.explode("cuts").alias("p"))
    held = F.substring("text", F.col("p.at") + 1, F.col("p.size") + LENGTH - 1)
    return joined.select("p.*", held.alias("held")).groupBy("core", "whole", "size", "copies", "different").agg(F.first("held").alias("held"))


def _sendable(table: DataFrame, size: int) -> DataFrame:
    """Mark a table for broadcast if it is small enough; beyond that Spark shuffles both sides."""
    return F.broadcast(table) if size <= SENT_BYTES else table


def repeated_ranges(texts: DataFrame) -> DataFrame:
    """Where strings that occur twice or more begin: key and packed runs of starts, from ``texts`` (key, text)."""
    by_core = Window.partitionBy("core")
    seen = (
        _all_pieces(texts, True).repartition("core").groupBy("core", "whole")
        .agg(F.sum("copies").alias("copies"), F.min(F.struct("key", "at", "size")).alias("p"))
        .withColumn("total", F.sum("copies").over(by_core)).withColumn("different", F.count("*").over(by_core))
        .where("total > 1").select("core", "whole", "copies", "different", "p.*").checkpoint()
    )
    alike = seen.where("different = 1").selectExpr("core", "whole", "0 as a", "size - 1 as b")
    held = _cut(texts, seen.where("different > 1")).checkpoint()
    groups = held.where(F.col("different") <= GROUP)
    parts = 1 + (groups.agg(F.sum(F.length("held"))).first()[0] or 0) // TEXT_BYTES
    examined = groups.groupBy(F.pmod("core", F.lit(parts))).applyInPandas(_examine, "core long, whole long, a int, b int")
    single = held.where(F.col("different") > GROUP).select("core", "whole", "copies", "held", F.explode(F.sequence(F.lit(0), F.col("size") - 1)).alias("a"))
    single = single.withColumn("string", F.sha2(F.substring("held", F.col("a") + 1, F.lit(LENGTH)), 256)).drop("held")
    again = single.groupBy("string").agg(F.sum("copies").alias("n")).where("n > 1").select("string")
    counted = single.join(again, "string", "left_semi").selectExpr("core", "whole", "a", "a as b")
    found = alike.unionByName(examined).unionByName(counted)
    placed = _all_pieces(texts, False).join(found, ["core", "whole"]).select("key", (F.col("at") + F.col("a")).alias("a"), (F.col("at") + F.col("b")).alias("b"))

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = []
            for row in batch.column(1):
                a, b = (row.values.field(i).to_numpy() for i in (0, 1))
                order = np.argsort(a, kind="stable")
                a, reach = a[order].astype(np.int64), np.maximum.accumulate(b[order].astype(np.int64) + LENGTH)
                new = np.append(True, a[1:] > reach[:-1])
                packed.append(np.stack([a[new], reach[np.append(np.flatnonzero(new)[1:] - 1, len(a) - 1)]]).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary())], ["key", "removed"])

    return placed.groupBy("key").agg(F.collect_set(F.struct("a", "b")).alias("runs")).mapInArrow(merged, "key long, removed binary")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove from ``text`` every byte covered by a 200-byte string that also starts anywhere else in the corpus.

    Adds n_bytes (before), n_removed, n_spans (runs of removed bytes) and kept,
    the remaining bytes; they may not be valid UTF-8 where a run ends inside a
    character. Null is an empty text. Texts are told apart by a 64-bit hash.
    """
    ready(docs.sparkSession)
    names = [c for c in docs.columns if c not in ("n_bytes", "n_removed", "n_spans", "kept")]
    keyed = docs.select(*names).withColumn("__key", F.xxhash64("text"))
    ranges = repeated_ranges(keyed.where(F.octet_length("text") >= LENGTH).select(F.col("__key").alias("key"), "text")).checkpoint()
    size = ranges.agg(F.sum(F.length("removed") + 16)).first()[0] or 0
    marked = keyed.join(_sendable(ranges.select(F.col("key").alias("__key"), F.col("removed").alias("__removed")), size), "__key", "left").drop("__key")
    place = names.index("text")
    fields = [T.StructField(n, T.LongType()) for n in ("n_bytes", "n_removed", "n_spans")] + [T.StructField("kept", T.BinaryType())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, removed in zip(batch.column(place).cast(pa.binary()), batch.column(len(names))):
                text = text.as_py() or b""
                a, b = np.frombuffer(removed.as_py() or b"", np.int64).reshape(2, -1).tolist()
                kept = b"".join(text[i:j] for i, j in zip([0, *b], [*a, len(text)]))
                rows.append((len(text), len(text) - len(kept), len(a), kept))
            if rows:
                new = [pa.array(c, pa.binary() if i == 3 else pa.int64()) for i, c in enumerate(zip(*rows))]
                yield pa.RecordBatch.from_arrays([*batch.columns[: len(names)], *new], [*names, *[f.name for f in fields]])

    return marked.select(*names, "__removed").mapInArrow(run, T.StructType([*docs.select(*names).schema.fields, *fields]))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every row of ``documents`` without its repeated strings."""
    found = remove_repeats(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
