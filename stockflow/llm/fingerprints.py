"""Near-copies by SimHash: exact search of all fingerprints within a bit distance.

Fingerprints are tiled by how many bits are set in each quarter of them. Two
fingerprints at distance d have counts that differ by d in all at most, so
tiles whose counts differ by more than the radius are never paired. All other
pairs of tiles are compared exactly, with exclusive-or and bit counts in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockflow.llm.columns import add_from_text
from stockflow.llm.components import components, merge
from stockflow.llm.shipping import ready

SHINGLE_WORDS = 3
RADIUS = 3
SEED = 42
# Fingerprints in a tile, about; fuller ones are split by hash.
TILE = 4096


def fingerprint(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash over word shingles; a bit is set if set in over half the shingles' XXH64."""
    import xxhash

    found = text.lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = list(accumulate(map(len, found), lambda at, n: at + 1 + n))
    starts = [0, *[e + 1 for e in ends[: len(found) - words]]]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, ends[words - 1 :] or ends[-1:])], "<u8")
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 14):
        counts += np.unpackbits(hashes[at : at + (1 << 14)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def add_fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS, out: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of every whole text as a signed long; null and blank texts have 0."""
    ready(docs.sparkSession)

    def make():
        return lambda texts: [pa.array(np.array([fingerprint(x.as_py(), words) for x in texts.cast(pa.binary())], np.uint64).view(np.int64))]

    return add_from_text(docs, "text", make, [T.StructField(out, T.LongType())])


def _shifts(radius: int) -> list[tuple[int, ...]]:
    """Differences of four counts that add up to the radius at most, one of each pair d and -d."""
    reach = range(-radius, radius + 1)
    return [d for d in product(reach, repeat=4) if sum(map(abs, d)) <= radius and d >= (0, 0, 0, 0)]


def _compare(radius: int):
    """Compares the fingerprints of paired tiles; returns links that join each group found."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = batch.column(0), batch.column(1)
            values, others = (side.flatten().to_numpy().view(np.uint64) for side in (left, right))
            i = np.concatenate([[0], np.cumsum(left.value_lengths().to_numpy())])
            j = np.concatenate([[0], np.cumsum(right.value_lengths().to_numpy())])
            a, b = [], []
            for row in range(batch.num_rows):
                x, y = values[i[row] : i[row + 1]], others[j[row] : j[row + 1]]
                labels = None
                step = max(1, (1 << 19) // len(y))
                for at in range(0, len(x), step):
                    near = np.bitwise_count(x[at : at + step, None] ^ y) <= radius
                    if near.any():
                        if labels is None:
                            labels = np.arange(len(x) + len(y))
                        p, q = np.nonzero(near)
                        merge(labels, p + at, q + len(x))
                if labels is not None:
                    both = np.concatenate([x, y])
                    joined = np.flatnonzero(labels != np.arange(len(labels)))
                    a.append(both[joined])
                    b.append(both[labels[joined]])
            if a:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).view(np.int64)) for x in (a, b)], ["a", "b"])

    return run


def near_links(fingerprints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (a, b) that join all distinct fingerprints within ``radius`` bits, directly or in steps.

    ``fingerprints`` has one long column, fingerprint, without repeats.
    """
    quarters = [F.bit_count(F.shiftrightunsigned("fingerprint", 16 * q).bitwiseAND(F.lit(65535))) for q in range(4)]
    cell = sum((n * 17**q for q, n in enumerate(quarters)), F.lit(0)).alias("cell")
    placed = fingerprints.select("fingerprint", cell)
    # At most 17 ** 4 rows, whatever the size of the corpus.
    sizes = placed.groupBy("cell").agg(F.ceil(F.count("*") / TILE).alias("parts"))
    tiles = (
        placed.join(F.broadcast(sizes), "cell")
        .groupBy("cell", F.pmod(F.xxhash64("fingerprint"), "parts").alias("part"))
        .agg(F.collect_list("fingerprint").alias("held"))
    ).checkpoint()
    shifts = F.array(*[F.struct(*[F.lit(n).alias(f"q{q}") for q, n in enumerate(d)]) for d in _shifts(radius)])
    moved = tiles.withColumn("d", F.explode(shifts))
    counts = [F.floor(F.col("cell") / 17**q) % 17 + F.col(f"d.q{q}") for q in range(4)]
    for n in counts:
        moved = moved.where(n.between(0, 16))
    target = sum((n * 17**q for q, n in enumerate(counts)), F.lit(0)).cast("int")
    moved = moved.select("cell", "part", F.col("held").alias("x"), target.alias("to"))
    other = tiles.select(F.col("cell").alias("to"), F.col("part").alias("to_part"), F.col("held").alias("y"))
    pairs = moved.join(other, "to").where("cell != to or part <= to_part").select("x", "y")
    return pairs.mapInArrow(_compare(radius), "a long, b long").where("a != b")


def _with_key(docs: DataFrame) -> DataFrame:
    """Name every row by doc_id, or by a hash of its text where that is null."""
    return docs.withColumn("__none", F.col("doc_id").isNull()).withColumn("__key", F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text")))


def _groups(marked: DataFrame, radius: int) -> DataFrame:
    """Every distinct fingerprint with ``first``, the name of its group's smallest document."""
    firsts = marked.groupBy("fingerprint").agg(F.min(F.struct("__none", "__key")).alias("first")).checkpoint()
    groups = components(near_links(firsts.select("fingerprint"), radius))
    roots = firsts.join(groups, firsts["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("root"))
    return roots.select("fingerprint", "root").join(roots.groupBy("root").agg(F.min("first").alias("first")), "root").drop("root")


def near_copies(docs: DataFrame, words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """doc_id, fingerprint and component_id, the smallest doc_id reachable over near fingerprints.

    Documents with equal fingerprints are one group; only distinct fingerprints
    are compared. Rows without a doc_id are grouped like others; a group of
    only such rows has a null component_id.
    """
    marked = add_fingerprints(_with_key(docs.select("doc_id", "text")), words).drop("text").checkpoint()
    smallest = F.when(~F.col("first.__none"), F.col("first.__key"))
    return marked.join(_groups(marked, radius), "fingerprint").select("doc_id", "fingerprint", smallest.alias("component_id"))


def keep_first(docs: DataFrame, words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """One document of each group of near-copies, that with the smallest doc_id.

    In a group without any doc_id one row stays; of repeated rows, one.
    """
    marked = add_fingerprints(_with_key(docs.select("doc_id", "text")), words).drop("text").checkpoint()
    chosen = _groups(marked, radius).select("first.*").distinct()
    names = ["__none", "__key"]
    return _with_key(docs).join(chosen, names, "left_semi").dropDuplicates(names).select(*docs.columns)


def fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of near-copies of every row of ``documents``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    hex_digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return near_copies(docs).select("doc_id", hex_digits.alias("fingerprint"), "component_id")
