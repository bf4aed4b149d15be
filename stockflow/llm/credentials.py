"""Secrets in texts: fixed patterns, plus strings that look randomly generated.

Keys and tokens are drawn at random from the symbols of an encoding, words are
not. Every long string is read in the smallest encoding that holds all its
symbols and put to three tests of randomness: chi-squared for an even use of the
symbols and of digits, signs and letters of either case, the number of runs of low
and high symbols, and the correlation of neighbouring symbols. The score adds up how far the results lie from what random
strings give.

Short strings tell little: some ordinary ones pass too. How many do is counted
for each length on the ordinary words of the whole corpus, cut to strings of that
length. From these shares the false-discovery control of Benjamini and Hochberg
(1995) gives the highest score that a string of each length may have, so that of
the strings taken for secrets at most ``FALSE_SHARE`` are expected to be ordinary.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockflow.llm.columns import add_from_text, text_slices
from stockflow.llm.shipping import ready
from stockflow.llm.tokens import word_runs

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(?:(?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")

DIGITS, UPPER, LOWER = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Encodings from the smallest to the largest. Plain numbers are never taken for secrets.
ENCODINGS = (
    DIGITS, DIGITS + "abcdef", DIGITS + "ABCDEF", UPPER + "234567", DIGITS + LOWER, DIGITS + UPPER,
    DIGITS + UPPER + LOWER, UPPER + LOWER + DIGITS + "+/=", UPPER + LOWER + DIGITS + "-_=", UPPER + LOWER + DIGITS + "+/=-_",
)
SYMBOLS = np.full((len(ENCODINGS), 256), -1, np.int16)
for _row, _encoding in enumerate(ENCODINGS):
    SYMBOLS[_row, np.frombuffer(_encoding.encode(), np.uint8)] = np.arange(len(_encoding))
SIZES = np.array([len(e) for e in ENCODINGS])
# Digits, upper and lower case, signs; and the share of each in every encoding.
SORTS = np.full(256, 3)
for _row, _letters in enumerate((DIGITS, UPPER, LOWER)):
    SORTS[np.frombuffer(_letters.encode(), np.uint8)] = _row
SHARES = np.array([np.bincount(SORTS[np.frombuffer(e.encode(), np.uint8)], minlength=4) / len(e) for e in ENCODINGS])
CLASSES = (SYMBOLS[-1] >= 0).astype(np.uint8)
# Strings are judged by the ordinary ones of the next smaller of these lengths.
LENGTHS = np.array([16, 20, 24, 32, 40, 56, 80, 128, 256])
FALSE_SHARE = 0.01
# Random strings score higher about once in a thousand times (chi-squared with four degrees of freedom).
HIGHEST = 18.47
BINS = 75
SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))


def _deviate(chi_squared: np.ndarray, freedom: np.ndarray) -> np.ndarray:
    """Chi-squared as a normal deviate (Wilson and Hilferty)."""
    spread = 2 / (9 * freedom)
    return (np.cbrt(np.maximum(chi_squared, 0) / freedom) - 1 + spread) / np.sqrt(spread)


def scores(data: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How far each string is from random; ``data`` holds their bytes one after another. Numbers get infinity."""
    if not len(sizes):
        return np.zeros(0)
    first = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(sizes)), sizes)
    encoding = np.full(len(sizes), len(ENCODINGS) - 1)
    for row in reversed(range(len(ENCODINGS) - 1)):
        encoding[np.logical_and.reduceat(SYMBOLS[row][data] >= 0, first)] = row
    k = SIZES[encoding].astype(float)
    symbol = SYMBOLS[encoding[owner], data].astype(np.int64)
    width = int(SIZES.max())
    counts = np.bincount(owner * width + symbol, minlength=len(sizes) * width).reshape(-1, width).astype(float)
    uneven = _deviate((counts**2).sum(1) * k / sizes - sizes, k - 1)
    sorts, shares = np.bincount(owner * 4 + SORTS[data], minlength=len(sizes) * 4).reshape(-1, 4), SHARES[encoding]
    expected = np.where(shares > 0, shares, 1) * sizes[:, None]
    mixed = _deviate((sorts**2 / expected).sum(1) - sizes, np.maximum((shares > 0).sum(1) - 1, 1))
    inside = owner[1:] == owner[:-1]
    high = symbol * 2 >= k[owner]
    share = np.ceil(k / 2) / k
    change = 2 * share * (1 - share)
    turns = np.bincount(owner[1:][inside & (high[1:] != high[:-1])], minlength=len(sizes))
    runs = (turns - (sizes - 1) * change) / np.sqrt((sizes - 1) * change * (1 - change))
    level = (symbol - (k[owner] - 1) / 2) / np.sqrt((k[owner] ** 2 - 1) / 12)
    serial = np.bincount(owner[1:][inside], (level[1:] * level[:-1])[inside], len(sizes)) / np.sqrt(sizes - 1)
    return np.where(encoding == 0, np.inf, np.maximum(uneven, 0) ** 2 + np.maximum(mixed, 0) ** 2 + runs**2 + serial**2)


def _bytes_of(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The bytes of some stretches of ``data`` that don't overlap."""
    mark = np.zeros(len(data) + 1, np.int8)
    mark[starts] += 1
    np.add.at(mark, ends, -1)
    return data[np.cumsum(mark[:-1], dtype=np.int8).astype(bool)]


def _counted(texts: DataFrame) -> DataFrame:
    """How many long strings and ordinary pieces of each length get each score."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2, len(LENGTHS), BINS), np.int64)
        for batch in batches:
            for _, data, offsets in text_slices(batch.column(0).fill_null("")):
                starts, ends, _ = word_runs(data, offsets, CLASSES)
                long = ends - starts >= LENGTHS[0]
                starts_, sizes = starts[long], (ends - starts)[long]
                place = np.searchsorted(LENGTHS, sizes, "right") - 1
                np.add.at(seen[0], (place, _bin(scores(_bytes_of(data, starts_, ends[long]), sizes))), 1)
                ordinary = _bytes_of(data, starts[~long], ends[~long])
                for place, part in enumerate(np.array_split(ordinary, len(LENGTHS))):
                    pieces = len(part) // LENGTHS[place]
                    value = scores(part[: pieces * LENGTHS[place]], np.full(pieces, LENGTHS[place]))
                    np.add.at(seen[1, place], _bin(value[value < np.inf]), 1)
        at = np.nonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (*at, seen[at])], ["ordinary", "length", "bin", "n"])

    counts = texts.select("text").mapInArrow(run, "ordinary long, length long, bin long, n long")
    return counts.groupBy("ordinary", "length", "bin").agg(F.sum("n").alias("n"))


def _bin(score: np.ndarray) -> np.ndarray:
    """Scores in quarters; all that random strings hardly reach are one bin."""
    return np.where(score < HIGHEST, np.minimum(score, HIGHEST) * 4, BINS - 1).astype(np.int64)


def highest_bins(seen: np.ndarray) -> np.ndarray:
    """The highest bin that counts as random for each length, or -1, from counts by (ordinary, length, bin)."""
    found, ordinary = seen
    chance = (np.cumsum(ordinary, axis=1) + 1) / (ordinary.sum(axis=1, keepdims=True) + 1)
    good = chance * found.sum(axis=1, keepdims=True) <= FALSE_SHARE * np.cumsum(found, axis=1)
    good[:, -1] = False
    return np.where(good.any(axis=1), BINS - 1 - np.argmax(good[:, ::-1], axis=1), -1)


def learn_limits(docs: DataFrame) -> list[int]:
    """The highest bin of each length, from all texts of ``docs``; a few hundred counts reach the driver."""
    seen = np.zeros((2, len(LENGTHS), BINS), np.int64)
    for row in _counted(docs).collect():
        seen[row.ordinary, row.length, row.bin] = row.n
    return highest_bins(seen).tolist()


def fixed_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, rank of the kind, and end of what the fixed patterns find."""
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 8] if ":" in text or "=" in text else []
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(spans)


def _random_spans(data: np.ndarray, offsets: np.ndarray, limits: np.ndarray) -> list[list[tuple[int, int]]]:
    """Start and end (code points) of the strings of each text that pass as random."""
    starts, ends, _ = word_runs(data, offsets, CLASSES)
    long = ends - starts >= LENGTHS[0]
    starts, ends = starts[long], ends[long]
    place = np.searchsorted(LENGTHS, ends - starts, "right") - 1
    keep = _bin(scores(_bytes_of(data, starts, ends), ends - starts)) <= limits[place]
    starts, ends = starts[keep], ends[keep]
    text = np.searchsorted(offsets, starts, "right") - 1
    out: list[list[tuple[int, int]]] = [[] for _ in range(len(offsets) - 1)]
    if len(starts):
        points = np.append(0, np.cumsum((data & 0xC0) != 0x80))
        begin = points[offsets[text]]
        for row, a, b in zip(text.tolist(), (points[starts] - begin).tolist(), (points[ends] - begin).tolist()):
            out[row].append((a, b))
    return out


def _kernel(limits: list[int]) -> Callable:
    def compute(texts: pa.Array) -> list[pa.Array]:
        rows = []
        for row, data, offsets in text_slices(texts):
            for i, random in enumerate(_random_spans(data, offsets, np.array(limits))):
                base = fixed_spans(texts[row + i].as_py())
                free = [(a, 3, b) for a, b in random if not any(s < b and a < e for s, _, e in base)] if random else []
                rows.append([{"kind": KINDS[rank], "start": a, "end": b} for a, rank, b in sorted(base + free)])
        return [pa.array(rows, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))]

    return compute


def find_secrets(docs: DataFrame) -> DataFrame:
    """Add ``secrets``: kind, start and end (code points, end exclusive) of every secret in ``text``.

    Kinds are assign (a value given to a telling name), access (access key ids),
    hex (32 or more hexadecimal digits) and random (other strings that look
    generated); the last never overlap the others. Ordered by start, then kind.
    Null is an empty text. A column of ``docs`` that is named secrets is replaced.
    """
    ready(docs.sparkSession)
    return add_from_text(docs, "text", lambda limits=learn_limits(docs): _kernel(limits), [T.StructField("secrets", SPANS)])


def secret_places(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every row of ``documents``: counts by fixed kind and all places."""
    found = find_secrets(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")).drop("text")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    base = F.filter("secrets", lambda s: s["kind"] != "random")
    number = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(number, KINDS[:3]), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
