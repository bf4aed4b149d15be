"""Stretches of a text that repeat the same words over and over.

A run is a stretch of words with smallest period p that is at least three
periods and ``SHORTEST`` words long and can't be extended. Runs are found from
string synchronising sets (Kempa and Kociumaka, 2019): at every dyadic scale,
the context with the smallest hash within each window is selected. Where a text
repeats, it selects the same contexts again, so two neighbouring selections with
equal contexts lie one period apart. Each such pair proposes a period, which is
extended as far as the words allow.

Inside a run of a much smaller period contexts tie with themselves; such pairs
are left to the smaller scales. Periods below ``SMALL`` are found by comparing
every word with the word that many places before.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from stockflow.llm.columns import add_from_text, text_slices
from stockflow.llm.repeats import window_minima
from stockflow.llm.shipping import ready
from stockflow.llm.tokens import BASE, BASE_INVERSE, byte_values, mix, powers, run_hashes, word_runs

SHORTEST = 24
SMALL = 8
SPACES = (32, *range(9, 14))
VALUES = byte_values(lower=False, seed=5)
CLASSES = np.ones(256, np.uint8)
CLASSES[list(SPACES)] = 0
RUNS = T.ArrayType(T.StructType([T.StructField(n, T.LongType()) for n in ("start", "length", "period")]))


def _long_enough(start: np.ndarray, length: np.ndarray, period: np.ndarray) -> np.ndarray:
    keep = length >= np.maximum(SHORTEST, 3 * period)
    return np.stack([start[keep], length[keep], period[keep]])


def small_periods(words: np.ndarray) -> list[np.ndarray]:
    """Runs with periods below ``SMALL``, found directly."""
    found = []
    for period in range(1, min(SMALL, len(words))):
        same = np.zeros(len(words) - period + 2, np.int8)
        same[1:-1] = words[period:] == words[:-period]
        edge = np.diff(same)
        start = np.flatnonzero(edge == 1)
        found.append(_long_enough(start, np.flatnonzero(edge == -1) - start + period, np.full(len(start), period)))
    return found


class Stretches:
    """Compares stretches of words through sums of their hashes."""

    def __init__(self, words: np.ndarray):
        self.size = len(words)
        self.powers = powers(BASE, self.size + 1)
        self.inverse = powers(BASE_INVERSE, self.size + 1)
        self.sums = np.zeros(self.size + 1, np.uint64)
        np.cumsum(words * self.powers[: self.size], out=self.sums[1:])

    def contexts(self, length: int) -> np.ndarray:
        """A hash of the ``length`` words from each place on."""
        return mix((self.sums[length:] - self.sums[:-length]) * self.inverse[: self.size - length + 1])

    def reach(self, at: np.ndarray, period: np.ndarray, step: int) -> np.ndarray:
        """How many words from ``at`` on (or before it, if ``step`` is -1) equal those a period later."""
        length = np.zeros(len(at), np.int64)
        for bit in reversed(range(int(self.size).bit_length())):
            longer = length + (1 << bit)
            low, high = (at, at + longer) if step > 0 else (at - longer, at)
            inside = (low >= 0) & (high + period <= self.size)
            low, high = np.where(inside, low, 0), np.where(inside, high, 0)
            here, later = self.sums[high] - self.sums[low], self.sums[high + period * inside] - self.sums[low + period * inside]
            length = np.where(inside & (here * self.powers[period] == later), longer, length)
        return length


def periods_at(words: np.ndarray, scale: int) -> list[np.ndarray]:
    """Runs with periods from twice to four times ``scale``, proposed by equal contexts."""
    found = []
    stretches = Stretches(words)
    for context in (3 * scale, 4 * scale):
        if len(words) < context + scale:
            break
        hashes = stretches.contexts(context)
        bits = np.uint64(len(hashes).bit_length())
        ranked = (hashes >> bits << bits) | np.arange(len(hashes), dtype=np.uint64)
        chosen = (window_minima(ranked, scale) & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
        chosen = chosen[np.diff(chosen, prepend=-1) != 0]
        chosen = chosen[np.argsort(hashes[chosen], kind="stable")]
        period = np.diff(chosen)
        pair = (hashes[chosen[1:]] == hashes[chosen[:-1]]) & (period >= 2 * scale) & (period <= context + 1)
        at, period = chosen[:-1][pair], period[pair]
        if len(at):
            before, after = stretches.reach(at, period, -1), stretches.reach(at, period, 1)
            found.append(_long_enough(at - before, before + after + period, period))
    return found


def runs_of(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Start, length and period of all runs in texts that begin at the places ``first`` of ``words``.

    Starts count over all texts; rows are ordered by start, then period.
    """
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    # A word of its own ends each text, so that no run passes from one into the next.
    ends = mix(np.arange(1, len(first), dtype=np.uint64) * BASE)
    words = np.insert(words, first[1:], ends)
    place = np.insert(np.arange(len(text)), first[1:], -1)
    longest = np.repeat(np.diff(first), np.diff(first) + 1)
    words, place, longest = (x[longest >= SHORTEST] for x in (words, place, longest))
    found = [np.zeros((3, 0), np.int64)]
    for runs in small_periods(words):
        runs[0] = place[runs[0]]
        found.append(runs)
    scale = SMALL // 2
    while len(words):
        for runs in periods_at(words, scale):
            runs[0] = place[runs[0]]
            found.append(runs)
        scale *= 2
        words, place, longest = (x[longest >= 6 * scale] for x in (words, place, longest))
    start, length, period = np.concatenate(found, axis=1)
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    # Of equal stretches, the one with the smallest period counts.
    new = np.append(True, (np.diff(start) != 0) | (np.diff(length) != 0))[: len(start)]
    start, length, period = start[new], length[new], period[new]
    order = np.lexsort((period, start))
    return np.stack([start[order], length[order], period[order]])


def _joined(data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Some words of each text, joined by one space: all bytes, and the number of bytes before each text."""
    data, mark = data.copy(), np.zeros(len(data) + 1, np.int8)
    followed = np.append(text[1:] == text[:-1], False)[: len(text)]
    data[ends[followed]] = 32
    mark[starts] += 1
    np.add.at(mark, ends + followed, -1)
    kept = np.cumsum(mark[:-1], dtype=np.int8).astype(bool)
    return data[kept], np.append(0, np.cumsum(kept))[offsets]


def _kernel() -> Callable:
    def compute(texts: pa.Array) -> list[pa.Array]:
        runs, counts, sizes, parts = [np.zeros((3, 0), np.int64)], [], [], []
        for _, data, offsets in text_slices(texts):
            starts, ends, first = word_runs(data, offsets, CLASSES)
            found = runs_of(run_hashes(data, starts, ends, VALUES), first)
            text = np.searchsorted(first, found[0], "right") - 1
            again = np.zeros(len(starts) + 1, np.int64)
            np.add.at(again, found[0] + found[2], 1)
            np.add.at(again, found[0] + found[1], -1)
            keep = np.cumsum(again[:-1]) == 0
            owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
            bytes_, at = _joined(data, offsets, starts[keep], ends[keep], owner[keep])
            parts.append(bytes_.tobytes())
            sizes.append(np.diff(at))
            counts.append(np.bincount(text, minlength=len(first) - 1))
            found[0] -= first[text]
            runs.append(found)
        columns = np.concatenate(runs, axis=1)
        places = np.append(0, np.cumsum(np.concatenate(counts))).astype(np.int32)
        rows = pa.StructArray.from_arrays([pa.array(c) for c in columns], ["start", "length", "period"])
        ends_ = np.append(0, np.cumsum(np.concatenate(sizes))).astype(np.int64)
        kept = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(ends_), pa.py_buffer(b"".join(parts)))
        return [pa.ListArray.from_arrays(pa.array(places), rows), kept.cast(pa.string())]

    return compute


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Add all runs of each text, and the text with every run cut to its first period.

    Words are separated by ASCII white space and numbered from 0. ``runs`` holds
    start, length and period, ordered by start, then period; ``collapsed`` the
    words that are left, joined by one space. Null is an empty text. Columns of
    ``docs`` that have these names are replaced.
    """
    ready(docs.sparkSession)
    return add_from_text(docs, "text", _kernel, [T.StructField("runs", RUNS), T.StructField("collapsed", T.StringType())])
