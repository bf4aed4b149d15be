"""Finding benchmark passages in training documents with sorted word suffixes.

Each slice of documents (a shard) gets its own suffix array over words. Every
suffix of every benchmark item is binary-searched in it; places that share a
window of words are joined to longest verbatim matches with their location.
Shards need nothing from each other, so one scan of the documents does it all.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockflow.llm.columns import add_from_text, text_slices
from stockflow.llm.shipping import ready
from stockflow.llm.tokens import byte_values, rolling, run_hashes, word_runs

WINDOW = 10
# Characters of benchmark text that are sent to the tasks at once; more items go in further scans.
QUERY_CHARACTERS = 50_000_000
VALUES = byte_values()


def _classes() -> np.ndarray:
    """1 for bytes of words: digits, letters and everything beyond ASCII."""
    kinds = np.zeros(256, np.uint8)
    for low, high in ((48, 58), (65, 91), (97, 123), (128, 256)):
        kinds[low:high] = 1
    return kinds


CLASSES = _classes()


def suffix_keys(words: np.ndarray, at: np.ndarray, ends: np.ndarray, depth: int) -> np.ndarray:
    """Sortable keys of the suffixes that begin at ``at``: their first ``depth`` words, zeros from ``ends`` on."""
    places = at[:, None] + np.arange(depth)
    inside = places < ends[:, None]
    table = np.where(inside, words[np.minimum(places, max(len(words) - 1, 0))], np.uint64(0))
    return table.astype(">u8").view(f"S{8 * depth}").ravel()


class Queries:
    """The benchmark items' windows, ready to be searched in a shard.

    An item of fewer than ``window`` words is one window; one without words has none.
    """

    def __init__(self, texts: pa.Array, window: int = WINDOW):
        self.window = window
        hashes, item, place, size = [], [], [], []
        for row, data, offsets in text_slices(texts.fill_null("")):
            starts, ends, first = word_runs(data, offsets, CLASSES)
            words = run_hashes(data, starts, ends, VALUES)
            for i, (a, b) in enumerate(zip(first[:-1], first[1:])):
                n = min(window, b - a)
                if n:
                    at = np.arange(a, b - n + 1)
                    hashes.append(suffix_keys(words, at, np.full(len(at), b), window))
                    item.append(np.full(len(at), row + i))
                    place.append(at - a)
                    size.append(np.full(len(at), n))
        join = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, kind)
        self.keys, self.item = join(hashes, f"S{8 * window}"), join(item, np.int64)
        self.place, self.size = join(place, np.int64), join(size, np.int64)
        # The highest key that still begins with a shorter window's words.
        table = self.keys.view(">u8").reshape(-1, window).copy()
        table[np.arange(window) >= self.size[:, None]] = np.uint64(2**64 - 1)
        self.last = table.view(self.keys.dtype).ravel()
        # A bit per hash of the first words of a window: most suffixes of a shard begin with none of them.
        self.gram = int(min([3, *self.size]))
        self.known = np.zeros(1 << 20, bool)
        heads = self.keys.view(">u8").reshape(-1, window)[:, : self.gram].astype(np.uint64)
        for head in np.unique(heads, axis=0):
            self.known[rolling(head, self.gram) >> np.uint64(44)] = True

    def search(self, words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
        """Longest verbatim matches in a shard: text, item, first word in the text, number of words."""
        none = (np.zeros(0, np.int64),) * 4
        if not len(self.keys) or len(words) < self.gram:
            return none
        at = np.flatnonzero(self.known[rolling(words, self.gram) >> np.uint64(44)])
        text = np.searchsorted(first, at, "right") - 1
        keys = suffix_keys(words, at, first[text + 1], self.window)
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        low, high = np.searchsorted(keys, self.keys, "left"), np.searchsorted(keys, self.last, "right")
        found = high - low
        if not found.sum():
            return none
        query = np.repeat(np.arange(len(found)), found)
        suffix = order[np.arange(found.sum()) - np.repeat(np.cumsum(found) - found, found) + np.repeat(low, found)]
        text, begin, item = text[suffix], at[suffix], self.item[query]
        # Windows on one diagonal of text and item that follow each other are one longer match.
        shift = begin - self.place[query]
        turn = np.lexsort((begin, shift, item, text))
        text, begin, item, shift, size = text[turn], begin[turn], item[turn], shift[turn], self.size[query][turn]
        new = np.ones(len(turn), bool)
        new[1:] = (np.diff(text) != 0) | (np.diff(item) != 0) | (np.diff(shift) != 0) | (np.diff(begin) != 1)
        runs = np.flatnonzero(new)
        length = np.diff(np.append(runs, len(turn))) - 1 + size[runs]
        return text[runs], item[runs], begin[runs] - first[text[runs]], length


def find_matches(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, prefix: str = "") -> DataFrame:
    """Add to every document where it repeats benchmark items word for word.

    ``benchmark`` has item_id and text. Added columns, their names after
    ``prefix``: n_words, n_hit (words inside any match) and matches, an array of
    item_id, word (first word's place), words (length). Texts are compared
    without regard to ASCII case and to anything but words; null has no words.
    """
    spark = docs.sparkSession
    ready(spark)
    total = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + total // QUERY_CHARACTERS
    item_type = benchmark.schema["item_id"].dataType
    match = T.StructType([T.StructField("item_id", item_type), T.StructField("word", T.LongType()), T.StructField("words", T.LongType())])
    fields = [T.StructField(f"{prefix}n_words", T.LongType()), T.StructField(f"{prefix}matches", T.ArrayType(match))]
    out = docs
    for block in range(blocks):
        items = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).select("item_id", "text").toArrow()
        ids = items["item_id"].combine_chunks()
        queries = Queries(items["text"].combine_chunks().cast(pa.string()), window)
        sent = spark.sparkContext.broadcast((queries, ids))

        def make(sent=sent):
            def compute(texts: pa.Array) -> list[pa.Array]:
                queries, ids = sent.value
                counts, found = [], []
                for row, data, offsets in text_slices(texts):
                    starts, ends, first = word_runs(data, offsets, CLASSES)
                    counts.append(np.diff(first))
                    text, *rest = queries.search(run_hashes(data, starts, ends, VALUES), first)
                    found.append((text + row, *rest))
                text, item, begin, length = (np.concatenate(x) for x in zip(*found))
                places = np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32)
                rows = pa.StructArray.from_arrays([ids.take(pa.array(item)), pa.array(begin), pa.array(length)], ["item_id", "word", "words"])
                return [pa.array(np.concatenate(counts)), pa.ListArray.from_arrays(places, rows)]

            return compute

        earlier = out
        if block:
            earlier = out.withColumnRenamed(f"{prefix}matches", f"{prefix}earlier")
        out = add_from_text(earlier, "text", make, fields)
        if block:
            out = out.withColumn(f"{prefix}matches", F.concat(f"{prefix}earlier", f"{prefix}matches")).drop(f"{prefix}earlier")
    spans = F.array_sort(F.transform(f"{prefix}matches", lambda m: F.struct(m["word"].alias("a"), (m["word"] + m["words"]).alias("b"))))
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end"))
    union = F.aggregate(spans, start, lambda s, m: F.struct(
        (s["n"] + F.greatest(F.lit(0), m["b"] - F.greatest(m["a"], s["end"]))).cast("long").alias("n"), F.greatest(s["end"], m["b"]).alias("end")))
    return out.withColumn(f"{prefix}n_hit", F.when(F.size(f"{prefix}matches") == 0, 0).otherwise(union["n"]).cast("long"))


def decontaminate(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The rows of ``docs`` that hold no window of any benchmark item, unchanged."""
    return find_matches(docs, benchmark, window, "__found_").where("__found_n_hit = 0").select(*docs.columns)


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = find_matches(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item_id"].cast("string"))))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
