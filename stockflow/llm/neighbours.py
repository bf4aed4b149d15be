"""Near-copies among embeddings, found along sorted random projections.

Each pass gives a vector a code of sign bits of random projections, one hash
after the other, and sorts all vectors of a label by it. Vectors at a small
angle share most bits, so they come to lie close together in some pass. Every
vector is compared with a bounded window of those after it; verified pairs of
all passes together form the groups. Links are then counted exactly inside
each group, tile by tile.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockflow.llm.components import components, merge
from stockflow.llm.shipping import ready

LEAST_COSINE = 0.98
PASSES = 8
# Each vector meets at least this many after it in the order of a pass.
WINDOW = 256
BITS = 62
# Vectors in a tile when links inside a group are counted.
TILE = 1024


def _codes(passes: int):
    """Sign bits of random projections, as one sortable number per pass; the same for each size of vector."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, np.ndarray] = {}
        weights = 1 << np.arange(BITS - 1, -1, -1, dtype=np.int64)
        for batch in batches:
            sizes = batch.column(3).value_lengths().to_numpy()
            flat = batch.column(3).flatten().to_numpy(zero_copy_only=False)
            first = np.cumsum(sizes) - sizes
            codes = np.empty((batch.num_rows, passes), np.int64)
            for size in np.unique(sizes).tolist():
                if size not in planes:
                    planes[size] = np.random.default_rng([size, 5]).standard_normal((size, passes * BITS)).astype(np.float32)
                rows = np.flatnonzero(sizes == size)
                for at in range(0, len(rows), 2048):
                    some = rows[at : at + 2048]
                    signs = (flat[first[some][:, None] + np.arange(size)] @ planes[size] > 0).reshape(len(some), passes, BITS)
                    codes[some] = signs @ weights
            lists = pa.ListArray.from_arrays(pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * passes), pa.array(codes.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "codes"])

    return run


def sorted_places(df: DataFrame, columns: list[str], out: str) -> DataFrame:
    """Add each row's place, from 0, in the order of ``columns`` over the whole table.

    Rows are sorted in ranges and stored; each range then adds the number of
    rows before it, a table with one row per range.
    """
    held = (
        df.repartitionByRange(*columns).sortWithinPartitions(*columns)
        .withColumn("__range", F.spark_partition_id())
        .withColumn("__at", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))).checkpoint()
    )
    before = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    starts = held.groupBy("__range").agg(F.count("*").alias("__n")).select("__range", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__start"))
    return held.join(F.broadcast(starts), "__range").withColumn(out, F.col("__start") + F.col("__at")).drop("__range", "__at", "__start")


def _unit(column: pa.Array) -> np.ndarray:
    """Lists of one length as rows of length 1, in double precision."""
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _window_links(least: float):
    """Links among the vectors of a block and between them and the next block, as few as join each group."""

    def run(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by("place").combine_chunks()
        own = int((table["place"].to_numpy() // WINDOW == key[0].as_py()).sum())
        group = table["group"].to_numpy()
        ids, labels = table["vec_id"].to_numpy(), np.arange(table.num_rows)
        edges = np.flatnonzero(np.diff(group, prepend=-1, append=-1))
        for a, b in zip(edges[:-1], edges[1:]):
            if a < own and b - a > 1:
                unit = _unit(table["embedding"].chunk(0)[a:b])
                p, q = np.nonzero(unit[: own - a] @ unit.T >= least)
                later = q > p
                merge(labels, p[later] + a, q[later] + a)
        joined = np.flatnonzero(labels != np.arange(len(labels)))
        return pa.table({"a": ids[joined], "b": ids[labels[joined]]})

    return run


def _count_links(least: float):
    """For every pair of tiles of a group, how many vectors each vector is linked with, repeats counted."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, links = [], []
            for row in range(batch.num_rows):
                x, y = (batch.column(side)[row].values for side in (0, 1))
                near = _unit(x.field("embedding")) @ _unit(y.field("embedding")).T >= least
                ids.append(x.field("vec_id").to_numpy())
                links.append(near @ y.field("copies").to_numpy())
            if ids:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(ids)), pa.array(np.concatenate(links))], ["vec_id", "links"])

    return run


def near_vectors(vectors: DataFrame, least: float = LEAST_COSINE, passes: int = PASSES) -> DataFrame:
    """Groups of vectors with a cosine of ``least`` or more between neighbours, within a label.

    ``vectors`` has vec_id, embedding and label. Returns one row per vector:
    vec_id, n_links (other vectors linked directly), component_id (smallest
    vec_id reachable) and kept (whether that is the vector itself). Vectors
    that are null, empty, zero or hold null or non-finite numbers, and those
    without a label or vec_id, link with nothing. Equal vectors are compared
    once; vectors of different lengths are never linked.
    """
    ready(vectors.sparkSession)
    narrow = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label", F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists("embedding", lambda x: x != 0)
    usable = narrow.where(F.col("label").isNotNull() & F.col("vec_id").isNotNull() & finite)
    unique = usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")).select("vec_id", "label", "copies", "embedding").checkpoint()
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in unique.schema)
    coded = unique.mapInArrow(_codes(passes), f"{kinds}, codes array<long>")
    spread = coded.select("vec_id", "embedding", "label", F.size("embedding").alias("size"), F.posexplode("codes").alias("pass", "code"))
    placed = sorted_places(spread, ["pass", "label", "size", "code", "vec_id"], "place")
    block = F.floor(F.col("place") / WINDOW)
    blocks = placed.select(
        "vec_id", "embedding", "place", F.abs(F.xxhash64("pass", "label", "size")).alias("group"),
        F.explode(F.array(block, block - 1)).alias("block"))
    links = blocks.groupBy("block").applyInArrow(_window_links(least), "a long, b long")
    groups = components(links).checkpoint()
    members = unique.join(groups, unique["vec_id"] == groups["node"])
    sizes = members.groupBy("component").agg(F.ceil(F.count("*") / TILE).alias("tiles"))
    tiles = (
        members.join(sizes, "component")
        .groupBy("component", F.pmod(F.xxhash64("vec_id"), "tiles").alias("tile"))
        .agg(F.collect_list(F.struct("vec_id", "copies", "embedding")).alias("held"))
    )
    pairs = tiles.select("component", F.col("held").alias("x")).join(tiles.select("component", F.col("held").alias("y")), "component").select("x", "y")
    counted = pairs.mapInArrow(_count_links(least), "vec_id long, links long").groupBy("vec_id").agg(F.sum("links").alias("links"))
    found = (
        unique.join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left").join(counted, "vec_id", "left")
        .select("label", "embedding", (F.coalesce("links", "copies") - 1).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
    )
    linked = usable.join(found, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = narrow.where(F.col("label").isNull() | F.col("vec_id").isNull() | F.col("embedding").isNull() | ~F.coalesce(finite, F.lit(False)))
    rows = linked.unionByName(alone.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")))
    return rows.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-copies over the whole ``embeddings`` table."""
    return near_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
