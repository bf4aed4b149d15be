"""Web archives in WARC format, and an audit of their replicas by hash trees.

Every record is hashed, and records are gathered by the ranges of bytes that
they begin in, then ranges by larger ranges, up to one root per file. Replicas
whose roots agree are sound. Only where they differ does the audit look at the
next lower level, down to single records. A record that is lost, added or of
another length moves all later ones of its file, so records that differ at their
places are then matched by what they hold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockflow.llm.shipping import ready

VERSION = "WARC/1.1\r\n"
END = "\r\n\r\n"
# A lowest range has this many bytes; each higher one joins FAN of them.
RANGE = 1 << 16
FAN = 16


def write_archive(pages: DataFrame, path: str, date: str, per_file: int = 50_000) -> None:
    """Write page_id, url and html as gzip-compressed WARC files of ``per_file`` records at most.

    ``date`` is the time of capture, as in 2026-01-31T00:00:00Z. Null urls and
    pages are written as empty ones. The payload of a record is the whole html.
    """
    html = F.coalesce("html", F.lit(""))
    head = F.concat(
        F.lit(f"{VERSION}WARC-Type: resource\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Target-URI: "), F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", " "),
        F.lit(f"\r\nWARC-Date: {date}\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(html).cast("string"), F.lit(END),
    )
    writer = pages.select(F.concat(head, html).alias("value")).write.option("lineSep", END).option("compression", "gzip")
    writer.option("zlib.compress.level", "BEST_SPEED").option("maxRecordsPerFile", per_file).text(path)


def _records(spark: SparkSession, path: str, content: Column) -> DataFrame:
    """The records of all archive files in a folder with ``content``, a column made of their text ``value``."""
    lines = spark.read.option("lineSep", VERSION).text(path)
    field = lambda name: F.regexp_extract(F.substring_index("value", END, 1), rf"(?m)^{name}: <?(?:urn:page:)?([^>\r]*)", 1)
    part = F.regexp_extract("_metadata.file_name", r"-c(\d+)\.", 1)
    held = lines.select(
        F.regexp_extract("_metadata.file_name", r"^(.*?)(?:-[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}.*)?$", 1).alias("name"),
        part.alias("part"), F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("row"),
        (F.octet_length("value") + len(VERSION)).cast("long").alias("length"),
        field("WARC-Record-ID").try_cast("long").alias("page_id"), field("WARC-Target-URI").alias("url"), content,
    )
    # Files are bounded by their writer, and so is what one window holds.
    before = Window.partitionBy("name", "part").orderBy("block", "row").rowsBetween(Window.unboundedPreceding, -1)
    sized = held.withColumn("offset", F.sum("length").over(before) - len(VERSION)).where("offset is not null")
    file = F.concat_ws("/", "name", F.when(F.col("part") != "", F.col("part"))).alias("file")
    return sized.select(file, "offset", "length", "page_id", "url", held.columns[-1])


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archive files in a folder: file, offset, length, page_id, url, record.

    ``file`` is the file's name up to its writer's mark. Offsets and lengths
    count uncompressed bytes. A payload that holds the version line of the
    format counts as several records; those after the first have no page_id.
    """
    return _records(spark, path, F.col("value").alias("record"))


def manifest(spark: SparkSession, path: str) -> DataFrame:
    """The leaves of the hash trees: as ``read_records``, but with the record's SHA-256, digest, for the record.

    Records are hashed where they are read, so only digests move between tasks.
    """
    return _records(spark, path, F.sha2("value", 256).alias("digest"))


def _above(nodes: DataFrame, size: int) -> DataFrame:
    """Join nodes (file, at, digest) into ranges of ``size``; the digest is that of their places and digests in order."""
    children = F.array_sort(F.collect_list(F.struct("at", "digest")))
    joined = F.concat_ws(",", F.transform(children, lambda c: F.concat_ws(":", c["at"].cast("string"), c["digest"])))
    return nodes.groupBy("file", (F.floor(F.col("at") / size) * size).alias("at")).agg(F.sha2(joined, 256).alias("digest"))


def _differing(left: DataFrame, right: DataFrame) -> DataFrame:
    both = left.alias("l").join(right.withColumnRenamed("digest", "other"), ["file", "at"], "full")
    return both.where(~F.col("digest").eqNullSafe(F.col("other"))).select("file", "at")


def _matched(left: DataFrame, right: DataFrame) -> DataFrame:
    """Match the records of two replicas inside each file: equal ones first, then those of one page, then those at one place in the order.

    Returns what is not equal: the record of either side, or null.
    """
    order = lambda *keys: Window.partitionBy("file", *keys, "copied").orderBy("offset")
    both = left.withColumn("copied", F.lit(False)).unionByName(right.withColumn("copied", F.lit(True)))
    equal = Window.partitionBy("file", "page_id", "digest", "n")
    placed = (
        both.withColumn("n", F.row_number().over(order("page_id", "digest")))
        .withColumns({"sound": F.count("*").over(equal) == 2, "first": F.min(F.when(~F.col("copied"), F.col("offset"))).over(equal)})
        # The sound record before a damaged one tells its place in the order.
        .withColumn("after", F.last(F.when(F.col("sound"), F.col("first")), True).over(order()))
        .where("not sound")
        .withColumn("n", F.row_number().over(order("page_id")))
    )
    page = Window.partitionBy("file", "page_id", "n")
    named = placed.withColumn("paired", F.col("page_id").isNotNull() & (F.count("*").over(page) == 2))
    rest = order("after", "paired")
    # Pairs of one page have its page_id and number as their key, all others their place.
    key = F.when(F.col("paired"), F.struct(F.col("page_id").alias("a"), F.col("n").cast("long").alias("b"))).otherwise(
        F.struct(F.col("after").alias("a"), F.row_number().over(rest).cast("long").alias("b")))
    record = F.struct("offset", "page_id", "url")
    side = lambda copied: F.max(F.when(F.col("copied") == copied, record))
    return named.withColumn("key", key).groupBy("file", "paired", "key").agg(side(False).alias("l"), side(True).alias("r"))


def audit(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Where two replicas of an archive differ, from their manifests.

    Returns one row per damaged record: file, offset, page_id and url (of the
    original if it has the record), and state: changed, missing in the replica,
    or extra in it. Sound records that have only moved inside their file are
    left out. Pass stored manifests; each level reads them again.
    """
    last = max(m.agg(F.max("offset")).first()[0] or 0 for m in (original, replica))
    levels, size = [tuple(m.select("file", F.col("offset").alias("at"), "digest") for m in (original, replica))], RANGE
    sizes = [1]
    while True:
        levels.append(tuple(_above(nodes, size) for nodes in levels[-1]))
        sizes.append(size)
        if size > last:
            break
        size *= FAN
    bad = _differing(*levels.pop())
    size = sizes.pop()
    while levels:
        parent: Column = (F.floor(F.col("at") / size) * size).alias("up")
        below = [nodes.withColumn("up", parent).join(bad.withColumnRenamed("at", "up"), ["file", "up"], "left_semi").drop("up") for nodes in levels.pop()]
        bad, size = _differing(*below), sizes.pop()
    bad = bad.withColumnRenamed("at", "offset")
    bad = bad.checkpoint()
    found = _matched(*[m.select("file", "offset", "page_id", "url", "digest").join(bad, ["file", "offset"], "left_semi") for m in (original, replica)])
    state = F.when(F.col("l").isNull(), "extra").when(F.col("r").isNull(), "missing").otherwise("changed")
    return found.select("file", F.coalesce("l", "r").alias("record"), state.alias("state")).select("file", "record.*", "state")


def audit_archives(spark: SparkSession, original: str, replica: str) -> DataFrame:
    """Read two archive folders and return the records in which they differ."""
    ready(spark)
    return audit(*[manifest(spark, path).checkpoint() for path in (original, replica)])
