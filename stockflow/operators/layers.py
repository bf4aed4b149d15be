"""Splitting an item's FEFO history into layers that can be replayed apart.

Order an item's batches by expiry. Whatever comes later in this order is touched
only by demand that all earlier batches together couldn't meet at that moment. For
the first batches taken as one pool, the demand left over up to any event is the
most by which demand ever exceeded receipts until then: a running maximum of
running sums, which needs neither a queue nor one task per item. So the demand that
each layer of batches has to meet is known without replaying the layers before it.

A round cuts every range of layers into ``WAYS``; the number of rounds grows with the
logarithm of an item's batches, and items with one layer take part in none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.operators.running import prefix_sum, prefix_sums, value_range

WAYS = 8
DAY = 86_400_000_000
UNDATED = (1 << 62) - 1
IN_ORDER = ("ord_micros", "doc_type", "doc_id", "source_detail_id")


def _leftover(events: DataFrame, digit: Column) -> DataFrame:
    """Per event, ``demand_<n>``: how much demand the parts 0 to n - 1 of its range leave to the others."""
    receipt = F.col("kind") == "receipt"
    order, day = [F.col(c) for c in IN_ORDER], value_range("ord_micros", DAY)
    excess = {f"excess_{n}": F.when(receipt, F.when(digit < n, -F.col("quantity")).otherwise(0)).otherwise(F.col("quantity")) for n in range(1, WAYS + 1)}
    found = prefix_sums(events, ["item_id", "range"], order, excess, day)
    before = {f"before_{n}": F.col(f"excess_{n}") for n in range(1, WAYS + 1)}
    found = prefix_sums(found, ["item_id", "range"], order, before, day, inclusive=False, largest=True)
    left = {f"demand_{n}": F.greatest(F.col(f"excess_{n}") - F.col(f"before_{n}"), F.lit(0)) for n in range(1, WAYS + 1)}
    return found.withColumns({"demand_0": F.col("quantity"), **left}).drop(*excess, *before)


def with_layers(events: DataFrame, batches: int) -> DataFrame:
    """Add ``layer`` to receipts and issues; a layer of an item has at most ``batches`` receipts.

    An issue is split into what each layer gives to it; demand that no batch can
    meet is left out where an item has several layers.
    """
    receipt = F.col("kind") == "receipt"
    expiry = F.coalesce("expiry_day", F.lit(UNDATED))
    place = prefix_sum(
        events.where(receipt), ["item_id"], [expiry, *[F.col(c) for c in IN_ORDER]], F.lit(1), "place",
        F.struct(expiry.alias("expiry"), value_range("ord_micros", DAY).alias("day")), inclusive=False)
    receipts = place.withColumn("layer", F.floor(F.col("place") / batches)).drop("place")
    last = receipts.groupBy("item_id").agg(F.max("layer").alias("last"))
    events = receipts.unionByName(events.where(~receipt).withColumn("layer", F.lit(0).cast("long")))
    events = events.join(last, "item_id", "left").withColumn("last", F.coalesce("last", F.lit(0))).checkpoint()
    top = events.agg(F.max("last")).first()[0] or 0
    width = 1
    while width <= top:
        width *= WAYS
    done = events.where("last = 0").drop("last")
    events = events.where("last > 0").drop("last").withColumn("range", F.lit(0).cast("long"))
    while width > 1:
        width //= WAYS
        digit = F.floor(F.col("layer") / width) % WAYS
        split = _leftover(events, digit)
        met = F.array(*[F.struct((F.col("range") * WAYS + n).alias("range"), (F.col(f"demand_{n}") - F.col(f"demand_{n + 1}")).alias("quantity")) for n in range(WAYS)])
        kept = [c for c in events.columns if c not in ("range", "quantity")]
        issues = split.where(~receipt).select(*kept, F.explode(met).alias("part")).select(*kept, "part.*").where("quantity > 0")
        receipts = split.where(receipt).select(*kept, "quantity", (F.col("range") * WAYS + digit).alias("range"))
        events = receipts.unionByName(issues).checkpoint()
    return done.unionByName(events.withColumn("layer", F.col("range")).drop("range"))
