"""First-expired-first-out allocation of demand to batches, as interval matching.

Per item, the batches are laid end to end in FEFO order (expiry, undated
last, then batch id) and the demands end to end in their own order. Each unit
of demand at position ``p`` takes the unit of supply at the same position.
Instead of joining every batch with every demand of the item, the start
points of both sequences are merged and sorted once: between two consecutive
start points the owning batch and the owning demand are constant, so each
segment is one (demand, batch) draw. The work is linear in batches plus
demands, with no pairwise join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.operators.running import day_of, prefix_sum, value_range

# Units per part of an item's line of units; each part is worked on by itself.
PART = 1 << 20


def fefo_order(expiry: str = "expiry_date", tie: str = "batch_id") -> list[Column]:
    """FEFO order: dated batches by expiry, undated last, then by the tie-breaker."""
    return [F.col(expiry).asc_nulls_last(), F.col(tie).asc()]


def fefo_bucket(expiry: str = "expiry_date") -> Column:
    """Ordered parts of ``fefo_order``."""
    return day_of(expiry)


def allocate(
    supply: DataFrame,
    demand: DataFrame,
    supply_order: list[Column],
    demand_order: list[Column],
    demand_keys: list[str],
    supply_key: str = "batch_id",
    item: str = "item_id",
    supply_bucket: Column | None = None,
    demand_bucket: Column | None = None,
) -> DataFrame:
    """Pair supply units with demand units per item in the two given orders.

    ``supply`` has ``item``, ``supply_key`` and ``quantity`` (> 0); ``demand``
    has ``item``, the ``demand_keys`` and ``quantity`` (> 0). Returns one row per
    (demand, supply) pair that shares at least one unit, with that ``quantity``.
    Demand beyond an item's supply gets no row. The buckets split an item's rows
    into ordered parts (see ``running``), so that one item is not one task.
    """
    s = prefix_sum(supply, [item], supply_order, F.col("quantity"), "_end", supply_bucket).select(
        item, supply_key, (F.col("_end") - F.col("quantity")).alias("pos"), F.col("_end").alias("s_end")
    )
    d = prefix_sum(demand, [item], demand_order, F.col("quantity"), "_end", demand_bucket).select(
        item,
        F.struct(*demand_keys).alias("_dk"),
        (F.col("_end") - F.col("quantity")).alias("pos"),
        F.col("_end").alias("d_end"),
    )
    s_total = s.groupBy(item).agg(F.max("s_end").alias("s_total"))
    d_total = d.groupBy(item).agg(F.max("d_end").alias("d_total"))
    cap = s_total.join(d_total, item).select(item, F.least("s_total", "d_total").alias("cap"))

    # One row per start point; a position can start at most one batch and one demand.
    points = (
        s.select(item, "pos", F.col(supply_key).alias("_sk"), F.lit(None).cast(d.schema["_dk"].dataType).alias("_dk"))
        .unionByName(d.select(item, "pos", F.lit(None).cast(s.schema[supply_key].dataType).alias("_sk"), "_dk"))
        .join(cap, item)
        .where(F.col("pos") < F.col("cap"))
        .groupBy(item, "pos", "cap")
        .agg(F.max("_sk").alias("_sk"), F.max("_dk").alias("_dk"))
    )
    # The owners of a position are those of the last start points up to it: inside
    # the same part, or else the last ones of the parts before.
    points = points.withColumn("_part", value_range("pos", PART))
    by_item = Window.partitionBy(item).orderBy("_part")
    before = by_item.rowsBetween(Window.unboundedPreceding, -1)
    parts = points.groupBy(item, "_part").agg(
        F.min("pos").alias("_first"),
        *[F.max_by(k, F.when(F.col(k).isNotNull(), F.col("pos"))).alias(k) for k in ("_sk", "_dk")],
    ).select(
        item,
        "_part",
        F.last("_sk", ignorenulls=True).over(before).alias("_sk_before"),
        F.last("_dk", ignorenulls=True).over(before).alias("_dk_before"),
        F.lead("_first").over(by_item).alias("_first_after"),
    )
    w = Window.partitionBy(item, "_part").orderBy("pos")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seg = points.select(
        "*",
        F.last("_sk", ignorenulls=True).over(upto).alias("_sk_here"),
        F.last("_dk", ignorenulls=True).over(upto).alias("_dk_here"),
        F.lead("pos").over(w).alias("_next_here"),
    ).join(parts, [item, "_part"]).select(
        item,
        "pos",
        F.coalesce("_sk_here", "_sk_before").alias("_sk"),
        F.coalesce("_dk_here", "_dk_before").alias("_dk"),
        F.coalesce("_next_here", "_first_after", "cap").alias("_next"),
    )
    draws = (
        seg.where(F.col("_sk").isNotNull() & F.col("_dk").isNotNull())
        .withColumn("quantity", F.col("_next") - F.col("pos"))
        .where(F.col("quantity") > 0)
        .groupBy(item, "_dk", "_sk")
        .agg(F.sum("quantity").alias("quantity"))
    )
    return draws.select(
        *[F.col(f"_dk.{k}").alias(k) for k in demand_keys],
        item,
        F.col("_sk").alias(supply_key),
        F.col("quantity").cast("long").alias("quantity"),
    )
