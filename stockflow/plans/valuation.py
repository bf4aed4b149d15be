"""Stock value at moving average cost.

An item's unit cost after a movement is a linear function of the cost before
it, and so is the cost of what leaves. Linear functions compose, so movements
are first folded into one function per hour, hours into months, and the months
of an item are then walked in order. No task needs all movements of an item.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.functions.expiry import utc_date
from stockflow.operators.running import day_of, prefix_sum, value_range
from stockflow.plans.analysis import item_movement_report
from stockflow.plans.history import signed_delta
from stockflow.sources.tables import warehouse

# cost after = a * cost + b; cost of what left = c * cost + d.
STEP = ("a", "b", "c", "d")


def _then(first: Column, second: Column) -> Column:
    """One step that does what two steps do in turn."""
    return F.struct(
        (second["a"] * first["a"]).alias("a"), (second["a"] * first["b"] + second["b"]).alias("b"),
        (first["c"] + second["c"] * first["a"]).alias("c"), (first["d"] + second["c"] * first["b"] + second["d"]).alias("d"),
    )


def _folded(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One step per key that does what its rows do in ``order``."""
    steps = F.array_sort(F.collect_list(F.struct(*order, *STEP)))
    nothing = F.struct(*[F.lit(v).alias(n) for n, v in zip(STEP, (1.0, 0.0, 0.0, 0.0))])
    return rows.groupBy(*keys).agg(F.aggregate(steps, nothing, _then).alias("_step")).select(*keys, "_step.*")


def stock_valuation(spark: SparkSession, source) -> DataFrame:
    """Units, unit cost and value of every item at each month's end, and the cost of what left in the month.

    Months are those of ``item_movement_report``. A purchase averages its price
    into the cost by the units held before it; with none held, its price is the
    new cost. Prices that are NULL count as 0.
    """
    wh = warehouse(spark, source)
    docs = wh.stock_documents.where(F.col("status") == "approved").select("doc_type", "doc_id", "approved_at")
    price = F.coalesce("price", F.lit(0)).cast("double")
    never = F.col("approved_at").isNull()
    moves = wh.document_lines.join(docs, ["doc_type", "doc_id"]).select(
        "item_id", "doc_type", "doc_id", "detail_id", "approved_at", "quantity", price.alias("price"), signed_delta().alias("delta"),
        never.alias("never"), F.trunc(utc_date("approved_at"), "month").alias("month"),
    )
    purchase = F.col("doc_type") == "purchase"
    first = F.min(F.when(purchase, F.struct("never", "approved_at", "doc_type", "doc_id", "detail_id", "price")))["price"]
    totals = moves.groupBy("item_id").agg(F.sum("delta").alias("net"), first.alias("first_price"))
    items = wh.stock_items.select("item_id", F.col("quantity").alias("stored"), F.coalesce("purchase_price", F.lit(0)).cast("double").alias("own_price"))
    items = items.join(totals, "item_id", "left").select(
        "item_id", (F.col("stored") - F.coalesce("net", F.lit(0))).alias("opening"), F.coalesce("first_price", "own_price").alias("cost"))

    order = [F.col("approved_at").asc_nulls_last(), F.col("doc_type"), F.col("doc_id"), F.col("detail_id")]
    moves = prefix_sum(moves, ["item_id"], order, F.col("delta"), "running", bucket=day_of("approved_at")).join(items, "item_id")
    held, units = F.col("opening") + F.col("running") - F.col("delta"), F.col("quantity")
    averaged, sole = purchase & (held > 0), purchase & (held <= 0)
    steps = moves.select(
        "item_id", "month", "never", "approved_at", "doc_type", "doc_id", "detail_id",
        F.date_trunc("hour", "approved_at").alias("hour"),
        # Movements without a time are split by document instead.
        F.when(never, F.col("doc_type")).alias("kind"), F.when(never, value_range("doc_id")).alias("part"),
        F.when(averaged, held / (held + units)).when(sole, 0.0).otherwise(1.0).alias("a"),
        F.when(averaged, units * F.col("price") / (held + units)).when(sole, F.col("price")).otherwise(0.0).alias("b"),
        F.when(purchase, 0.0).otherwise(units.cast("double")).alias("c"), F.lit(0.0).alias("d"),
    )
    hours = _folded(steps, ["item_id", "month", "hour", "kind", "part"], ["approved_at", "doc_type", "doc_id", "detail_id"])
    months = _folded(hours, ["item_id", "month"], ["hour", "kind", "part"]).select(F.col("item_id").alias("_item"), F.col("month").alias("_month"), F.struct(*STEP).alias("step"))

    rows = item_movement_report(spark, wh).select("item_id", "month", F.col("closing").alias("units"))
    rows = rows.join(months, (F.col("item_id") == F.col("_item")) & F.col("month").eqNullSafe(F.col("_month")), "left")
    walked = rows.groupBy("item_id").agg(F.array_sort(F.collect_list(F.struct(F.col("month").isNull().alias("last"), "month", "units", "step"))).alias("months"))
    start = F.struct(F.col("cost").alias("cost"), F.array().cast("array<struct<cost:double,out:double>>").alias("ends"))

    def walk(state: Column, row: Column) -> Column:
        step = row["step"]
        cost = F.coalesce(step["a"] * state["cost"] + step["b"], state["cost"])
        out = F.coalesce(step["c"] * state["cost"] + step["d"], F.lit(0.0))
        return F.struct(cost.alias("cost"), F.concat(state["ends"], F.array(F.struct(cost.alias("cost"), out.alias("out")))).alias("ends"))

    ends = F.aggregate("months", start, walk, lambda state: state["ends"])
    each = walked.join(items, "item_id").select("item_id", F.explode(F.arrays_zip("months", ends.alias("ends"))).alias("m"))
    return each.select(
        "item_id", "m.months.month", "m.months.units", F.col("m.ends.cost").alias("unit_cost"),
        (F.col("m.months.units") * F.col("m.ends.cost")).alias("value"), F.col("m.ends.out").alias("cost_out"),
    )
