"""Allocation of pending outflows against the current stock.

``fefo_allocate`` draws the demand of all draft outflows from the current
batches, first expired first out; ``admit_in_order`` decides which draft
outflows serial approval would accept. Both take documents in entry order:
created_at (unknown last), then doc_type, then doc_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.operators.admission import admit_serially
from stockflow.operators.fefo import allocate, fefo_bucket, fefo_order
from stockflow.operators.running import day_of
from stockflow.sources.tables import warehouse

OUTFLOWS = ("disbursement", "writeoff")


def entry_order():
    """Documents in entry order: created_at (unknown last), doc_type, doc_id."""
    return [F.col("created_at").asc_nulls_last(), F.col("doc_type").asc(), F.col("doc_id").asc()]


def draft_outflow_demand(wh) -> DataFrame:
    """One row per (draft outflow, item): summed demand, first line id and entry time."""
    docs = wh.stock_documents.where(
        F.col("doc_type").isin(*OUTFLOWS) & (F.col("status") == "draft")
    ).select("doc_type", "doc_id", "created_at")
    per_item = (
        wh.document_lines.join(docs, ["doc_type", "doc_id"], "left_semi")
        .groupBy("doc_type", "doc_id", "item_id")
        .agg(F.sum("quantity").alias("required"), F.min("detail_id").alias("first_detail_id"))
    )
    return per_item.join(docs, ["doc_type", "doc_id"])


def open_batches(wh) -> DataFrame:
    return wh.item_batches.where(F.col("quantity") > 0).select("item_id", "batch_id", "expiry_date", "quantity")


def fefo_allocate(spark: SparkSession, source) -> DataFrame:
    """Draw all draft outflow demand from current batches, first expired first out.

    Expired batches are not skipped; undated batches come last. Demand beyond
    an item's batches gets no row, and sufficiency is not checked here.
    """
    wh = warehouse(spark, source)
    demand = draft_outflow_demand(wh).withColumnRenamed("required", "quantity")
    return allocate(
        open_batches(wh),
        demand,
        supply_order=fefo_order(),
        demand_order=entry_order(),
        demand_keys=["doc_type", "doc_id"],
        supply_bucket=fefo_bucket(),
        demand_bucket=day_of("created_at"),
    )


def admit_in_order(spark: SparkSession, source) -> DataFrame:
    """Which draft outflows (with lines) serial approval in entry order would accept."""
    wh = warehouse(spark, source)
    demand = draft_outflow_demand(wh)
    stock = wh.stock_items.select("item_id", F.col("quantity").alias("stock"))
    decided = admit_serially(demand, stock, ["doc_type", "doc_id"], entry_order(), day_of("created_at"))
    return decided.groupBy("doc_type", "doc_id").agg(F.min("accepted").alias("accepted"))


# ------------------------------------------------------------ reference SQL (DuckDB, tables as views)

FEFO_ALLOCATE_SQL = """
WITH dem AS (
  SELECT l.doc_type, l.doc_id, l.item_id, sum(l.quantity) AS q, any_value(d.created_at) AS created_at
  FROM document_lines l JOIN stock_documents d USING (doc_type, doc_id)
  WHERE l.doc_type IN ('disbursement', 'writeoff') AND d.status = 'draft'
  GROUP BY l.doc_type, l.doc_id, l.item_id
), di AS (
  SELECT *, sum(q) OVER (PARTITION BY item_id ORDER BY created_at NULLS LAST, doc_type, doc_id
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS e FROM dem
), si AS (
  SELECT item_id, batch_id, quantity AS q,
         sum(quantity) OVER (PARTITION BY item_id ORDER BY expiry_date NULLS LAST, batch_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS e
  FROM item_batches WHERE quantity > 0
)
SELECT di.doc_type, di.doc_id, di.item_id, si.batch_id,
       CAST(least(di.e, si.e) - greatest(di.e - di.q, si.e - si.q) AS BIGINT) AS quantity
FROM di JOIN si ON si.item_id = di.item_id AND si.e - si.q < di.e AND di.e - di.q < si.e
"""
