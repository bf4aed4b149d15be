"""Draft purchases for items that run low."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.functions.expiry import MICROS_PER_DAY, as_of_date, as_of_timestamp
from stockflow.operators.running import dense_ordered_ids
from stockflow.plans.forms import next_document_numbers
from stockflow.plans.masterdata import audit_rows
from stockflow.sources.tables import AMOUNT, MONEY, SCHEMAS, warehouse
from stockflow.sources.versions import Run, post

DEMAND_DAYS = 90


def proposals(wh, as_of=None) -> DataFrame:
    """What to order of each active item at or below its reorder level, from whom and at what price.

    An order brings the stock, with what is on order already, up to the reorder
    level plus the units issued in the last 90 days. The supplier is the last
    active one that the item was bought from.
    """
    until, approved_at = as_of_timestamp(as_of), F.col("approved_at")
    purchase, approved = F.col("doc_type") == "purchase", F.col("status") == "approved"
    lately = (approved_at < until) & (F.unix_micros(approved_at) >= F.unix_micros(until) - F.lit(DEMAND_DAYS * MICROS_PER_DAY))
    lines = wh.document_lines.select("doc_type", "doc_id", "detail_id", "item_id", "quantity", "price")
    suppliers = wh.trade_partners.where((F.col("partner_kind") == "supplier") & F.col("is_active")).select("partner_id", F.lit(True).alias("_supplies"))
    docs = wh.stock_documents.where(purchase & F.col("status").isin("draft", "approved") | (F.col("doc_type") == "disbursement") & approved & lately)
    docs = docs.select("doc_type", "doc_id", "partner_id", "status", "approved_at").join(suppliers.distinct(), "partner_id", "left")
    # NULL approval times sort first within structs, so they count as the earliest.
    offer = F.struct("approved_at", "doc_id", "detail_id", "partner_id", "price")
    history = lines.join(docs, ["doc_type", "doc_id"]).groupBy("item_id").agg(
        F.sum(F.when(~purchase, F.col("quantity"))).alias("recent"),
        F.sum(F.when(purchase & ~approved, F.col("quantity"))).alias("ordered"),
        F.max(F.when(purchase & approved & F.col("_supplies"), offer)).alias("last"),
    )
    zero = F.lit(0)
    items = wh.active_items.join(history, "item_id", "left").select(
        "item_id", "last", "purchase_price", F.coalesce("quantity", zero).alias("quantity"), F.coalesce("reorder_level", zero).alias("level"),
        F.coalesce("recent", zero).alias("recent_units"), F.coalesce("ordered", zero).alias("on_order"),
    )
    held = F.col("quantity") + F.col("on_order")
    low = items.where(held <= F.col("level")).withColumn("order_units", F.col("level") + F.col("recent_units") - held).where("order_units > 0")
    price = F.when(F.col("last").isNull(), F.coalesce("purchase_price", zero)).otherwise(F.col("last.price")).cast(MONEY)
    return low.withColumn("unit_price", price).select(
        "item_id", F.col("last.partner_id").alias("supplier_id"), "recent_units", "on_order", "order_units", "unit_price",
        (F.col("order_units") * F.col("unit_price")).cast(AMOUNT).alias("amount"),
    )


def purchase_proposals_run(spark: SparkSession, source, as_of=None) -> Run:
    """Write the proposals as numbered drafts: one per supplier, and one for items without a supplier."""
    wh = warehouse(spark, source)
    wanted = proposals(wh, as_of).checkpoint()
    last = {
        name: wh.table(name).where("doc_type = 'purchase'").agg(F.coalesce(F.max(key), F.lit(0))).scalar()
        for name, key in (("stock_documents", "doc_id"), ("document_lines", "detail_id"))
    }
    # Items without a supplier come last.
    place = F.coalesce("supplier_id", F.lit((1 << 63) - 1))
    orders = wanted.select("supplier_id", place.alias("_place"), F.lit("purchase").alias("doc_type")).distinct()
    orders = dense_ordered_ids(orders, ["_place"], 0, "form_id").checkpoint()
    numbers = next_document_numbers(wh, orders.select("form_id", "doc_type"), as_of).drop("doc_type")
    drafts = orders.join(numbers, "form_id").withColumn("doc_id", last["stock_documents"] + F.col("form_id"))
    new = {"partner_id": F.col("supplier_id"), "doc_date": as_of_date(as_of), "status": F.lit("draft"), "created_at": as_of_timestamp(as_of)}
    headers = _filled("stock_documents", drafts, new)
    lines = dense_ordered_ids(wanted.withColumn("_place", place), ["item_id"], last["document_lines"], "detail_id").join(drafts.drop("supplier_id"), "_place")
    lines = _filled("document_lines", lines, {"quantity": F.col("order_units"), "price": F.col("unit_price")})
    created = headers.select(
        F.col("doc_id").alias("seq"), F.lit(None).cast("long").alias("user_id"), F.lit("create").alias("action"),
        F.col("doc_id").alias("entity_id"), F.col("doc_number").alias("details"),
    )
    return Run(wanted, {"stock_documents": headers, "document_lines": lines}, audit=audit_rows(wh, created, F.lit("purchase"), as_of))


def _filled(name: str, rows: DataFrame, new: dict) -> DataFrame:
    """``rows`` with the columns of a table: from ``new``, else as they are, else NULL."""
    return rows.select(*[
        (new[f.name] if f.name in new else F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in SCHEMAS[name].fields
    ])


def purchase_proposals(spark: SparkSession, source, as_of=None, root=None, run_id=None) -> DataFrame:
    """Store a draft purchase per supplier for all items that run low; return what is ordered of each item."""
    return post(spark, lambda wh: purchase_proposals_run(spark, wh, as_of), source, root, run_id)
