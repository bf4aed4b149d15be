"""Stock, expiry and movement reports over the current tables.

Each job takes ``(spark, source, **parameters)``, where ``source`` is the
folder holding the tables (or a ``Warehouse``), and returns a lazy DataFrame.
Lines are always aggregated to the grain of the answer before they meet the
item master, so the join sees one row per item rather than one per line;
Spark's adaptive execution decides between broadcast and sort-merge joins
from the measured sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.functions.expiry import (
    DEFAULT_WINDOW_DAYS,
    days_truncated,
    expiry_class,
    expiry_micros_left,
)
from stockflow.sources.tables import AMOUNT, warehouse


def _docs(wh, doc_type: str | None = None, status: str | None = None) -> DataFrame:
    d = wh.stock_documents
    if doc_type is not None:
        d = d.where(F.col("doc_type") == doc_type)
    if status is not None:
        d = d.where(F.col("status") == status)
    return d


def _lines(wh, doc_type: str | None = None) -> DataFrame:
    lines = wh.lines
    if doc_type is not None:
        lines = lines.where(F.col("doc_type") == doc_type)
    return lines


def _approved_lines(wh, doc_type: str) -> DataFrame:
    """Lines of approved documents of one family (a semi join on the document key)."""
    approved = _docs(wh, doc_type, "approved").select("doc_id")
    return _lines(wh, doc_type).join(approved, "doc_id", "left_semi")


# ---------------------------------------------------------------- line sums


def quantities_by_item(spark: SparkSession, source) -> DataFrame:
    """Repeated lines of an item within a document, summed (all statuses)."""
    wh = warehouse(spark, source)
    return wh.document_lines.groupBy("doc_type", "doc_id", "item_id").agg(
        F.sum("quantity").alias("quantity"),
        F.min("detail_id").alias("first_detail_id"),
        F.count(F.lit(1)).alias("line_count"),
    )


def writeoff_losses(spark: SparkSession, source) -> DataFrame:
    """Total cost of approved write-offs, whatever the item; 0 when none."""
    wh = warehouse(spark, source)
    lines = _approved_lines(wh, "writeoff")
    return lines.groupBy().agg(F.coalesce(F.sum("subtotal"), F.lit(0)).cast(AMOUNT).alias("total"))


def issued_items(spark: SparkSession, source, sort_order: str = "desc") -> DataFrame:
    """Units issued per item by approved disbursements, issuing invoices and last issue date.

    Inactive items are included. ``sort_order='asc'`` sorts ascending; anything
    else sorts descending.
    """
    wh = warehouse(spark, source)
    approved = _docs(wh, "disbursement", "approved").select("doc_id", "doc_date")
    per_doc = (
        _lines(wh, "disbursement")
        .join(approved, "doc_id")
        .groupBy("item_id", "doc_id")
        .agg(F.sum("quantity").alias("q"), F.max("doc_date").alias("d"))
    )
    per_item = per_doc.groupBy("item_id").agg(
        F.sum("q").alias("total_issued_quantity"),
        F.count(F.lit(1)).alias("issue_transactions_count"),
        F.max("d").alias("last_issue_date"),
    )
    out = per_item.join(wh.stock_items.select("item_id", "item_name"), "item_id").select(
        F.col("item_id").alias("item_code"),
        "item_name",
        "total_issued_quantity",
        "issue_transactions_count",
        "last_issue_date",
    )
    qty = F.col("total_issued_quantity")
    return out.orderBy(qty.asc() if sort_order == "asc" else qty.desc(), F.col("item_code"))


def _family_stats(wh, doc_type: str, corrected: bool) -> DataFrame:
    """Per item: quantity and value of a family's lines, and distinct approved documents.

    By default the sums take lines of every status, as the dashboard view did;
    ``corrected`` restricts them to approved documents.
    """
    status = _docs(wh, doc_type).select("doc_id", "status")
    lines = _lines(wh, doc_type).join(status, "doc_id", "left")
    approved = F.col("status") == "approved"
    per_doc = lines.groupBy("item_id", "doc_id").agg(
        F.sum(F.when(approved, F.col("quantity")) if corrected else F.col("quantity")).alias("q"),
        F.sum(F.when(approved, F.col("subtotal")) if corrected else F.col("subtotal")).alias("v"),
        F.max(approved).alias("is_approved"),
    )
    return per_doc.groupBy("item_id").agg(
        F.sum("q").alias("qty"),
        F.sum("v").cast(AMOUNT).alias("value"),
        F.count_if(F.coalesce(F.col("is_approved"), F.lit(False))).alias("n_approved"),
    )


def disbursement_stats(spark: SparkSession, source, corrected: bool = False) -> DataFrame:
    """Per active item: disbursed quantity and value, and approved disbursements."""
    wh = warehouse(spark, source)
    stats = _family_stats(wh, "disbursement", corrected)
    return wh.active_items.select("item_id", "item_name").join(stats, "item_id", "left").select(
        "item_id",
        "item_name",
        F.col("qty").alias("total_disbursed_qty"),
        F.col("value").alias("total_disbursed_value"),
        F.coalesce(F.col("n_approved"), F.lit(0)).alias("disbursement_count"),
    )


def top_disbursed(spark: SparkSession, source, k: int = 10, corrected: bool = False) -> DataFrame:
    """The ``k`` active items with the largest disbursed quantity."""
    stats = disbursement_stats(spark, source, corrected)
    return (
        stats.where(F.col("total_disbursed_qty") > 0)
        .orderBy(F.col("total_disbursed_qty").desc(), F.col("item_id"))
        .limit(k)
    )


def top_written_off(spark: SparkSession, source, k: int = 10, corrected: bool = False) -> DataFrame:
    """The ``k`` active items with the largest written-off quantity."""
    wh = warehouse(spark, source)
    stats = _family_stats(wh, "writeoff", corrected)
    return (
        wh.active_items.select("item_id", "item_name")
        .join(stats, "item_id")
        .where(F.col("qty") > 0)
        .select(
            "item_id",
            "item_name",
            F.col("qty").alias("total_writeoff_qty"),
            F.col("value").alias("total_writeoff_value"),
            F.col("n_approved").alias("writeoff_count"),
        )
        .orderBy(F.col("total_writeoff_qty").desc(), F.col("item_id"))
        .limit(k)
    )


def top_movements(spark: SparkSession, source, k: int = 10, corrected: bool = False) -> DataFrame:
    """The ``k`` active items with most purchased plus disbursed units.

    The original report joined both line families to the item at once, so each
    sum was repeated once per line of the other family. That fan-out is
    reproduced arithmetically (``P * max(n_d, 1)``) from per-item aggregates,
    without materialising the product; ``corrected`` drops it.
    """
    wh = warehouse(spark, source)
    moves = (
        wh.document_lines.where(F.col("doc_type").isin("purchase", "disbursement"))
        .groupBy("item_id")
        .agg(
            F.sum(F.when(F.col("doc_type") == "purchase", F.col("quantity"))).alias("p"),
            F.count_if(F.col("doc_type") == "purchase").alias("n_p"),
            F.sum(F.when(F.col("doc_type") == "disbursement", F.col("quantity"))).alias("d"),
            F.count_if(F.col("doc_type") == "disbursement").alias("n_d"),
        )
    )
    items = wh.active_items.select("item_id", "item_name", "quantity")
    j = items.join(moves, "item_id", "left")
    p = F.coalesce(F.col("p"), F.lit(0))
    d = F.coalesce(F.col("d"), F.lit(0))
    if not corrected:
        p = p * F.greatest(F.coalesce(F.col("n_d"), F.lit(0)), F.lit(1))
        d = d * F.greatest(F.coalesce(F.col("n_p"), F.lit(0)), F.lit(1))
    return (
        j.select(
            "item_id",
            "item_name",
            p.cast("long").alias("purchased_qty"),
            d.cast("long").alias("disbursed_qty"),
            F.col("quantity").alias("current_stock"),
        )
        .orderBy((F.col("purchased_qty") + F.col("disbursed_qty")).desc(), F.col("item_id"))
        .limit(k)
    )


def last_purchase_price(spark: SparkSession, source) -> DataFrame:
    """Each item's price as set by the last approved purchase containing it.

    Purchases count in approval order (approved_at, those without one last, then doc_id); within the
    deciding purchase the line with the highest detail_id wins. The invoice
    date plays no part.
    """
    wh = warehouse(spark, source)
    approved = _docs(wh, "purchase", "approved").select("doc_id", "approved_at")
    lines = _lines(wh, "purchase").join(approved, "doc_id")
    order = F.struct(F.col("approved_at").isNull(), F.col("approved_at"), F.col("doc_id"), F.col("detail_id"))
    return lines.groupBy("item_id").agg(
        F.max_by(F.struct("price", "doc_id", "detail_id"), order).alias("w")
    ).select(
        "item_id",
        F.col("w.price").alias("last_price"),
        F.col("w.doc_id").alias("source_doc_id"),
        F.col("w.detail_id").alias("source_detail_id"),
    )


def document_demand(wh, doc_types=("disbursement", "writeoff"), status: str | None = "draft") -> DataFrame:
    """One row per (document, item) with the summed demand and the first line id."""
    docs = wh.stock_documents.where(F.col("doc_type").isin(*doc_types))
    if status is not None:
        docs = docs.where(F.col("status") == status)
    docs = docs.select("doc_type", "doc_id", "created_at")
    return (
        wh.document_lines.where(F.col("doc_type").isin(*doc_types))
        .join(docs, ["doc_type", "doc_id"], "left_semi")
        .groupBy("doc_type", "doc_id", "item_id")
        .agg(F.sum("quantity").alias("required"), F.min("detail_id").alias("first_detail_id"))
    )


def stock_sufficiency(spark: SparkSession, source) -> DataFrame:
    """Each draft outflow judged alone against current balances.

    ``short_item_id`` is the short item whose first line comes first, with its
    balance and its summed demand.
    """
    wh = warehouse(spark, source)
    demand = document_demand(wh)
    bal = wh.stock_items.select("item_id", F.col("quantity").alias("available"))
    j = demand.join(bal, "item_id", "left").withColumn("available", F.coalesce("available", F.lit(0)))
    short = F.col("required") > F.col("available")
    agg = j.groupBy("doc_type", "doc_id").agg(
        F.min(F.when(short, F.struct("first_detail_id", "item_id", "available", "required"))).alias("s")
    )
    return agg.select(
        "doc_type",
        "doc_id",
        F.col("s").isNull().alias("sufficient"),
        F.col("s.item_id").alias("short_item_id"),
        F.col("s.available").alias("available"),
        F.col("s.required").alias("required"),
    )


# ------------------------------------------------------------ item status


def stock_status(spark: SparkSession, source) -> DataFrame:
    """Every active item classified as out, low or normal stock."""
    wh = warehouse(spark, source)
    q, lvl = F.col("quantity"), F.col("reorder_level")
    return wh.active_items.select(
        "item_id",
        "item_name",
        "quantity",
        "reorder_level",
        F.when(q <= 0, "out").when(q <= lvl, "low").otherwise("normal").alias("stock_status"),
    )


def low_stock_alerts(spark: SparkSession, source) -> DataFrame:
    """Active items out of stock or at or below their reorder level, lowest first."""
    return (
        stock_status(spark, source)
        .where(F.col("stock_status") != "normal")
        .orderBy(F.col("quantity"), F.col("item_id"))
    )


def catalog_report(spark: SparkSession, source) -> DataFrame:
    """Active items with unit, minimum level and a simple availability flag."""
    wh = warehouse(spark, source)
    return wh.active_items.select(
        F.col("item_id").alias("item_code"),
        "item_name",
        "quantity",
        "unit",
        F.col("reorder_level").alias("minimum_stock_level"),
        F.when(F.col("quantity") == 0, "unavailable").otherwise("available").alias("stock_status"),
    ).orderBy("item_name", "item_code")


def stock_ranking(spark: SparkSession, source) -> DataFrame:
    """Active items by quantity on hand, largest first."""
    wh = warehouse(spark, source)
    return wh.active_items.select(
        F.col("item_id").alias("item_code"),
        "item_name",
        "quantity",
        "unit",
        F.col("reorder_level").alias("minimum_stock_level"),
    ).orderBy(F.col("quantity").desc(), F.col("item_code"))


def active_items(spark: SparkSession, source) -> DataFrame:
    """All columns of active items, by name (binary order) then id."""
    wh = warehouse(spark, source)
    return wh.active_items.orderBy("item_name", "item_id")


def _active_partners(wh, kind: str) -> DataFrame:
    return (
        wh.trade_partners.where((F.col("partner_kind") == kind) & F.col("is_active"))
        .select(
            F.col("partner_id").alias(f"{kind}_id"),
            F.col("partner_name").alias(f"{kind}_name"),
            "phone",
            "address",
        )
        .orderBy(f"{kind}_name", f"{kind}_id")
    )


def active_suppliers(spark: SparkSession, source) -> DataFrame:
    """Active suppliers by name."""
    return _active_partners(warehouse(spark, source), "supplier")


def active_customers(spark: SparkSession, source) -> DataFrame:
    """Active customers by name."""
    return _active_partners(warehouse(spark, source), "customer")


def available_items(spark: SparkSession, source) -> DataFrame:
    """Active items in stock, with the nearest expiry of their non-empty batches."""
    wh = warehouse(spark, source)
    nearest = (
        wh.item_batches.where((F.col("quantity") > 0) & F.col("expiry_date").isNotNull())
        .groupBy("item_id")
        .agg(F.min("expiry_date").alias("nearest_expiry_date"))
    )
    items = wh.active_items.where(F.col("quantity") > 0)
    return (
        items.join(nearest, "item_id", "left")
        .select(
            F.col("item_id").alias("item_code"),
            "item_name",
            "quantity",
            "unit",
            "nearest_expiry_date",
            F.when(F.col("quantity") <= F.col("reorder_level"), "low").otherwise("normal").alias("stock_status"),
        )
        .orderBy("item_name", "item_code")
    )


def out_of_stock_items(spark: SparkSession, source) -> DataFrame:
    """Active items with zero balance, with the date and size of their last approved issue.

    The last issue line is the latest by document date, then document id, then
    the lowest detail id. Write-offs are ignored.
    """
    wh = warehouse(spark, source)
    zero = wh.active_items.where(F.col("quantity") == 0)
    approved = _docs(wh, "disbursement", "approved").select("doc_id", "doc_date")
    last = (
        _lines(wh, "disbursement")
        .join(zero.select("item_id"), "item_id", "left_semi")
        .join(approved, "doc_id")
        .groupBy("item_id")
        .agg(
            F.max_by(
                F.struct("doc_date", "quantity"),
                F.struct(F.col("doc_date"), F.col("doc_id"), -F.col("detail_id")),
            ).alias("w")
        )
    )
    return (
        zero.join(last, "item_id", "left")
        .select(
            F.col("item_id").alias("item_code"),
            "item_name",
            F.col("w.doc_date").alias("last_issue_date"),
            F.col("w.quantity").alias("last_available_quantity"),
            F.col("reorder_level").alias("minimum_stock_level"),
        )
        .orderBy("item_name", "item_code")
    )


# ------------------------------------------------------------ expiry


def _dated_batches(wh, as_of) -> DataFrame:
    """Dated, non-empty batches of active items with microseconds left to expiry."""
    items = wh.active_items.select("item_id", "item_name")
    return (
        wh.item_batches.where((F.col("quantity") > 0) & F.col("expiry_date").isNotNull())
        .join(items, "item_id")
        .withColumn("_left", expiry_micros_left("expiry_date", as_of))
    )


def expiry_status(spark: SparkSession, source, as_of=None, window: int = DEFAULT_WINDOW_DAYS) -> DataFrame:
    """Each dated, non-empty batch of an active item: expired, expiring soon or valid."""
    wh = warehouse(spark, source)
    b = _dated_batches(wh, as_of)
    return b.select(
        "batch_id",
        "item_id",
        "item_name",
        "batch_number",
        "quantity",
        "expiry_date",
        days_truncated(F.col("_left")).alias("days_to_expiry"),
        expiry_class(F.col("_left"), window).alias("expiry_status"),
    )


def expiry_alerts(spark: SparkSession, source, as_of=None, window: int = DEFAULT_WINDOW_DAYS) -> DataFrame:
    """Batches that are expired or expiring within the window, soonest first."""
    return (
        expiry_status(spark, source, as_of, window)
        .where(F.col("expiry_status") != "valid")
        .orderBy("days_to_expiry", "batch_id")
    )


def expired_batches(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Expired stock still on hand, most overdue first."""
    wh = warehouse(spark, source)
    b = _dated_batches(wh, as_of).where(F.col("_left") < 0)
    return b.select(
        "batch_id",
        F.col("item_id").alias("item_code"),
        "item_name",
        "batch_number",
        "expiry_date",
        "quantity",
        F.abs(days_truncated(F.col("_left"))).alias("days_overdue"),
    ).orderBy(F.col("days_overdue").desc(), F.col("batch_id"))


def expiring_soon_batches(spark: SparkSession, source, as_of=None, window: int = DEFAULT_WINDOW_DAYS) -> DataFrame:
    """Batches expiring within the warning window, soonest first."""
    wh = warehouse(spark, source)
    left = F.col("_left")
    b = _dated_batches(wh, as_of).where((left >= 0) & (left <= F.lit(window * 86_400_000_000)))
    return b.select(
        "batch_id",
        F.col("item_id").alias("item_code"),
        "item_name",
        "batch_number",
        "expiry_date",
        "quantity",
        days_truncated(left).alias("days_to_expiry"),
    ).orderBy("days_to_expiry", "batch_id")


def writeoff_proposals(spark: SparkSession, source, as_of=None) -> DataFrame:
    """One proposed write-off line per expired batch still on hand."""
    wh = warehouse(spark, source)
    b = _dated_batches(wh, as_of).where(F.col("_left") < 0)
    return b.select(
        "batch_id", "item_id", "item_name", F.col("quantity").alias("qty"), F.lit("expired").alias("reason")
    )


# ------------------------------------------------------------ batches


def batch_usage(spark: SparkSession, source) -> DataFrame:
    """Per batch: remaining, consumed, and received (= remaining + consumed)."""
    wh = warehouse(spark, source)
    used = wh.batch_consumptions.groupBy("batch_id").agg(
        F.sum("quantity").alias("consumed"), F.count(F.lit(1)).alias("consumption_count")
    )
    b = wh.item_batches.select("batch_id", "item_id", "quantity").join(used, "batch_id", "left")
    consumed = F.coalesce(F.col("consumed"), F.lit(0))
    return b.select(
        "batch_id",
        "item_id",
        "quantity",
        consumed.alias("consumed"),
        F.coalesce(F.col("consumption_count"), F.lit(0)).alias("consumption_count"),
        (F.col("quantity") + consumed).alias("received"),
    )


def stock_outside_batches(spark: SparkSession, source) -> DataFrame:
    """Per active item: stock held in batches and stock held outside any batch."""
    wh = warehouse(spark, source)
    per_item = wh.item_batches.groupBy("item_id").agg(
        F.sum("quantity").alias("batched"), F.count_if(F.col("quantity") > 0).alias("batch_count")
    )
    j = wh.active_items.select("item_id", "quantity").join(per_item, "item_id", "left")
    batched = F.coalesce(F.col("batched"), F.lit(0))
    return j.select(
        "item_id",
        "quantity",
        batched.alias("batched"),
        (F.col("quantity") - batched).alias("unbatched"),
        F.coalesce(F.col("batch_count"), F.lit(0)).alias("batch_count"),
    )


# ------------------------------------------------------------ one-row dashboards


def _scalar(df: DataFrame, col: str):
    return df.select(col).scalar().alias(col)


def draft_counts(spark: SparkSession, source) -> DataFrame:
    """Active items and drafts waiting in each document family, as one row."""
    wh = warehouse(spark, source)
    docs = wh.stock_documents.where(F.col("status") == "draft").groupBy().agg(
        *[
            F.count_if(F.col("doc_type") == t).alias(name)
            for t, name in [
                ("purchase", "purchases_draft"),
                ("disbursement", "disbursements_draft"),
                ("writeoff", "writeoffs_draft"),
            ]
        ]
    )
    items = wh.active_items.groupBy().agg(F.count(F.lit(1)).alias("items"))
    return items.select(
        "items",
        _scalar(docs, "purchases_draft"),
        _scalar(docs, "disbursements_draft"),
        _scalar(docs, "writeoffs_draft"),
    )


def stock_kpis(spark: SparkSession, source, as_of=None, window: int = DEFAULT_WINDOW_DAYS) -> DataFrame:
    """One-row stock dashboard: item counts, stock on hand, units issued, expiry counts."""
    wh = warehouse(spark, source)
    q = F.col("quantity")
    items = wh.active_items.groupBy().agg(
        F.count(F.lit(1)).alias("total_items"),
        F.count_if(q > 0).alias("available_items"),
        F.count_if(q == 0).alias("out_of_stock_items"),
        F.coalesce(F.sum(q), F.lit(0)).alias("total_stock_quantity"),
    )
    issued = _approved_lines(wh, "disbursement").groupBy().agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).alias("total_issued_quantity")
    )
    left = F.col("_left")
    per_item = (
        _dated_batches(wh, as_of)
        .groupBy("item_id")
        .agg(
            F.max(left < 0).alias("has_expired"),
            F.max((left >= 0) & (left <= F.lit(window * 86_400_000_000))).alias("has_soon"),
        )
        .groupBy()
        .agg(
            F.count_if("has_expired").alias("expired_items"),
            F.count_if("has_soon").alias("expiring_soon_items"),
        )
    )
    return items.select(
        "total_items",
        "available_items",
        "out_of_stock_items",
        "total_stock_quantity",
        _scalar(issued, "total_issued_quantity"),
        _scalar(per_item, "expired_items"),
        _scalar(per_item, "expiring_soon_items"),
    )


def dashboard_snapshot(spark: SparkSession, source, as_of=None, window: int = DEFAULT_WINDOW_DAYS) -> DataFrame:
    """The dashboard summary: counters, stock, alerts and losses, as one row."""
    wh = warehouse(spark, source)
    q, lvl = F.col("quantity"), F.col("reorder_level")
    items = wh.active_items.groupBy().agg(
        F.count(F.lit(1)).alias("active_items"),
        F.coalesce(F.sum(q), F.lit(0)).alias("total_stock_quantity"),
        F.count_if((q <= 0) | (q <= lvl)).alias("low_or_out_items"),
    )
    drafts = wh.stock_documents.groupBy().agg(F.count_if(F.col("status") == "draft").alias("drafts"))
    alerts = (
        _dated_batches(wh, as_of)
        .where(F.col("_left") <= F.lit(window * 86_400_000_000))
        .groupBy()
        .agg(F.count(F.lit(1)).alias("alert_batches"))
    )
    losses = writeoff_losses(spark, wh).select(F.col("total").alias("writeoff_losses"))
    return items.select(
        "active_items",
        _scalar(drafts, "drafts"),
        "total_stock_quantity",
        "low_or_out_items",
        _scalar(alerts, "alert_batches"),
        _scalar(losses, "writeoff_losses"),
    )


# ------------------------------------------------------------ reference SQL (DuckDB, tables as views)

AS_OF_US = "epoch_us(TIMESTAMPTZ '2027-01-15 12:00:00+00')"
_LEFT_US = f"((b.expiry_date - DATE '1970-01-01') * 86400000000::BIGINT - {AS_OF_US})"
_DATED = f"""
    SELECT b.*, i.item_name, {_LEFT_US} AS left_us
    FROM item_batches b JOIN stock_items i USING (item_id)
    WHERE b.quantity > 0 AND b.expiry_date IS NOT NULL AND i.is_active
"""

QUANTITIES_BY_ITEM_SQL = """
SELECT doc_type, doc_id, item_id, CAST(sum(quantity) AS BIGINT) AS quantity,
       min(detail_id) AS first_detail_id, count(*) AS line_count
FROM document_lines GROUP BY ALL
"""

WRITEOFF_LOSSES_SQL = """
SELECT CAST(coalesce(sum(l.quantity * l.price), 0) AS DECIMAL(38,4)) AS total
FROM document_lines l JOIN stock_documents d USING (doc_type, doc_id)
WHERE l.doc_type = 'writeoff' AND d.status = 'approved'
"""

ISSUED_ITEMS_SQL = """
SELECT l.item_id AS item_code, i.item_name, CAST(sum(l.quantity) AS BIGINT) AS total_issued_quantity,
       count(DISTINCT l.doc_id) AS issue_transactions_count, max(d.doc_date) AS last_issue_date
FROM document_lines l
JOIN stock_documents d ON d.doc_type = l.doc_type AND d.doc_id = l.doc_id
JOIN stock_items i ON i.item_id = l.item_id
WHERE l.doc_type = 'disbursement' AND d.status = 'approved'
GROUP BY l.item_id, i.item_name
"""

DISBURSEMENT_STATS_SQL = """
SELECT i.item_id, i.item_name, CAST(sum(l.quantity) AS BIGINT) AS total_disbursed_qty,
       CAST(sum(l.quantity * l.price) AS DECIMAL(38,4)) AS total_disbursed_value,
       count(DISTINCT CASE WHEN d.status = 'approved' THEN l.doc_id END) AS disbursement_count
FROM stock_items i
LEFT JOIN document_lines l ON l.item_id = i.item_id AND l.doc_type = 'disbursement'
LEFT JOIN stock_documents d ON d.doc_type = l.doc_type AND d.doc_id = l.doc_id
WHERE i.is_active
GROUP BY i.item_id, i.item_name
"""

TOP_DISBURSED_SQL = f"""
SELECT * FROM ({DISBURSEMENT_STATS_SQL}) WHERE total_disbursed_qty > 0
ORDER BY total_disbursed_qty DESC, item_id LIMIT 10
"""

TOP_WRITTEN_OFF_SQL = """
SELECT i.item_id, i.item_name, CAST(sum(l.quantity) AS BIGINT) AS total_writeoff_qty,
       CAST(sum(l.quantity * l.price) AS DECIMAL(38,4)) AS total_writeoff_value,
       count(DISTINCT CASE WHEN d.status = 'approved' THEN l.doc_id END) AS writeoff_count
FROM stock_items i
JOIN document_lines l ON l.item_id = i.item_id AND l.doc_type = 'writeoff'
LEFT JOIN stock_documents d ON d.doc_type = l.doc_type AND d.doc_id = l.doc_id
WHERE i.is_active
GROUP BY i.item_id, i.item_name
HAVING sum(l.quantity) > 0
ORDER BY total_writeoff_qty DESC, item_id LIMIT 10
"""

TOP_MOVEMENTS_SQL = """
WITH m AS (
  SELECT item_id,
         coalesce(sum(quantity) FILTER (WHERE doc_type = 'purchase'), 0) AS p,
         count(*) FILTER (WHERE doc_type = 'purchase') AS n_p,
         coalesce(sum(quantity) FILTER (WHERE doc_type = 'disbursement'), 0) AS d,
         count(*) FILTER (WHERE doc_type = 'disbursement') AS n_d
  FROM document_lines GROUP BY item_id
)
SELECT i.item_id, i.item_name,
       CAST(coalesce(m.p, 0) * greatest(coalesce(m.n_d, 0), 1) AS BIGINT) AS purchased_qty,
       CAST(coalesce(m.d, 0) * greatest(coalesce(m.n_p, 0), 1) AS BIGINT) AS disbursed_qty,
       i.quantity AS current_stock
FROM stock_items i LEFT JOIN m USING (item_id)
WHERE i.is_active
ORDER BY purchased_qty + disbursed_qty DESC, item_id LIMIT 10
"""

LAST_PURCHASE_PRICE_SQL = """
SELECT item_id, last_price, source_doc_id, source_detail_id FROM (
  SELECT l.item_id, l.price AS last_price, l.doc_id AS source_doc_id, l.detail_id AS source_detail_id,
         row_number() OVER (PARTITION BY l.item_id ORDER BY d.approved_at DESC NULLS FIRST, d.doc_id DESC, l.detail_id DESC) AS rn
  FROM document_lines l JOIN stock_documents d USING (doc_type, doc_id)
  WHERE l.doc_type = 'purchase' AND d.status = 'approved'
) WHERE rn = 1
"""

STOCK_SUFFICIENCY_SQL = """
WITH dem AS (
  SELECT l.doc_type, l.doc_id, l.item_id, sum(l.quantity) AS required, min(l.detail_id) AS first_detail
  FROM document_lines l JOIN stock_documents d USING (doc_type, doc_id)
  WHERE l.doc_type IN ('disbursement', 'writeoff') AND d.status = 'draft'
  GROUP BY ALL
), j AS (
  SELECT dem.*, coalesce(i.quantity, 0) AS available FROM dem LEFT JOIN stock_items i USING (item_id)
), s AS (
  SELECT *, row_number() OVER (PARTITION BY doc_type, doc_id ORDER BY first_detail) AS rn
  FROM j WHERE required > available
)
SELECT k.doc_type, k.doc_id, s.item_id IS NULL AS sufficient, s.item_id AS short_item_id,
       CAST(s.available AS BIGINT) AS available, CAST(s.required AS BIGINT) AS required
FROM (SELECT DISTINCT doc_type, doc_id FROM dem) k
LEFT JOIN s ON s.doc_type = k.doc_type AND s.doc_id = k.doc_id AND s.rn = 1
"""

STOCK_STATUS_SQL = """
SELECT item_id, item_name, quantity, reorder_level,
       CASE WHEN quantity <= 0 THEN 'out' WHEN quantity <= reorder_level THEN 'low' ELSE 'normal' END AS stock_status
FROM stock_items WHERE is_active
"""

LOW_STOCK_ALERTS_SQL = f"SELECT * FROM ({STOCK_STATUS_SQL}) WHERE stock_status <> 'normal'"

CATALOG_REPORT_SQL = """
SELECT item_id AS item_code, item_name, quantity, unit, reorder_level AS minimum_stock_level,
       CASE WHEN quantity = 0 THEN 'unavailable' ELSE 'available' END AS stock_status
FROM stock_items WHERE is_active
"""

STOCK_RANKING_SQL = """
SELECT item_id AS item_code, item_name, quantity, unit, reorder_level AS minimum_stock_level
FROM stock_items WHERE is_active
"""

ACTIVE_ITEMS_SQL = "SELECT * FROM stock_items WHERE is_active"

ACTIVE_SUPPLIERS_SQL = """
SELECT partner_id AS supplier_id, partner_name AS supplier_name, phone, address
FROM trade_partners WHERE partner_kind = 'supplier' AND is_active
"""

ACTIVE_CUSTOMERS_SQL = """
SELECT partner_id AS customer_id, partner_name AS customer_name, phone, address
FROM trade_partners WHERE partner_kind = 'customer' AND is_active
"""

AVAILABLE_ITEMS_SQL = """
SELECT i.item_id AS item_code, i.item_name, i.quantity, i.unit,
       (SELECT min(b.expiry_date) FROM item_batches b
         WHERE b.item_id = i.item_id AND b.quantity > 0 AND b.expiry_date IS NOT NULL) AS nearest_expiry_date,
       CASE WHEN i.quantity <= i.reorder_level THEN 'low' ELSE 'normal' END AS stock_status
FROM stock_items i WHERE i.is_active AND i.quantity > 0
"""

OUT_OF_STOCK_ITEMS_SQL = """
WITH last AS (
  SELECT l.item_id, d.doc_date, l.quantity,
         row_number() OVER (PARTITION BY l.item_id ORDER BY d.doc_date DESC, d.doc_id DESC, l.detail_id) AS rn
  FROM document_lines l JOIN stock_documents d USING (doc_type, doc_id)
  WHERE l.doc_type = 'disbursement' AND d.status = 'approved'
)
SELECT i.item_id AS item_code, i.item_name, last.doc_date AS last_issue_date,
       last.quantity AS last_available_quantity, i.reorder_level AS minimum_stock_level
FROM stock_items i LEFT JOIN last ON last.item_id = i.item_id AND last.rn = 1
WHERE i.is_active AND i.quantity = 0
"""

EXPIRY_STATUS_SQL = f"""
SELECT batch_id, item_id, item_name, batch_number, quantity, expiry_date,
       CAST(trunc(left_us / 86400000000.0) AS BIGINT) AS days_to_expiry,
       CASE WHEN left_us < 0 THEN 'expired' WHEN left_us <= 30 * 86400000000::BIGINT THEN 'expiring_soon'
            ELSE 'valid' END AS expiry_status
FROM ({_DATED})
"""

EXPIRY_ALERTS_SQL = f"SELECT * FROM ({EXPIRY_STATUS_SQL}) WHERE expiry_status <> 'valid'"

EXPIRED_BATCHES_SQL = f"""
SELECT batch_id, item_id AS item_code, item_name, batch_number, expiry_date, quantity,
       CAST(abs(trunc(left_us / 86400000000.0)) AS BIGINT) AS days_overdue
FROM ({_DATED}) WHERE left_us < 0
"""

EXPIRING_SOON_BATCHES_SQL = f"""
SELECT batch_id, item_id AS item_code, item_name, batch_number, expiry_date, quantity,
       CAST(trunc(left_us / 86400000000.0) AS BIGINT) AS days_to_expiry
FROM ({_DATED}) WHERE left_us >= 0 AND left_us <= 30 * 86400000000::BIGINT
"""

WRITEOFF_PROPOSALS_SQL = f"""
SELECT batch_id, item_id, item_name, quantity AS qty, 'expired' AS reason FROM ({_DATED}) WHERE left_us < 0
"""

BATCH_USAGE_SQL = """
SELECT b.batch_id, b.item_id, b.quantity, CAST(coalesce(sum(c.quantity), 0) AS BIGINT) AS consumed,
       count(c.consumption_id) AS consumption_count, CAST(b.quantity + coalesce(sum(c.quantity), 0) AS BIGINT) AS received
FROM item_batches b LEFT JOIN batch_consumptions c USING (batch_id)
GROUP BY b.batch_id, b.item_id, b.quantity
"""

STOCK_OUTSIDE_BATCHES_SQL = """
SELECT i.item_id, i.quantity, CAST(coalesce(sum(b.quantity), 0) AS BIGINT) AS batched,
       CAST(i.quantity - coalesce(sum(b.quantity), 0) AS BIGINT) AS unbatched,
       count(*) FILTER (WHERE b.quantity > 0) AS batch_count
FROM stock_items i LEFT JOIN item_batches b USING (item_id)
WHERE i.is_active GROUP BY i.item_id, i.quantity
"""

DRAFT_COUNTS_SQL = """
SELECT (SELECT count(*) FROM stock_items WHERE is_active) AS items,
       count(*) FILTER (WHERE doc_type = 'purchase' AND status = 'draft') AS purchases_draft,
       count(*) FILTER (WHERE doc_type = 'disbursement' AND status = 'draft') AS disbursements_draft,
       count(*) FILTER (WHERE doc_type = 'writeoff' AND status = 'draft') AS writeoffs_draft
FROM stock_documents
"""

STOCK_KPIS_SQL = f"""
SELECT count(*) AS total_items, count(*) FILTER (WHERE quantity > 0) AS available_items,
       count(*) FILTER (WHERE quantity = 0) AS out_of_stock_items,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total_stock_quantity,
       (SELECT CAST(coalesce(sum(l.quantity), 0) AS BIGINT) FROM document_lines l
          JOIN stock_documents d USING (doc_type, doc_id)
         WHERE l.doc_type = 'disbursement' AND d.status = 'approved') AS total_issued_quantity,
       (SELECT count(DISTINCT item_id) FROM ({_DATED}) WHERE left_us < 0) AS expired_items,
       (SELECT count(DISTINCT item_id) FROM ({_DATED})
         WHERE left_us >= 0 AND left_us <= 30 * 86400000000::BIGINT) AS expiring_soon_items
FROM stock_items WHERE is_active
"""

DASHBOARD_SNAPSHOT_SQL = f"""
SELECT count(*) AS active_items,
       (SELECT count(*) FROM stock_documents WHERE status = 'draft') AS drafts,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total_stock_quantity,
       count(*) FILTER (WHERE quantity <= 0 OR quantity <= reorder_level) AS low_or_out_items,
       (SELECT count(*) FROM ({_DATED}) WHERE left_us <= 30 * 86400000000::BIGINT) AS alert_batches,
       ({WRITEOFF_LOSSES_SQL}) AS writeoff_losses
FROM stock_items WHERE is_active
"""
