"""Document views: headers with names, lines with items, registers with totals.

Headers are joined to partners and users on their keys; lines are joined to
the item master. Totals are aggregated per document before they meet the
headers, so every join is one-to-one or many-to-one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockflow.sources.tables import AMOUNT, warehouse

# Display labels of the document codes, as the registers show them.
STATUS_DISPLAY = {"draft": "مسودة", "approved": "معتمدة", "cancelled": "ملغاة"}
TYPE_DISPLAY = {"purchase": "شراء", "disbursement": "صرف", "writeoff": "إعدام"}
REASON_DISPLAY = {"expired": "منتهي الصلاحية", "damaged": "تالف", "count_shortage": "عجز جرد", "other": "أخرى"}
MISSING = "-"


def _user_name(wh, alias: str) -> DataFrame:
    return wh.app_users.select(F.col("user_id").alias(f"{alias}_id"), F.col("full_name").alias(alias))


def _partner_name(wh, kind: str) -> DataFrame:
    return wh.trade_partners.where(F.col("partner_kind") == kind).select(
        F.col("partner_id"), F.col("partner_name").alias(f"{kind}_name")
    )


def _with_people(wh, docs: DataFrame) -> DataFrame:
    docs = docs.join(_user_name(wh, "creator"), docs.created_by == F.col("creator_id"), "left")
    return docs.join(_user_name(wh, "approver"), docs.approved_by == F.col("approver_id"), "left")


def _headers(wh, doc_type: str) -> DataFrame:
    return wh.stock_documents.where(F.col("doc_type") == doc_type)


def purchase_headers(spark: SparkSession, source) -> DataFrame:
    """Purchase headers in any status with supplier name, creator and approver."""
    wh = warehouse(spark, source)
    d = _headers(wh, "purchase").join(_partner_name(wh, "supplier"), "partner_id", "left")
    return _with_people(wh, d).select(
        F.col("doc_id").alias("invoice_id"),
        F.col("doc_number").alias("invoice_number"),
        F.col("partner_id").alias("supplier_id"),
        "supplier_name",
        F.col("doc_date").alias("invoice_date"),
        "status",
        "notes",
        "creator",
        "approver",
        "approved_at",
        "created_at",
    )


def disbursement_headers(spark: SparkSession, source) -> DataFrame:
    """Disbursement headers in any status with customer name, creator and approver."""
    wh = warehouse(spark, source)
    d = _headers(wh, "disbursement").join(_partner_name(wh, "customer"), "partner_id", "left")
    return _with_people(wh, d).select(
        F.col("doc_id").alias("invoice_id"),
        F.col("doc_number").alias("invoice_number"),
        F.col("partner_id").alias("customer_id"),
        "customer_name",
        F.col("doc_date").alias("invoice_date"),
        "status",
        "notes",
        "creator",
        "approver",
        "approved_at",
        "created_at",
    )


def writeoff_headers(spark: SparkSession, source) -> DataFrame:
    """Write-off order headers in any status with reason, creator and approver."""
    wh = warehouse(spark, source)
    return _with_people(wh, _headers(wh, "writeoff")).select(
        F.col("doc_id").alias("writeoff_id"),
        F.col("doc_number").alias("order_number"),
        F.col("doc_date").alias("writeoff_date"),
        "reason",
        "status",
        "notes",
        "creator",
        "approver",
        "approved_at",
        "created_at",
    )


def _family_lines(wh, doc_type: str) -> DataFrame:
    items = wh.stock_items.select("item_id", "item_name")
    return wh.lines.where(F.col("doc_type") == doc_type).join(items, "item_id")


def purchase_lines(spark: SparkSession, source) -> DataFrame:
    """Purchase lines with item names and exact subtotals; inactive items included."""
    wh = warehouse(spark, source)
    return _family_lines(wh, "purchase").select(
        "detail_id",
        F.col("doc_id").alias("invoice_id"),
        "item_id",
        "item_name",
        "quantity",
        "price",
        "batch_number",
        "expiry_date",
        "subtotal",
    )


def disbursement_lines(spark: SparkSession, source) -> DataFrame:
    """Disbursement lines with item names, unit price and exact subtotals."""
    wh = warehouse(spark, source)
    return _family_lines(wh, "disbursement").select(
        "detail_id",
        F.col("doc_id").alias("invoice_id"),
        "item_id",
        "item_name",
        "quantity",
        F.col("price").alias("unit_price"),
        "price",
        "subtotal",
    )


def writeoff_lines(spark: SparkSession, source) -> DataFrame:
    """Write-off lines with item names, unit cost and exact subtotals."""
    wh = warehouse(spark, source)
    return _family_lines(wh, "writeoff").select(
        "detail_id",
        F.col("doc_id").alias("writeoff_id"),
        "item_id",
        "item_name",
        "batch_id",
        "quantity",
        F.col("price").alias("unit_cost"),
        "subtotal",
    )


def document_totals(wh, doc_type: str | None = None) -> DataFrame:
    """Exact total per (doc_type, doc_id) over the document's lines."""
    lines = wh.lines
    if doc_type is not None:
        lines = lines.where(F.col("doc_type") == doc_type)
    return lines.groupBy("doc_type", "doc_id").agg(F.sum("subtotal").cast(AMOUNT).alias("total"))


def _register(wh, doc_type: str) -> DataFrame:
    totals = document_totals(wh, doc_type).drop("doc_type")
    return (
        _headers(wh, doc_type)
        .join(totals, "doc_id", "left")
        .withColumn("total", F.coalesce(F.col("total"), F.lit(0).cast(AMOUNT)))
    )


def purchase_register(spark: SparkSession, source) -> DataFrame:
    """All purchase invoices with supplier name and total, newest id first."""
    wh = warehouse(spark, source)
    r = _register(wh, "purchase").join(_partner_name(wh, "supplier"), "partner_id", "left")
    return r.select(
        F.col("doc_id").alias("invoice_id"),
        F.col("doc_number").alias("invoice_number"),
        F.col("doc_date").alias("invoice_date"),
        "status",
        "supplier_name",
        "total",
    ).orderBy(F.col("invoice_id").desc())


def disbursement_register(spark: SparkSession, source) -> DataFrame:
    """All disbursement invoices with customer name and total, newest id first."""
    wh = warehouse(spark, source)
    r = _register(wh, "disbursement").join(_partner_name(wh, "customer"), "partner_id", "left")
    return r.select(
        F.col("doc_id").alias("invoice_id"),
        F.col("doc_number").alias("invoice_number"),
        F.col("doc_date").alias("invoice_date"),
        "status",
        "customer_name",
        "total",
    ).orderBy(F.col("invoice_id").desc())


def writeoff_register(spark: SparkSession, source) -> DataFrame:
    """All write-off orders with reason and total cost, newest id first."""
    wh = warehouse(spark, source)
    return _register(wh, "writeoff").select(
        F.col("doc_id").alias("writeoff_id"),
        F.col("doc_number").alias("order_number"),
        F.col("doc_date").alias("writeoff_date"),
        "reason",
        "status",
        "total",
    ).orderBy(F.col("writeoff_id").desc())


def document_line_totals(spark: SparkSession, source) -> DataFrame:
    """Every line with its subtotal, the running total in line order and the grand total.

    The window is per document, so a document's lines stay in one task; a
    document holds at most a form's worth of lines.
    """
    wh = warehouse(spark, source)
    doc = Window.partitionBy("doc_type", "doc_id")
    running = doc.orderBy("detail_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return wh.lines.select(
        "doc_type",
        "doc_id",
        "detail_id",
        "subtotal",
        F.sum("subtotal").over(running).cast(AMOUNT).alias("running_total"),
        F.sum("subtotal").over(doc).cast(AMOUNT).alias("grand_total"),
    )


def _label(col: str, labels: dict[str, str]):
    mapping = F.create_map(*[F.lit(x) for kv in labels.items() for x in kv])
    return mapping[F.col(col)]


def formatted_report(spark: SparkSession, source) -> DataFrame:
    """Document registers as display text: Arabic labels, two-decimal totals, a dash for missing values."""
    wh = warehouse(spark, source)
    totals = document_totals(wh)
    docs = wh.stock_documents.join(totals, ["doc_type", "doc_id"], "left")
    total = F.coalesce(F.col("total"), F.lit(0).cast(AMOUNT))
    return docs.select(
        "doc_type",
        "doc_id",
        "doc_number",
        F.coalesce(_label("doc_type", TYPE_DISPLAY), F.lit(MISSING)).alias("type_label"),
        F.coalesce(_label("status", STATUS_DISPLAY), F.lit(MISSING)).alias("status_label"),
        F.coalesce(_label("reason", REASON_DISPLAY), F.lit(MISSING)).alias("reason_label"),
        F.coalesce(F.date_format("doc_date", "yyyy-MM-dd"), F.lit(MISSING)).alias("doc_date_text"),
        F.round(total, 2).cast("decimal(38,2)").cast("string").alias("total"),
    )


# ------------------------------------------------------------ reference SQL (DuckDB, tables as views)

_PEOPLE = """
LEFT JOIN app_users c ON c.user_id = d.created_by
LEFT JOIN app_users a ON a.user_id = d.approved_by
"""

PURCHASE_HEADERS_SQL = f"""
SELECT d.doc_id AS invoice_id, d.doc_number AS invoice_number, d.partner_id AS supplier_id,
       p.partner_name AS supplier_name, d.doc_date AS invoice_date, d.status, d.notes,
       c.full_name AS creator, a.full_name AS approver, d.approved_at, d.created_at
FROM stock_documents d
LEFT JOIN trade_partners p ON p.partner_kind = 'supplier' AND p.partner_id = d.partner_id
{_PEOPLE}
WHERE d.doc_type = 'purchase'
"""

DISBURSEMENT_HEADERS_SQL = f"""
SELECT d.doc_id AS invoice_id, d.doc_number AS invoice_number, d.partner_id AS customer_id,
       p.partner_name AS customer_name, d.doc_date AS invoice_date, d.status, d.notes,
       c.full_name AS creator, a.full_name AS approver, d.approved_at, d.created_at
FROM stock_documents d
LEFT JOIN trade_partners p ON p.partner_kind = 'customer' AND p.partner_id = d.partner_id
{_PEOPLE}
WHERE d.doc_type = 'disbursement'
"""

WRITEOFF_HEADERS_SQL = f"""
SELECT d.doc_id AS writeoff_id, d.doc_number AS order_number, d.doc_date AS writeoff_date, d.reason,
       d.status, d.notes, c.full_name AS creator, a.full_name AS approver, d.approved_at, d.created_at
FROM stock_documents d {_PEOPLE}
WHERE d.doc_type = 'writeoff'
"""

PURCHASE_LINES_SQL = """
SELECT l.detail_id, l.doc_id AS invoice_id, l.item_id, i.item_name, l.quantity, l.price, l.batch_number,
       l.expiry_date, CAST(l.quantity * l.price AS DECIMAL(38,4)) AS subtotal
FROM document_lines l JOIN stock_items i USING (item_id) WHERE l.doc_type = 'purchase'
"""

DISBURSEMENT_LINES_SQL = """
SELECT l.detail_id, l.doc_id AS invoice_id, l.item_id, i.item_name, l.quantity, l.price AS unit_price, l.price,
       CAST(l.quantity * l.price AS DECIMAL(38,4)) AS subtotal
FROM document_lines l JOIN stock_items i USING (item_id) WHERE l.doc_type = 'disbursement'
"""

WRITEOFF_LINES_SQL = """
SELECT l.detail_id, l.doc_id AS writeoff_id, l.item_id, i.item_name, l.batch_id, l.quantity, l.price AS unit_cost,
       CAST(l.quantity * l.price AS DECIMAL(38,4)) AS subtotal
FROM document_lines l JOIN stock_items i USING (item_id) WHERE l.doc_type = 'writeoff'
"""

_TOTALS = """
LEFT JOIN (SELECT doc_type, doc_id, sum(quantity * price) AS t FROM document_lines GROUP BY ALL) s
  ON s.doc_type = d.doc_type AND s.doc_id = d.doc_id
"""

PURCHASE_REGISTER_SQL = f"""
SELECT d.doc_id AS invoice_id, d.doc_number AS invoice_number, d.doc_date AS invoice_date, d.status,
       p.partner_name AS supplier_name, CAST(coalesce(s.t, 0) AS DECIMAL(38,4)) AS total
FROM stock_documents d {_TOTALS}
LEFT JOIN trade_partners p ON p.partner_kind = 'supplier' AND p.partner_id = d.partner_id
WHERE d.doc_type = 'purchase'
"""

DISBURSEMENT_REGISTER_SQL = f"""
SELECT d.doc_id AS invoice_id, d.doc_number AS invoice_number, d.doc_date AS invoice_date, d.status,
       p.partner_name AS customer_name, CAST(coalesce(s.t, 0) AS DECIMAL(38,4)) AS total
FROM stock_documents d {_TOTALS}
LEFT JOIN trade_partners p ON p.partner_kind = 'customer' AND p.partner_id = d.partner_id
WHERE d.doc_type = 'disbursement'
"""

WRITEOFF_REGISTER_SQL = f"""
SELECT d.doc_id AS writeoff_id, d.doc_number AS order_number, d.doc_date AS writeoff_date, d.reason, d.status,
       CAST(coalesce(s.t, 0) AS DECIMAL(38,4)) AS total
FROM stock_documents d {_TOTALS}
WHERE d.doc_type = 'writeoff'
"""

DOCUMENT_LINE_TOTALS_SQL = """
SELECT doc_type, doc_id, detail_id, CAST(quantity * price AS DECIMAL(38,4)) AS subtotal,
       CAST(sum(quantity * price) OVER (PARTITION BY doc_type, doc_id ORDER BY detail_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,4)) AS running_total,
       CAST(sum(quantity * price) OVER (PARTITION BY doc_type, doc_id) AS DECIMAL(38,4)) AS grand_total
FROM document_lines
"""

FORMATTED_REPORT_SQL = f"""
SELECT d.doc_type, d.doc_id, d.doc_number,
       CASE d.doc_type WHEN 'purchase' THEN 'شراء' WHEN 'disbursement' THEN 'صرف' WHEN 'writeoff' THEN 'إعدام' ELSE '-' END
         AS type_label,
       CASE d.status WHEN 'draft' THEN 'مسودة' WHEN 'approved' THEN 'معتمدة' WHEN 'cancelled' THEN 'ملغاة' ELSE '-' END
         AS status_label,
       CASE d.reason WHEN 'expired' THEN 'منتهي الصلاحية' WHEN 'damaged' THEN 'تالف' WHEN 'count_shortage' THEN 'عجز جرد'
         WHEN 'other' THEN 'أخرى' ELSE '-' END AS reason_label,
       coalesce(strftime(d.doc_date, '%Y-%m-%d'), '-') AS doc_date_text,
       CAST(CAST(round(coalesce(s.t, 0), 2) AS DECIMAL(38,2)) AS VARCHAR) AS total
FROM stock_documents d {_TOTALS}
"""
