"""Reports that follow stock through documents, batches and partners.

Where a lot went, what an issue really cost, which batches will expire unsold,
how suppliers compare, and each item's stock month by month. Lines and
consumptions are summed to the grain of the answer before they are joined to
items and partners.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockflow.functions.expiry import MICROS_PER_DAY, as_of_date, as_of_timestamp, expiry_micros_left, utc_date
from stockflow.functions.text import utrim
from stockflow.plans.commands import APPROVE_FLAG, actor_rights
from stockflow.session import small_parts, stored
from stockflow.sources.tables import AMOUNT, warehouse

OUTFLOWS = ("disbursement", "writeoff")
RATE_DAYS = 90


def _zero(column: str):
    return F.coalesce(column, F.lit(0))


def item_movement_report(spark: SparkSession, source) -> DataFrame:
    """Each item's opening stock, receipts, issues, losses and closing stock per month.

    Months are those of approval, from the first to the last of any document;
    lines of documents without approval time come last, under month NULL. The
    statement is worked back from the stored quantity, which is the last closing.
    """
    wh = warehouse(spark, source)
    month = F.trunc(utc_date("approved_at"), "month")
    docs = wh.stock_documents
    ends = docs.agg(F.min(month).alias("a"), F.max(month).alias("b"))
    months = ends.select(F.sequence("a", "b", F.expr("interval 1 month")).alias("m")).scalar()
    approved = docs.where(F.col("status") == "approved").select("doc_type", "doc_id", month.alias("month"))

    def of(doc_type: str):
        return F.sum(F.when(F.col("doc_type") == doc_type, F.col("quantity")))

    moved = (
        wh.document_lines.join(approved, ["doc_type", "doc_id"])
        .groupBy(F.col("item_id").alias("_item"), F.col("month").alias("_month"))
        .agg(of("purchase").alias("received"), of("disbursement").alias("issued"), of("writeoff").alias("written_off"))
    )
    no_month = F.array(F.lit(None).cast("date"))
    grid = wh.stock_items.select(
        "item_id", "quantity", F.explode(F.concat(F.coalesce(months, F.array().cast("array<date>")), no_month)).alias("month")
    )
    rows = grid.join(moved, (F.col("item_id") == F.col("_item")) & F.col("month").eqNullSafe(F.col("_month")), "left")
    rows = rows.where(F.col("month").isNotNull() | F.col("_item").isNotNull()).select(
        "item_id", "month", "quantity", *[_zero(c).alias(c) for c in ("received", "issued", "written_off")]
    )
    net = F.col("received") - F.col("issued") - F.col("written_off")
    # One row per month and item, so a hot item is no larger than any other here.
    later = Window.partitionBy("item_id").orderBy(F.col("month").asc_nulls_last()).rowsBetween(1, Window.unboundedFollowing)
    rows = rows.withColumn("closing", F.col("quantity") - F.coalesce(F.sum(net).over(later), F.lit(0)))
    return rows.select("item_id", "month", (F.col("closing") - net).alias("opening"), "received", "issued", "written_off", "closing")


def batch_recall(spark: SparkSession, source) -> DataFrame:
    """Which customers received units of each lot, and what of the lot is still in stock.

    A lot is all batches of an item whose numbers agree but for case and outer
    white space; batches without number are in no lot. Units issued without a
    customer make one row with customer NULL.
    """
    wh = warehouse(spark, source)
    lot = ["item_id", "lot_number"]
    batches = wh.item_batches.select("batch_id", "item_id", "quantity", F.upper(utrim("batch_number")).alias("lot_number"))
    batches = batches.where(F.col("lot_number") != "")
    issued = (
        wh.batch_consumptions.where(F.col("doc_type") == "disbursement")
        .join(batches.drop("quantity"), "batch_id")
        .groupBy(*lot, "doc_id")
        .agg(F.sum("quantity").alias("units"))
    )
    docs = wh.stock_documents.where(F.col("doc_type") == "disbursement")
    docs = docs.select("doc_id", F.col("partner_id").alias("customer_id"), "doc_date")
    received = issued.join(docs, "doc_id", "left").groupBy(*lot, "customer_id").agg(
        F.sum("units").alias("units"),
        F.count(F.lit(1)).alias("documents"),
        F.min("doc_date").alias("first_issue"),
        F.max("doc_date").alias("last_issue"),
    )
    customers = wh.trade_partners.where(F.col("partner_kind") == "customer").select(
        F.col("partner_id").alias("customer_id"), F.col("partner_name").alias("customer_name"), "phone"
    )
    stock = batches.groupBy(*lot).agg(F.sum("quantity").alias("in_stock"))
    return received.join(customers, "customer_id", "left").join(stock, lot).select(
        *lot, "customer_id", "customer_name", "phone", "units", "documents", "first_issue", "last_issue", "in_stock"
    )


def expiry_risk(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Units of each dated batch that will be left when it expires, if issues go on as lately.

    Demand continues at the rate of the last 90 days and is met from the batch
    that expires first. After the batches up to some expiry date, the demand
    met is the smaller of two figures: what they and the demand met before them
    add up to, and the whole demand up to that date. Written out, that is a
    running sum plus a running minimum over an item's expiry dates; the batches
    of one date then share what the date serves in order of their ids.
    """
    wh = warehouse(spark, source)
    approved = F.col("approved_at")
    until = as_of_timestamp(as_of)
    recent = wh.stock_documents.where(
        (F.col("doc_type") == "disbursement") & (F.col("status") == "approved")
        & (approved < until) & (F.unix_micros(approved) >= F.unix_micros(until) - F.lit(RATE_DAYS * MICROS_PER_DAY))
    )
    rate = (
        wh.document_lines.where(F.col("doc_type") == "disbursement").join(recent, "doc_id", "left_semi")
        .groupBy("item_id").agg(F.sum("quantity").alias("recent_units"))
    )
    batches = wh.item_batches.where((F.col("quantity") > 0) & (F.col("expiry_date") > as_of_date(as_of)))
    batches = batches.join(wh.active_items, "item_id", "left_semi").select(
        "batch_id", "item_id", "expiry_date", "quantity", "purchase_price", F.date_diff("expiry_date", as_of_date(as_of)).alias("days_left")
    )
    dates = batches.groupBy("item_id", "expiry_date", "days_left").agg(F.sum("quantity").alias("_held"))
    dates = dates.join(rate, "item_id", "left").withColumn("recent_units", _zero("recent_units"))
    so_far = Window.partitionBy("item_id").orderBy("expiry_date").rowsBetween(Window.unboundedPreceding, 0)
    dates = dates.withColumn("_stock", F.sum("_held").over(so_far))
    demand = F.expr(f"recent_units * days_left div {RATE_DAYS}")
    dates = dates.withColumn("_met", F.col("_stock") + F.least(F.lit(0), F.min(demand - F.col("_stock")).over(so_far)))
    before = F.lag("_met", 1, 0).over(Window.partitionBy("item_id").orderBy("expiry_date"))
    dates = dates.select("item_id", "expiry_date", "recent_units", (F.col("_met") - before).alias("_served"))

    earlier = Window.partitionBy("item_id", "expiry_date").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("_served") - F.coalesce(F.sum("quantity").over(earlier), F.lit(0))
    used = F.greatest(F.lit(0), F.least(F.col("quantity"), left))
    rows = batches.join(dates, ["item_id", "expiry_date"]).withColumn("at_risk", F.col("quantity") - used)
    return rows.select(
        "batch_id", "item_id", "expiry_date", "days_left", "quantity", "recent_units", "at_risk",
        (F.col("at_risk") * _zero("purchase_price")).cast(AMOUNT).alias("at_risk_value"),
    )


def outflow_costs(spark: SparkSession, source) -> DataFrame:
    """What each approved issue and write-off cost, by the batches it drew on, and the margin on issues.

    Units beyond an item's consumed batches came from stock outside batches and
    count at the item's current price, as do batches without a price.
    """
    wh = warehouse(spark, source)
    doc = ["doc_type", "doc_id"]
    docs = wh.stock_documents.where(F.col("doc_type").isin(*OUTFLOWS) & (F.col("status") == "approved")).select(*doc)
    none = F.lit(0).cast("long")
    asked = wh.lines.join(docs, doc, "left_semi").select(
        *doc, "item_id", F.col("quantity").alias("asked"), F.col("subtotal").alias("amount"),
        none.alias("drawn"), none.alias("unpriced"), F.lit(0).cast(AMOUNT).alias("priced_cost"),
    )
    batches = wh.item_batches.select("batch_id", "item_id", "purchase_price")
    price = F.col("purchase_price")
    drawn = wh.batch_consumptions.join(docs, doc, "left_semi").join(batches, "batch_id").select(
        *doc, "item_id", none.alias("asked"), F.lit(0).cast(AMOUNT).alias("amount"),
        F.col("quantity").alias("drawn"), F.when(price.isNull(), F.col("quantity")).otherwise(0).alias("unpriced"),
        (F.col("quantity") * _zero("purchase_price")).cast(AMOUNT).alias("priced_cost"),
    )
    sums = ["asked", "amount", "drawn", "unpriced", "priced_cost"]
    per_item = asked.unionByName(drawn).groupBy(*doc, "item_id").agg(*[F.sum(c).alias(c) for c in sums])
    per_item = per_item.join(wh.stock_items.select("item_id", "purchase_price"), "item_id", "left")
    loose = F.greatest(F.col("asked") - F.col("drawn"), F.lit(0))
    per_doc = per_item.groupBy(*doc).agg(
        F.sum("amount").alias("amount"),
        F.sum(F.col("priced_cost") + (F.col("unpriced") * _zero("purchase_price")).cast(AMOUNT)).alias("batch_cost"),
        F.sum(loose).alias("unbatched_units"),
        F.sum((loose * _zero("purchase_price")).cast(AMOUNT)).alias("unbatched_cost"),
    )
    rows = docs.join(per_doc, doc, "left").select(
        *doc, _zero("amount").cast(AMOUNT).alias("amount"), _zero("batch_cost").cast(AMOUNT).alias("batch_cost"),
        _zero("unbatched_units").alias("unbatched_units"), _zero("unbatched_cost").cast(AMOUNT).alias("unbatched_cost"),
    )
    rows = rows.withColumn("cost", (F.col("batch_cost") + F.col("unbatched_cost")).cast(AMOUNT))
    margin = F.when(F.col("doc_type") == "disbursement", F.col("amount") - F.col("cost"))
    with small_parts(wh.document_lines):
        return stored(rows.withColumn("margin", margin.cast(AMOUNT)))


def supplier_performance(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Per supplier: invoices, units and value bought, what was lost or expired, and the price level.

    The price index compares what was paid with the same units at each item's
    average price over all approved purchases; above 1 is dearer than average.
    """
    wh = warehouse(spark, source)
    docs = wh.stock_documents.where((F.col("doc_type") == "purchase") & (F.col("status") == "approved"))
    docs = docs.select("doc_id", F.col("partner_id").alias("supplier_id"))
    bought = (
        wh.lines.where(F.col("doc_type") == "purchase").join(docs, "doc_id").groupBy("supplier_id", "item_id")
        .agg(F.sum("quantity").alias("units"), F.sum("subtotal").alias("value"))
    )
    average = bought.groupBy("item_id").agg(
        F.try_divide(F.sum("value").cast("double"), F.sum("units").cast("double")).alias("average")
    )
    volume = bought.where(F.col("supplier_id").isNotNull()).join(average, "item_id").groupBy("supplier_id").agg(
        F.sum("units").alias("units"), F.sum("value").alias("value"), F.sum(F.col("units") * F.col("average")).alias("usual")
    )
    named = docs.where(F.col("supplier_id").isNotNull())
    invoices = named.groupBy("supplier_id").agg(F.count(F.lit(1)).alias("invoices"))
    lost = (
        wh.batch_consumptions.where(F.col("doc_type") == "writeoff").groupBy("batch_id").agg(F.sum("quantity").alias("lost"))
    )
    expired = F.when(expiry_micros_left("expiry_date", as_of) < 0, F.col("quantity"))
    waste = (
        wh.item_batches.join(named, F.col("source_invoice_id") == F.col("doc_id")).join(lost, "batch_id", "left")
        .groupBy("supplier_id").agg(F.sum("lost").alias("lost_units"), F.sum(expired).alias("expired_units"))
    )
    suppliers = wh.trade_partners.where(F.col("partner_kind") == "supplier").select(
        F.col("partner_id").alias("supplier_id"), F.col("partner_name").alias("supplier_name")
    )
    for part in (invoices, volume, waste):
        suppliers = suppliers.join(part, "supplier_id", "left")
    return suppliers.select(
        "supplier_id", "supplier_name", _zero("invoices").alias("invoices"), _zero("units").alias("units"),
        _zero("value").cast(AMOUNT).alias("value"), _zero("lost_units").alias("lost_units"),
        _zero("expired_units").alias("expired_units"),
        F.try_divide(F.col("value").cast("double"), F.col("usual")).alias("price_index"),
    )


def approval_audit(spark: SparkSession, source) -> DataFrame:
    """Documents whose audit trail has gaps or whose approver had no right to approve.

    Findings: no_create_entry, no_approve_entry and no_cancel_entry (the trail
    lacks what the status implies), other_approver (the latest approval entry
    names someone else), no_right, and unknown_document for entries of
    documents that don't exist. Entries are summed per document before the join.
    """
    wh = warehouse(spark, source)
    families = list(APPROVE_FLAG)
    action = F.col("action")
    trail = wh.audit_entries.where(F.col("entity").isin(*families) & F.col("entity_id").isNotNull()).groupBy(
        F.col("entity").alias("doc_type"), F.col("entity_id").alias("doc_id")
    ).agg(
        *[F.max(action == a).alias(f"_{a}") for a in ("create", "approve", "cancel")],
        F.max_by(F.struct("user_id"), F.when(action == "approve", F.col("log_id"))).alias("_last"),
    )
    rights = actor_rights(wh).select(F.col("user_id").alias("approved_by"), *APPROVE_FLAG.values())
    docs = wh.stock_documents.select("doc_type", "doc_id", "status", "approved_by").join(rights, "approved_by", "left")
    both = docs.join(trail, ["doc_type", "doc_id"], "full")
    approved = F.col("status") == "approved"
    lacks = lambda a: ~F.coalesce(f"_{a}", F.lit(False))
    right = F.coalesce(*[F.when(F.col("doc_type") == family, F.col(flag)) for family, flag in APPROVE_FLAG.items()], F.lit(False))
    findings = F.array(
        F.when(F.col("status").isNull(), "unknown_document"),
        F.when(F.col("status").isNotNull() & lacks("create"), "no_create_entry"),
        F.when(approved & lacks("approve"), "no_approve_entry"),
        F.when((F.col("status") == "cancelled") & lacks("cancel"), "no_cancel_entry"),
        F.when(approved & ~lacks("approve") & ~F.col("_last.user_id").eqNullSafe(F.col("approved_by")), "other_approver"),
        F.when(approved & ~right, "no_right"),
    )
    return both.select("doc_type", "doc_id", F.explode(F.array_compact(findings)).alias("finding")).distinct()


# ------------------------------------------------------------ reference SQL (DuckDB, tables as views)

ITEM_MOVEMENT_REPORT_SQL = """
WITH m AS (
  SELECT l.item_id, date_trunc('month', d.approved_at AT TIME ZONE 'UTC')::DATE AS month,
         coalesce(sum(l.quantity) FILTER (l.doc_type = 'purchase'), 0) AS received,
         coalesce(sum(l.quantity) FILTER (l.doc_type = 'disbursement'), 0) AS issued,
         coalesce(sum(l.quantity) FILTER (l.doc_type = 'writeoff'), 0) AS written_off
  FROM document_lines l JOIN stock_documents d USING (doc_type, doc_id) WHERE d.status = 'approved' GROUP BY ALL
), span AS (
  SELECT unnest(generate_series(date_trunc('month', min(approved_at AT TIME ZONE 'UTC')),
                                date_trunc('month', max(approved_at AT TIME ZONE 'UTC')), INTERVAL 1 MONTH))::DATE AS month
  FROM stock_documents
), g AS (
  SELECT i.item_id, i.quantity, s.month, coalesce(received, 0) AS received, coalesce(issued, 0) AS issued,
         coalesce(written_off, 0) AS written_off
  FROM stock_items i CROSS JOIN span s LEFT JOIN m ON m.item_id = i.item_id AND m.month = s.month
  UNION ALL
  SELECT i.item_id, i.quantity, NULL, received, issued, written_off FROM stock_items i JOIN m USING (item_id) WHERE m.month IS NULL
), r AS (
  SELECT *, sum(received - issued - written_off) OVER (PARTITION BY item_id) AS net,
         sum(received - issued - written_off) OVER (PARTITION BY item_id ORDER BY month NULLS LAST) AS run
  FROM g
)
SELECT item_id, month, CAST(quantity - net + run - received + issued + written_off AS BIGINT) AS opening,
       CAST(received AS BIGINT) AS received, CAST(issued AS BIGINT) AS issued, CAST(written_off AS BIGINT) AS written_off,
       CAST(quantity - net + run AS BIGINT) AS closing
FROM r
"""

BATCH_RECALL_SQL = r"""
WITH b AS (
  SELECT batch_id, item_id, quantity, upper(regexp_replace(batch_number, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS lot_number
  FROM item_batches
)
SELECT b.item_id, b.lot_number, d.partner_id AS customer_id, any_value(p.partner_name) AS customer_name,
       any_value(p.phone) AS phone, CAST(sum(c.quantity) AS BIGINT) AS units, count(DISTINCT c.doc_id) AS documents,
       min(d.doc_date) AS first_issue, max(d.doc_date) AS last_issue,
       (SELECT CAST(sum(s.quantity) AS BIGINT) FROM b s WHERE s.item_id = b.item_id AND s.lot_number = b.lot_number) AS in_stock
FROM batch_consumptions c JOIN b USING (batch_id)
JOIN stock_documents d ON d.doc_type = c.doc_type AND d.doc_id = c.doc_id
LEFT JOIN trade_partners p ON p.partner_kind = 'customer' AND p.partner_id = d.partner_id
WHERE c.doc_type = 'disbursement' AND b.lot_number <> ''
GROUP BY b.item_id, b.lot_number, d.partner_id
"""

OUTFLOW_COSTS_SQL = """
WITH l AS (
  SELECT doc_type, doc_id, item_id, sum(quantity) AS q, sum(quantity * price) AS amount FROM document_lines GROUP BY ALL
), c AS (
  SELECT c.doc_type, c.doc_id, b.item_id, sum(c.quantity) AS q,
         sum(c.quantity * coalesce(b.purchase_price, i.purchase_price, 0)) AS cost
  FROM batch_consumptions c JOIN item_batches b USING (batch_id) LEFT JOIN stock_items i USING (item_id) GROUP BY ALL
), x AS (
  SELECT doc_type, doc_id, item_id, coalesce(amount, 0) AS amount, coalesce(cost, 0) AS batch_cost,
         greatest(coalesce(l.q, 0) - coalesce(c.q, 0), 0) AS loose
  FROM l FULL JOIN c USING (doc_type, doc_id, item_id)
), t AS (
  SELECT d.doc_type, d.doc_id, coalesce(sum(amount), 0) AS amount, coalesce(sum(batch_cost), 0) AS batch_cost,
         coalesce(sum(loose), 0) AS unbatched_units, coalesce(sum(loose * coalesce(i.purchase_price, 0)), 0) AS unbatched_cost
  FROM stock_documents d LEFT JOIN x USING (doc_type, doc_id) LEFT JOIN stock_items i USING (item_id)
  WHERE d.doc_type <> 'purchase' AND d.status = 'approved' GROUP BY ALL
)
SELECT doc_type, doc_id, amount, batch_cost, CAST(unbatched_units AS BIGINT) AS unbatched_units, unbatched_cost,
       batch_cost + unbatched_cost AS cost,
       CASE WHEN doc_type = 'disbursement' THEN amount - batch_cost - unbatched_cost END AS margin
FROM t
"""

SUPPLIER_PERFORMANCE_SQL = """
WITH d AS (
  SELECT doc_id, partner_id FROM stock_documents WHERE doc_type = 'purchase' AND status = 'approved'
), l AS (
  SELECT partner_id, item_id, quantity, quantity * price AS value FROM document_lines JOIN d USING (doc_id) WHERE doc_type = 'purchase'
), a AS (
  SELECT item_id, sum(value)::DOUBLE / sum(quantity) AS average FROM l GROUP BY item_id
), v AS (
  SELECT partner_id, sum(quantity) AS units, sum(value) AS value, sum(quantity * average) AS usual
  FROM l JOIN a USING (item_id) GROUP BY partner_id
), w AS (
  SELECT partner_id, sum((SELECT sum(quantity) FROM batch_consumptions c WHERE c.batch_id = b.batch_id AND c.doc_type = 'writeoff')) AS lost,
         sum(quantity) FILTER (expiry_date <= DATE '2027-01-15') AS expired
  FROM item_batches b JOIN d ON d.doc_id = b.source_invoice_id GROUP BY partner_id
)
SELECT p.partner_id AS supplier_id, partner_name AS supplier_name,
       (SELECT count(*) FROM d WHERE d.partner_id = p.partner_id) AS invoices,
       CAST(coalesce(units, 0) AS BIGINT) AS units, coalesce(value, 0) AS value, CAST(coalesce(lost, 0) AS BIGINT) AS lost_units,
       CAST(coalesce(expired, 0) AS BIGINT) AS expired_units, CASE WHEN usual <> 0 THEN value::DOUBLE / usual END AS price_index
FROM trade_partners p LEFT JOIN v USING (partner_id) LEFT JOIN w USING (partner_id) WHERE partner_kind = 'supplier'
"""

APPROVAL_AUDIT_SQL = """
WITH d AS (
  SELECT s.*, coalesce(CASE s.doc_type WHEN 'purchase' THEN r.can_approve_purchases WHEN 'disbursement' THEN r.can_approve_disbursements
                       WHEN 'writeoff' THEN r.can_approve_writeoffs END, false) AS ok
  FROM stock_documents s LEFT JOIN app_users u ON u.user_id = s.approved_by LEFT JOIN access_roles r USING (role_id)
),
a AS (SELECT * FROM audit_entries WHERE entity IN ('purchase', 'disbursement', 'writeoff') AND entity_id IS NOT NULL),
latest AS (SELECT entity, entity_id, user_id FROM a WHERE action = 'approve' QUALIFY row_number() OVER (PARTITION BY entity, entity_id ORDER BY log_id DESC) = 1)
SELECT doc_type, doc_id, 'no_create_entry' AS finding FROM d
WHERE NOT EXISTS (SELECT 1 FROM a WHERE entity = doc_type AND entity_id = doc_id AND action = 'create')
UNION SELECT doc_type, doc_id, 'no_approve_entry' FROM d
WHERE status = 'approved' AND NOT EXISTS (SELECT 1 FROM a WHERE entity = doc_type AND entity_id = doc_id AND action = 'approve')
UNION SELECT doc_type, doc_id, 'no_cancel_entry' FROM d
WHERE status = 'cancelled' AND NOT EXISTS (SELECT 1 FROM a WHERE entity = doc_type AND entity_id = doc_id AND action = 'cancel')
UNION SELECT doc_type, doc_id, 'other_approver' FROM d JOIN latest ON entity = doc_type AND entity_id = doc_id
WHERE status = 'approved' AND user_id IS DISTINCT FROM approved_by
UNION SELECT doc_type, doc_id, 'no_right' FROM d WHERE status = 'approved' AND NOT ok
UNION SELECT entity, entity_id, 'unknown_document' FROM a
WHERE NOT EXISTS (SELECT 1 FROM stock_documents WHERE doc_type = entity AND doc_id = entity_id)
"""
