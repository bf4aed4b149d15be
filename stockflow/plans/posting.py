"""Bulk posting: approve, unapprove and cancel documents from a command table.

Each job applies the commands of one kind in ``seq`` order, exactly as if
they were applied one at a time, and returns a ``Run``: one outcome row
per command (accepted, or the first reason that applies), the table rows it
changed or removed, and one audit row per accepted command. The functions
without ``_run`` store it as one version and return the outcomes from there.

Commands on the same document are settled with a window over that document
(only the first eligible command can change it). Commands that compete for
stock (approving outflows, reversing purchases) are settled with the serial
admission operator, and outflow draws use the FEFO interval allocation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockflow.functions.expiry import as_of_timestamp
from stockflow.operators.admission import admit_serially
from stockflow.operators.fefo import allocate, fefo_bucket, fefo_order
from stockflow.operators.running import dense_ordered_ids, prefix_sum, value_range
from stockflow.plans.commands import with_authorization
from stockflow.session import checkpoint_dir
from stockflow.sources.tables import SCHEMAS, warehouse as _warehouse
from stockflow.sources.versions import Run, post

OUTFLOWS = ("disbursement", "writeoff")


def warehouse(spark: SparkSession, source) -> Warehouse:
    """The input tables; posting runs also need the shared checkpoint folder."""
    checkpoint_dir(spark)
    return _warehouse(spark, source)


def _max_id(df: DataFrame, col: str) -> Column:
    return df.agg(F.coalesce(F.max(col), F.lit(0)).alias("m")).scalar()


def audit_rows(wh, accepted: DataFrame, entity: Column, as_of) -> DataFrame:
    """Audit rows for accepted commands (seq, user_id, action, entity_id, details), numbered in seq order."""
    rows = accepted.select(
        "seq",
        "user_id",
        F.col("action"),
        entity.alias("entity"),
        F.col("entity_id"),
        F.col("details"),
    )
    numbered = dense_ordered_ids(rows, ["seq"], _max_id(wh.audit_entries, "log_id"), "log_id")
    return numbered.select(
        "log_id", "user_id", "action", "entity", "entity_id", "details", as_of_timestamp(as_of).alias("created_at")
    )


def _commands(wh, action: str, doc_types) -> DataFrame:
    c = wh.posting_commands.where((F.col("action") == action) & F.col("doc_type").isin(*doc_types))
    return c.select("seq", "user_id", "action", "doc_type", "doc_id")


def _lines_of(wh, documents: DataFrame) -> DataFrame:
    """The lines of some documents, picked before anything is summed."""
    return wh.document_lines.join(documents.select("doc_type", "doc_id"), ["doc_type", "doc_id"], "left_semi")


def _with_documents(wh, cmds: DataFrame, lines: bool = True) -> DataFrame:
    docs = wh.stock_documents.select(
        "doc_type", "doc_id", "status", "doc_number", "doc_date", F.lit(True).alias("found")
    )
    c = cmds.join(docs, ["doc_type", "doc_id"], "left")
    if lines:
        has_lines = _lines_of(wh, cmds).select("doc_type", "doc_id").distinct().withColumn("has_lines", F.lit(True))
        c = c.join(has_lines, ["doc_type", "doc_id"], "left").fillna(False, ["has_lines"])
    return c.fillna(False, ["found"])


def _eligible_rank(c: DataFrame) -> DataFrame:
    """Rank of each command among the allowed commands naming an existing document."""
    eligible = F.col("allowed") & F.col("found")
    w = Window.partitionBy("doc_type", "doc_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    return c.withColumn("eligible", eligible).withColumn("rank", F.sum(eligible.cast("int")).over(w))


def _demand(wh, documents: DataFrame) -> DataFrame:
    """What ``documents`` need of each item."""
    return (
        _lines_of(wh, documents)
        .groupBy("doc_type", "doc_id", "item_id")
        .agg(F.sum("quantity").alias("required"), F.min("detail_id").alias("first_detail_id"))
    )


def _with(df: DataFrame, name: str, **new: Column) -> DataFrame:
    """Rows of table ``name`` with some columns replaced."""
    return df.select(*[new[c].alias(c) if c in new else F.col(c) for c in SCHEMAS[name].fieldNames()])


def _stamp_documents(wh, accepted: DataFrame, status: str, approve: bool, as_of) -> DataFrame:
    """The accepted documents with ``status`` and their approval stamps set or cleared."""
    hit = accepted.select("doc_type", "doc_id", F.col("user_id").alias("_by"))
    return _with(
        wh.stock_documents.join(hit, ["doc_type", "doc_id"]), "stock_documents", status=F.lit(status),
        approved_by=F.col("_by") if approve else F.lit(None).cast("long"),
        approved_at=as_of_timestamp(as_of) if approve else F.lit(None).cast("timestamp"),
    )


def _shift_items(wh, delta: DataFrame, as_of, price: DataFrame | None = None) -> DataFrame:
    """The items in ``delta`` with quantity += delta, an optional new price and updated_at = as_of."""
    items = wh.stock_items.join(delta.groupBy("item_id").agg(F.sum("delta").alias("_d")), "item_id")
    new = {"quantity": F.col("quantity") + F.col("_d"), "updated_at": as_of_timestamp(as_of)}
    if price is not None:
        items = items.join(price.select("item_id", F.col("price").alias("_p")), "item_id")
        new["purchase_price"] = F.col("_p")
    return _with(items, "stock_items", **new)


def _shift_batches(wh, delta: DataFrame) -> DataFrame:
    """The batches in ``delta`` (batch_id, delta) with quantity += delta."""
    moved = delta.groupBy("batch_id").agg(F.sum("delta").alias("_d"))
    return _with(wh.item_batches.join(moved, "batch_id"), "item_batches", quantity=F.col("quantity") + F.col("_d"))


# ------------------------------------------------------------ approve purchases


def approve_purchases_run(spark: SparkSession, source, as_of=None) -> Run:
    """Approve purchases: raise balances, set last prices, create batches, stamp approval."""
    wh = warehouse(spark, source)
    c = with_authorization(wh, _commands(wh, "approve", ["purchase"]))
    c = _eligible_rank(_with_documents(wh, c))
    draft = F.col("status") == "draft"
    reason = (
        F.when(~F.col("allowed"), "forbidden")
        .when(~F.col("found"), "not_found")
        .when(~draft | (F.col("has_lines") & (F.col("rank") > 1)), "not_draft")
        .when(~F.col("has_lines"), "no_lines")
    )
    c = c.withColumn("reason", reason).checkpoint()
    acc = c.where(F.col("reason").isNull())
    lines = wh.document_lines.where(F.col("doc_type") == "purchase").join(
        acc.select("doc_id", "seq", "doc_date"), "doc_id"
    )
    delta = lines.select("item_id", F.col("quantity").alias("delta"))
    price = lines.groupBy("item_id").agg(F.max_by("price", F.struct("seq", "detail_id")).alias("price"))
    batched = (F.coalesce(F.length("batch_number"), F.lit(0)) > 0) | F.col("expiry_date").isNotNull()
    new_batches = dense_ordered_ids(
        lines.where(batched), ["seq", "detail_id"], _max_id(wh.item_batches, "batch_id"), "batch_id"
    ).select(
        "batch_id",
        "item_id",
        "batch_number",
        "expiry_date",
        "quantity",
        F.col("price").alias("purchase_price"),
        F.col("doc_date").alias("received_date"),
        F.col("doc_id").alias("source_invoice_id"),
        F.lit(None).cast("string").alias("notes"),
    )
    changed = {
        "stock_items": _shift_items(wh, delta, as_of, price),
        "item_batches": new_batches,
        "stock_documents": _stamp_documents(wh, acc, "approved", True, as_of),
    }
    removed = {}
    audit = audit_rows(
        wh,
        acc.select("seq", "user_id", "action", F.col("doc_id").alias("entity_id"), F.col("doc_number").alias("details")),
        F.lit("purchase"),
        as_of,
    )
    outcomes = c.select("seq", "doc_id", F.col("reason").isNull().alias("accepted"), "reason")
    return Run(outcomes, changed, removed, audit)


def approve_purchases(spark: SparkSession, source, as_of=None, root=None, run_id=None) -> DataFrame:
    """Outcome per purchase-approval command (seq order semantics)."""
    return post(spark, lambda wh: approve_purchases_run(spark, wh, as_of), source, root, run_id)


# ------------------------------------------------------------ stock probes


def _short_at(stock: DataFrame, taken: DataFrame, probes: DataFrame) -> DataFrame:
    """For each probe command, the first short item given the stock taken before its seq.

    ``taken``: (seq, item_id, take) of accepted commands, ``probes``: (seq,
    item_id, required, first_detail_id). Returns (seq, s) where ``s`` is the
    struct (first_detail_id, item_id, available, required) of the first short
    item, or NULL when the probe's demand is covered.
    """
    rows = taken.select("seq", "item_id", "take", *[F.lit(None).cast("long").alias(c) for c in ("required", "first_detail_id")]).unionByName(
        probes.select("seq", "item_id", F.lit(0).cast("long").alias("take"), "required", "first_detail_id")
    )
    order = [F.col("seq"), F.col("required").asc_nulls_first()]
    rows = prefix_sum(rows, ["item_id"], order, F.col("take"), "_before", value_range("seq"), inclusive=False)
    p = rows.where(F.col("required").isNotNull()).join(stock, "item_id", "left")
    avail = F.coalesce(F.col("stock"), F.lit(0)) - F.col("_before")
    p = p.withColumn("available", avail)
    short = F.col("required") > F.col("available")
    return p.groupBy("seq").agg(
        F.min(F.when(short, F.struct("first_detail_id", "item_id", "available", "required"))).alias("s")
    )


# ------------------------------------------------------------ approve outflows


def approve_outflows_run(spark: SparkSession, source, as_of=None) -> Run:
    """Approve disbursements and write-offs: check stock, lower balances, draw batches FEFO."""
    wh = warehouse(spark, source)
    c = with_authorization(wh, _commands(wh, "approve", OUTFLOWS))
    c = _eligible_rank(_with_documents(wh, c))
    pre = (
        F.when(~F.col("allowed"), "forbidden")
        .when(~F.col("found"), "not_found")
        .when(F.col("status") != "draft", "not_draft")
        .when(~F.col("has_lines"), "no_lines")
    )
    c = c.withColumn("pre", pre).checkpoint()
    demand = _demand(wh, c.where(F.col("pre").isNull()))
    stock = wh.stock_items.select("item_id", F.col("quantity").alias("stock"))

    first = c.where(F.col("pre").isNull() & (F.col("rank") == 1)).select("seq", "doc_type", "doc_id", "user_id")
    cand = first.join(demand, ["doc_type", "doc_id"])
    decided = admit_serially(cand, stock, ["seq"], [F.col("seq")], value_range("seq"))
    verdict = decided.groupBy("seq").agg(F.min("accepted").alias("ok")).checkpoint()

    doc_verdict = first.join(verdict, "seq").select("doc_type", "doc_id", "ok")
    c = c.join(doc_verdict, ["doc_type", "doc_id"], "left")
    later = F.col("pre").isNull() & (F.col("rank") > 1)
    c = c.withColumn(
        "state",
        F.when(F.col("pre").isNotNull(), F.lit("pre"))
        .when((F.col("rank") == 1) & F.col("ok"), F.lit("accepted"))
        .when(later & F.col("ok"), F.lit("not_draft"))
        .otherwise(F.lit("probe")),
    )
    taken = decided.where("accepted").select("seq", "item_id", F.col("required").alias("take"))
    probes = c.where(F.col("state") == "probe").select("seq", "doc_type", "doc_id").join(demand, ["doc_type", "doc_id"])
    short = _short_at(stock, taken, probes)
    out = c.join(short, "seq", "left")
    reason = (
        F.when(F.col("state") == "pre", F.col("pre"))
        .when(F.col("state") == "not_draft", F.lit("not_draft"))
        .when(F.col("state") == "probe", F.lit("insufficient_stock"))
    )
    outcomes = out.select(
        "seq",
        "doc_type",
        "doc_id",
        (F.col("state") == "accepted").alias("accepted"),
        reason.alias("reason"),
        F.when(F.col("state") == "probe", F.col("s.item_id")).alias("item_id"),
        F.when(F.col("state") == "probe", F.col("s.available")).alias("available"),
        F.when(F.col("state") == "probe", F.col("s.required")).alias("required"),
    )

    acc = c.where(F.col("state") == "accepted")
    acc_demand = decided.where("accepted").select("seq", "doc_type", "doc_id", "item_id", F.col("required").alias("quantity"))
    draws = allocate(
        wh.item_batches.where(F.col("quantity") > 0).select("item_id", "batch_id", "expiry_date", "quantity"),
        acc_demand,
        supply_order=fefo_order(),
        demand_order=[F.col("seq")],
        demand_keys=["seq", "doc_type", "doc_id"],
        supply_bucket=fefo_bucket(),
        demand_bucket=value_range("seq"),
    ).checkpoint()
    consumptions = dense_ordered_ids(
        draws, ["seq", "batch_id"], _max_id(wh.batch_consumptions, "consumption_id"), "consumption_id"
    ).select("consumption_id", "doc_type", "doc_id", "batch_id", "quantity")
    changed = {
        "stock_items": _shift_items(wh, acc_demand.select("item_id", (-F.col("quantity")).alias("delta")), as_of),
        "item_batches": _shift_batches(wh, draws.select("batch_id", (-F.col("quantity")).alias("delta"))),
        "batch_consumptions": consumptions,
        "stock_documents": _stamp_documents(wh, acc, "approved", True, as_of),
    }
    removed = {}
    audit = audit_rows(
        wh,
        acc.select("seq", "user_id", "action", "doc_type", F.col("doc_id").alias("entity_id"), F.col("doc_number").alias("details")),
        F.col("doc_type"),
        as_of,
    )
    return Run(outcomes, changed, removed, audit)


def approve_outflows(spark: SparkSession, source, as_of=None, root=None, run_id=None) -> DataFrame:
    """Outcome per disbursement or write-off approval command, in seq order."""
    return post(spark, lambda wh: approve_outflows_run(spark, wh, as_of), source, root, run_id)


# ------------------------------------------------------------ purchase reversal


def _norm_batch_number(col: str = "batch_number") -> Column:
    return F.nullif(F.col(col), F.lit(""))


def reversal_blockers(wh) -> DataFrame:
    """Approved purchases whose batches block reversal: consumed, or below the matching first line."""
    batches = wh.item_batches.where(F.col("source_invoice_id").isNotNull())
    consumed = (
        batches.select("batch_id", F.col("source_invoice_id").alias("doc_id"))
        .join(wh.batch_consumptions.select("batch_id").distinct(), "batch_id", "left_semi")
        .select("doc_id")
    )
    first_lines = (
        wh.document_lines.where(F.col("doc_type") == "purchase")
        .withColumn("_bn", _norm_batch_number())
        .groupBy("doc_id", "item_id", "_bn", "expiry_date")
        .agg(F.min_by("quantity", "detail_id").alias("_first_qty"))
    )
    b = batches.select(
        F.col("source_invoice_id").alias("doc_id"), "item_id", _norm_batch_number().alias("_bn"), "expiry_date",
        F.col("quantity").alias("_bq"),
    )
    cond = (
        (b.doc_id == first_lines.doc_id)
        & (b.item_id == first_lines.item_id)
        & b._bn.eqNullSafe(first_lines._bn)
        & b.expiry_date.eqNullSafe(first_lines.expiry_date)
    )
    short = b.join(first_lines, cond).where(F.col("_bq") < F.col("_first_qty")).select(b.doc_id)
    return consumed.unionByName(short).distinct().withColumn("blocked", F.lit(True))


def purchase_reversal_check(spark: SparkSession, source) -> DataFrame:
    """Each approved purchase judged alone: could it be unapproved now, and if not, why."""
    wh = warehouse(spark, source)
    approved = wh.stock_documents.where((F.col("doc_type") == "purchase") & (F.col("status") == "approved"))
    docs = approved.select("doc_id")
    demand = _demand(wh, approved)
    stock = wh.stock_items.select("item_id", F.col("quantity").alias("stock"))
    short = (
        demand.join(stock, "item_id", "left")
        .groupBy("doc_id")
        .agg(F.max(F.coalesce(F.col("stock"), F.lit(0)) < F.col("required")).alias("short"))
    )
    j = docs.join(short, "doc_id", "left").join(reversal_blockers(wh), "doc_id", "left")
    reason = F.when(F.coalesce("short", F.lit(False)), "insufficient_stock").when(
        F.coalesce("blocked", F.lit(False)), "batch_consumed"
    )
    return j.select("doc_id", reason.isNull().alias("reversible"), reason.alias("reason"))


def unapprove_purchases_run(spark: SparkSession, source, as_of=None) -> Run:
    """Reverse approved purchases when stock and batches allow; delete their batches."""
    wh = warehouse(spark, source)
    c = with_authorization(wh, _commands(wh, "unapprove", ["purchase"]))
    c = _eligible_rank(_with_documents(wh, c)).join(reversal_blockers(wh).drop("doc_type"), "doc_id", "left")
    c = c.withColumn("blocked", F.coalesce("blocked", F.lit(False)))
    pre = (
        F.when(~F.col("allowed"), "forbidden")
        .when(~F.col("found"), "not_found")
        .when(F.col("status") != "approved", "not_approved")
    )
    c = c.withColumn("pre", pre).checkpoint()
    demand = _demand(wh, c.where(F.col("pre").isNull()))
    stock = wh.stock_items.select("item_id", F.col("quantity").alias("stock"))
    first = c.where(F.col("pre").isNull() & (F.col("rank") == 1))
    cand = first.where(~F.col("blocked")).select("seq", "doc_type", "doc_id").join(demand, ["doc_type", "doc_id"])
    decided = admit_serially(cand, stock, ["seq"], [F.col("seq")], value_range("seq"))
    verdict = decided.groupBy("seq").agg(F.min("accepted").alias("ok")).checkpoint()
    # A purchase without lines takes no stock: it is reversible unless its batches block it.
    doc_verdict = first.join(verdict, "seq", "left").select(
        "doc_id", F.coalesce(F.col("ok"), ~F.col("blocked") & ~F.col("has_lines")).alias("ok")
    )
    c = c.join(doc_verdict, "doc_id", "left")
    c = c.withColumn(
        "state",
        F.when(F.col("pre").isNotNull(), F.lit("pre"))
        .when((F.col("rank") == 1) & F.coalesce(F.col("ok"), F.lit(False)), F.lit("accepted"))
        .when((F.col("rank") > 1) & F.coalesce(F.col("ok"), F.lit(False)), F.lit("not_approved"))
        .otherwise(F.lit("probe")),
    )
    taken = decided.where("accepted").select("seq", "item_id", F.col("required").alias("take"))
    probes = c.where(F.col("state") == "probe").select("seq", "doc_type", "doc_id").join(demand, ["doc_type", "doc_id"])
    short = _short_at(stock, taken, probes)
    out = c.join(short, "seq", "left")
    reason = (
        F.when(F.col("state") == "pre", F.col("pre"))
        .when(F.col("state") == "not_approved", F.lit("not_approved"))
        .when((F.col("state") == "probe") & F.col("s").isNotNull(), F.lit("insufficient_stock"))
        .when(F.col("state") == "probe", F.lit("batch_consumed"))
    )
    outcomes = out.select("seq", "doc_id", (F.col("state") == "accepted").alias("accepted"), reason.alias("reason"))

    acc = c.where(F.col("state") == "accepted")
    acc_demand = decided.where("accepted").select("item_id", (-F.col("required")).alias("delta"))
    changed = {
        "stock_items": _shift_items(wh, acc_demand, as_of),
        "stock_documents": _stamp_documents(wh, acc, "draft", False, as_of),
    }
    gone = acc.select(F.col("doc_id").alias("source_invoice_id"))
    removed = {"item_batches": wh.item_batches.join(gone, "source_invoice_id", "left_semi")}
    audit = audit_rows(
        wh,
        acc.select("seq", "user_id", "action", F.col("doc_id").alias("entity_id"), F.col("doc_number").alias("details")),
        F.lit("purchase"),
        as_of,
    )
    return Run(outcomes, changed, removed, audit)


def unapprove_purchases(spark: SparkSession, source, as_of=None, root=None, run_id=None) -> DataFrame:
    """Outcome per purchase-reversal command, in seq order."""
    return post(spark, lambda wh: unapprove_purchases_run(spark, wh, as_of), source, root, run_id)


# ------------------------------------------------------------ disbursement reversal


def restore_consumptions(spark: SparkSession, source) -> DataFrame:
    """Units returned to each batch by reversing the disbursements named in unapprove commands."""
    wh = warehouse(spark, source)
    named = wh.posting_commands.where(
        (F.col("action") == "unapprove") & (F.col("doc_type") == "disbursement")
    ).select("doc_id").distinct()
    approved = wh.stock_documents.where(
        (F.col("doc_type") == "disbursement") & (F.col("status") == "approved")
    ).select("doc_id")
    docs = named.join(approved, "doc_id", "left_semi")
    cons = wh.batch_consumptions.where(F.col("doc_type") == "disbursement").join(docs, "doc_id", "left_semi")
    per_batch = cons.groupBy("batch_id").agg(F.sum("quantity").alias("restored"), F.count(F.lit(1)).alias("removed_rows"))
    return per_batch.join(wh.item_batches.select("batch_id", F.col("quantity").alias("quantity_before")), "batch_id").select(
        "batch_id",
        "quantity_before",
        "restored",
        (F.col("quantity_before") + F.col("restored")).alias("quantity_after"),
        "removed_rows",
    )


def unapprove_disbursements_run(spark: SparkSession, source, as_of=None) -> Run:
    """Reverse approved disbursements: stock back to items and to the exact batches drawn."""
    wh = warehouse(spark, source)
    c = with_authorization(wh, _commands(wh, "unapprove", ["disbursement"]))
    c = _eligible_rank(_with_documents(wh, c))
    reason = (
        F.when(~F.col("allowed"), "forbidden")
        .when(~F.col("found"), "not_found")
        .when((F.col("status") != "approved") | (F.col("rank") > 1), "not_approved")
    )
    c = c.withColumn("reason", reason).checkpoint()
    acc = c.where(F.col("reason").isNull())
    acc_docs = acc.select("doc_type", "doc_id", "seq")
    cons = wh.batch_consumptions.join(acc_docs, ["doc_type", "doc_id"])
    returned = cons.groupBy("seq").agg(F.sum("quantity").alias("returned"))
    lines = wh.document_lines.join(acc_docs, ["doc_type", "doc_id"]).select("item_id", F.col("quantity").alias("delta"))
    changed = {
        "stock_items": _shift_items(wh, lines, as_of),
        "item_batches": _shift_batches(wh, cons.select("batch_id", F.col("quantity").alias("delta"))),
        "stock_documents": _stamp_documents(wh, acc, "draft", False, as_of),
    }
    removed = {"batch_consumptions": cons}
    audit = audit_rows(
        wh,
        acc.select("seq", "user_id", "action", F.col("doc_id").alias("entity_id"), F.col("doc_number").alias("details")),
        F.lit("disbursement"),
        as_of,
    )
    outcomes = c.join(returned, "seq", "left").select(
        "seq",
        "doc_id",
        F.col("reason").isNull().alias("accepted"),
        "reason",
        F.coalesce(F.col("returned"), F.lit(0)).cast("long").alias("returned_to_batches"),
    )
    return Run(outcomes, changed, removed, audit)


def unapprove_disbursements(spark: SparkSession, source, as_of=None, root=None, run_id=None) -> DataFrame:
    """Outcome per disbursement-reversal command, in seq order."""
    return post(spark, lambda wh: unapprove_disbursements_run(spark, wh, as_of), source, root, run_id)


# ------------------------------------------------------------ cancel


def cancel_drafts_run(spark: SparkSession, source, as_of=None) -> Run:
    """Cancel draft documents of any family; stock and lines are untouched."""
    wh = warehouse(spark, source)
    cmds = wh.posting_commands.where(F.col("action") == "cancel").select("seq", "user_id", "action", "doc_type", "doc_id")
    c = with_authorization(wh, cmds, needs_role=False)
    c = _eligible_rank(_with_documents(wh, c, lines=False))
    reason = (
        F.when(~F.col("allowed"), "forbidden")
        .when(~F.col("found"), "not_found")
        .when((F.col("status") != "draft") | (F.col("rank") > 1), "not_draft")
    )
    c = c.withColumn("reason", reason).checkpoint()
    acc = c.where(F.col("reason").isNull())
    changed, removed = {"stock_documents": _stamp_documents(wh, acc, "cancelled", False, as_of)}, {}
    audit = audit_rows(
        wh,
        acc.select("seq", "user_id", "action", "doc_type", F.col("doc_id").alias("entity_id"), F.col("doc_number").alias("details")),
        F.col("doc_type"),
        as_of,
    )
    outcomes = c.select("seq", "doc_type", "doc_id", F.col("reason").isNull().alias("accepted"), "reason")
    return Run(outcomes, changed, removed, audit)


def cancel_drafts(spark: SparkSession, source, as_of=None, root=None, run_id=None) -> DataFrame:
    """Outcome per cancel command, in seq order."""
    return post(spark, lambda wh: cancel_drafts_run(spark, wh, as_of), source, root, run_id)


# ------------------------------------------------------------ reference SQL (DuckDB, tables as views)

RESTORE_CONSUMPTIONS_SQL = """
WITH docs AS (
  SELECT DISTINCT c.doc_id FROM posting_commands c
  JOIN stock_documents d ON d.doc_type = 'disbursement' AND d.doc_id = c.doc_id AND d.status = 'approved'
  WHERE c.action = 'unapprove' AND c.doc_type = 'disbursement'
)
SELECT b.batch_id, b.quantity AS quantity_before, CAST(sum(k.quantity) AS BIGINT) AS restored,
       CAST(b.quantity + sum(k.quantity) AS BIGINT) AS quantity_after, count(*) AS removed_rows
FROM batch_consumptions k JOIN docs USING (doc_id) JOIN item_batches b USING (batch_id)
WHERE k.doc_type = 'disbursement'
GROUP BY b.batch_id, b.quantity
"""

PURCHASE_REVERSAL_CHECK_SQL = """
WITH docs AS (SELECT doc_id FROM stock_documents WHERE doc_type = 'purchase' AND status = 'approved'),
dem AS (
  SELECT l.doc_id, l.item_id, sum(l.quantity) AS q FROM document_lines l JOIN docs USING (doc_id)
  WHERE l.doc_type = 'purchase' GROUP BY ALL
),
short AS (
  SELECT DISTINCT dem.doc_id FROM dem LEFT JOIN stock_items i USING (item_id) WHERE coalesce(i.quantity, 0) < dem.q
),
firsts AS (
  SELECT doc_id, item_id, nullif(batch_number, '') AS bn, expiry_date, arg_min(quantity, detail_id) AS fq
  FROM document_lines WHERE doc_type = 'purchase' GROUP BY ALL
),
blocked AS (
  SELECT b.source_invoice_id AS doc_id FROM item_batches b
  WHERE b.batch_id IN (SELECT batch_id FROM batch_consumptions)
  UNION
  SELECT b.source_invoice_id FROM item_batches b JOIN firsts f
    ON f.doc_id = b.source_invoice_id AND f.item_id = b.item_id
   AND f.bn IS NOT DISTINCT FROM nullif(b.batch_number, '') AND f.expiry_date IS NOT DISTINCT FROM b.expiry_date
  WHERE b.quantity < f.fq
)
SELECT d.doc_id,
       d.doc_id NOT IN (SELECT doc_id FROM short) AND d.doc_id NOT IN (SELECT doc_id FROM blocked WHERE doc_id IS NOT NULL)
         AS reversible,
       CASE WHEN d.doc_id IN (SELECT doc_id FROM short) THEN 'insufficient_stock'
            WHEN d.doc_id IN (SELECT doc_id FROM blocked WHERE doc_id IS NOT NULL) THEN 'batch_consumed' END AS reason
FROM docs d
"""
