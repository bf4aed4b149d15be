"""Constraint checks and the upgrade of older extracts, on hand-built tables."""

from __future__ import annotations

from decimal import Decimal

from stockflow.plans import quality
from tests.helpers import doc, drawn, line, rows_of, tables


def test_constraint_violations_name_each_broken_row_once(spark):
    wh = tables(
        spark,
        access_roles=[dict(role_id=1, role_name="a"), dict(role_id=2, role_name="a")],
        app_users=[dict(user_id=1, username="u", role_id=1), dict(user_id=2, username="v", role_id=9), dict(user_id=3, username="w")],
        stock_items=[dict(item_id=1), dict(item_id=1), dict(item_id=2)],
        item_batches=[dict(batch_id=1, item_id=1), dict(batch_id=2, item_id=8)],
        trade_partners=[dict(partner_kind="supplier", partner_id=1), dict(partner_kind="customer", partner_id=2)],
        stock_documents=[
            doc("purchase", 1, partner=1) | dict(created_by=1, approved_by=7),
            doc("purchase", 2, partner=2),
            doc("disbursement", 1, partner=2, status="lost"),
            doc("writeoff", 1) | dict(reason="damaged", doc_number="N"),
            doc("writeoff", 2, partner=99) | dict(doc_number="N"),
            doc("disbursement", 2, partner=1, status=None),
        ],
        document_lines=[
            line("purchase", 1, 1, 1, 5), line("purchase", 1, 2, 1, 0), line("purchase", 1, 3, 1, 1, "-1"),
            line("writeoff", 1, 1, 1, 1, "-1"), line("writeoff", 7, 2, 5, 0), line("purchase", 1, 4, 6, 1), line("purchase", 1, 4, 6, 1),
        ],
        batch_consumptions=[drawn(1, "writeoff", 1, 1, 1), drawn(2, "writeoff", 1, 9, 1), drawn(3, "disbursement", 8, 1, 1)],
    )
    assert rows_of(quality.constraint_violations(spark, wh)) == sorted([
        ("access_roles", "duplicate_unique", "a"),
        ("app_users", "foreign_key", "2"),
        ("stock_items", "duplicate_key", "1"),
        ("item_batches", "foreign_key", "2"),
        ("stock_documents", "duplicate_unique", "N"),
        ("stock_documents", "foreign_key", "purchase|1"),
        ("stock_documents", "foreign_key", "purchase|2"),
        ("stock_documents", "foreign_key", "disbursement|2"),
        ("stock_documents", "check", "disbursement|1"),
        ("stock_documents", "check", "disbursement|2"),
        ("stock_documents", "check", "writeoff|2"),
        ("document_lines", "check", "purchase|2"),
        ("document_lines", "check", "purchase|3"),
        ("document_lines", "check", "writeoff|2"),
        ("document_lines", "foreign_key", "writeoff|2"),
        ("document_lines", "foreign_key", "purchase|4"),
        ("document_lines", "duplicate_key", "purchase|4"),
        ("batch_consumptions", "foreign_key", "2"),
        ("batch_consumptions", "foreign_key", "3"),
    ], key=repr)


def test_legacy_upgrade_sets_flags_unit_and_codes_and_repeats(spark, scratch):
    old = spark.createDataFrame([(1, "مدير", False), (2, "أمين مخزن", None), (3, "guest", None)], "role_id long, role_name string, can_approve_writeoffs boolean")
    old.write.parquet(f"{scratch}/access_roles.parquet")
    items = spark.createDataFrame([(1, "Gloves", 4, "ppe")], "item_id int, item_name string, purchase_price int, category string")
    items.write.parquet(f"{scratch}/stock_items.parquet")
    docs = spark.createDataFrame([(1, "إعدام", "معتمدة", "تالف")], "doc_id long, doc_type string, status string, reason string")
    docs.write.parquet(f"{scratch}/stock_documents.parquet")
    roles = quality.upgrade_legacy_tables(spark, scratch)
    flags = {r.role_id: (r.can_unapprove_invoices, r.can_approve_writeoffs, r.can_edit_prices) for r in roles.collect()}
    assert flags == {1: (True, True, False), 2: (True, False, False), 3: (False, False, False)}
    assert rows_of(quality.upgrade_roles(roles)) == rows_of(roles)
    item = quality.upgraded_table(spark, scratch, "stock_items").first()
    assert (item.unit, item.purchase_price) == (quality.DEFAULT_UNIT, Decimal(4)) and "category" not in item.asDict()
    stored = quality.upgraded_table(spark, scratch, "stock_documents").first()
    assert (stored.doc_type, stored.status, stored.reason) == ("writeoff", "approved", "damaged")
    assert quality.upgraded_table(spark, scratch, "item_batches").isEmpty()
