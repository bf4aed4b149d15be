"""Edits of drafts, stored change requests and repeated saves, on small hand-built tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from pathlib import Path

from stockflow.plans import masterdata
from stockflow.sources import versions
from stockflow.sources.tables import SCHEMAS, Warehouse
from tests.test_masterdata import ITEMS, ROLES, USERS

DAY = dt.date(2026, 5, 1)


def tables(spark, **rows):
    """Rows as dictionaries; columns left out are NULL."""
    made = {n: spark.createDataFrame([tuple(r.get(c) for c in SCHEMAS[n].fieldNames()) if isinstance(r, dict) else r for r in held], SCHEMAS[n]) for n, held in rows.items()}
    return Warehouse(spark, None, made)


def test_stored_requests(spark):
    ask = lambda i, kind, user=1, **more: dict(request_id=i, user_id=user, request_kind=kind) | more
    wh = tables(
        spark, access_roles=ROLES, app_users=USERS, stock_items=ITEMS,
        master_requests=[
            ask(1, "edit_item", item_id=1, name="Gloves L", purchase_price="7"), ask(2, "edit_item", 2, item_id=1, name="Gloves M", purchase_price="9"),
            ask(3, "edit_item", item_id=2, name="Masks", reorder_level="9" * 30), ask(4, "delete_item", item_id=2),
            ask(5, "add_user", 2, name="new", full_name="Not Allowed", role_id=2), ask(6, "add_user", name="new", full_name="New User", role_id=2), ask(7, "add_user", name="new", full_name="Late", role_id=2),
        ],
    )
    run = masterdata.master_requests_run(spark, wh)
    assert {r.request_id: r.reason for r in run.outcomes.collect()} == {1: None, 2: None, 3: "bad_number", 4: None, 5: "forbidden", 6: None, 7: "name_taken"}
    gloves = run.warehouse(wh).stock_items.where("item_id = 1").first()
    assert (gloves.item_name, gloves.purchase_price) == ("Gloves M", 7)
    audit = masterdata.audit_append(spark, wh).orderBy("log_id").collect()
    assert [(r.log_id, r.user_id, r.action, r.entity_id, r.details) for r in audit] == [
        (1, 1, "update", 1, "Gloves"), (2, 2, "update", 1, "Gloves"), (3, 1, "delete", 2, "Masks"), (4, 1, "create_user", None, "new")]


def test_a_committed_run_stays_as_it_is(spark, scratch):
    first, second = spark.range(3), spark.range(5)
    folder = Path(versions.write_version(spark, {"t": first}, scratch, "run"))
    held = {p: p.stat().st_mtime_ns for p in folder.rglob("*")}
    versions.write_version(spark, {"t": second}, scratch, "run")
    assert {p: p.stat().st_mtime_ns for p in folder.rglob("*")} == held
    second.write.parquet(f"{versions.version_dir(scratch, 'stopped')}/t.parquet")
    assert [r.run_id for r in versions.committed_runs(spark, scratch).collect()] == ["run"]
