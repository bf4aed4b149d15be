"""Requested changes of master data on small made-up tables, against one-at-a-time application."""

from __future__ import annotations

import random
from decimal import Decimal

from stockflow.plans import masterdata
from stockflow.sources import versions
from stockflow.sources.tables import SCHEMAS
from tests.helpers import tables

ROLES = [
    (1, "manager", True, True, True, True, True, True, True),
    (2, "clerk", False, False, False, True, False, False, False),
    (3, "legacy", None, None, None, None, None, None, None),
]
# Made-up people for the test; user 4 is inactive and user 5 has a role that no longer exists.
USERS = [
    (1, "boss", "Boss One", 1, True, None),
    (2, "clerk", "Clerk Two", 2, True, None),
    (3, "Clerk", "Clerk Three", 3, True, None),
    (4, "gone", "Gone Four", 1, False, None),
    (5, "orphan", "Orphan Five", 9, True, None),
]
ITEMS = [
    (1, "Gloves", 10, 2, "box", Decimal("1.5"), None, True, None, None),
    (2, "Masks", 0, 1, "piece", Decimal("0"), None, True, None, None),
    (3, "Old", 5, 1, "piece", Decimal("2"), None, False, None, None),
]




def world(spark, requests):
    rows = lambda name, given: [dict(zip(SCHEMAS[name].fieldNames(), r)) for r in given]
    return tables(
        spark, access_roles=rows("access_roles", ROLES), app_users=rows("app_users", USERS), stock_items=rows("stock_items", ITEMS),
        trade_partners=[dict(partner_id=7, partner_kind="supplier", partner_name="S")],
        master_requests=[dict(request_id=i, user_id=u, request_kind=k) | more for i, (u, k, more) in enumerate(requests, 1)])


def outcomes(run):
    return {r.request_id: (r.reason, r.target_id) for r in run.outcomes.collect()}


def test_edits_and_deletions(spark):
    edit = lambda user, item, name, level="", price="", **more: (user, "edit_item", dict(item_id=item, name=name, reorder_level=level, purchase_price=price) | more)
    wh = world(spark, [
        edit(1, 2, "Masks", "5", "3", notes=" n "), edit(2, 1, " Gloves L ", "3", "9.99"), edit(1, 2, "Masks", "\u0665", "abc"), edit(2, 2, "Masks 2", "\u0665", "abc", unit="box"),
        edit(1, 3, "Old"), edit(1, 77, "X"), edit(1, 1, " \t"), edit(1, 1, "G", " "), edit(4, 1, "G"), edit(None, 1, "G"),
        (2, "delete_item", dict(item_id=1)), (1, "delete_item", dict(item_id=1)), edit(1, 1, "late"), (1, "delete_item", dict(item_id=1)), (1, "delete_item", dict(item_id=42)),
    ])
    run = masterdata.master_requests_run(spark, wh, "2027-01-15 12:00:00")
    assert outcomes(run) == {
        1: (None, 2), 2: (None, 1), 3: ("bad_number", None), 4: (None, 2), 5: ("not_found", None), 6: ("not_found", None), 7: ("blank_name", None),
        8: ("bad_number", None), 9: ("forbidden", None), 10: ("forbidden", None), 11: ("forbidden", None), 12: (None, 1), 13: ("not_found", None), 14: (None, 1), 15: ("not_found", None)}
    rows = {r.item_id: r for r in run.warehouse(wh).stock_items.collect()}
    assert (rows[1].item_name, rows[1].quantity, rows[1].reorder_level, rows[1].unit, rows[1].purchase_price, rows[1].is_active) == ("Gloves L", 10, 3, "piece", Decimal("1.5"), False)
    # The price comes from the last edit that was allowed to set one.
    assert (rows[2].item_name, rows[2].reorder_level, rows[2].unit, rows[2].purchase_price, rows[2].notes) == ("Masks 2", 5, "box", 3, None)
    audit = run.audit.orderBy("log_id").collect()
    assert [(r.log_id, r.action, r.entity_id, r.details) for r in audit] == [
        (1, "update", 2, "Masks"), (2, "update", 1, "Gloves"), (3, "update", 2, "Masks"), (4, "delete", 1, "Gloves"), (5, "delete", 1, "Gloves")]


def plain_users(requests):
    """Apply user and partner requests one at a time; returns outcomes, flags and names."""
    active, role, names = ({u[0]: u[i] for u in USERS} for i in (4, 3, 1))
    partners, got = {"supplier": 7, "customer": 0}, {}
    for n, (user, kind, more) in enumerate(requests, 1):
        target, reason = None, None
        manages = role.get(user) == 1
        if not active.get(user) or (kind in ("add_user", "toggle_user") and not manages):
            reason = "forbidden"
        elif kind == "toggle_user":
            target = more["target_user_id"]
            reason = "own_account" if target == user else None if target in active else "not_found"
            if not reason:
                active[target] = not active[target]
        elif kind == "add_user":
            name = (more["name"] or "").strip()
            reason = "missing_field" if not name or not more["full_name"] or not more["role_id"] else "name_taken" if name in names.values() else None if more["role_id"] < 4 else "unknown_role"
            if not reason:
                target = max(active) + 1
                active[target], role[target], names[target] = True, more["role_id"], name
        elif not (more["name"] or "").strip():
            reason = "blank_name"
        else:
            target = partners[kind[4:]] = partners[kind[4:]] + 1
        got[n] = (reason, None if reason else target)
    return got, active, names


def test_users_and_partners_in_order(spark):
    """Few users switch each other on and off, add users who do the same, and add partners."""
    deal = random.Random(4)
    requests = [(1, "add_user", dict(name=" boss2 ", full_name="B", role_id=1)), (6, "toggle_user", dict(target_user_id=1)), (1, "add_supplier", dict(name="no"))]
    for _ in range(45):
        user, kind = deal.choice([1, 1, 2, 4, 5, 6, 6, 7, 8, 99, None]), deal.choice(["toggle_user", "add_user", "add_supplier", "add_customer"])
        more = dict(target_user_id=deal.choice([1, 2, 4, 6, 7, 8, 9, 99])) if kind == "toggle_user" else dict(name=deal.choice(["clerk", "CLERK", "n1", "n2", "n3", " ", None]))
        requests.append((user, kind, more | (dict(full_name=deal.choice(["F", "F", None]), role_id=deal.choice([1, 1, 2, 9])) if kind == "add_user" else {})))
    wh = world(spark, requests)
    want, active, names = plain_users(requests)
    run = masterdata.master_requests_run(spark, wh)
    got = outcomes(run)
    assert {n: (requests[n - 1], got[n], want[n]) for n in want if got[n] != want[n]} == {}
    after = {r.user_id: (r.is_active, r.username) for r in run.warehouse(wh).app_users.collect()}
    assert after == {u: (active[u], names[u]) for u in active}


def test_changes_are_stored_with_their_audit_rows(spark, scratch):
    wh = world(spark, [(1, "edit_item", dict(item_id=1, name="New")), (1, "add_supplier", dict(name="P")), (1, "toggle_user", dict(target_user_id=2)), (2, "add_customer", dict(name="C"))])
    assert masterdata.audit_append(spark, wh, root=scratch).count() == 1
    after = versions.latest_version(spark, scratch, wh)
    assert after.version == 1 and after.stock_items.where("item_name = 'New'").count() == 1
    assert {r.partner_name for r in after.trade_partners.collect()} == {"S", "P"} and after.audit_entries.count() == 1
    assert not after.app_users.where("user_id = 2").first().is_active
    only = masterdata.create_partners(spark, wh, root=f"{scratch}/only").collect()
    assert {(r.request_id, r.accepted) for r in only} == {(2, True), (4, True)}


def test_long_chains_of_switches_take_few_steps(spark, monkeypatch):
    """Two managers who switch each other on and off, and the users they add, in stretches of two lengths."""
    steps, store = [], masterdata._stored
    monkeypatch.setattr(masterdata, "_stored", lambda *a: steps.append(a) or store(*a))
    deal = random.Random(7)
    requests = [(1, "toggle_user", dict(target_user_id=4)), (1, "add_user", dict(name="boss2", full_name="B", role_id=1))]
    requests += [(4 - 3 * (i % 2), "toggle_user", dict(target_user_id=deal.choice([1, 4, 6, 7, 2]))) for i in range(30)]
    requests += [(deal.choice([1, 4, 6, 7]), "add_user", dict(name=deal.choice(["n1", "n2", "n3"]), full_name="F", role_id=1)) for _ in range(8)]
    wh = world(spark, requests)
    want, active, _ = plain_users(requests)
    for at_once in (15, 1_000):
        steps.clear()
        run = masterdata.master_requests_run(spark, wh, at_once=at_once)
        assert outcomes(run) == want
        assert {r.user_id: r.is_active for r in run.warehouse(wh).app_users.collect()} == active
    assert len(steps) <= 3
