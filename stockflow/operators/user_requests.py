"""Requests that add or switch users, decided one after another.

Whether such a request is allowed depends on every earlier one: a user who was
switched off can't switch others, and a new user can. ``decide`` goes through
one stretch of requests in order, given how their users stood before it.
"""

from __future__ import annotations

import pyarrow as pa

DECISION = "request_id long, reason string, made long"


def decide(highest: int):
    """For one stretch: per request the reason for refusal and the id of the user it made, counted on from ``highest``.

    ``actor`` and ``target`` say how these users stood before the stretch (null:
    no such user), ``manages`` whether the role of a new user may manage users
    (null: no such role).
    """

    def run(requests: pa.Table) -> pa.Table:
        stands, names, last, out = {}, set(), highest, []
        for r in sorted(requests.to_pylist(), key=lambda r: r["request_id"]):
            actor = stands.setdefault(r["user_id"], r["actor"])
            target = stands.setdefault(r["target_user_id"], r["target"])
            reason = made = None
            if not actor or not actor["manages"] or not actor["is_active"]:
                reason = "forbidden"
            elif r["request_kind"] == "add_user":
                if r["missing"]:
                    reason = "missing_field"
                elif r["taken"] or r["name"] in names:
                    reason = "name_taken"
                elif r["manages"] is None:
                    reason = "unknown_role"
                else:
                    last = made = last + 1
                    names.add(r["name"])
                    stands[made] = {"is_active": True, "manages": r["manages"]}
            elif r["target_user_id"] == r["user_id"]:
                reason = "own_account"
            elif not target:
                reason = "not_found"
            elif target["is_active"] is not None:
                target["is_active"] = not target["is_active"]
            out.append((r["request_id"], reason, made))
        ids, reasons, new = zip(*out)
        return pa.table({"request_id": pa.array(ids, pa.int64()), "reason": pa.array(reasons, pa.string()), "made": pa.array(new, pa.int64())})

    return run
