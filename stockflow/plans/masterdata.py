"""Requested changes to items, users and partners, applied in order as one stored run.

Requests take effect one at a time in ``request_id`` order, each seeing what the
earlier ones did: whoever is switched off can't act until switched on again, a
deleted item can't be edited, and a new user can act, be switched and block a
username. Only requests that add or switch users change who may act. Those by
users who may manage users depend on each other, so they are decided first, in
order, one long stretch after another. All other requests are then decided at
once.
"""

from __future__ import annotations

from functools import partial, reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockflow.functions.expiry import as_of_timestamp
from stockflow.functions.text import UNSIGNED_DECIMAL_PATTERN, UNSIGNED_INTEGER_PATTERN, clean_number_text, utrim
from stockflow.operators import user_requests
from stockflow.operators.running import dense_ordered_ids, prefix_sums, value_range
from stockflow.plans.posting import audit_rows, warehouse
from stockflow.session import checkpoint_dir, ship_by_value
from stockflow.sources.tables import MONEY, PERMISSION_FLAGS, SCHEMAS, Warehouse, table_path
from stockflow.sources.versions import REMOVED, Run, default_root, post, version_dir

DEFAULT_UNIT = "piece"
OUTCOME = ("request_id", "request_kind", "reason", "target_id")
USER_REQUESTS = ("add_user", "toggle_user")
# Requests by users who may manage users that are decided in one task, in order.
REQUESTS_AT_ONCE = 50_000


def _max_id(df: DataFrame, column: str) -> Column:
    return df.agg(F.coalesce(F.max(column), F.lit(0)).alias("m")).scalar()


def _blank(column: str) -> Column:
    return F.coalesce(F.length(utrim(column)), F.lit(0)) == 0


# ------------------------------------------------------------ who may act


def _users(wh: Warehouse, settled: DataFrame) -> DataFrame:
    """All users with their rights and first flag; new ones with the request that made them."""
    roles = wh.access_roles.select("role_id", *[F.coalesce(f, F.lit(False)).alias(f) for f in PERMISSION_FLAGS])
    added = settled.where("made is not null").select(F.col("made").alias("user_id"), F.lit(True).alias("is_active"), "role_id", F.col("request_id").alias("since"))
    stored = wh.app_users.select("user_id", "is_active", "role_id", F.lit(None).cast("long").alias("since"))
    return stored.unionByName(added).join(roles, "role_id", "left").fillna(False, PERMISSION_FLAGS)


def _standing(requests: DataFrame, users: DataFrame, settled: DataFrame) -> DataFrame:
    """``requests`` with their user's rights and whether the user is active by then."""
    switches = settled.where("request_kind = 'toggle_user' and reason is null").select(F.col("target_user_id").alias("user_id"), "request_id", F.lit(1).alias("switch"))
    asked = requests.select("user_id", "request_id", F.lit(0).alias("switch"))
    seen = prefix_sums(asked.unionByName(switches), ["user_id"], [F.col("request_id")], {"_flips": F.col("switch")}, value_range("request_id"), inclusive=False)
    # A switch itself is never among ``requests``.
    seen = seen.select("request_id", "_flips")
    actor = users.select("user_id", F.col("is_active").alias("_first"), F.col("since").alias("_since"), *PERMISSION_FLAGS)
    found = requests.join(seen, "request_id").join(actor, "user_id", "left")
    exists = F.coalesce(F.col("_since") < F.col("request_id"), F.col("_first").isNotNull())
    active = exists & F.coalesce(F.col("_first") != (F.col("_flips") % 2 == 1), F.lit(False))
    return found.withColumn("active", active).drop("_flips", "_first", "_since")


def _stored(rows: DataFrame, *folders: str) -> DataFrame:
    """The rows, written and read again; a checkpoint would keep the size estimates of all steps before."""
    path = f"{checkpoint_dir(rows.sparkSession)}/requests-{uuid4().hex}"
    rows.write.partitionBy(*folders).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _settle_users(wh: Warehouse, requests: DataFrame, at_once: int) -> DataFrame:
    """Decide every request that adds or switches a user; ``made`` is the id of a new user."""
    ship_by_value(user_requests)
    roles = wh.access_roles.select("role_id", F.coalesce("can_manage_users", F.lit(False)).alias("manages"))
    users = wh.app_users.join(roles, "role_id", "left").select("user_id", "username", F.struct("is_active", F.coalesce("manages", F.lit(False)).alias("manages")).alias("stands"))
    asked = requests.where(F.col("request_kind").isin(*USER_REQUESTS)).select(
        "request_id", "request_kind", "user_id", "target_user_id", "role_id", utrim("name").alias("name"), utrim("full_name").alias("full_name"))
    # Whoever is stored without the right to manage users never gets it.
    without = users.where("not stands.manages").select("user_id")
    open_ = asked.join(without, "user_id", "left_anti").join(roles, "role_id", "left").select(
        "request_id", "request_kind", "user_id", "target_user_id", "name", "manages",
        (_blank("name") | _blank("full_name") | F.col("role_id").isNull()).alias("missing"), "role_id")
    open_ = dense_ordered_ids(open_, ["request_id"], -1, "place").withColumn("stretch", F.floor(F.col("place") / at_once)).drop("place")
    open_ = _stored(open_, "stretch")
    last = open_.agg(F.max("stretch")).first()[0]
    decided = []
    for stretch in range(0 if last is None else last + 1):
        actor = users.select("user_id", F.col("stands").alias("actor"))
        target = users.select(F.col("user_id").alias("target_user_id"), F.col("stands").alias("target"))
        names = users.select(F.col("username").alias("name"), F.lit(True).alias("taken")).distinct()
        now = open_.where(F.col("stretch") == stretch)
        highest = users.agg(F.coalesce(F.max("user_id"), F.lit(0))).first()[0]
        told = now.join(actor, "user_id", "left").join(target, "target_user_id", "left").join(names, "name", "left")
        found = _stored(told.groupBy("stretch").applyInArrow(user_requests.decide(highest), user_requests.DECISION))
        decided.append(found)
        if stretch < last:
            now = now.join(found, "request_id").where("reason is null")
            odd = now.where("request_kind = 'toggle_user'").groupBy(F.col("target_user_id").alias("user_id")).agg((F.count("*") % 2 == 1).alias("odd"))
            made = now.where("made is not null").select(
                F.col("made").alias("user_id"), F.col("name").alias("username"), F.struct(F.lit(True).alias("is_active"), "manages").alias("stands"))
            flag = F.col("stands.is_active") != F.coalesce("odd", F.lit(False))
            users = _stored(users.unionByName(made).join(odd, "user_id", "left").select(
                "user_id", "username", F.struct(flag.alias("is_active"), "stands.manages").alias("stands")))
    if not decided:
        return asked.withColumns({"reason": F.lit("forbidden"), "made": F.lit(None).cast("long")})
    decided = reduce(DataFrame.unionByName, decided).withColumn("_decided", F.lit(True))
    settled = asked.join(decided, "request_id", "left")
    return _stored(settled.withColumn("reason", F.when(F.col("_decided"), F.col("reason")).otherwise("forbidden")).drop("_decided"))


# ------------------------------------------------------------ the run


def master_requests_run(spark: SparkSession, source, as_of=None, kinds: tuple[str, ...] = (), at_once: int = REQUESTS_AT_ONCE) -> Run:
    """Apply the requests of ``master_requests``, or those of some kinds, in order.

    Edits set name, reorder level, notes and unit, and the price only with that
    right; deletion clears the active flag and keeps the stock. Outcomes hold
    the first reason for refusal and the row that was changed or created.
    """
    wh = warehouse(spark, source)
    now = as_of_timestamp(as_of)
    requests = wh.master_requests
    if kinds:
        requests = requests.where(F.col("request_kind").isin(*kinds))
    settled = _settle_users(wh, requests, at_once)
    users = _users(wh, settled).checkpoint()
    others = _standing(requests.where(~F.col("request_kind").isin(*USER_REQUESTS)), users, settled)

    level, price = clean_number_text("reorder_level"), clean_number_text("purchase_price")
    given = lambda c: F.coalesce(F.length(c), F.lit(0)) > 0
    fits = lambda text, pattern, kind: F.coalesce(text.rlike(pattern) & text.try_cast(kind).isNotNull(), F.lit(False))
    bad = (given("reorder_level") & ~fits(level, UNSIGNED_INTEGER_PATTERN, "long")) | (
        F.col("can_edit_prices") & given("purchase_price") & ~fits(price, UNSIGNED_DECIMAL_PATTERN, MONEY))
    known = wh.stock_items.select("item_id", F.coalesce("is_active", F.lit(False)).alias("_live"), F.col("item_name").alias("_name_before"))
    others = others.join(known, "item_id", "left")
    kind = F.col("request_kind")
    deletes = (kind == "delete_item") & F.col("active") & F.col("can_delete_items") & F.col("_live").isNotNull()
    others = others.withColumn("_deletes", deletes.cast("long"))
    others = prefix_sums(others, ["item_id"], [F.col("request_id")], {"_gone": F.col("_deletes")}, value_range("request_id"), inclusive=False)
    reason = (
        F.when(~F.col("active") | ((kind == "delete_item") & ~F.col("can_delete_items")), "forbidden")
        .when(kind == "delete_item", F.when(F.col("_live").isNull(), "not_found"))
        .when((kind == "edit_item") & (~F.coalesce("_live", F.lit(False)) | (F.col("_gone") > 0)), "not_found")
        .when(_blank("name"), "blank_name")
        .when((kind == "edit_item") & bad, "bad_number")
    )
    others = others.withColumn("reason", reason).checkpoint()
    done = others.where("reason is null")

    edit = F.struct(
        utrim("name").alias("item_name"), F.coalesce(level.try_cast("long"), F.lit(0)).alias("reorder_level"), utrim("notes").alias("notes"),
        F.coalesce(F.nullif(utrim("unit"), F.lit("")), F.lit(DEFAULT_UNIT)).alias("unit"))
    edits, priced = kind == "edit_item", (kind == "edit_item") & F.col("can_edit_prices")
    last = done.where(kind.isin("edit_item", "delete_item")).groupBy("item_id").agg(
        F.max_by(edit, F.when(edits, F.col("request_id"))).alias("e"), F.max(edits).alias("_edited"),
        F.max_by(F.coalesce(price.try_cast(MONEY), F.lit(0).cast(MONEY)), F.when(priced, F.col("request_id"))).alias("_price"),
        (F.max("_deletes") > 0).alias("_gone"))
    items = wh.stock_items.join(last, "item_id")
    new = {c: F.when(F.col("_edited"), F.col(f"e.{c}")).otherwise(F.col(c)) for c in ("item_name", "reorder_level", "notes", "unit")}
    new |= {"purchase_price": F.coalesce("_price", "purchase_price"), "is_active": F.when(F.col("_gone"), F.lit(False)).otherwise(F.col("is_active")),
            "updated_at": F.when(F.col("_edited"), now).otherwise(F.col("updated_at"))}
    items = items.select(*[new.get(c, F.col(c)).alias(c) for c in SCHEMAS["stock_items"].fieldNames()])

    partner = done.where(kind.isin("add_supplier", "add_customer")).withColumn("partner_kind", F.substring_index("request_kind", "_", -1))
    highest = wh.trade_partners.groupBy("partner_kind").agg(F.max("partner_id").alias("_highest"))
    partner = partner.join(highest, "partner_kind", "left")
    partner = dense_ordered_ids(partner, ["request_id"], F.coalesce("_highest", F.lit(0)), "partner_id", keys=["partner_kind"]).checkpoint()
    text = lambda c: F.nullif(utrim(c), F.lit("")).alias(c)
    partners = partner.select("partner_id", "partner_kind", utrim("name").alias("partner_name"), text("phone"), text("address"), F.lit(True).alias("is_active"))

    flips = settled.where("request_kind = 'toggle_user' and reason is null").groupBy(F.col("target_user_id").alias("user_id")).agg((F.count("*") % 2 == 1).alias("_odd"))
    odd = F.coalesce("_odd", F.lit(False))
    switched = wh.app_users.join(flips.where("_odd"), "user_id").withColumn("is_active", ~F.col("is_active")).drop("_odd")
    made = users.where("since is not null").select("user_id", F.col("since").alias("request_id"))
    added = settled.join(made.withColumnRenamed("user_id", "new_id"), "request_id").join(flips.withColumnRenamed("user_id", "new_id"), "new_id", "left")
    added = added.select(F.col("new_id").alias("user_id"), F.col("name").alias("username"), "full_name", "role_id", (~odd).alias("is_active"), now.alias("created_at"))

    of_user = settled.join(made.withColumnRenamed("user_id", "_new"), "request_id", "left").withColumn(
        "target_id", F.when(F.col("reason").isNull(), F.coalesce("_new", "target_user_id")))
    of_other = others.join(partner.select("request_id", "partner_id"), "request_id", "left").withColumn(
        "target_id", F.when(F.col("reason").isNull(), F.coalesce("partner_id", "item_id")))
    outcomes = of_user.select(*OUTCOME).unionByName(of_other.select(*OUTCOME)).withColumn("accepted", F.col("reason").isNull())
    outcomes = outcomes.select("request_id", "request_kind", "accepted", "reason", "target_id")

    row = lambda action, entity, entity_id, details: (
        F.col("request_id").alias("seq"), "user_id", F.lit(action).alias("action"), F.lit(entity).alias("entity"), entity_id.cast("long").alias("entity_id"), F.col(details).alias("details"))
    logged = [
        done.where(edits).select(*row("update", "item", F.col("item_id"), "_name_before")),
        done.where("request_kind = 'delete_item'").select(*row("delete", "item", F.col("item_id"), "_name_before")),
        settled.where("request_kind = 'add_user' and reason is null").select(*row("create_user", "user", F.lit(None), "name")),
    ]
    audit = audit_rows(wh, reduce(DataFrame.unionByName, logged), F.col("entity"), as_of)
    return Run(outcomes, {"stock_items": items, "trade_partners": partners, "app_users": switched.unionByName(added)}, audit=audit)


def apply_master_requests(spark: SparkSession, source, as_of=None, root=None, run_id=None, kinds: tuple[str, ...] = ()) -> DataFrame:
    """Outcome of every requested change; the changed tables, refusals and audit rows are stored as one version."""
    return post(spark, lambda wh: master_requests_run(spark, wh, as_of, kinds), source, root, run_id)


# The same job for the requests of one kind.
update_items = partial(apply_master_requests, kinds=("edit_item",))
soft_delete_items = partial(apply_master_requests, kinds=("delete_item",))
create_partners = partial(apply_master_requests, kinds=("add_supplier", "add_customer"))
add_users = partial(apply_master_requests, kinds=("add_user",))
toggle_users = partial(apply_master_requests, kinds=("toggle_user",))


def audit_append(spark: SparkSession, source, as_of=None, root=None, run_id: str = "master-requests") -> DataFrame:
    """Apply all requested changes and return the audit rows stored with them.

    One row per accepted item edit, item deletion and new user, numbered in
    request order after the stored entries; items are named as before the run.
    """
    root = root or default_root(spark, uuid4().hex)
    apply_master_requests(spark, source, as_of, root, run_id)
    return spark.read.parquet(table_path(f"{version_dir(root, run_id)}/changes", "audit_entries")).drop(REMOVED)
