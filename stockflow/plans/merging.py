"""Merge items that were entered several times under spelling variants of one name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.functions.expiry import as_of_timestamp
from stockflow.functions.text import WHITE_SPACE, search_norm
from stockflow.plans.posting import audit_rows, warehouse
from stockflow.sources.tables import SCHEMAS
from stockflow.sources.versions import Run, post


def duplicate_items(wh) -> DataFrame:
    """Active items that share unit and normalised name with another, with their group's survivor and stock."""
    norm = F.regexp_replace(search_norm("item_name"), f"{WHITE_SPACE}+", " ")
    items = wh.active_items.select("item_id", "unit", norm.alias("norm"), "quantity").where(F.col("norm") != "")
    groups = items.groupBy(F.col("unit").alias("_unit"), F.col("norm").alias("_norm")).agg(
        F.min("item_id").alias("survivor_id"), F.sum("quantity").alias("total"), F.count(F.lit(1)).alias("n")
    )
    same = F.col("unit").eqNullSafe(F.col("_unit")) & (F.col("norm") == F.col("_norm"))
    return items.join(groups.where("n > 1"), same).select("item_id", "survivor_id", "quantity", "total")


def merge_duplicate_items_run(spark: SparkSession, source, as_of=None) -> Run:
    """Move stock, lines and batches of duplicate items to the one with the lowest id, and deactivate the rest."""
    wh = warehouse(spark, source)
    found = duplicate_items(wh).checkpoint()
    merged = found.where("item_id <> survivor_id").select("item_id", "survivor_id")

    def moved(name: str) -> DataFrame:
        rows = wh.table(name).join(merged, "item_id")
        return rows.select(*[F.col("survivor_id").alias(c) if c == "item_id" else F.col(c) for c in SCHEMAS[name].fieldNames()])

    def count(name: str, out: str) -> DataFrame:
        return wh.table(name).join(merged, "item_id", "left_semi").groupBy("item_id").agg(F.count(F.lit(1)).alias(out))

    stays = F.col("item_id") == F.col("survivor_id")
    balance = F.when(stays, F.col("total")).otherwise(0)
    outcomes = (
        found.join(count("document_lines", "moved_lines"), "item_id", "left")
        .join(count("item_batches", "moved_batches"), "item_id", "left")
        .select(
            "item_id", "survivor_id", F.when(stays, 0).otherwise(F.col("quantity")).alias("moved_units"),
            F.coalesce("moved_lines", F.lit(0)).alias("moved_lines"), F.coalesce("moved_batches", F.lit(0)).alias("moved_batches"),
            balance.alias("new_quantity"),
        )
    )
    new = {"quantity": F.col("_balance"), "is_active": F.col("_stays"), "updated_at": as_of_timestamp(as_of)}
    items = wh.stock_items.join(found.select("item_id", balance.alias("_balance"), stays.alias("_stays")), "item_id")
    items = items.select(*[new.get(c, F.col(c)).alias(c) for c in SCHEMAS["stock_items"].fieldNames()])
    accepted = merged.join(wh.stock_items.select("item_id", "item_name"), "item_id").select(
        F.col("item_id").alias("seq"), F.lit(None).cast("long").alias("user_id"), F.lit("merge").alias("action"),
        F.col("item_id").alias("entity_id"), F.concat_ws(" -> ", "item_name", F.col("survivor_id").cast("string")).alias("details"),
    )
    changed = {"stock_items": items, "document_lines": moved("document_lines"), "item_batches": moved("item_batches")}
    return Run(outcomes, changed, audit=audit_rows(wh, accepted, F.lit("item"), as_of))


def merge_duplicate_items(spark: SparkSession, source, as_of=None, root=None, run_id=None) -> DataFrame:
    """Merge duplicate items as one version; return what moved from each item of a group, the survivor included."""
    return post(spark, lambda wh: merge_duplicate_items_run(spark, wh, as_of), source, root, run_id)
