"""Serial all-or-nothing admission of documents against stock, computed in rounds.

Taking documents one at a time, a document is accepted when every item it
needs is covered by the stock left after the documents accepted before it; a
rejected document uses nothing, which can free an item for later documents.
That is not a running sum, but it can be settled in rounds. For each
undecided document and item, ``lo`` is the demand of earlier accepted
documents and ``hi`` adds the earlier undecided ones. A document is rejected
as soon as some item has ``lo + demand > stock`` and accepted once every item
has ``hi + demand <= stock``. The earliest undecided document always has
``lo = hi``, so each round settles at least one document and in practice a
handful of rounds settle everything. Each round is one running sum per item and
one window per document, and its result is checkpointed to keep the plan short.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.operators.running import prefix_sum, prefix_sums
from stockflow.session import checkpoint_dir

UNDECIDED, ACCEPTED, REJECTED = 0, 1, 2


def admit_serially(
    demand: DataFrame,
    stock: DataFrame,
    doc_keys: list[str],
    order: list[Column],
    bucket: Column | None = None,
) -> DataFrame:
    """Decide each document of ``demand`` as serial approval in ``order`` would.

    ``demand``: one row per (document, item) with ``item_id``, ``required`` and
    the ``doc_keys``; ``order`` must be a total order of documents and the
    same on all rows of a document. ``stock``: ``item_id``, ``stock`` (missing
    items have 0). ``bucket`` splits the rows of an item into ordered parts (see
    ``running``), so that one item's documents are not one task. Returns the demand rows with ``accepted`` and ``available``,
    the item's stock left by earlier accepted documents.
    """
    spark = demand.sparkSession
    checkpoint_dir(spark)
    rows = (
        demand.join(stock, "item_id", "left")
        .withColumn("stock", F.coalesce(F.col("stock"), F.lit(0)))
        .withColumn("_state", F.lit(UNDECIDED))
    )
    by_doc = Window.partitionBy(*doc_keys)
    state = F.col("_state")
    req = F.col("required")
    while True:
        earlier = {"_lo": F.when(state == ACCEPTED, req).otherwise(0), "_hi": F.when(state != REJECTED, req).otherwise(0)}
        step = prefix_sums(rows, ["item_id"], order, earlier, bucket, inclusive=False)
        step = step.withColumn("_bad", F.max(F.col("_lo") + req > F.col("stock")).over(by_doc)).withColumn(
            "_good", F.min(F.col("_hi") + req <= F.col("stock")).over(by_doc)
        )
        step = step.withColumn(
            "_state",
            F.when(state != UNDECIDED, state)
            .when(F.col("_bad"), F.lit(REJECTED))
            .when(F.col("_good"), F.lit(ACCEPTED))
            .otherwise(F.lit(UNDECIDED)),
        ).drop("_bad", "_good")
        rows = step.drop("_lo", "_hi").checkpoint()
        if rows.where(state == UNDECIDED).isEmpty():
            taken = F.when(state == ACCEPTED, req).otherwise(0)
            return prefix_sum(rows, ["item_id"], order, taken, "_lo", bucket, inclusive=False).select(
                *demand.columns,
                (state == ACCEPTED).alias("accepted"),
                (F.col("stock") - F.col("_lo")).alias("available"),
            )
