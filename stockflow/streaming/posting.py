"""Streaming posting: each micro-batch of commands is one posting run and one version.

Commands arrive as files in seq order. A micro-batch is applied with the
mixed-action posting run to the tables left by the previous micro-batch, and
its changed rows and outcomes become version ``posting-<n>``, commit record
last. A micro-batch that is replayed after a restart is skipped if its version
is committed, and otherwise rebuilt from the same predecessor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from stockflow.plans.posting_run import post_command_batch_run
from stockflow.sources.tables import SCHEMAS
from stockflow.sources.versions import committed_rows, post

OUTCOMES = (
    "seq long, action string, doc_type string, doc_id long, accepted boolean, reason string, "
    "item_id long, available long, required long"
)


def post_batch(spark: SparkSession, batch: DataFrame, base: str, root: str, batch_id: int, as_of=None) -> None:
    commands = batch.dropDuplicates(["seq"])
    post(spark, lambda wh: post_command_batch_run(spark, wh.replace(posting_commands=commands), as_of), base, root, f"posting-{batch_id}")


def command_stream(spark: SparkSession, commands_dir: str, base: str, root: str, checkpoint: str, as_of=None,
                   files_per_batch: int = 1):
    """Start the posting stream over a folder of command files."""
    stream = spark.readStream.schema(SCHEMAS["posting_commands"]).option("maxFilesPerTrigger", files_per_batch).parquet(
        commands_dir
    )
    w = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, batch_id: post_batch(spark, df, base, root, batch_id, as_of)
    )
    return w.trigger(availableNow=True).start()


def posting_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Outcomes of all committed micro-batches."""
    return committed_rows(spark, root, "outcomes", T.StructType.fromDDL(OUTCOMES)).drop("version")
