"""Session settings the jobs rely on, and the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

# Settings every job expects: UTC wall clock for the few date/timestamp casts,
# adaptive execution (runtime broadcast choice, partition coalescing, skew
# splitting) and ANSI semantics.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "stockflow", extra: dict | None = None):
    """A local session for tests and the command line."""
    b = SparkSession.builder.master(f"local[{cores}]").appName(app)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


# Rows, and bytes as shuffled, that one task of a step in small parts gets.
ROWS_AT_ONCE = 250_000
BYTES_AT_ONCE = "16m"


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Only when the setting is absent, as in local tests, a fresh local folder is
    created and registered.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured and spark.sparkContext.master.split("[")[0] != "local":
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not configured:
        configured = tempfile.mkdtemp(prefix="stockflow-ckpt-", dir=os.environ.get("TMPDIR", "/tmp"))
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return configured


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and read back from the checkpoint folder, for loops that build on their last result.

    A checkpoint keeps what the optimiser knows about the columns. That doubles
    with every turn of such a loop until planning takes minutes; a file has none of it.
    """
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/stored-{uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def small_parts(rows: DataFrame) -> Iterator[None]:
    """Shuffle in parts whose size doesn't grow with ``rows``, so that no task has to sort or join more than it can hold.

    It holds for what is computed inside the ``with`` block, not for plans that are only made there.
    """
    conf = rows.sparkSession.conf
    names = ("spark.sql.shuffle.partitions", "spark.sql.adaptive.advisoryPartitionSizeInBytes")
    before = [conf.get(n) for n in names]
    try:
        conf.set(names[0], str(max(int(before[0]), -(-rows.count() // ROWS_AT_ONCE))))
        conf.set(names[1], BYTES_AT_ONCE)
        yield
    finally:
        for name, value in zip(names, before):
            conf.set(name, value)


def ship_by_value(module) -> None:
    """Serialise a module's functions by value for Python workers.

    Functions handed to ``applyInPandas`` are normally pickled by reference,
    which needs the package installed on every executor. Registering the small
    modules that hold such functions makes Spark ship their code with the task.
    """
    from pyspark import cloudpickle

    try:
        cloudpickle.register_pickle_by_value(module)
    except ValueError:
        pass
