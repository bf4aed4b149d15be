"""Versioned table sets: whatever a run changes becomes visible at once.

Parquet has no multi-table transaction, so a run writes into its own folder
``<root>/v=<run_id>`` and then adds a commit record to ``<root>/_commits``.
Readers look at committed runs only and never see a half-written one. Rerunning
a run that stopped before its commit writes the same folder again; rerunning a
committed one changes nothing.

Commit records are numbered without gaps. A run claims the number after the
version it was worked out on, and is refused if another run has taken that
number: its outcomes may no longer hold, such as an approval of units that the
other run has issued. ``post`` then works it out again on the newest version.

A posting or form run stores only the rows that it changed, added or removed,
so its cost follows its commands and not the size of the tables. Readers lay
these rows over the last whole copy of a table; after ``WHOLE_AFTER`` runs with
changes, ``post`` writes new whole copies.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import datetime, timezone
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException
from py4j.protocol import Py4JJavaError

from stockflow.session import checkpoint_dir
from stockflow.sources.tables import KEYS, SCHEMAS, STATE_TABLES, Warehouse, path_missing, table_path, warehouse

COMMITS = "_commits"
COMMIT_SCHEMA = T.StructType(
    [T.StructField("version", T.LongType()), T.StructField("run_id", T.StringType()), T.StructField("committed_at", T.TimestampType()),
     T.StructField("tables", T.ArrayType(T.StringType())), T.StructField("changes", T.ArrayType(T.StringType()))]
)
REMOVED = "_removed"
WHOLE_AFTER = 50
# Tables of a version that are written at the same time.
WRITERS = 4


class Conflict(Exception):
    """Another run was committed after the version that this run was worked out on."""


def overlay(table: DataFrame, changes: DataFrame, name: str) -> DataFrame:
    """``table`` with the rows of ``changes`` in place of those with the same key."""
    kept = table.join(changes.select(*KEYS[name]).distinct(), KEYS[name], "left_anti").select(*table.columns)
    return kept.unionByName(changes.where(~F.col(REMOVED)).select(*table.columns))


@dataclass
class Run:
    """What one run decided and changed.

    ``changed`` holds new and changed rows per table, ``removed`` the keys of
    rows that are gone, ``audit`` the audit rows to append.
    """

    outcomes: DataFrame
    changed: dict[str, DataFrame] = field(default_factory=dict)
    removed: dict[str, DataFrame] = field(default_factory=dict)
    audit: DataFrame | None = None

    def changes(self) -> dict[str, DataFrame]:
        """Per table, its changed rows and removed keys, told apart by a flag."""
        out = {n: rows.select(*SCHEMAS[n].fieldNames(), F.lit(False).alias(REMOVED)) for n, rows in self.changed.items()}
        for name, keys in self.removed.items():
            gone = keys.select(*KEYS[name], F.lit(True).alias(REMOVED))
            blank = [F.col(f.name) if f.name in KEYS[name] else F.lit(None).cast(f.dataType).alias(f.name) for f in SCHEMAS[name]]
            gone = gone.select(*blank, REMOVED)
            out[name] = out[name].unionByName(gone) if name in out else gone
        if self.audit is not None:
            out["audit_entries"] = self.audit.withColumn(REMOVED, F.lit(False))
        return out

    def warehouse(self, before: Warehouse) -> Warehouse:
        """The tables after the run."""
        return before.replace(**{n: overlay(before.table(n), rows, n) for n, rows in self.changes().items()})


def version_dir(root: str, run_id: str) -> str:
    return f"{root.rstrip('/')}/v={run_id}"


def default_root(spark: SparkSession, run_id: str) -> str:
    """A run without a root gets one of its own under the cluster's shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/stock-versions/{run_id}"


def committed_runs(spark: SparkSession, root: str) -> DataFrame:
    try:
        return spark.read.schema(COMMIT_SCHEMA).json(f"{root.rstrip('/')}/{COMMITS}")
    except AnalysisException as exc:
        if not path_missing(exc):
            raise
        return spark.createDataFrame([], COMMIT_SCHEMA)


def is_committed(spark: SparkSession, root: str, run_id: str) -> bool:
    return not committed_runs(spark, root).where(F.col("run_id") == run_id).isEmpty()


def _file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and a function that makes its paths."""
    jvm, conf = spark._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    system = jvm.org.apache.hadoop.fs.Path(path).getFileSystem(conf)
    return system, lambda p: system.makeQualified(jvm.org.apache.hadoop.fs.Path(p))


def _commit(spark: SparkSession, root: str, record: dict) -> None:
    """Add a commit record under its number, or raise ``Conflict`` if that is taken.

    The record is written aside and renamed, so that it appears whole. Renaming
    onto an existing file is refused by the file system; local disks check
    for the file just before, which is enough for tests.
    """
    folder = f"{root.rstrip('/')}/{COMMITS}"
    system, path = _file_system(spark, folder)
    aside, place = path(f"{folder}/.new-{uuid4().hex}"), path(f"{folder}/{record['version']:012d}.json")
    out = system.create(aside, False)
    out.write(bytearray(json.dumps(record).encode()))
    out.close()
    jvm = spark._jvm
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(place.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    never = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
    try:
        files.rename(aside, place, never)
    except Py4JJavaError as exc:
        system.delete(aside, False)
        if system.exists(place):
            raise Conflict(f"version {record['version']} of {root} was committed by another run") from exc
        raise


def last_version(spark: SparkSession, root: str) -> int:
    """The number of the last committed run."""
    return committed_runs(spark, root).agg(F.max("version")).first()[0] or 0


def write_version(
    spark: SparkSession, tables: dict[str, DataFrame], root: str, run_id: str, changes: dict[str, DataFrame] | None = None,
    after: int | None = None,
) -> str:
    """Write whole tables and changes of others, then the commit record. A committed run is left as it is.

    ``after`` is the version that the rows were worked out on; if another run
    was committed since, everything written here is removed and ``Conflict``
    raised. Rows that don't depend on stored tables go after the last version.
    """
    vdir = version_dir(root, run_id)
    if is_committed(spark, root, run_id):
        return vdir
    changes = changes or {}
    parts = {table_path(vdir, name): df for name, df in tables.items()}
    parts |= {table_path(f"{vdir}/changes", name): df for name, df in changes.items()}
    write = inheritable_thread_target(spark)(lambda path: parts[path].write.mode("overwrite").parquet(path))
    with ThreadPoolExecutor(WRITERS) as pool:
        list(pool.map(write, parts))
    record = {"run_id": run_id, "committed_at": datetime.now(timezone.utc).isoformat(), "tables": sorted(tables), "changes": sorted(changes)}
    while True:
        before = last_version(spark, root) if after is None else after
        try:
            _commit(spark, root, {"version": before + 1, **record})
            return vdir
        except Conflict:
            if after is not None:
                for made in parts:
                    system, path = _file_system(spark, made)
                    system.delete(path(made), True)
                raise


def record_run(spark: SparkSession, run: Run, root: str, run_id: str, after: int | None = None) -> DataFrame:
    """Write a run's changes, outcomes and rejections as the version next to ``after``; return the stored outcomes."""
    if not is_committed(spark, root, run_id):
        outcomes = run.outcomes.checkpoint()
        logs = {"outcomes": outcomes}
        if "accepted" in outcomes.columns:
            logs["rejections"] = outcomes.where(~F.col("accepted"))
        write_version(spark, logs, root, run_id, run.changes(), after)
    return stored_outcomes(spark, root, run_id)


def stored_outcomes(spark: SparkSession, root: str, run_id: str) -> DataFrame:
    return spark.read.parquet(table_path(version_dir(root, run_id), "outcomes"))


def post(spark: SparkSession, job: Callable[[Warehouse], Run], source, root: str | None = None, run_id: str | None = None) -> DataFrame:
    """Work out ``job`` and store its run as one version; return the outcomes read from it.

    With a folder as ``source``, the job gets the newest version of ``root``
    over that folder, again and again until no other run was committed in the
    meantime. A warehouse is taken as it is, and ``Conflict`` raised if it has
    been replaced. Each call is a run of its own unless it names a ``run_id``.
    """
    checkpoint_dir(spark)
    run_id = run_id or uuid4().hex
    root = root or default_root(spark, run_id)
    if not isinstance(source, Warehouse):
        build_on_latest(spark, root, run_id, source, lambda before: record_run(spark, job(before), root, run_id, before.version))
    elif not is_committed(spark, root, run_id):
        record_run(spark, job(source), root, run_id, source.version)
    return stored_outcomes(spark, root, run_id)


def build_on_latest(spark: SparkSession, root: str, run_id: str, base: str, attempt: Callable[[Warehouse], object]) -> None:
    """Call ``attempt`` with the newest version until it commits ``run_id`` without a conflict."""
    while not is_committed(spark, root, run_id):
        before = latest_version(spark, root, base)
        try:
            attempt(before)
        except Conflict:
            continue
        if (before.version + 1) % WHOLE_AFTER == 0:
            write_whole(spark, root, base)


def write_whole(spark: SparkSession, root: str, base: str | None = None) -> None:
    """Write whole copies of all tables that runs have changed, unless another run comes first."""
    now = latest_version(spark, root, base)
    names = committed_runs(spark, root).select(F.explode("changes").alias("n")).distinct().collect()
    try:
        write_version(spark, {r.n: now.table(r.n) for r in names}, root, f"whole-{now.version}", after=now.version)
    except Conflict:
        pass


def committed_rows(spark: SparkSession, root: str, name: str, schema: T.StructType, after: int = 0, upto: int | None = None) -> DataFrame:
    """The rows of one file set in the committed versions after one and up to another, with ``version``."""
    root = root.rstrip("/")
    runs = committed_runs(spark, root).where((F.col("version") > after) & (F.lit(upto is None) | (F.col("version") <= F.lit(upto))))
    kept, _, table = name.rpartition("/")
    runs = runs.where(F.array_contains("changes" if kept else "tables", table)).select(F.col("run_id").alias("v"), "version")
    paths = [table_path(version_dir(root, r.v), name) for r in runs.collect()]
    schema = T.StructType([*schema.fields, T.StructField("v", T.StringType())])
    if not paths:
        return spark.createDataFrame([], schema).drop("v").withColumn("version", F.lit(0).cast("long"))
    return spark.read.schema(schema).option("basePath", root).parquet(*paths).join(F.broadcast(runs), "v").drop("v")


def latest_version(spark: SparkSession, root: str, base: str | None = None) -> Warehouse:
    """The tables as the committed runs left them; ``base`` holds those from before the first run.

    A table is its last whole copy, or that of ``base``, under all changes
    committed since. Of several changes to one row, the last counts.
    """
    start = warehouse(spark, base) if base else Warehouse(spark, None)
    version = last_version(spark, root)
    runs = committed_runs(spark, root).where(F.col("version") <= version)
    whole = runs.select("run_id", "version", F.explode("tables").alias("name")).groupBy("name").agg(
        F.max_by("run_id", "version").alias("run_id"), F.max("version").alias("at"))
    changed = runs.select("version", F.explode("changes").alias("name")).groupBy("name").agg(F.max("version").alias("changed"))
    tables = {}
    for name, run_id, at, last in whole.join(changed, "name", "full").collect():
        if name not in SCHEMAS:
            continue
        table = start.table(name)
        if run_id is not None:
            table = spark.read.schema(SCHEMAS[name]).parquet(table_path(version_dir(root, run_id), name))
        if (last or 0) > (at or 0):
            stored = T.StructType([*SCHEMAS[name].fields, T.StructField(REMOVED, T.BooleanType())])
            rows = committed_rows(spark, root, f"changes/{name}", stored, at or 0, version)
            newest = F.max("version").over(Window.partitionBy(*KEYS[name]))
            rows = rows.withColumn("_last", newest).where(F.col("version") == F.col("_last"))
            table = overlay(table, rows, name)
        tables[name] = table
    found = start.replace(**tables)
    found.version = version
    return found


def save_tables(spark: SparkSession, source, root: str | None = None, run_id: str | None = None) -> DataFrame:
    """Write the six state tables as one committed version; report the rows written per table.

    Each call is a run of its own unless it names a ``run_id``. Tables of a
    version that another run has replaced are refused.
    """
    wh = warehouse(spark, source)
    run_id = run_id or uuid4().hex
    root = root or default_root(spark, run_id)
    tables = {name: wh.table(name) for name in STATE_TABLES}
    vdir = write_version(spark, tables, root, run_id, after=wh.version)
    counts = [
        spark.read.schema(SCHEMAS[name]).parquet(table_path(vdir, name)).groupBy().agg(
            F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count")
        )
        for name in STATE_TABLES
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
