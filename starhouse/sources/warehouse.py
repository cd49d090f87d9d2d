"""Layered warehouse storage: versioned Parquet tables with an append-only commit log.

Each attempt to load a table writes to a folder of its own under
``<root>/<layer>/<table>`` and only then adds an entry to the commit log
``<root>/_commits``.  Every log entry is a folder of its own too, so jobs that
overlap never touch each other's entries.  Readers
resolve a table through the log, so they never see a half-written table, a
stopped run leaves the previous version current, and old versions stay until an
operator expires them; only ``discard_superseded`` deletes any, and only its own.  The load audit is an
append-only table ``<root>/_audit``.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import time
import uuid
from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMIT_SCHEMA = T.StructType([
    T.StructField("layer", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("committed_at", T.TimestampNTZType()),
    T.StructField("part", T.StringType()),
])
AUDIT_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("layer", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("rows_written", T.LongType()),
    T.StructField("seconds", T.DoubleType()),
    T.StructField("error", T.StringType()),
    T.StructField("finished_at", T.TimestampType()),
])


def new_run_id() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]


def default_root(spark: SparkSession, source_dir: str) -> str:
    """A warehouse folder under the session's warehouse directory, one per source."""
    base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return f"{base}/starhouse/{hashlib.sha1(source_dir.encode()).hexdigest()[:12]}"


def utc_now() -> dt.datetime:
    """The time versions are ordered by; it never goes back as local clocks do."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


@dataclass
class StagedTable:
    """A written version of a table that isn't committed yet."""

    layer: str
    table_name: str
    path: str
    rows: int


@dataclass
class LoadResult:
    layer: str
    table_name: str
    status: str
    rows_written: int | None
    seconds: float
    error: str | None


class Warehouse:
    """Versioned tables of the bronze, silver and gold layers under one root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: set[str] = set()

    # --- commit log ---------------------------------------------------------
    def _log(self, name: str, schema: T.StructType) -> DataFrame:
        try:
            return self.spark.read.schema(schema).option("recursiveFileLookup", True).parquet(f"{self.root}/{name}")
        except Exception as exc:  # the log does not exist before the first commit
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return self.spark.createDataFrame([], schema)
            raise

    def commits(self) -> DataFrame:
        return self._log("_commits", COMMIT_SCHEMA)

    def audit(self) -> DataFrame:
        """All audit rows of all runs."""
        return self._log("_audit", AUDIT_SCHEMA)

    def _append(self, name: str, rows: list[tuple], schema: T.StructType) -> None:
        self.spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{self.root}/{name}/entry={uuid.uuid4().hex}")

    def _attempt(self, layer: str, table: str, run_id: str) -> str:
        path = f"{self.root}/{layer}/{table}/run={run_id}/attempt={uuid.uuid4().hex[:12]}"
        self._written.add(path)
        return path

    def current(self, layer: str, table: str) -> dict | None:
        """The latest committed version of a whole table, or None."""
        rows = (
            self.commits().where((F.col("layer") == layer) & (F.col("table_name") == table) & F.col("part").isNull())
            .orderBy(F.col("committed_at").desc(), F.col("run_id").desc()).limit(1).collect()
        )
        return rows[0].asDict() if rows else None

    def currents(self) -> dict[tuple[str, str], dict]:
        """The latest committed version of every whole table."""
        latest = self.commits().where("part IS NULL").groupBy("layer", "table_name").agg(
            F.max_by(F.struct("run_id", "path", "rows"), F.struct("committed_at", "run_id")).alias("v"))
        return {(r["layer"], r["table_name"]): r["v"].asDict() for r in latest.collect()}

    def current_parts(self, layer: str, table: str) -> list[dict]:
        """The latest committed version of every partition of a partitioned table.

        One row per partition value; the number of partitions is fixed by the
        table's design (hash buckets, batch names), so the list is bounded.
        """
        latest = (
            self.commits().where((F.col("layer") == layer) & (F.col("table_name") == table) & F.col("part").isNotNull())
            .groupBy("part").agg(F.max_by(F.struct("path", "rows"), F.struct("committed_at", "run_id")).alias("v"))
            .select("part", "v.path", "v.rows").collect()
        )
        return [r.asDict() for r in latest]

    def committed(self, layer: str, table: str, run_id: str) -> dict | None:
        rows = self.commits().where(
            (F.col("layer") == layer) & (F.col("table_name") == table) & (F.col("run_id") == run_id)
            & F.col("part").isNull()
        ).limit(1).collect()
        return rows[0].asDict() if rows else None

    # --- tables -------------------------------------------------------------
    def table(self, layer: str, table: str) -> DataFrame:
        """Read the current version of a table."""
        cur = self.current(layer, table)
        if cur is None:
            raise LookupError(f"{layer}.{table} has no committed version under {self.root}")
        return self.spark.read.parquet(cur["path"])

    def partitioned_table(self, layer: str, table: str, part_col: str, schema: T.StructType,
                          parts: Collection[str] | None = None) -> DataFrame:
        """Read the current version of every partition, or of ``parts`` only, with the partition value as ``part_col``.

        The partition folders are read as one relation; folders are named by the
        value's bytes in hex, so any value can name a partition.
        """
        paths = [p["path"] for p in self.current_parts(layer, table) if p["rows"] and (parts is None or p["part"] in parts)]
        if not paths:
            return self.spark.createDataFrame([], T.StructType(schema.fields + [T.StructField(part_col, T.StringType())]))
        df = self.spark.read.schema(schema).parquet(*paths)
        value = F.regexp_extract(F.input_file_name(), f"/{part_col}=x([^/]*)/", 1)
        return df.withColumn(part_col, F.decode(F.unhex(value), "UTF-8"))

    def write_partitions(self, df: DataFrame, layer: str, table: str, run_id: str, part_col: str,
                         replaced: Collection[str] = ()) -> dict[str, int]:
        """Write new versions of the partitions present in ``df`` and commit all of them at once.

        Partitions named in ``replaced`` get a new version even if ``df`` has no
        rows for them; all others keep their current version untouched.
        """
        path = self._attempt(layer, table, run_id)
        folder = F.concat(F.lit("x"), F.hex(F.encode(F.col(part_col).cast("string"), "UTF-8")))
        keyed = df.withColumn(part_col, folder)
        keyed.write.partitionBy(part_col).parquet(path)
        written = self.spark.read.schema(keyed.schema).parquet(path).groupBy(part_col).agg(F.count(F.lit(1)).alias("rows")).collect()
        counts = dict.fromkeys(replaced, 0) | {bytes.fromhex(r[part_col][1:]).decode(): int(r["rows"]) for r in written}
        now = utc_now()
        rows = [(layer, table, run_id, f"{path}/{part_col}=x{p.encode().hex().upper()}", n, now, p) for p, n in counts.items()]
        if rows:
            self._append("_commits", rows, COMMIT_SCHEMA)
        return counts

    def stage(self, df: DataFrame, layer: str, table: str, run_id: str) -> StagedTable:
        """Write a new version of a table that no reader sees before it is committed.

        The folder is new for every attempt, so neither an interrupted write nor
        its repetition touches the version readers use.
        """
        path = self._attempt(layer, table, run_id)
        obs = Observation()
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.parquet(path)
        return StagedTable(layer, table, path, int(obs.get["rows"]))

    def commit(self, run_id: str, *tables: StagedTable) -> None:
        """Make staged tables current, all of them or none: they share one log entry."""
        now = utc_now()
        self._append("_commits", [(t.layer, t.table_name, run_id, t.path, t.rows, now, None) for t in tables], COMMIT_SCHEMA)

    def write(self, df: DataFrame, layer: str, table: str, run_id: str) -> int:
        """Write a new version of a table and commit it; returns the row count."""
        staged = self.stage(df, layer, table, run_id)
        self.commit(run_id, staged)
        return staged.rows

    def load(self, df: DataFrame, layer: str, table: str, run_id: str, reuse_committed: bool = True) -> LoadResult:
        """Write one table as a step of a run, timing it and appending an audit row.

        A table already committed by the same run (a resumed run) is not
        written again.  A failure is audited and then raised.
        """
        started = time.monotonic()
        done = self.committed(layer, table, run_id) if reuse_committed else None
        try:
            rows = done["rows"] if done else self.write(df, layer, table, run_id)
        except Exception as exc:
            result = LoadResult(layer, table, "failed", None, time.monotonic() - started,
                                f"{type(exc).__name__}: {exc}".strip())
            self.record(run_id, [result])
            raise
        result = LoadResult(layer, table, "ok", rows, time.monotonic() - started, None)
        self.record(run_id, [result])
        return result

    def record(self, run_id: str, results: list[LoadResult]) -> None:
        now = dt.datetime.now(dt.timezone.utc)
        rows = [(run_id, r.layer, r.table_name, r.status, r.rows_written, float(r.seconds), r.error, now) for r in results]
        self._append("_audit", rows, AUDIT_SCHEMA)

    def quarantine(self, df: DataFrame, table: str, run_id: str) -> int:
        """Store rejected input lines of one table load."""
        return self.write(df, "quarantine", table, run_id)

    # --- SQL names ----------------------------------------------------------
    def publish(self, tables: Mapping[tuple[str, str], T.StructType], recreate: bool = False) -> list[tuple[str, str]]:
        """Make the current version of tables readable in SQL as ``layer.table``, all of them switching at once.

        ``tables`` declares the columns of each (layer, table); those without a
        committed version are left out.  A name is a view that reads one version
        of a stored table, and the view ``versions.current`` says which, for every
        name.  Changing that one view is the only step readers see, and Spark
        resolves it once per query, so no query mixes loads.  Names stay as they
        are from load to load; with ``recreate``, or if a table's columns changed,
        they are dropped and created again.  One job may publish at a time.
        """
        spark = self.spark
        found = {t: c["path"] for t, c in self.currents().items() if t in tables}
        for database in ("versions", *dict.fromkeys(layer for layer, _ in found)):
            spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
        views, pointer = {}, "versions.current"
        current = spark.table(pointer).first().asDict() if spark.catalog.tableExists(pointer) else {}
        for (layer, table), path in found.items():
            stored, columns = f"versions.`{layer}__{table}`", tables[layer, table]
            version = hashlib.sha1(path.encode()).hexdigest()[:16]
            exists = spark.catalog.tableExists(f"versions.{layer}__{table}")
            if exists and not _same_columns(spark.table(stored).drop("version").schema, columns):
                spark.sql(f"DROP TABLE {stored}")
                exists, current = False, {k: v for k, v in current.items() if k != f"{layer}__{table}"}
            if not exists:
                declared = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in columns)
                spark.sql(f"CREATE TABLE {stored} ({declared}, version string) USING parquet PARTITIONED BY (version) "
                          f"LOCATION '{self.root}/{layer}/{table}'")
            spark.sql(f"ALTER TABLE {stored} ADD IF NOT EXISTS PARTITION (version = '{version}') LOCATION '{path}'")
            current[f"{layer}__{table}"] = version
            if recreate or not exists or not spark.catalog.tableExists(f"{layer}.{table}"):
                views[layer, table] = (f"SELECT {', '.join(f'`{c}`' for c in columns.names)} FROM {stored} "
                                       f"WHERE version = (SELECT `{layer}__{table}` FROM {pointer})")
        if found:
            values = ", ".join(f"'{version}' AS `{name}`" for name, version in current.items())
            spark.sql(f"{'ALTER' if spark.catalog.tableExists(pointer) else 'CREATE'} VIEW {pointer} AS SELECT {values}")
        for (layer, table), query in views.items():
            self.unpublish(layer, table)
            spark.sql(f"CREATE VIEW `{layer}`.`{table}` AS {query}")
        return list(found)

    def unpublish(self, layer: str, table: str) -> None:
        """Remove the name ``layer.table``; the files stay, as does a table that others created as managed."""
        catalog = self.spark.catalog
        if catalog.tableExists(f"{layer}.{table}") and (kind := catalog.getTable(f"{layer}.{table}").tableType) != "MANAGED":
            self.spark.sql(f"DROP {'VIEW' if kind == 'VIEW' else 'TABLE'} `{layer}`.`{table}`")

    # --- superseded versions --------------------------------------------------
    def discard_superseded(self, tables: Collection[tuple[str, str]]) -> list[str]:
        """Delete the versions of tables that are no longer current, as far as this object wrote them.

        Returns the folders of superseded versions that other runs wrote.  They are
        not touched here: whoever manages the storage has to delete them.
        """
        rows = self.commits().select("layer", "table_name", "path", "part").collect()
        current = {c["path"] for c in self.currents().values()}
        current |= {p["path"] for layer, table in tables for p in self.current_parts(layer, table)}
        old = {r["path"] for r in rows if (r["layer"], r["table_name"]) in tables} - current
        for path in sorted(self._written):
            table = tuple(path.removeprefix(f"{self.root}/").split("/")[:2])
            if table in tables and not any(c == path or c.startswith(f"{path}/") for c in current):
                folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
                folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)
                self._written.discard(path)
                old = {o for o in old if o != path and not o.startswith(f"{path}/")}
        return sorted(old)


def _same_columns(a: T.StructType, b: T.StructType) -> bool:
    return [(f.name, f.dataType) for f in a] == [(f.name, f.dataType) for f in b]
