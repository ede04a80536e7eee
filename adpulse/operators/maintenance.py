"""Warehouse tables and the ways they are maintained.

Plain Parquet tables have no MERGE, UPDATE or DELETE, so every change is a
pure function from old state and new rows to new state, written back with
one of four Spark write patterns:

- ``replace_partitions``: the given days or months are replaced whole, even
  by zero rows (dynamic overwrite for partitions that have rows, a static
  ``INSERT OVERWRITE ... PARTITION`` of no rows for those that end up empty).
- ``upsert_partitions``: rows replace stored rows with the same key inside
  their partition; stored keys missing from the new rows stay.
- ``overwrite_table``: an unpartitioned table (a dimension) is first written
  to a staged copy and then copied over, so a failed copy can be redone from
  the staged state.
- ``append``: rows are added; earlier rows stay.

Tables live in one catalog database per warehouse folder, created with
``CREATE TABLE IF NOT EXISTS ... LOCATION`` so reopening the same folder in a
new session finds the stored data again.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.keys import fact_key_id
from adpulse.session import new_work_dir, parquet_exists, small_tasks, stored


@dataclass(frozen=True)
class TableSpec:
    """Columns (Spark DDL, partition column last), key, partition and defaults (values, or functions that return a column) of a table."""

    name: str
    columns: tuple[tuple[str, str], ...]
    key: tuple[str, ...] = ()
    partition: str | None = None
    defaults: dict = field(default_factory=dict)

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{c}` {t}" for c, t in self.columns)


def _spec(name, cols, key=(), partition=None, defaults=None) -> TableSpec:
    parts = re.split(r",(?![^()]*\))", cols)
    parsed = tuple(tuple(part.strip().split(" ", 1)) for part in parts)
    return TableSpec(name, parsed, tuple(key), partition, defaults or {})


_STG = "loaded_at timestamp_ntz"

#: Every table of the warehouse. Staging tables hold text; the others are typed.
TABLES: dict[str, TableSpec] = {s.name: s for s in [
    _spec("stg_clients", f"id string, name string, website string, industry string, manager string, {_STG}"),
    _spec("stg_campaigns", f"id string, client_id string, platform string, type string, start_date string, {_STG}"),
    _spec("stg_ad_stats", f"date string, campaign_id string, impressions string, clicks string, cost string, conversions string, file_date date, {_STG}"),
    _spec("stg_site_checks", f"date string, client_id string, load_time_ms string, uptime_pct string, server_errors string, file_date date, {_STG}"),
    _spec("clients", "id string, name string, website string, industry string, manager string, is_active boolean, updated_at timestamp_ntz",
          key=("id",), defaults={"is_active": True}),
    _spec("campaigns", "id string, client_id string, platform string, type string, start_date date, is_active boolean, updated_at timestamp_ntz",
          key=("id",), defaults={"is_active": True}),
    _spec("fact_advertising", "id bigint, campaign_id string, impressions int, clicks int, cost decimal(18,2), conversions int, created_at timestamp_ntz, report_date date",
          key=("report_date", "campaign_id"), partition="report_date",
          defaults={"impressions": 0, "clicks": 0, "conversions": 0, "id": lambda: fact_key_id("report_date", "campaign_id")}),
    _spec("fact_site_health", "id bigint, client_id string, load_time_ms int, uptime_pct decimal(5,2), server_errors int, created_at timestamp_ntz, check_date date",
          key=("check_date", "client_id"), partition="check_date",
          defaults={"server_errors": 0, "id": lambda: fact_key_id("check_date", "client_id")}),
    _spec("platform_stats", "platform string, avg_ctr decimal(10,2), avg_cpc decimal(10,2), clicks int, updated_at timestamp_ntz, report_date date",
          key=("report_date", "platform"), partition="report_date"),
    _spec("site_reliability", "website string, avg_load_time int, total_errors int, status string, updated_at timestamp_ntz, check_date date",
          key=("check_date", "website"), partition="check_date"),
    _spec("client_kpi", "client_name string, industry string, total_spend decimal(18,2), total_conversions int, cpl decimal(18,2), updated_at timestamp_ntz, report_month date",
          key=("report_month", "client_name"), partition="report_month"),
    _spec("agency_finance", "manager string, active_clients int, turnover decimal(18,2), commission decimal(18,2), updated_at timestamp_ntz, report_month date",
          key=("report_month", "manager"), partition="report_month"),
    _spec("client_days", "client_id string, cost decimal(18,2), conversions bigint, updated_at timestamp_ntz, report_date date",
          key=("report_date", "client_id"), partition="report_date"),
    _spec("client_months", "client_id string, cost decimal(18,2), conversions bigint, days bigint, last_arrival timestamp_ntz, updated_at timestamp_ntz, report_month date",
          key=("report_month", "client_id"), partition="report_month"),
    _spec("manager_figures", "file_date date, received_at timestamp_ntz, manager string, active_clients int, turnover decimal(18,2), conversions bigint, updated_at timestamp_ntz, report_month date",
          key=("file_date", "received_at", "manager"), partition="report_month"),
    _spec("manager_digest", "manager string, day_cost decimal(18,2), week_cost decimal(18,2), month_cost decimal(18,2), problem_sites bigint, updated_at timestamp_ntz, report_date date",
          key=("report_date", "manager"), partition="report_date"),
    _spec("client_spend_report", "client_name string, total_spent decimal(12,2), generated_at timestamp_ntz"),
    _spec("raw_clients", "id bigint, name string, registration_date date", key=("id",)),
    _spec("raw_orders", "id bigint, client_id bigint, amount decimal(10,2), order_date date", key=("id",)),
    _spec("ad_quarantine", "file_date date, received_at timestamp_ntz, date string, campaign_id string, impressions string, clicks string, cost string, conversions string, reason string"),
    _spec("rejected_deliveries", "feed string, feed_date date, received_at timestamp_ntz, rule string, recorded_at timestamp_ntz"),
    _spec("misfit_lines", "feed string, feed_date date, received_at timestamp_ntz, fields int, line string, recorded_at timestamp_ntz"),
    _spec("load_counts", "target string, feed_date date, received_at timestamp_ntz, lines_read bigint, lines_loadable bigint, rows_written bigint, recorded_at timestamp_ntz"),
    _spec("run_log", "run_date date, status string, detail string, finished_at timestamp_ntz"),
    _spec("platform_spend", "platform string, cost decimal(18,2), clicks bigint, updated_at timestamp_ntz, report_date date",
          key=("report_date", "platform"), partition="report_date"),
    _spec("site_day_totals", "website string, total_errors int, updated_at timestamp_ntz, check_date date",
          key=("check_date", "website"), partition="check_date"),
    _spec("site_alerts", "website string, first_alert_at timestamp_ntz, recorded_at timestamp_ntz, check_date date",
          key=("check_date", "website"), partition="check_date"),
    _spec("delivery_log", "feed string, feed_date date, received_at timestamp_ntz, on_time boolean, rule string, recorded_at timestamp_ntz"),
    _spec("order_totals", "client_name string, total_spent decimal(12,2), updated_at timestamp_ntz",
          key=("client_name",)),
]}


@contextmanager
def dynamic_overwrite(spark: SparkSession):
    """Run writes with dynamic partition overwrite, restoring the setting after."""
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key, "static")
    spark.conf.set(key, "dynamic")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def _counted(df: DataFrame) -> tuple[DataFrame, Observation]:
    """Attach a row counter that is filled in while the rows are written."""
    seen = Observation(f"rows_{uuid.uuid4().hex[:8]}")
    return df.observe(seen, F.count(F.lit(1)).alias("rows")), seen


def _rows(seen: Observation) -> int:
    return int(seen.get.get("rows", 0))


def _db_name(root: str) -> str:
    return "adpulse_" + hashlib.sha1(root.encode("utf-8")).hexdigest()[:16]


class Warehouse:
    """A folder of warehouse tables registered in its own catalog database."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = _db_name(self.root)
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION '{self.root}'")
        self._ready: set[str] = set()

    @classmethod
    def create(cls, spark: SparkSession, label: str) -> "Warehouse":
        """A new, empty warehouse in a fresh folder beside the session's checkpoints."""
        return cls(spark, new_work_dir(spark, label))

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> "Warehouse":
        """Open (or start) the warehouse stored in ``root``, finding stored partitions again."""
        wh = cls(spark, root)
        for name in TABLES:
            wh.ensure(name, recover=True)
        return wh

    # -- catalog -----------------------------------------------------------
    def table_name(self, name: str) -> str:
        return f"{self.database}.{name}"

    def spec(self, name: str) -> TableSpec:
        return TABLES[name]

    def ensure(self, name: str, recover: bool = False) -> None:
        """Create the table if absent."""
        if name in self._ready:
            return
        spec = TABLES[name]
        part = f" PARTITIONED BY ({spec.partition})" if spec.partition else ""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table_name(name)} ({spec.ddl}) USING parquet"
            f"{part} LOCATION '{self.root}/{name}'")
        if recover and spec.partition and parquet_exists(self.spark, f"{self.root}/{name}"):
            self.spark.sql(f"ALTER TABLE {self.table_name(name)} RECOVER PARTITIONS")
        if recover and not spec.partition and self._copy_pending(name):
            self.copy_from_stage(name)
        self._ready.add(name)

    def read(self, name: str) -> DataFrame:
        self.ensure(name)
        return self.spark.table(self.table_name(name))

    def query(self, statement: str, **values) -> DataFrame:
        """Run a SQL statement on the stored tables, named as they are, with values bound to its ``:names``."""
        for name in TABLES:
            self.ensure(name)
        before = self.spark.catalog.currentDatabase()
        self.spark.catalog.setCurrentDatabase(self.database)
        try:
            return self.spark.sql(statement, args=values)  # table names are settled here
        finally:
            self.spark.catalog.setCurrentDatabase(before)

    # -- shaping -----------------------------------------------------------
    def conform(self, name: str, df: DataFrame, now=None) -> DataFrame:
        """Order and type columns as the table declares them.

        Omitted audit columns get the run time, other omitted columns their
        declared default or null; columns that are present keep their
        values, explicit nulls included.
        """
        spec = TABLES[name]
        now_col = F.lit(now).cast("timestamp_ntz") if now is not None else \
            F.localtimestamp()
        cols = []
        for col_name, col_type in spec.columns:
            if col_name in df.columns:
                cols.append(F.col(col_name).cast(col_type).alias(col_name))
            elif col_name in ("updated_at", "created_at", "loaded_at", "generated_at",
                              "recorded_at", "finished_at"):
                cols.append(now_col.alias(col_name))
            elif col_name in spec.defaults:
                default = spec.defaults[col_name]
                cols.append((default() if callable(default) else F.lit(default)).cast(col_type).alias(col_name))
            else:
                cols.append(F.lit(None).cast(col_type).alias(col_name))
        return df.select(*cols)

    # -- writes ------------------------------------------------------------
    def append(self, name: str, df: DataFrame, now=None) -> None:
        self.ensure(name)
        self.conform(name, df, now).write.insertInto(self.table_name(name), overwrite=False)

    def overwrite_table(self, name: str, df: DataFrame, now=None) -> int:
        """Replace an unpartitioned table through a staged copy; returns its row count."""
        spec = TABLES[name]
        if spec.partition:
            raise ValueError(f"{name} is partitioned; replace its partitions instead")
        self.ensure(name)
        staged = f"{self.root}/_staged/{name}"
        rows, seen = _counted(self.conform(name, df, now))
        rows.write.mode("overwrite").parquet(staged)
        self.copy_from_stage(name)
        return _rows(seen)

    def _copy_pending(self, name: str) -> bool:
        """True when a staged table is complete but the copy over the stored one was not finished."""
        staged, stored = (self._finished_at(f"{self.root}/{part}") for part in (f"_staged/{name}", name))
        return staged is not None and (stored is None or stored < staged)

    def _finished_at(self, folder: str) -> int | None:
        """When the last write to a folder was committed, in milliseconds; None if it was not."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/_SUCCESS")
        files = path.getFileSystem(self.spark._jsc.hadoopConfiguration())
        return files.getFileStatus(path).getModificationTime() if files.exists(path) else None

    def copy_from_stage(self, name: str) -> None:
        """Copy a staged table over the stored one (redone safely after a failure)."""
        staged = self.spark.read.parquet(f"{self.root}/_staged/{name}")
        staged.write.insertInto(self.table_name(name), overwrite=True)
        self.spark.catalog.refreshTable(self.table_name(name))

    def replace_partitions(self, name: str, df: DataFrame, values: list | None = None,
                           now=None) -> None:
        """Replace whole partitions: those holding new rows and every one in ``values``.

        ``values`` names partitions that must be replaced even if no new row
        falls in them; those left empty are cleared with a static overwrite.
        Omitted columns are filled in after the rows are brought together, so they are not moved.
        """
        spec = TABLES[name]
        self.ensure(name)
        rows, held = df.select(*[c for c in spec.column_names if c in df.columns]), []
        if values:
            stored_days = {r[0] for r in self.spark.sql(f"SHOW PARTITIONS {self.table_name(name)}").collect()}
            held = [value for value in set(values) if f"{spec.partition}={value}" in stored_days]
        if held:
            rows = stored(rows)  # read for its partitions as well
        with dynamic_overwrite(self.spark), small_tasks(self.spark):
            self.conform(name, self._by_partition(name, rows), now).write.insertInto(self.table_name(name), overwrite=True)
        if held:
            written = {r[0] for r in self.conform(name, rows).select(spec.partition).distinct().collect()}
            for value in set(held) - written:
                self._clear_partition(name, value)
        self.spark.catalog.refreshTable(self.table_name(name))

    def _by_partition(self, name: str, rows: DataFrame) -> DataFrame:
        """Bring the rows of a partition together, so that it is stored in few files however many tasks there are.

        Adaptive execution splits large partitions over several tasks.
        """
        return rows.hint("rebalance", F.col(TABLES[name].partition))

    def overwrite_direct(self, name: str, df: DataFrame, now=None) -> int:
        """Replace an unpartitioned table computed from other tables (staging); returns its row count.

        Rows are spread evenly over files first: those of a few dates often come from few of the
        source's files, and every later step would be left to as few tasks.
        """
        self.ensure(name)
        rows, seen = _counted(self.conform(name, df, now))
        with small_tasks(self.spark):
            rows.hint("rebalance").write.insertInto(self.table_name(name), overwrite=True)
        return _rows(seen)

    def _clear_partition(self, name: str, value) -> None:
        spec = TABLES[name]
        others = [c for c in spec.column_names if c != spec.partition]
        empty = self.spark.createDataFrame([], ", ".join(
            f"`{c}` {t}" for c, t in spec.columns if c != spec.partition))
        view = f"_empty_{name}_{uuid.uuid4().hex[:8]}"
        empty.select(*others).createOrReplaceTempView(view)
        self.spark.sql(
            f"INSERT OVERWRITE TABLE {self.table_name(name)} PARTITION "
            f"({spec.partition} = DATE'{value}') SELECT * FROM {view}")
        self.spark.catalog.dropTempView(view)

    def upsert_partitions(self, name: str, df: DataFrame, now=None) -> int:
        """Rows replace stored rows of the same key; other stored keys of their partitions stay.

        Returns the number of rows the touched partitions hold afterwards.
        """
        spec = TABLES[name]
        self.ensure(name)
        new = self.conform(name, df, now).persist()  # read for its partitions, its keys and its rows
        parts = new.select(spec.partition).distinct()
        old = self.read(name).join(F.broadcast(parts), spec.partition, "left_semi")
        keys = new.select(*[F.col(k).alias(f"_new_{k}") for k in spec.key])
        same = [F.col(k).eqNullSafe(F.col(f"_new_{k}")) for k in spec.key]  # keys may be null
        kept = old.join(keys, same, "left_anti")
        merged, seen = _counted(kept.unionByName(new).select(*spec.column_names))
        with dynamic_overwrite(self.spark), small_tasks(self.spark):
            self._by_partition(name, merged).write.insertInto(self.table_name(name), overwrite=True)
        new.unpersist()
        self.spark.catalog.refreshTable(self.table_name(name))
        return _rows(seen)

    def write_whole(self, name: str, df: DataFrame, replace: str = "replace",
                    now=None) -> DataFrame:
        """Store a complete result in a table and return the stored rows.

        ``replace`` selects ``replace`` (partitions replaced whole),
        ``upsert`` (merge by key) or ``overwrite`` (unpartitioned).
        """
        spec = TABLES[name]
        if spec.partition is None:
            self.overwrite_table(name, df, now)
        elif replace == "upsert":
            self.upsert_partitions(name, df, now)
        else:
            held = self.read(name).select(spec.partition).distinct().collect()  # some may hold no rows any more
            self.replace_partitions(name, df, [value for value, in held], now)
        out = self.read(name)
        visible = [c for c in spec.column_names if c not in
                   ("updated_at", "created_at", "loaded_at", "recorded_at", "finished_at")]
        return out.select(*[c for c in _ordered(visible, spec)])


def _ordered(visible: list[str], spec: TableSpec) -> list[str]:
    """Put the partition column first, as reports list the period first."""
    if spec.partition and spec.partition in visible:
        return [spec.partition] + [c for c in visible if c != spec.partition]
    return visible
