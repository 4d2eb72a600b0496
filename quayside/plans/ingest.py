"""Loading source tables into bronze: snapshots, incremental upserts and the scheduled run.

Incremental loads read only the audit range ``lo < updated_at <= hi`` (a filter
Catalyst pushes into the source scan), keep the latest version per key and upsert
it into the bronze table. The 20-minute schedule is replayed without one Spark job
per run: every captured version is assigned to the first run at or after its
``updated_at``, and consecutive runs are applied in batches. Applying runs in a
batch gives the same table as applying them one by one, because a later version
always replaces an earlier one.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date, datetime, timedelta
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType, TimestampNTZType

from quayside.functions.dates import BUSINESS_UTC_OFFSET_HOURS, local_date, month_id, ntz, shift_hours
from quayside.operators.merge import changed, upsert
from quayside.operators.schema import evolve_to, normalize_types
from quayside.operators.versions import latest_versions
from quayside.sources.store import TableStore
from quayside.sources.tables import CHANGE_EXTRACTS, LOAD_COLUMNS, SNAPSHOT_TABLES, read_source, source_exists

RUN_EVERY_MINUTES = 20
AUDIT_COLUMN = "updated_at"
HISTORY_PARTITIONS = ["load_month", "load_day"]


def without_load_columns(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in LOAD_COLUMNS if c in df.columns])


def captured_versions(df: DataFrame) -> DataFrame:
    """Source rows without their load columns, keeping the capture time as a tie-breaker.

    Two versions with the same updated_at are told apart by when they were captured.
    """
    captured = F.col("etl_inserted") if "etl_inserted" in df.columns else F.lit(None).cast("timestamp_ntz")
    return without_load_columns(df.withColumn("_captured_at", captured))


VERSION_ORDER = (AUDIT_COLUMN, "_captured_at")


def stamp_load(df: DataFrame, run_at: datetime, hours: int = BUSINESS_UTC_OFFSET_HOURS) -> DataFrame:
    """Add the load date (local date of the run) and the local wall-clock load time."""
    return df.withColumns(
        {"partition_value": F.lit(local_date(run_at, hours)), "etl_inserted": ntz(run_at + timedelta(hours=hours))}
    )


def snapshot_load(source: DataFrame, run_at: datetime, hours: int = BUSINESS_UTC_OFFSET_HOURS) -> DataFrame:
    """Every current source row, types normalised, stamped with the load date and time."""
    return stamp_load(normalize_types(without_load_columns(source)), run_at, hours)


def audit_range(df: DataFrame, lo: datetime | None, hi: datetime, col: str = AUDIT_COLUMN) -> DataFrame:
    """Rows with ``lo < col <= hi``; ``lo`` may be open. NULL audit values never load."""
    cond = F.col(col) <= ntz(hi)
    if lo is not None:
        cond = cond & (F.col(col) > ntz(lo))
    return df.filter(cond)


def run_time(ts: F.Column, every_minutes: int = RUN_EVERY_MINUTES) -> F.Column:
    """The first scheduled run at or after ``ts``: ``ts`` rounded up to the run cadence."""
    minute_of_day = F.hour(ts) * 60 + F.minute(ts)
    on_boundary = (minute_of_day % every_minutes == 0) & (F.date_part(F.lit("SECOND"), ts) == 0)
    slot = F.floor(minute_of_day / every_minutes) + F.when(on_boundary, 0).otherwise(1)
    midnight = F.to_date(ts).cast("timestamp_ntz")
    return midnight + F.make_dt_interval(F.lit(0), F.lit(0), (slot * every_minutes).cast("int"))


def with_run(df: DataFrame, hours: int = BUSINESS_UTC_OFFSET_HOURS, every_minutes: int = RUN_EVERY_MINUTES) -> DataFrame:
    """Tag each version with the run that first loads it and that run's load day."""
    run = run_time(F.col(AUDIT_COLUMN), every_minutes)
    return df.withColumn("_run_at", run).withColumn("_load_day", F.to_date(shift_hours(F.col("_run_at"), hours)))


def incremental_latest(
    target: DataFrame, batch: DataFrame, hours: int = BUSINESS_UTC_OFFSET_HOURS
) -> DataFrame:
    """Upsert a batch of versions on id: a row is replaced only when updated_at differs.

    The batch is first reduced to its latest version per id, stamped with the load
    day and local load time of the run that read it.
    """
    newest = latest_versions(batch, ("id",), VERSION_ORDER)
    stamped = newest.withColumns(
        {"partition_value": F.col("_load_day"), "etl_inserted": shift_hours(F.col("_run_at"), hours)}
    ).drop("_run_at", "_load_day", "_captured_at")
    return upsert(target, stamped, ["id"], None, changed(AUDIT_COLUMN))


def incremental_history(target: DataFrame, batch: DataFrame, hours: int = BUSINESS_UTC_OFFSET_HOURS) -> DataFrame:
    """Upsert on (id, load day): each day keeps that day's latest version of every changed id."""
    stamped = batch.withColumns(
        {"partition_value": F.col("_load_day"), "etl_inserted": shift_hours(F.col("_run_at"), hours)}
    )
    newest = latest_versions(stamped, ("id", "partition_value"), VERSION_ORDER).drop("_run_at", "_load_day", "_captured_at")
    return upsert(target, newest, ["id", "partition_value"], None, changed(AUDIT_COLUMN))


def empty_bronze(spark: SparkSession, rows: StructType) -> DataFrame:
    """A bronze table without rows for source columns ``rows``.

    Its load columns are typed columns, not constant NULLs: a merge on a constant key has
    no key left to shuffle by, and Spark would then broadcast the whole first load.
    """
    load = [StructField("partition_value", DateType()), StructField("etl_inserted", TimestampNTZType())]
    return spark.createDataFrame([], StructType([*rows.fields, *load]))


def month_batches(first: date, last: date) -> list[tuple[date, date]]:
    """Consecutive calendar-month spans of load days from ``first`` to ``last``."""
    spans = []
    start = first
    while start <= last:
        nxt = (start.replace(day=1) + timedelta(days=32)).replace(day=1)
        spans.append((start, min(last, nxt - timedelta(days=1))))
        start = nxt
    return spans


def replay_schedule(
    store: TableStore,
    name: str,
    source: DataFrame,
    as_of: datetime,
    history: bool,
    first_day: date,
    hours: int = BUSINESS_UTC_OFFSET_HOURS,
) -> DataFrame:
    """Apply every 20-minute load up to ``as_of`` to bronze table ``name``.

    Latest mode keeps one row per id and applies all loads together, so no month is
    written twice. History mode keeps one row per (id, load day) and goes by months of load
    days, rewriting only the partitions a batch touches. Bronze is stored
    partitioned by the month of partition_value and sorted by id and updated_at.
    """
    versions = with_run(audit_range(captured_versions(source), None, as_of), hours)
    last_day = local_date(as_of, hours)
    empty = empty_bronze(store.spark, versions.drop("_run_at", "_load_day", "_captured_at").schema)
    if not history:
        upsert_touched_months(store, name, versions.filter(F.col("_load_day").between(first_day, last_day)), empty, hours)
        return store.read(name).drop("load_month")
    for start, end in month_batches(first_day, last_day):
        upsert_history_month(store, name, versions.filter(F.col("_load_day").between(start, end)), empty, start, hours)
    return store.read(name).drop("load_month")


def upsert_history_month(store: TableStore, name: str, batch: DataFrame, empty: DataFrame, day: date,
                         hours: int = BUSINESS_UTC_OFFSET_HOURS) -> None:
    """Upsert a history-mode batch whose load days lie in the month of ``day``.

    The whole month is replaced, so all its stored rows take part, those of earlier days too.
    """
    stored = empty
    if store.exists(name):
        stored = store.read(name).filter(F.col("load_month") == month_id(F.lit(day))).drop("load_month")
    nxt = incremental_history(stored, batch, hours)
    store.replace_partitions(name, nxt.withColumn("load_month", month_id(F.col("partition_value"))),
                             ["load_month"], sort_by=["id", AUDIT_COLUMN])


def history_layout(rows: DataFrame) -> DataFrame:
    """Rows of a scheduled history table with its partition columns, the month and the day of their load."""
    return rows.withColumns({"load_month": month_id(F.col("partition_value")), "load_day": F.col("partition_value")})


def upsert_history_day(store: TableStore, name: str, batch: DataFrame, empty: DataFrame, day: date,
                       hours: int = BUSINESS_UTC_OFFSET_HOURS) -> None:
    """Upsert a history-mode batch loaded on ``day``; rows of other load days are neither read nor written."""
    stored = empty
    if store.exists(name):
        stored = store.read(name).filter(F.col("load_day") == F.lit(day)).drop(*HISTORY_PARTITIONS)
    nxt = incremental_history(stored, batch, hours)
    store.replace_partitions(name, history_layout(nxt), HISTORY_PARTITIONS, sort_by=["id", AUDIT_COLUMN])


def upsert_touched_months(store: TableStore, name: str, batch: DataFrame, empty: DataFrame,
                          hours: int = BUSINESS_UTC_OFFSET_HOURS) -> None:
    """Upsert a batch into a month-partitioned latest-mode bronze table, rewriting only touched months.

    A changed row moves to the month of its new load day, so the touched months are
    those holding the batch ids' stored rows plus those of the new rows. Finding the
    former is a semi-join on the narrow id column; both lists are a handful of months.
    """
    stamped = batch.withColumn("_month", month_id(F.col("_load_day")))
    new_months = {r[0] for r in stamped.select("_month").distinct().collect()}
    if not store.exists(name):
        nxt = incremental_latest(empty, batch, hours)
        store.replace_partitions(name, nxt.withColumn("load_month", month_id(F.col("partition_value"))),
                                 ["load_month"], sort_by=["id", AUDIT_COLUMN])
        return
    stored = store.read(name)
    ids = batch.select("id").distinct()
    old_months = {r[0] for r in stored.select("id", "load_month").join(ids, "id", "left_semi")
                  .select("load_month").distinct().collect()}
    touched = sorted(new_months | old_months)
    if not touched:
        return
    current = stored.filter(F.col("load_month").isin(touched)).drop("load_month")
    nxt = incremental_latest(current, batch, hours).withColumn("load_month", month_id(F.col("partition_value")))
    emptied = old_months - new_months
    if emptied:
        emptied -= {r[0] for r in nxt.select("load_month").distinct().collect()}
    store.replace_partitions(name, nxt, ["load_month"], sort_by=["id", AUDIT_COLUMN])
    # A month whose rows have all moved on is not in the result, so it is cleared on its own.
    nothing = store.spark.createDataFrame([], nxt.schema)
    for month in sorted(emptied):
        store.replace_partition_value(name, nothing, "load_month", str(month))


def snapshot_into(store: TableStore, name: str, source: DataFrame, run_at: datetime,
                  hours: int = BUSINESS_UTC_OFFSET_HOURS) -> DataFrame:
    """Replace bronze table ``name`` with a snapshot load, widening it for new source columns.

    Stored columns keep their order; columns the source no longer has read NULL;
    new source columns are appended at the end.
    """
    rows = snapshot_load(source, run_at, hours)
    if store.exists(name):
        rows = evolve_to(rows, store.read(name).schema)
    return store.write(name, rows, sort_by=["id"], reads_itself=store.exists(name))


# ---- scheduled ingest with saved high-water marks ---------------------------------
@dataclass(frozen=True)
class IngestSpec:
    """How one source table is loaded."""

    table: str
    ingest_type: str = "snapshot"
    only_latest: bool = False
    audit_column: str = AUDIT_COLUMN


@dataclass
class Marks:
    """High-water marks of one incremental table."""

    latest: datetime | None = None
    prev: datetime | None = None

    def lower_bound(self) -> datetime | None:
        return self.prev or self.latest

    def advance(self, run_at: datetime, hours: int = BUSINESS_UTC_OFFSET_HOURS) -> Marks:
        prev = self.prev
        if self.latest is not None and local_date(self.latest, hours) != local_date(run_at, hours):
            prev = self.latest
        return Marks(latest=run_at, prev=prev)


def default_specs() -> list[IngestSpec]:
    return [IngestSpec(t) for t in SNAPSHOT_TABLES] + [IngestSpec(t, "incremental", True) for t in CHANGE_EXTRACTS]


@dataclass
class ScheduledIngest:
    """Loads configured tables from saved marks; marks are saved only when every table succeeds."""

    spark: SparkSession
    base: str
    store: TableStore
    specs: list[IngestSpec] = field(default_factory=default_specs)
    hours: int = BUSINESS_UTC_OFFSET_HOURS
    marks: dict[str, Marks] = field(default_factory=dict)

    def _load_marks(self) -> None:
        if self.store.exists("_marks"):
            for r in self.store.read("_marks").collect():
                self.marks[r["table_name"]] = Marks(r["audit_latest_value"], r["audit_prev_latest_value"])

    def _save_marks(self) -> None:
        rows = [(t, m.latest, m.prev) for t, m in sorted(self.marks.items())]
        df = self.spark.createDataFrame(
            rows, "table_name string, audit_latest_value timestamp_ntz, audit_prev_latest_value timestamp_ntz"
        )
        self.store.write("_marks", df.coalesce(1))

    def load(self, spec: IngestSpec, lo: datetime | None, runs: list[datetime]) -> None:
        run_at = runs[-1]
        src = read_source(self.spark, self.base, spec.table)
        if spec.ingest_type == "snapshot":
            snapshot_into(self.store, spec.table, src, run_at, self.hours)
            return
        batch = audit_range(normalize_types(captured_versions(src)), lo, run_at, spec.audit_column)
        batch = batch.withColumn("_run_at", self.load_time(F.col(spec.audit_column), runs))
        batch = batch.withColumn("_load_day", F.to_date(shift_hours(F.col("_run_at"), self.hours)))
        columns = batch.drop("_run_at", "_load_day", "_captured_at").schema
        empty = empty_bronze(self.spark, columns)
        if self.store.exists(spec.table):
            stored = self.store.read(spec.table)
            if [c for c in columns.fieldNames() if c not in stored.columns]:
                # The source gained columns: widen the whole table once, in the evolved layout.
                current = evolve_to(stored.drop(*HISTORY_PARTITIONS), columns)
                merge = incremental_latest if spec.only_latest else incremental_history
                nxt = history_layout(merge(current, batch, self.hours))
                parts = HISTORY_PARTITIONS
                if spec.only_latest:
                    nxt, parts = nxt.drop("load_day"), ["load_month"]
                self.store.write(spec.table, nxt, partition_by=parts, sort_by=["id", spec.audit_column], reads_itself=True)
                return
        if not spec.only_latest:
            upsert_history_day(self.store, spec.table, batch, empty, local_date(run_at, self.hours), self.hours)
            return
        # Otherwise only the months holding the batch ids' old and new rows are rewritten.
        upsert_touched_months(self.store, spec.table, batch, empty, self.hours)

    def load_time(self, ts: F.Column, runs: list[datetime]) -> F.Column:
        """When a version of time ``ts`` is loaded: with the first run of a load day, or with that day's last."""
        days = [local_date(r, self.hours) for r in runs]
        ends = [r for i, r in enumerate(runs) if i in (0, len(runs) - 1) or days[i - 1] != days[i] or days[i] != days[i + 1]]
        return F.coalesce(*[F.when(ts <= ntz(end), ntz(end)) for end in ends])

    def run(self, runs: list[datetime], snapshots: bool = True) -> None:
        """Consecutive runs read as one batch; with history-mode tables they belong to one load day.

        The batch reads ``lo < updated_at <= last run``, ``lo`` being the first run's lower
        bound: later runs start at or after it, and what they read again changes nothing.
        The marks then advance run by run exactly as the individual runs would, and are
        saved only after every configured table loaded.
        """
        if not self.marks:
            self._load_marks()
        loaded = []
        for spec in self.specs:
            if not source_exists(self.spark, self.base, spec.table):
                continue
            if spec.ingest_type == "snapshot" and not snapshots:
                continue
            m = self.marks.get(spec.table, Marks())
            self.load(spec, m.lower_bound() if spec.ingest_type == "incremental" else None, runs)
            if spec.ingest_type == "incremental":
                loaded.append(spec.table)
        for table in loaded:
            m = self.marks.get(table, Marks())
            for r in runs:
                m = m.advance(r, self.hours)
            self.marks[table] = m
        self._save_marks()

    def run_schedule(self, runs: list[datetime]) -> DataFrame:
        """Apply the runs in order and return the final marks.

        A table of latest versions ends up the same whether the runs are applied one by one
        or together, so they form one batch and the table is rewritten once. History keeps a
        version per load day and takes one batch for each. A snapshot load replaces its whole
        table, so only the last one is observable and snapshots are loaded with the final batch.
        """
        batches = [runs] if runs else []
        if any(s.ingest_type == "incremental" and not s.only_latest for s in self.specs):
            batches = [list(day) for _, day in groupby(runs, key=lambda r: local_date(r, self.hours))]
        for k, batch in enumerate(batches):
            self.run(batch, snapshots=k == len(batches) - 1)
        return self.marks_frame()

    def marks_frame(self) -> DataFrame:
        types = {s.table: s.ingest_type for s in self.specs}
        rows = [(t, types.get(t, "incremental"), m.latest, m.prev) for t, m in sorted(self.marks.items())]
        return self.spark.createDataFrame(
            rows,
            "table_name string, ingest_type string, audit_latest_value timestamp_ntz, audit_prev_latest_value timestamp_ntz",
        )


def schedule(start: datetime, end: datetime, every_minutes: int = RUN_EVERY_MINUTES,
             pauses: list[tuple[datetime, datetime]] | None = None) -> list[datetime]:
    """Run times every ``every_minutes`` from ``start`` to ``end``, skipping paused spans (exclusive)."""
    runs, t = [], start
    while t <= end:
        if not any(a < t < b for a, b in (pauses or [])):
            runs.append(t)
        t += timedelta(minutes=every_minutes)
    return runs


# ---- reference SQL (DuckDB dialect) of the ingest results, for tests ---------------
SNAPSHOT_ACCOUNTS_SQL = (
    "SELECT * EXCLUDE (partition_value, etl_inserted), DATE '2024-04-01' AS partition_value, "
    "TIMESTAMP '2024-04-01 07:20:00' AS etl_inserted FROM accounts"
)
_RUN_AT = (
    "CASE WHEN date_trunc('minute', updated_at) = updated_at AND minute(updated_at) % 20 = 0 THEN updated_at "
    "ELSE date_trunc('hour', updated_at) + to_minutes(CAST((minute(updated_at) // 20 + 1) * 20 AS BIGINT)) END"
)
_VERSIONS = (
    f"SELECT DISTINCT * EXCLUDE (partition_value, etl_inserted), etl_inserted AS _captured, {_RUN_AT} AS _run_at "
    "FROM messages WHERE updated_at <= TIMESTAMP '2024-03-31 16:00:00'"
)
INCREMENTAL_LATEST_SQL = f"""WITH v AS ({_VERSIONS}),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, _captured DESC) AS _r FROM v)
      WHERE _r = 1)
SELECT * EXCLUDE (_captured, _run_at, _r), CAST(_run_at + INTERVAL 7 HOUR AS DATE) AS partition_value,
  _run_at + INTERVAL 7 HOUR AS etl_inserted FROM l"""
INCREMENTAL_HISTORY_SQL = f"""WITH v AS (SELECT *, CAST(_run_at + INTERVAL 7 HOUR AS DATE) AS _day FROM ({_VERSIONS})),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id, _day ORDER BY updated_at DESC, _captured DESC) AS _r
      FROM v) WHERE _r = 1)
SELECT * EXCLUDE (_captured, _run_at, _r, _day), _day AS partition_value, _run_at + INTERVAL 7 HOUR AS etl_inserted FROM l"""
RESUME_MARKS_SQL = """SELECT t AS table_name, 'incremental' AS ingest_type, TIMESTAMP '2024-03-31 16:00:00' AS audit_latest_value,
  TIMESTAMP '2024-03-30 16:40:00' AS audit_prev_latest_value
FROM (VALUES ('contacts'), ('messages'), ('support_conversations')) v(t)"""
