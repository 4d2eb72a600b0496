"""Structured Streaming over the message change stream.

Each micro-batch (``foreachBatch``) is merged into a current-version table that
keeps, per message id, the row with the greatest (updated_at, etl_inserted). The
table is partitioned by a hash bucket of the id. A batch writes the next state of its
buckets into a folder of its own and never touches an earlier one; the folder counts
once its write has committed. Running counts are kept the same way and change by the
difference between the batch ids' rows after and before the merge. A stop at any point
therefore leaves complete states only, and the batch that is run again starts from the
state before it. The stream's progress lives in its checkpoint, which belongs to the
tables: one is of no use without the other.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from quayside.operators.versions import latest_versions
from quayside.sources.store import TableStore
from quayside.sources.tables import is_file

ID_BUCKETS = 64
BUCKET = "id_bucket"


def id_bucket(col: str = "id", buckets: int = ID_BUCKETS) -> F.Column:
    return F.pmod(F.xxhash64(F.col(col)), F.lit(buckets)).cast("int")


class CurrentVersions:
    """The current row of every id, stored as hash-bucket partitions of one table."""

    def __init__(self, store: TableStore, name: str, schema: StructType, buckets: int = ID_BUCKETS):
        self.store = store
        self.name = name
        self.schema = schema
        self.buckets = buckets

    def _live(self, before: int | None = None) -> dict[str, str]:
        """Newest version folder of each bucket, among all versions or those earlier than ``before``."""
        live = {}
        for version, folder in self.store.versions(self.name).items():
            if before is None or version < before:
                live |= dict.fromkeys(self.store.children(folder), folder)
        return live

    def _read(self, paths: list[str]) -> DataFrame:
        schema = StructType([*self.schema.fields, StructField(BUCKET, IntegerType())])
        if not paths:
            return self.store.spark.createDataFrame([], schema)
        reader = self.store.spark.read.schema(schema).option("basePath", self.store.path(self.name))
        return reader.parquet(*paths).select(*schema.names)

    def read(self) -> DataFrame:
        return self._read([f"{folder}/{bucket}" for bucket, folder in self._live().items()])

    def merge(self, batch: DataFrame, epoch: int, on_change: Callable[[DataFrame, DataFrame], None] | None = None) -> None:
        """Merge the micro-batch ``epoch`` into the buckets its ids fall into.

        An older version arriving after a newer one never replaces it; a copy changes
        nothing. ``on_change(before, after)`` sees the batch ids' rows before and after
        the merge. When a batch is run again, what it wrote before is ignored and replaced.
        """
        live = self._live(before=epoch)
        for version, folder in self.store.versions(self.name).items():
            if version < epoch:  # earlier batches are done and never run again
                for bucket in self.store.children(folder):
                    if live[bucket] != folder:
                        self.store.drop_superseded(folder, bucket)
        incoming = latest_versions(batch).withColumn(BUCKET, id_bucket("id", self.buckets))
        touched = [f"{BUCKET}={r[0]}" for r in incoming.select(BUCKET).distinct().collect()]
        stored = self._read([f"{live[bucket]}/{bucket}" for bucket in touched if bucket in live])
        merged = latest_versions(stored.unionByName(incoming.select(*stored.columns)))
        folder = self.store.write_version(self.name, epoch, merged.repartition(BUCKET), [BUCKET])
        if on_change is not None:
            ids = incoming.select("id")
            after = self._read([f"{folder}/{bucket}" for bucket in touched])
            on_change(stored.join(ids, "id", "left_semi"), after.join(ids, "id", "left_semi"))


class DeltaCounts:
    """Additive counts per key, maintained from (after - before) rows of each micro-batch.

    Every batch writes the counts anew as a version named by its epoch. An epoch that has
    one is skipped, so counts are applied exactly once even when a batch is run again.
    Keys whose messages all moved away disappear.
    """

    def __init__(
        self, store: TableStore, name: str, keys: Sequence[str], aggregate: Callable[[DataFrame], DataFrame], schema: StructType
    ):
        self.store = store
        self.name = name
        self.keys = list(keys)
        self.aggregate = aggregate
        self.schema = schema

    def apply(self, before: DataFrame, after: DataFrame, epoch: int) -> None:
        versions = self.store.versions(self.name)
        if versions and epoch <= max(versions):
            return
        plus = self.aggregate(after)
        measures = [c for c in plus.columns if c not in self.keys]
        total = plus.unionByName(self.aggregate(before).select(*self.keys, *[(-F.col(c)).alias(c) for c in measures]))
        if versions:
            total = total.unionByName(self._stored(versions))
        nxt = total.groupBy(*self.keys).agg(*[F.sum(c).alias(c) for c in measures])
        self.store.write_version(self.name, epoch, nxt.filter(F.col("_rows") > 0))
        for folder in versions.values():
            self.store.drop_superseded(folder)

    def _stored(self, versions: dict[int, str]) -> DataFrame:
        return self.store.spark.read.parquet(versions[max(versions)])

    def read(self) -> DataFrame:
        """The counts after the last batch; none if nothing has arrived yet."""
        versions = self.store.versions(self.name)
        stored = self._stored(versions) if versions else self.aggregate(self.store.spark.createDataFrame([], self.schema))
        return stored.drop("_rows")


def run_stream(
    spark: SparkSession,
    source: DataFrame,
    on_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
) -> None:
    """Drive a streaming source through ``on_batch`` until all available input is processed."""
    query = (
        source.writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def message_stream(spark: SparkSession, path: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """The message change files under ``path`` read as a stream (new files are new changes)."""
    reader = spark.readStream.schema(schema)
    if is_file(spark, path):
        # A table stored as one file: stream its folder, filtered to that file name.
        path, name = path.rstrip("/").rsplit("/", 1)
        reader = reader.option("pathGlobFilter", name)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def upsert_messages_to_bronze(spark: SparkSession, stream: DataFrame, root: str) -> DataFrame:
    """Keep a bronze table of every message's current version from a change stream."""
    store = TableStore(spark, root)
    table = CurrentVersions(store, "messages", stream.schema)

    def on_batch(batch: DataFrame, epoch_id: int) -> None:
        table.merge(batch, epoch_id)

    run_stream(spark, stream, on_batch, f"{root}/_checkpoints/messages")
    return table.read().drop(BUCKET)


def _message_day(df: DataFrame) -> DataFrame:
    return df.withColumn("day", F.to_date("created_at"))


def account_daily_counts_of(current: DataFrame) -> DataFrame:
    return _message_day(current).groupBy("account_id", "day").agg(
        F.count_if(F.col("message_type") == 0).alias("num_incoming"),
        F.count_if(F.col("message_type") == 1).alias("num_outgoing"),
        F.count(F.lit(1)).alias("num_messages"),
        F.count(F.lit(1)).alias("_rows"),
    )


def account_daily_counts(spark: SparkSession, stream: DataFrame, root: str) -> DataFrame:
    """Running per-account daily counts over the current version of every message.

    A later version moves a message between counts when its type or day changes;
    copies and late rows count once. Message state is never expired, so rows
    arriving any number of days late are absorbed. Each micro-batch touches only the
    buckets of its ids and the counts of the keys its messages left or entered.
    """
    store = TableStore(spark, root)
    narrow = stream.select("id", "account_id", "message_type", "created_at", "updated_at", "etl_inserted")
    table = CurrentVersions(store, "message_state", narrow.schema)
    counts = DeltaCounts(store, "account_daily_counts", ["account_id", "day"], account_daily_counts_of, narrow.schema)

    def on_batch(batch: DataFrame, epoch_id: int) -> None:
        table.merge(batch, epoch_id, lambda before, after: counts.apply(before, after, epoch_id))

    run_stream(spark, narrow, on_batch, f"{root}/_checkpoints/account_daily_counts")
    return counts.read()


def template_status_counts_of(current: DataFrame) -> DataFrame:
    s = F.col("status")
    return _message_day(current.filter(F.col("ws_template_id").isNotNull())).groupBy("ws_template_id", "day").agg(
        F.count_if(s == 0).alias("num_sent"),
        F.count_if(s == 1).alias("num_delivered"),
        F.count_if(s == 2).alias("num_read"),
        F.count_if(s == 3).alias("num_failed"),
        F.count(F.lit(1)).alias("_rows"),
    )


def template_status_counts(
    spark: SparkSession, stream: DataFrame, resolve: Callable[[DataFrame], DataFrame], root: str
) -> DataFrame:
    """Per-template daily status counts; ``resolve`` joins the stream to the (fixed) template dimension.

    A receipt that moves a message from delivered to read moves it between counts.
    """
    store = TableStore(spark, root)
    resolved = resolve(stream).select("id", "ws_template_id", "status", "created_at", "updated_at", "etl_inserted")
    table = CurrentVersions(store, "template_message_state", resolved.schema)
    counts = DeltaCounts(store, "template_status_counts", ["ws_template_id", "day"], template_status_counts_of, resolved.schema)

    def on_batch(batch: DataFrame, epoch_id: int) -> None:
        table.merge(batch, epoch_id, lambda before, after: counts.apply(before, after, epoch_id))

    run_stream(spark, resolved, on_batch, f"{root}/_checkpoints/template_status_counts")
    return counts.read()


# ---- reference SQL (DuckDB dialect) of the final stream results, for tests ----------
_CURRENT_MESSAGES = (
    "SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, "
    "etl_inserted DESC) AS _rn FROM messages) WHERE _rn = 1"
)
STREAM_BRONZE_SQL = _CURRENT_MESSAGES
STREAM_ACCOUNT_DAILY_COUNTS_SQL = f"""SELECT account_id, CAST(created_at AS DATE) AS day,
  count(*) FILTER (WHERE message_type = 0) AS num_incoming, count(*) FILTER (WHERE message_type = 1) AS num_outgoing,
  count(*) AS num_messages FROM ({_CURRENT_MESSAGES}) GROUP BY ALL"""


def _template_status_counts_sql() -> str:
    from quayside.plans.messages import message_fact_sql

    return f"""SELECT ws_template_id, CAST(created_at AS DATE) AS day, count(*) FILTER (WHERE status = 0) AS num_sent,
  count(*) FILTER (WHERE status = 1) AS num_delivered, count(*) FILTER (WHERE status = 2) AS num_read,
  count(*) FILTER (WHERE status = 3) AS num_failed
FROM ({message_fact_sql(None, join_conversations=False)}) WHERE ws_template_id IS NOT NULL GROUP BY ALL"""


STREAM_TEMPLATE_STATUS_COUNTS_SQL = _template_status_counts_sql()
