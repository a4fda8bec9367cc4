"""Streaming jobs: order snapshot, five-minute app event counts and the hourly wallet summary.

All three read a file stream with a declared schema and process each
micro-batch with ``foreachBatch`` against the idempotent storage of
``tessera.streaming.versioned``:

1. the batch's distinct records are stored under its batch id;
2. the groups the batch touches (order ids, windows, hours) are recomputed
   exactly from every stored record of those groups;
3. a new output version replaces exactly those groups, and only the parts of the
   result that hold them (days, or shares of the keys by hash) are read and written.

Because a group is always recomputed from all of its records, late or
out-of-order records are never dropped, an older change arriving after a
delete cannot revive an order, and replaying a batch after a restart yields
the same version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.time import epoch_day, hour_of_ts, utc_day
from tessera.operators.cdc import change_order, is_delete
from tessera.operators.relational import latest_per_key
from tessera.plans.app_events import flatten_envelopes
from tessera.plans.rides import SNAPSHOT_COLUMNS
from tessera.plans.wallet import transaction_state
from tessera.session import scratch_path
from tessera.sources.tables import schema_of
from tessera.streaming import versioned as vs


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)


def run_file_stream(spark: SparkSession, source: str, schema: str, handler, checkpoint: str,
                    glob: str | None = None, max_files: int | None = None) -> None:
    """Process every file available under ``source``, then stop; restartable from ``checkpoint``."""
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    q = (reader.parquet(source).writeStream.foreachBatch(handler)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def table_files(spark: SparkSession, folder: str, table: str) -> tuple[str, str | None]:
    """Source and file filter for streaming a table: its own folder, or the one that holds its single file."""
    path = f"{folder}/{table}.parquet"
    single = all(f.endswith(f"/{table}.parquet") for f in spark.read.schema(schema_of(table)).parquet(path).inputFiles())
    return (folder, f"{table}.parquet") if single else (path, None)


#: Shares into which stored state is dealt by a hash of its key.
SHARES = 64


def share_of(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(SHARES)).cast("string")


def values_of(df: DataFrame, part: Column) -> list[str]:
    """The parts that the rows of a batch touch: a short list, bounded by the shares or by the batch's days."""
    return [r[0] for r in df.select(part.cast("string")).distinct().collect()]


# ---------------------------------------------------------------- order snapshot

_CHANGE_COLUMNS = list(dict.fromkeys(SNAPSHOT_COLUMNS + ["__ts_ms", "__file", "__pos", "__deleted"]))


def snapshot_batch(root: str):
    """``foreachBatch`` handler keeping the order state current.

    The stored state is the newest change per order *including* delete
    records (tombstones), so an older change arriving after a delete cannot
    revive the order and a newer re-insert can.  Each batch merges its records
    into the shares of the state that hold their orders; other shares and the
    change history are not read.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        recs = batch.select(*_CHANGE_COLUMNS)
        shares = values_of(recs, share_of("id"))
        prev = vs.read_output(spark, root, _ddl(recs), batch_id, shares)
        vs.write_output(latest_per_key(prev.unionByName(recs), ["id"], change_order()), root, batch_id, share_of("id"), shares)

    return handle


def run_snapshot_stream(spark: SparkSession, source: str, root: str, checkpoint: str, glob: str | None = None,
                        max_files: int | None = None) -> None:
    """Keep the order snapshot under ``root`` current with the change files under ``source``."""
    run_file_stream(spark, source, schema_of("ride_changes"), snapshot_batch(root), checkpoint, glob, max_files)


def current_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The published snapshot: the stored state without deleted orders."""
    state = vs.read_output(spark, root, _ddl(spark.createDataFrame([], schema_of("ride_changes")).select(*_CHANGE_COLUMNS)))
    return state.where(~is_delete()).select(*SNAPSHOT_COLUMNS, F.col("__ts_ms").alias("version_ms"))


def ride_snapshot_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the snapshot stream over the folder's change log and return the resulting snapshot."""
    root = scratch_path(spark, "ride-snapshot-stream")
    source, glob = table_files(spark, data_dir, "ride_changes")
    run_snapshot_stream(spark, source, f"{root}/state", f"{root}/checkpoint", glob)
    return current_snapshot(spark, f"{root}/state").select(
        "id", "status", "driver_id", "city_id", "price", "finish_time", "cancel_time", "version_ms")


# ---------------------------------------------------------------- five-minute event counts

WINDOW_S = 300


def event_records(envelopes: DataFrame) -> DataFrame:
    """Keyed events with a time, assigned to their five-minute window (UTC, epoch aligned)."""
    ev = flatten_envelopes(envelopes, with_key=True).where(F.col("event_ms").isNotNull())
    window = F.timestamp_seconds(F.floor(F.col("event_ms") / (WINDOW_S * 1000)).cast("long") * WINDOW_S)
    return ev.select("event_key", window.alias("window_start"), "event_name", "platform", "user_id", "device_id")


def window_counts(records: DataFrame) -> DataFrame:
    return records.groupBy("window_start", "event_name", "platform").agg(
        F.count_distinct("event_key").alias("events"), F.count_distinct("user_id").alias("users"),
        F.count_distinct("device_id").alias("devices"))


EVENT_COUNTS = "window_start timestamp, event_name string, platform string, events bigint, users bigint, devices bigint"
_WINDOW_KEYS = ["window_start", "event_name", "platform"]


def event_count_batch(root: str):
    """``foreachBatch`` handler recomputing every window the batch touches."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        recs = event_records(batch).dropDuplicates(["event_key"]) \
            .withColumn("window_day", epoch_day(F.unix_seconds("window_start")))
        vs.write_records(recs, root, batch_id, "window_day")
        touched = recs.select(*_WINDOW_KEYS).distinct()
        # Only the days this batch touches are read back; the list is bounded by the batch's time span.
        day = epoch_day(F.unix_seconds("window_start"))
        days = [r[0] for r in recs.select("window_day").distinct().collect()]
        stored = vs.read_records(spark, root, _ddl(recs), batch_id, "window_day", days)
        t = touched.select(*[F.col(k).alias(f"_t_{k}") for k in _WINDOW_KEYS])
        cond = None
        for k in _WINDOW_KEYS:
            c = stored[k].eqNullSafe(t[f"_t_{k}"])
            cond = c if cond is None else cond & c
        in_touched = stored.join(t, cond, "left_semi")
        fresh = window_counts(in_touched)
        parts = [d.isoformat() for d in days]
        prev = vs.read_output(spark, root, EVENT_COUNTS, batch_id, parts)
        vs.write_output(vs.replace_groups(prev, fresh, touched, _WINDOW_KEYS), root, batch_id, day, parts)

    return handle


def run_event_count_stream(spark: SparkSession, source: str, root: str, checkpoint: str, glob: str | None = None,
                           max_files: int | None = None) -> None:
    """Five-minute counts of app events, users and devices from envelope files under ``source``."""
    run_file_stream(spark, source, schema_of("app_logs"), event_count_batch(root), checkpoint, glob, max_files)


def event_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the event-count stream over the folder's app envelopes and return the counts."""
    root = scratch_path(spark, "event-counts-stream")
    source, glob = table_files(spark, data_dir, "app_logs")
    run_event_count_stream(spark, source, f"{root}/state", f"{root}/checkpoint", glob)
    return vs.read_output(spark, f"{root}/state", EVENT_COUNTS)


# ---------------------------------------------------------------- hourly wallet summary

def hourly_summary(state: DataFrame) -> DataFrame:
    """Per create hour, service and status: transactions, amount and distinct originators."""
    return state.groupBy(hour_of_ts("create_time").alias("hour"), "service", "order_status").agg(
        F.count(F.lit(1)).alias("txns"), F.sum("amount").alias("amount"),
        F.count_distinct("originator_id").alias("users"))


HOURLY_SUMMARY = "hour timestamp, service string, order_status string, txns bigint, amount bigint, users bigint"


def restate_batch(root: str):
    """``foreachBatch`` handler restating every hour the batch touches.

    Below ``root``, ``state`` holds the newest version of every transaction in shares by
    order number, ``days`` the same rows by the day they were created, and ``summary`` the hourly
    summary by day.  The state tells which days a batch touches: those of its own rows and
    those where earlier versions stood.  These days are restated, so a PENDING row finalised later
    counts only under its final status, and a version that moves to another hour leaves its old
    hour corrected.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark, day = batch.sparkSession, F.coalesce(utc_day("create_time").cast("string"), F.lit("none"))
        recs = batch.dropDuplicates()
        schema, shares, touched = _ddl(recs), values_of(recs, share_of("order_no")), recs.select("order_no").distinct()
        prev = vs.read_output(spark, f"{root}/state", schema, batch_id, shares)
        vs.write_output(latest_per_key(prev.unionByName(recs), ["order_no"], [F.col("update_time")]), f"{root}/state", batch_id, share_of("order_no"), shares)

        mine = lambda state: state.join(touched, "order_no", "left_semi")
        fresh = mine(vs.read_output(spark, f"{root}/state", schema, batch_id + 1, shares))
        days = values_of(mine(prev).unionByName(fresh), day)
        others = vs.read_output(spark, f"{root}/days", schema, batch_id, days).join(touched, "order_no", "left_anti")
        vs.write_output(others.unionByName(fresh), f"{root}/days", batch_id, day, days)

        rows = vs.read_output(spark, f"{root}/days", schema, batch_id + 1, days)
        of_hour = F.coalesce(utc_day("hour").cast("string"), F.lit("none"))
        vs.write_output(hourly_summary(transaction_state(rows)), f"{root}/summary", batch_id, of_hour, days)

    return handle


def run_restate_stream(spark: SparkSession, source: str, root: str, checkpoint: str, glob: str | None = None,
                       max_files: int | None = None) -> None:
    """Hourly wallet summary kept correct under late status changes."""
    run_file_stream(spark, source, schema_of("wallet_ledger"), restate_batch(root), checkpoint, glob, max_files)


def restate_recent_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the restating stream over the folder's wallet ledger and return the hourly summary."""
    root = scratch_path(spark, "restate-hours-stream")
    source, glob = table_files(spark, data_dir, "wallet_ledger")
    run_restate_stream(spark, source, f"{root}/job", f"{root}/checkpoint", glob)
    return vs.read_output(spark, f"{root}/job/summary", HOURLY_SUMMARY)

