"""Jobs that keep published tables: the guarded daily run, the monitoring board and the import of text dumps."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tessera.functions.time import bucket_seconds, epoch_day
from tessera.operators.relational import assert_unique
from tessera.plans.app_events import client_event_detail
from tessera.plans.rides import kpi_cube, order_facts, order_snapshot
from tessera.plans.wallet import wallet_transaction_state
from tessera.session import scratch_path
from tessera.sources.files import read_dump, write_dump
from tessera.sources.published import publish_days, read_board, write_columns
from tessera.sources.sinks import overwrite_partitions
from tessera.sources.tables import Tables, schema_of

FIRST_DAY, LAST_DAY = dt.date(2026, 3, 1), dt.date(2026, 3, 31)
BOARD = {"app": ["active_users"], "rides": ["new_orders"], "wallet": ["wallet_transactions", "wallet_amount"]}


# ---------------------------------------------------------------- guarded daily run

def publish_ride_days(spark: SparkSession, data_dir: str, root: str, first: dt.date = FIRST_DAY, last: dt.date = LAST_DAY) -> DataFrame:
    """Publish the order fact and KPI cube of all complete days of a range; returns the run's log, one row per day.

    A day is complete if its raw feed has all 24 arrival hours and its fact has rows.  Others are
    held: whatever was published for them before stays.  The fact is computed once, into the working
    folder; the key check, the counts and both tables start from there.  A repeated order_id
    stops the run before anything is published.  Below ``root`` lie ``order_fact``, ``kpi_cube`` and
    ``log``; each published day has a completion marker.
    """
    t = Tables(spark, data_dir)
    days = [first + dt.timedelta(days=k) for k in range((last - first).days + 1)]
    written, staged = Observation(), scratch_path(spark, "daily-fact")
    (order_facts(t).where(F.col("local_day").between(first, last))
     .observe(written, F.count(F.lit(1)).alias("rows"), F.count_if(F.col("order_id").isNull()).alias("without_id")).write.parquet(staged))
    fact = spark.read.parquet(staged)
    if written.get["without_id"]:
        raise ValueError(f"{written.get['without_id']} of {written.get['rows']} fact rows have no order_id")
    assert_unique(fact, ["order_id"], "order fact")

    expected = [f"{h:02d}" for h in range(24)]
    hours = (t.ride_changes.where(F.col("dt").between(first.isoformat(), last.isoformat()) & F.col("hour").isin(expected))
             .groupBy(F.to_date("dt").alias("day")).agg(F.count_distinct("hour").cast("int").alias("input_hours")))
    done = F.col("is_finished")
    facts = fact.groupBy(F.col("local_day").alias("day")).agg(
        F.count(F.lit(1)).alias("fact_rows"), F.count_if(done).alias("finished_orders"), F.sum(F.when(done, F.col("price"))).cast("decimal(20,2)").alias("gmv"))
    spine = spark.createDataFrame([(d,) for d in days], "day date")
    status = F.when((F.col("input_hours") == 24) & (F.col("fact_rows") > 0), "published").otherwise("held")
    report = (spine.join(hours, "day", "left").join(facts, "day", "left").fillna(0, ["input_hours", "fact_rows", "finished_orders"])
              .withColumn("gmv", F.coalesce("gmv", F.lit(0).cast("decimal(20,2)"))).withColumn("status", status))
    rows = report.collect()  # one for each day

    ready = [r["day"] for r in rows if r["status"] == "published"]
    publish_days(fact, f"{root}/order_fact", ready)
    publish_days(kpi_cube(fact.where(F.col("local_day").isin(ready))), f"{root}/kpi_cube", ready)
    log = spark.createDataFrame(rows, report.schema)
    log.withColumn("run", F.lit(uuid.uuid4().hex)).withColumn("logged_at", F.current_timestamp()).write.mode("append").parquet(f"{root}/log")
    return log


def daily_ride_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the daily run published and held back in March 2026, in a new place."""
    return publish_ride_days(spark, data_dir, scratch_path(spark, "daily-ride-publish"))


# ---------------------------------------------------------------- monitoring board

def board_updates(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Each source's columns per five minutes; times that are null or 0 are left out."""
    bucket = lambda seconds: bucket_seconds(seconds, 300).alias("bucket_start")
    events = client_event_detail(spark, data_dir).where("event_ms <> 0")
    orders = order_snapshot(Tables(spark, data_dir).ride_changes, ["id", "create_time"]).where("create_time <> 0")
    paid = wallet_transaction_state(spark, data_dir).where("order_status = 'SUCCESS' AND create_time IS NOT NULL")
    paid = paid.select("amount", F.unix_seconds("create_time").alias("at")).where("at <> 0")
    return {
        "app": events.groupBy(bucket(F.floor(F.col("event_ms") / 1000))).agg(F.count_distinct("user_id").alias("active_users")),
        "rides": orders.groupBy(bucket(F.col("create_time"))).agg(F.count(F.lit(1)).alias("new_orders")),
        "wallet": paid.groupBy(bucket(F.col("at"))).agg(F.count(F.lit(1)).alias("wallet_transactions"), F.sum("amount").alias("wallet_amount")),
    }


def update_board(board: str, source: str, updates: DataFrame) -> None:
    """Write one source's columns; those of the others stay as they are."""
    write_columns(updates, board, source, ["bucket_start"], epoch_day("bucket_start"))


def monitor_board(spark: SparkSession, data_dir: str, order: Sequence[str] = tuple(BOARD)) -> DataFrame:
    """Active app users, new orders and wallet payments per five minutes, on one board that each source updates by itself."""
    board, updates = scratch_path(spark, "monitor-board"), board_updates(spark, data_dir)
    for source in order:
        update_board(board, source, updates[source])
    return read_board(spark, board, ["bucket_start"], BOARD)


# ---------------------------------------------------------------- import of text dumps

DUMPED = ["id", "user_id", "driver_id", "city_id", "status", "cancel_role", "cancel_reason", "price", "start_lat", "start_lng",
          "create_time", "updated_at", "__ts_ms", "__file", "__pos", "__deleted", "dt", "hour"]


def import_order_dump(spark: SparkSession, dump: str, table: str) -> DataFrame:
    """Read text dumps of the order change log into a typed table, partitioned by arrival day and hour."""
    kinds = dict(part.rsplit(" ", 1) for part in schema_of("ride_changes").split(", "))
    schema = ", ".join(f"{c} {kinds[c]}" for c in DUMPED)
    overwrite_partitions(read_dump(spark, dump, schema), table, ["dt", "hour"])
    return spark.read.schema(schema).parquet(table).select(*DUMPED)


def order_dump_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order change log written as text dumps and imported again."""
    root = scratch_path(spark, "order-dump")
    write_dump(Tables(spark, data_dir).ride_changes.select(*DUMPED), f"{root}/dump")
    return import_order_dump(spark, f"{root}/dump", f"{root}/table")
