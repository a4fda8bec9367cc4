"""Dispatch engine logs: per-round funnel and the wide order fact.

Each log row carries a JSON payload with the order, city and round as text
and parallel arrays of driver ids and distances.  Payloads that do not
parse, or lack the order or round, are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.payments import payment_state
from tessera.plans.rides import order_facts, publish_by_local_day
from tessera.sources.tables import Tables

PAYLOAD_SCHEMA = ("order_id STRING, city_id STRING, round STRING, "
                  "driver_ids ARRAY<BIGINT>, distances ARRAY<BIGINT>")

CHOSE = "dispatch_chose_driver"
FILTER = "dispatch_filter_driver"
PUSH = "dispatch_push_driver"

#: Log rows that one task groups, so that its memory does not grow with the log.
ROWS_A_TASK = 100_000


def parse_dispatch(logs: DataFrame) -> DataFrame:
    """Log rows with their payload parsed; malformed payloads yield NULL fields.  Repeated rows stay."""
    j = F.from_json("event_values", PAYLOAD_SCHEMA)
    return logs.select(
        "event_name", "server_time", "dt", "event_values", j.alias("p"),
    ).select(
        "event_name", "server_time", "dt", "event_values",
        F.col("p.order_id").try_cast("bigint").alias("order_id"),
        F.col("p.city_id").try_cast("bigint").alias("city_id"),
        F.col("p.round").try_cast("int").alias("round"),
        F.col("p.driver_ids").alias("driver_ids"),
        F.col("p.distances").alias("distances"),
    )


def _tasks(parsed: DataFrame) -> int:
    """Partitions for grouping the rows of a log, two at least."""
    return max(2, parsed.count() // ROWS_A_TASK + 1)


def _paired_min_distance():
    n = F.least(F.size("driver_ids"), F.size("distances"))
    both = F.col("driver_ids").isNotNull() & F.col("distances").isNotNull()
    return F.when(both & (n > 0), F.array_min(F.slice("distances", 1, n)))


def dispatch_rounds(parsed: DataFrame) -> DataFrame:
    """Per order and round: distinct drivers chosen, left after filtering and pushed.

    The short parsed rows of a round are brought together first, as hardly any
    two are alike and a task that reads the log would only fill its memory by
    grouping them.  Driver ids are then exploded (empty lists keep their row),
    reduced to one row per driver with the events that name them, and counted.
    Repeated log rows change none of these figures.
    """
    ev = F.col("event_name")
    rows = parsed.where(F.col("order_id").isNotNull() & F.col("round").isNotNull()).select(
        "order_id", "round", "city_id", "driver_ids",
        (ev == CHOSE).alias("chosen"), (ev == FILTER).alias("filtered"), (ev == PUSH).alias("pushed"),
        F.when(ev == CHOSE, _paired_min_distance()).alias("row_min")).repartition(_tasks(parsed), "order_id", "round")
    drivers = rows.withColumn("drv", F.explode_outer("driver_ids")).groupBy("order_id", "round", "drv").agg(
        F.max("city_id").alias("city_id"), F.min("row_min").alias("row_min"),
        *(F.max(c).alias(c) for c in ("chosen", "filtered", "pushed")))
    has = F.col("drv").isNotNull()
    return drivers.groupBy("order_id", "round").agg(
        F.max("city_id").alias("city_id"),
        *(F.count_if(has & F.col(c)).alias(f"{c}_drivers") for c in ("chosen", "filtered", "pushed")),
        F.min("row_min").alias("min_chosen_m"))


def dispatch_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order and dispatch round: chosen, filtered and pushed drivers, nearest chosen distance."""
    return dispatch_rounds(parse_dispatch(Tables(spark, data_dir).dispatch_logs))


def dispatch_per_order(parsed: DataFrame) -> DataFrame:
    """Per order: rounds, distinct chosen and pushed drivers, and distinct push rows.

    Only the count of push rows depends on repeated log rows, so only those are
    compared whole, after the rows of an order have been brought together.
    """
    rows, tasks = parsed.where(F.col("order_id").isNotNull()), _tasks(parsed)
    per = rows.groupBy("order_id").agg(F.count_distinct("round").alias("rounds"))
    pushes = rows.where(F.col("event_name") == PUSH).select("order_id", "event_values", "server_time", "dt") \
        .repartition(tasks, "order_id").distinct().groupBy("order_id").agg(F.count("*").alias("push_events"))
    pairs = rows.where(F.col("event_name").isin(CHOSE, PUSH)).select("order_id", "event_name", "driver_ids") \
        .repartition(tasks, "order_id").select("order_id", "event_name", F.explode("driver_ids").alias("drv")).distinct()
    counts = pairs.groupBy("order_id").agg(
        F.count_if((F.col("event_name") == CHOSE) & F.col("drv").isNotNull()).alias("chosen_drivers"),
        F.count_if((F.col("event_name") == PUSH) & F.col("drv").isNotNull()).alias("pushed_drivers"))
    return per.join(pushes, "order_id", "left").join(counts, "order_id", "left")


def order_wide_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide row per order: the fact plus dispatch totals and the paid amount.

    Dispatch logs and payments are reduced to one row per order before the
    joins, so each join is one-to-one on the order id.
    """
    t = Tables(spark, data_dir)
    f = order_facts(t).select("order_id", "local_day", "city_id", "serv_type", "status", "driver_id")
    d = dispatch_per_order(parse_dispatch(t.dispatch_logs))
    pay = payment_state(t.trip_payments).select(
        F.col("id").alias("order_id"), F.when(F.col("status") == 1, F.col("amount")).alias("paid_amount"))
    j = f.join(d, "order_id", "left").join(pay, "order_id", "left")
    zero = F.lit(0).cast("bigint")
    return j.select(
        "order_id", "local_day", "city_id", "serv_type", "status", "driver_id",
        F.coalesce("rounds", zero).alias("rounds"),
        F.coalesce("chosen_drivers", zero).alias("chosen_drivers"),
        F.coalesce("pushed_drivers", zero).alias("pushed_drivers"),
        F.coalesce("push_events", zero).alias("push_events"),
        (F.coalesce("pushed_drivers", zero) > 0).alias("was_pushed"),
        "paid_amount",
    )


def publish_order_wide_fact(spark: SparkSession, data_dir: str, path: str, days=None) -> None:
    """Overwrite one partition per local day of the wide order fact (order_id checked unique)."""
    publish_by_local_day(order_wide_fact(spark, data_dir), path, ["order_id"], days)
