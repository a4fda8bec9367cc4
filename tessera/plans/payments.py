"""Trip payments: latest payment state, incremental import, driver balances and revenue marts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.numeric import money_sum, ratio
from tessera.functions.time import between_days, epoch_day
from tessera.operators.relational import latest_per_key
from tessera.operators.sequence import trailing_streak
from tessera.plans.rides import order_facts
from tessera.sources.sinks import overwrite_partitions
from tessera.sources.tables import Tables

STATE_COLUMNS = ["id", "driver_id", "status", "mode", "coupon_id", "price", "amount", "coupon_amount", "bonus",
                 "currency", "country", "modify_time"]


def _strip(c):
    return F.regexp_replace(F.col(c), r"^\s+|\s+$", "")


def payment_state(payments: DataFrame) -> DataFrame:
    """Latest row per payment id (greatest modify_time), with cleaned codes.

    Rows equal in (id, modify_time) are copies, so the pick is unambiguous.
    """
    latest = latest_per_key(payments.select(*STATE_COLUMNS), ["id"], [F.col("modify_time")])
    return latest.select(
        "id", "driver_id", "status", "mode", F.coalesce("coupon_id", F.lit(0).cast("bigint")).alias("coupon_id"),
        "price", "amount", "coupon_amount", "bonus", F.upper(_strip("currency")).alias("currency"), "country",
        "modify_time")


def trip_payment_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest state of each trip payment."""
    return payment_state(Tables(spark, data_dir).trip_payments)


def incremental_extract(df: DataFrame, day: dt.date, created: str = "create_time", updated: str = "update_time"
                        ) -> DataFrame:
    """Rows created or updated on ``day`` (UTC, epoch-second columns), each distinct row once."""
    lo = int(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc).timestamp())
    hi = lo + 86400
    in_day = ((F.col(created) >= lo) & (F.col(created) < hi)) | ((F.col(updated) >= lo) & (F.col(updated) < hi))
    return df.where(in_day).dropDuplicates()


def payment_incremental_extract(spark: SparkSession, data_dir: str, day: dt.date = dt.date(2026, 3, 10)) -> DataFrame:
    """Payment rows created or modified on the run day."""
    return incremental_extract(Tables(spark, data_dir).trip_payments, day, "create_time", "modify_time")


def publish_payment_extract(spark: SparkSession, data_dir: str, path: str, day: dt.date) -> None:
    """Write the day's import partition, replacing it on rerun."""
    rows = payment_incremental_extract(spark, data_dir, day).withColumn("dt", F.lit(day.isoformat()))
    overwrite_partitions(rows, path, ["dt"], expected=[{"dt": day.isoformat()}])


def negative_balance_streak(spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2026, 3, 31),
                            days: int = 16) -> DataFrame:
    """Per driver: consecutive latest days that ended with a negative balance, over 16 days."""
    start = as_of - dt.timedelta(days=days - 1)
    p = Tables(spark, data_dir).trip_payments.where(
        (F.col("driver_id") != 0) & F.col("balance").isNotNull() & between_days("modify_time", start, as_of))
    p = p.select("driver_id", epoch_day("modify_time").alias("day"), "modify_time", "balance")
    daily = latest_per_key(p, ["driver_id", "day"], [F.col("modify_time"), -F.col("balance")])
    win = daily.select("driver_id", "day", "balance")
    streak = trailing_streak(win, "driver_id", "day", F.col("balance") < 0)
    latest = win.groupBy("driver_id").agg(F.max(F.struct("day", "balance")).alias("_l"))
    return latest.join(streak, "driver_id").select(
        "driver_id", F.col("_l.day").alias("latest_day"), F.col("_l.balance").alias("latest_balance"), "streak")


def promotion_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily coupon and bonus usage per city on paid trips."""
    t = Tables(spark, data_dir)
    f = order_facts(t).select("order_id", "local_day", "city_id", "user_id")
    pay = payment_state(t.trip_payments).where(F.col("status") == 1) \
        .select(F.col("id").alias("order_id"), "coupon_id", "coupon_amount", "bonus")
    j = f.join(pay, "order_id")
    has_coupon = F.col("coupon_id") != 0
    agg = j.groupBy("local_day", "city_id").agg(
        F.count(F.lit(1)).alias("paid_orders"),
        F.count_if(has_coupon).alias("coupon_orders"),
        F.count_distinct(F.when(has_coupon, F.col("user_id"))).alias("coupon_users"),
        money_sum("coupon_amount").alias("coupon_amount"),
        money_sum("bonus").alias("bonus"),
    )
    return agg.withColumn("coupon_share", ratio("coupon_orders", "paid_orders", 4))


def revenue_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue by city: gross value, paid and failed amounts, coupons, bonuses, rewards."""
    t = Tables(spark, data_dir)
    f = order_facts(t, extra=["reward"]).where(F.col("is_finished")) \
        .select("order_id", "local_day", "city_id", "price", "reward")
    pay = payment_state(t.trip_payments).select(F.col("id").alias("order_id"), F.col("status").alias("pay_status"),
                                                "amount", "coupon_amount", "bonus")
    j = f.join(pay, "order_id", "left")
    paid = F.col("pay_status") == 1
    return j.groupBy("local_day", "city_id").agg(
        F.count(F.lit(1)).alias("finished_orders"),
        money_sum("price").alias("gmv"),
        money_sum(F.when(paid, F.col("amount"))).alias("paid_amount"),
        money_sum(F.when(paid, F.col("coupon_amount"))).alias("coupon_amount"),
        money_sum(F.when(paid, F.col("bonus"))).alias("bonus"),
        F.count_if(F.col("pay_status") == 2).alias("failed_payments"),
        F.count_if(~F.coalesce(paid, F.lit(False))).alias("unpaid_orders"),
        money_sum("reward").alias("rewards"),
    )
