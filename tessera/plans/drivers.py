"""Jobs on driver documents: duty time, phone repayment, payouts, called contacts and shared trips.

``driver_files`` holds one row per driver with a list per subject.  Entries that share
their first field are copies, so every job reduces a list to one entry per driver and id.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.codes import split_list
from tessera.functions.numeric import money_sum
from tessera.functions.text import normalize_phone
from tessera.functions.time import epoch_day
from tessera.operators.behaviour import state_durations
from tessera.operators.relational import latest_per_key
from tessera.sources.tables import Tables

#: Reasons of account adjustments: subsidies paid to the driver, and instalments of a phone.
SUBSIDY_REASONS, PHONE_REASON = (4, 5, 7), 6
PHONE_LOAN = 0
PAID = 1
TRIP_FINISHED = 5


def entries(files: DataFrame, subject: str, key: str) -> DataFrame:
    """The entries of one list, one row per driver and ``key``."""
    return files.select("driver_id", F.inline(subject)).dropDuplicates(["driver_id", key])


def duty_spans(files: DataFrame) -> DataFrame:
    """From each on-duty record to the next off-duty record of the day, or to the day's end."""
    log = entries(files, "duty", "log_id").where("serv_mode IS NOT NULL AND create_time IS NOT NULL")
    return state_durations(log, "driver_id", "create_time", "serv_mode", 1, 0, ties=["log_id"])


def driver_state_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-duty spans per driver and day."""
    return duty_spans(Tables(spark, data_dir).driver_files)


def repayments(files: DataFrame, payments: DataFrame) -> DataFrame:
    """What each phone loan has paid back of the instalments due so far.

    A negative balance is money that could not be collected.  It is taken once per
    driver, from the newest loan first.  Instalments fall due daily, so the missing ones are days.
    """
    balance = latest_per_key(payments.where("driver_id <> 0 AND balance IS NOT NULL").select("driver_id", "modify_time", "balance"),
                             ["driver_id"], [F.col("modify_time"), -F.col("balance")])
    loans = entries(files, "loans", "loan_id").where(F.col("repayment_type") == PHONE_LOAN)
    loans = loans.withColumn("due", F.coalesce(F.col("amount") * F.col("repaid_numbers"), F.lit(0)).cast("decimal(20,2)"))
    newer = Window.partitionBy("driver_id").orderBy(F.desc("start_date"), F.desc("loan_id")).rowsBetween(Window.unboundedPreceding, -1)
    owed = F.greatest(-F.coalesce("balance", F.lit(0)) - F.coalesce(F.sum("due").over(newer), F.lit(0)), F.lit(0))
    missing = F.least("due", owed).cast("decimal(20,2)")
    per_instalment = lambda c: F.try_divide(c, F.col("amount"))
    return (loans.join(balance.select("driver_id", "balance"), "driver_id", "left").withColumn("missing", missing)
            .select("driver_id", "loan_id", "start_date", "amount", "numbers", "balance", "due", (F.col("due") - F.col("missing")).alias("repaid"),
                    F.floor(per_instalment(F.col("due") - F.col("missing"))).cast("int").alias("instalments_covered"),
                    F.ceil(per_instalment(F.col("missing"))).cast("int").alias("overdue_days")))


def repayment_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phone loans of drivers: repaid net of a negative balance, instalments covered, days overdue."""
    t = Tables(spark, data_dir)
    return repayments(t.driver_files, t.trip_payments)


def payout_days(files: DataFrame) -> DataFrame:
    """Each day that a paid payout covers, with the driver's rewards and adjustments of that day.

    A day named twice, in one payout or in several, counts once; days without records have zero amounts.
    """
    paid = entries(files, "payouts", "payout_id").where(F.col("status") == PAID)
    day = lambda c: F.trim(c).try_cast("date").alias("day")
    days = (paid.select("driver_id", "payout_id", F.explode(split_list("record_days")).alias("d")).select("driver_id", "payout_id", day("d")).where("day IS NOT NULL")
            .groupBy("driver_id", "day").agg(F.count_distinct("payout_id").alias("payouts")))
    rewards = files.select("driver_id", F.inline("day_records")).distinct().groupBy("driver_id", day("dt")).agg(money_sum("amount_reward").alias("reward"))
    reason = F.col("amount_reason")
    changes = entries(files, "adjustments", "adjustment_id").groupBy("driver_id", epoch_day("created_at").alias("day")).agg(
        money_sum(F.when(reason.isin(*SUBSIDY_REASONS), F.col("amount"))).alias("adjustment"),
        money_sum(F.when(reason == PHONE_REASON, F.col("amount"))).alias("phone_repayment"))
    joined = days.join(rewards, ["driver_id", "day"], "left").join(changes, ["driver_id", "day"], "left")
    return joined.select("driver_id", "day", "payouts", *(F.coalesce(c, F.lit(0).cast("decimal(20,2)")).alias(c) for c in ("reward", "adjustment", "phone_repayment")))


def settle_payouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days covered by driver payouts, with the rewards and adjustments of each."""
    return payout_days(Tables(spark, data_dir).driver_files)


def most_called(files: DataFrame, as_of: dt.date, days: int = 15, k: int = 10) -> DataFrame:
    """The ``k`` numbers that each driver called most in the ``days`` days up to ``as_of``.

    Uploads overlap, so a call is known by its number and time.  Numbers are compared in
    national form; unreadable lists are left out.
    """
    calls = F.from_json("contacts", "array<struct<name:string,phone:string,call_time:bigint,duration:bigint>>")
    rows = entries(files, "call_uploads", "record_id").select("driver_id", F.inline(calls)).withColumn("phone", normalize_phone("phone"))
    day = epoch_day("call_time")
    rows = rows.where(F.col("phone").isNotNull() & day.between(F.lit(as_of - dt.timedelta(days=days - 1)), F.lit(as_of)))
    once = rows.groupBy("driver_id", "phone", "call_time").agg(F.max("name").alias("name"), F.max("duration").alias("duration"))
    counts = once.groupBy("driver_id", "phone").agg(F.max("name").alias("name"), F.count("*").alias("calls"), F.count_if(F.col("duration") > 0).alias("answered"),
                                                    F.coalesce(F.sum("duration"), F.lit(0)).alias("talk_secs"))
    order = Window.partitionBy("driver_id").orderBy(F.desc("calls"), F.desc("talk_secs"), "phone")
    return counts.withColumn("rank_no", F.row_number().over(order)).where(F.col("rank_no") <= k)


def top_contacts(spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2026, 3, 31)) -> DataFrame:
    """The ten numbers that each driver called most over 15 days."""
    return most_called(Tables(spark, data_dir).driver_files, as_of)


def trip_orders(files: DataFrame) -> DataFrame:
    """One row per order of a shared trip; a trip with two orders or more is pooled."""
    trips = entries(files, "shared_trips", "trip_id").withColumn("order_ids", F.array_distinct(F.array_compact("order_ids")))
    return trips.select("trip_id", "driver_id", "city_id", "pax_num", "status", "create_time", F.size("order_ids").alias("trip_orders"),
                        (F.size("order_ids") > 1).alias("is_pooled"), F.explode("order_ids").alias("order_id"))


def pooled_trip_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders of shared trips, with the trip that carried them."""
    return trip_orders(Tables(spark, data_dir).driver_files)


def city_pooling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city: orders offered for sharing, orders that shared a trip, and those of finished trips."""
    pooled: Column = F.col("is_pooled")
    return pooled_trip_orders(spark, data_dir).groupBy("city_id").agg(
        F.count("*").alias("orders"), F.count_if(pooled).alias("pooled_orders"),
        F.count_if(pooled & (F.col("status") == TRIP_FINISHED)).alias("finished_pooled_orders"))
