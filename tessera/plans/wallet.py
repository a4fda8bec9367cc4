"""Wallet ledger: transaction state, daily summaries, party legs, commissions, first
transactions, repurchase, period metrics, pivots and the staff hierarchy roll-up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.text import clean_code
from tessera.functions.time import epoch_day, utc_day
from tessera.operators.behaviour import unify_ledger as unified_ledger
from tessera.operators.cdc import first_seen
from tessera.operators.hierarchy import ancestor_walks, flatten_levels
from tessera.operators.joins import join_valid, valid_ranges
from tessera.operators.relational import assert_unique, latest_per_key
from tessera.sources.sinks import append_new_rows
from tessera.sources.tables import Tables

STATE_COLUMNS = ["order_no", "currency", "originator_id", "originator_type", "affiliate_id", "affiliate_type",
                 "service", "order_status", "amount", "fee_amount", "create_time", "update_time"]

# Provider fee rate per bill-payment service; other services earn no commission.
COMMISSION_RATES = {"AIRTIME": "0.025", "BETTING": "0.015", "TV": "0.010", "ELECTRICITY": "0.008"}

# Services reported as their own columns in the per-user pivot.
PIVOT_SERVICES = ["AIRTIME", "BETTING", "TV", "ELECTRICITY", "TRANSFER", "CASH IN", "CASH OUT", "POS"]


def transaction_state(ledger: DataFrame) -> DataFrame:
    """Latest version of each wallet transaction (greatest update_time), with cleaned codes."""
    latest = latest_per_key(ledger, ["order_no"], [F.col("update_time")])
    return latest.select(
        "order_no", F.upper(F.regexp_replace("currency", r"^\s+|\s+$", "")).alias("currency"),
        "originator_id", "originator_type", "affiliate_id", "affiliate_type",
        clean_code("sub_service_type").alias("service"), "order_status", "amount", "fee_amount",
        "create_time", "update_time")


def _state(spark: SparkSession, data_dir: str) -> DataFrame:
    return transaction_state(Tables(spark, data_dir).wallet_ledger)


def _user_success(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _state(spark, data_dir)
    return s.where((F.col("order_status") == "SUCCESS") & (F.col("originator_type") == "USER"))


def wallet_transaction_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest state of each wallet transaction."""
    return _state(spark, data_dir)


def wallet_transaction_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each wallet transaction with the role that its originator had on the day, and since when."""
    users = Tables(spark, data_dir).wallet_users
    versions = users.select(F.col("user_id").cast("string").alias("originator_id"), F.col("role").alias("originator_role"), F.col("update_time").alias("role_since")).distinct()
    ranges = valid_ranges(versions, ["originator_id"], "role_since", utc_day("role_since"))
    state = _state(spark, data_dir).select("order_no", "originator_id", "order_status", "amount", "create_time")
    return join_valid(state, ranges, ["originator_id"], utc_day("create_time"))


def publish_transaction_state(spark: SparkSession, data_dir: str, path: str) -> None:
    """Write the state table after checking that order_no is unique."""
    s = _state(spark, data_dir)
    assert_unique(s, ["order_no"], "wallet transaction state")
    s.write.mode("overwrite").parquet(path)


def summary(state: DataFrame) -> DataFrame:
    return state.groupBy(utc_day("create_time").alias("day"), "service", "originator_type", "order_status").agg(
        F.count(F.lit(1)).alias("txns"),
        F.count_distinct("originator_id").alias("originators"),
        F.sum("amount").alias("amount"),
        F.coalesce(F.sum("fee_amount"), F.lit(0)).alias("fee"),
    )


def wallet_transaction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily counts, originators, amounts and fees by service, originator type and status."""
    return summary(_state(spark, data_dir))


def party_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per party of each successful transaction, with the signed money movement."""
    s = _state(spark, data_dir).where(F.col("order_status") == "SUCCESS")
    has_aff = F.col("affiliate_id").isNotNull() & (F.trim("affiliate_id") != "")
    legs = F.array(
        F.struct(F.lit("originator").alias("role"), F.col("originator_id").alias("party_id"),
                 F.col("originator_type").alias("party_type"), (-F.col("amount")).alias("signed_amount")),
        F.when(has_aff, F.struct(F.lit("affiliate").alias("role"), F.col("affiliate_id").alias("party_id"),
                                 F.col("affiliate_type").alias("party_type"), F.col("amount").alias("signed_amount"))),
    )
    return s.select("order_no", utc_day("create_time").alias("day"), "service",
                    F.explode(F.array_compact(legs)).alias("leg")).select(
        "order_no", "leg.role", "leg.party_id", "leg.party_type", "leg.signed_amount", "day", "service")


def commission_share(spark: SparkSession, data_dir: str, rates: dict[str, str] | None = None) -> DataFrame:
    """Provider commission per bill payment: amount x fee rate, half-up to cents; 0 if failed or unrated."""
    rates = rates or COMMISSION_RATES
    rate_map = F.create_map(*[x for k, v in rates.items() for x in (F.lit(k), F.lit(v).cast("decimal(6,4)"))])
    s = _state(spark, data_dir)
    rate = F.try_element_at(rate_map, F.col("service"))
    major = (F.col("amount").cast("decimal(30,0)") / 100).cast("decimal(20,2)")
    share = F.when((F.col("order_status") == "SUCCESS") & rate.isNotNull(),
                   F.round(major * rate, 2)).otherwise(F.lit(0)).cast("decimal(20,2)")
    return s.select("order_no", utc_day("create_time").alias("day"), "service", "order_status",
                    major.alias("amount_major"), rate.alias("rate"), share.alias("share"))


def cutoff_day_metrics(spark: SparkSession, data_dir: str, cutoff_hour: int = 19) -> DataFrame:
    """Successful transactions per service for a business day running 19:00 to 19:00 UTC."""
    led = Tables(spark, data_dir).wallet_ledger.where(F.col("order_status") == "SUCCESS")
    latest = latest_per_key(led.select("order_no", "update_time", "create_time", "sub_service_type", "amount"),
                            ["order_no"], [F.col("update_time")])
    shift = (24 - cutoff_hour) * 3600
    return latest.groupBy(epoch_day(F.unix_seconds("create_time") + shift).alias("business_day"),
                          clean_code("sub_service_type").alias("service")).agg(
        F.count(F.lit(1)).alias("txns"), F.sum("amount").alias("amount"))


def first_transactions(events: DataFrame, prev: DataFrame | None = None) -> DataFrame:
    """First successful transaction of users not yet in ``prev``."""
    e = events.select(F.col("originator_id").alias("user_id"), "create_time", "order_no", "service")
    new = first_seen(prev, e, ["user_id"], [F.col("create_time"), F.col("order_no")])
    return new.select("user_id", F.col("create_time").alias("first_time"), utc_day("create_time").alias("first_day"),
                      F.col("order_no").alias("first_order_no"), F.col("service").alias("first_service"))


def first_transaction_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """First successful wallet transaction of each user."""
    return first_transactions(_user_success(spark, data_dir))


def append_first_transactions(spark: SparkSession, data_dir: str, path: str, day: dt.date) -> int:
    """Add the users whose first transaction is on ``day`` to the stored table; returns rows added.

    Only users not yet stored are appended, so rerunning a day adds nothing
    and a stored row never changes.
    """
    ev = _user_success(spark, data_dir).where(utc_day("create_time") <= F.lit(day))
    firsts = first_transactions(ev)
    return append_new_rows(firsts.where(F.col("first_day") == F.lit(day)), path, ["user_id"])


def repurchase_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """New users per first-purchase day and how many buy again within 0, 1, 7, 15 and 30 days."""
    s = _user_success(spark, data_dir).where(F.col("originator_id").isNotNull())
    ud = s.groupBy("originator_id", utc_day("create_time").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("originator_id")
    ud = ud.withColumn("first_day", F.min("day").over(w)).withColumn("off", F.datediff("day", "first_day"))
    off = F.col("off")

    def flag(cond):
        return F.max(F.when(cond, 1).otherwise(0))

    per = ud.groupBy("originator_id", "first_day").agg(
        flag((off == 0) & (F.col("n") >= 2)).alias("d0"), flag(off == 1).alias("d1"),
        flag(off.between(1, 7)).alias("d7"), flag(off.between(1, 15)).alias("d15"),
        flag(off.between(1, 30)).alias("d30"))
    return per.groupBy("first_day").agg(
        F.count(F.lit(1)).alias("new_users"), F.sum("d0").cast("bigint").alias("buy_again_d0"),
        F.sum("d1").cast("bigint").alias("buy_d1"), F.sum("d7").cast("bigint").alias("buy_d1_7"),
        F.sum("d15").cast("bigint").alias("buy_d1_15"), F.sum("d30").cast("bigint").alias("buy_d1_30"))


def wallet_period_metrics(spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2026, 3, 31)) -> DataFrame:
    """Per user as of a day: amounts and counts for day, week to date, month to date, 7 and 30 days."""
    s = _user_success(spark, data_dir).select("originator_id", utc_day("create_time").alias("day"), "amount")
    a = F.lit(as_of)
    windows = {
        "day": as_of,
        "wtd": as_of - dt.timedelta(days=as_of.weekday()),
        "mtd": as_of.replace(day=1),
        "d7": as_of - dt.timedelta(days=6),
        "d30": as_of - dt.timedelta(days=29),
    }
    earliest = min(windows.values())
    s = s.where(F.col("day").between(F.lit(earliest), a))
    aggs = []
    for name, start in windows.items():
        inside = F.col("day").between(F.lit(start), a)
        aggs += [F.coalesce(F.sum(F.when(inside, F.col("amount"))), F.lit(0)).alias(f"amt_{name}"),
                 F.count_if(inside).alias(f"cnt_{name}")]
    return s.groupBy(F.col("originator_id").alias("user_id")).agg(*aggs)


def pivot_sums(df: DataFrame, keys, col: str, values, metric: str, name=lambda v: v) -> DataFrame:
    """One column per listed value of ``col`` with the sum of ``metric`` (0 when none), plus ``total``."""
    aggs = [F.coalesce(F.sum(F.when(F.col(col) == v, F.col(metric))), F.lit(0)).alias(name(v)) for v in values]
    return df.groupBy(*keys).agg(*aggs, F.sum(metric).alias("total"))


def ledger_service_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and day, successful amounts with one column per service."""
    s = _user_success(spark, data_dir).select(F.col("originator_id").alias("user_id"),
                                               utc_day("create_time").alias("day"), "service", "amount")
    return pivot_sums(s, ["user_id", "day"], "service", PIVOT_SERVICES, "amount",
                      name=lambda v: v.lower().replace(" ", "_"))


def ledger_metrics_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily wallet report in long form: one row per day, service and metric."""
    s = _state(spark, data_dir).withColumn("day", utc_day("create_time"))
    ok = F.col("order_status") == "SUCCESS"
    wide = s.groupBy("day", "service").agg(
        F.count(F.lit(1)).alias("txns"), F.count_if(ok).alias("success_txns"),
        F.sum("amount").alias("amount"), F.coalesce(F.sum(F.when(ok, F.col("amount"))), F.lit(0)).alias("success_amount"),
        F.coalesce(F.sum("fee_amount"), F.lit(0)).alias("fee"), F.count_distinct("originator_id").alias("originators"))
    metrics = ["txns", "success_txns", "amount", "success_amount", "fee", "originators"]
    wide = wide.select("day", "service", *[F.col(m).cast("bigint") for m in metrics])
    return wide.unpivot(["day", "service"], metrics, "metric", "value")


# ---------------------------------------------------------------- staff hierarchy

def flatten_staff(staff: DataFrame) -> DataFrame:
    """One ancestor column per job level for every staff member."""
    walks = ancestor_walks(staff.select("id", "leader_id", "job_id"))
    flat = flatten_levels(walks).withColumnRenamed("member", "id")
    return staff.join(flat, "id").select(
        F.col("id").alias("staff_id"), F.trim("staff_name").alias("staff_name"), "job_id", "city_id",
        *[f"level_{k}_id" for k in range(1, 7)], "depth")


def staff_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flattened sales staff tree, tolerating skipped levels, orphans and cycles."""
    return flatten_staff(Tables(spark, data_dir).staff_tree)


def hierarchy_rollup(spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2026, 3, 31)) -> DataFrame:
    """Agent transaction totals credited to every distinct staff member above them (agent included)."""
    t = Tables(spark, data_dir)
    s = transaction_state(t.wallet_ledger).where(
        (F.col("order_status") == "SUCCESS") & (F.col("originator_type") == "AGENT"))
    s = s.select(F.col("originator_id").try_cast("bigint").alias("agent_id"), utc_day("create_time").alias("day"),
                 "amount").where(F.col("day") <= F.lit(as_of))
    on_day = F.col("day") == F.lit(as_of)
    mtd = F.col("day") >= F.lit(as_of.replace(day=1))
    per_agent = s.groupBy("agent_id").agg(
        F.count_if(on_day).alias("day_txns"), F.coalesce(F.sum(F.when(on_day, F.col("amount"))), F.lit(0)).alias("day_amount"),
        F.count_if(mtd).alias("mtd_txns"), F.coalesce(F.sum(F.when(mtd, F.col("amount"))), F.lit(0)).alias("mtd_amount"),
        F.count(F.lit(1)).alias("life_txns"), F.sum("amount").alias("life_amount"))
    flat = flatten_staff(t.staff_tree)
    ids = F.array_distinct(F.array_compact(F.array(*[F.col(f"level_{k}_id") for k in range(1, 7)])))
    credit = flat.select(F.col("staff_id").alias("agent_id"), F.explode(ids).alias("staff_id"))
    rolled = per_agent.join(credit, "agent_id").groupBy("staff_id").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in
          ("day_txns", "day_amount", "mtd_txns", "mtd_amount", "life_txns", "life_amount")])
    jobs = t.staff_tree.select(F.col("id").alias("staff_id"), "job_id")
    return rolled.join(jobs, "staff_id", "left").select(
        "staff_id", "job_id", "day_txns", "day_amount", "mtd_txns", "mtd_amount", "life_txns", "life_amount")



# Money direction of each wallet service for the originator: cash-in credits the
# originator, every other service debits it.
SERVICE_DIRECTIONS = {"CASH IN": "in", "CASH OUT": "out", "TRANSFER": "out", "AIRTIME": "out", "BETTING": "out",
                      "TV": "out", "ELECTRICITY": "out", "POS": "out"}


def unify_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every wallet transaction in one originator/counterparty schema with its money direction."""
    return unified_ledger(_state(spark, data_dir), SERVICE_DIRECTIONS)
