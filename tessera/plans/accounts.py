"""Wallet users and trade: balances, card issuers, phone numbers, order risk tags and goods per trading party."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.codes import decrypt_prefix
from tessera.functions.text import normalize_phone
from tessera.operators import behaviour
from tessera.operators.relational import grouping_sets_metrics, latest_per_key
from tessera.sources.tables import Tables

SUBSCRIPTION, REDEMPTION = 1001, 1002
#: Two risk tags that mark an order as fraud when they come together.
FRAUD_PAIR = ("T102", "T412")


def current_users(users: DataFrame) -> DataFrame:
    """The newest version of every wallet user."""
    return latest_per_key(users, ["user_id"], [F.col("update_time")])


def balances(users: DataFrame) -> DataFrame:
    """Users, entries and minor units per role and account type, and per role and kind of savings order.

    Rows with role ``all`` add up the roles.
    """
    item = lambda kind, name, key, amount: F.struct(F.lit(kind).alias("kind"), name.alias("item"), key.alias("entry"), amount.alias("amount"))
    order = lambda s: F.when(s["order_type"] == SUBSCRIPTION, "SUBSCRIPTION").when(s["order_type"] == REDEMPTION, "REDEMPTION")
    accounts = F.transform("accounts", lambda a: item("balance", a["account_type"], a["account_id"], a["balance"]))
    savings = F.transform("savings", lambda s: item("savings", order(s), s["record_id"], s["amount"]))
    both = F.array_distinct(F.concat(F.coalesce(accounts, F.array()), F.coalesce(savings, F.array())))
    rows = current_users(users).select("user_id", "role", F.inline(both)).where("item IS NOT NULL")
    metrics = [F.count_distinct("user_id").alias("users"), F.count("*").alias("entries"), F.coalesce(F.sum("amount"), F.lit(0)).alias("amount")]
    return grouping_sets_metrics(rows, [["kind", "item", "role"], ["kind", "item"]], metrics, all_value="all", label_cols=["role"])


def balance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wallet balances by role and account type, with savings subscriptions and redemptions."""
    return balances(Tables(spark, data_dir).wallet_users)


def card_prefixes(users: DataFrame, key: bytes) -> DataFrame:
    """Card payments per issuer, which the first six digits of a card name; unreadable numbers are one group."""
    cards = current_users(users).select("user_id", F.inline("card_payments")).dropDuplicates(["user_id", "transaction_id"])
    issuer = decrypt_prefix("bank_card_no", key)
    success = F.col("transaction_status") == "SUCCESS"
    return cards.groupBy(F.when(issuer.rlike("^[0-9]{6}$"), issuer).alias("issuer_prefix")).agg(
        F.count_distinct("user_id").alias("users"), F.count("*").alias("payments"), F.count_if(success).alias("successful"),
        F.coalesce(F.sum(F.when(success, F.col("amount"))), F.lit(0)).alias("amount"))


def phone_normalisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phone number of every wallet user in national form and with the country prefix; null where it has the wrong length."""
    national = normalize_phone("mobile")
    users = current_users(Tables(spark, data_dir).wallet_users).select("user_id", "mobile", F.when(F.length(national) == 11, national).alias("national"))
    return users.withColumn("international", F.concat(F.lit("234"), F.substring("national", 2, 10)))


def order_tags(log: DataFrame) -> DataFrame:
    """All tags that any log row gives an order; orders without tags have an empty list."""
    return log.where("order_id IS NOT NULL").select("order_id", F.explode_outer("tag_ids").alias("tag")).groupBy("order_id").agg(F.sort_array(F.collect_set("tag")).alias("tags"))


def fraud_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders of the risk log; three tags or more, or one pair of tags, mean fraud."""
    return behaviour.fraud_tags(order_tags(Tables(spark, data_dir).order_risk_tags), "order_id", "tags", FRAUD_PAIR)[0]


def orders_per_risk_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and fraudulent orders per risk tag."""
    return behaviour.fraud_tags(order_tags(Tables(spark, data_dir).order_risk_tags), "order_id", "tags", FRAUD_PAIR)[1]


def goods_by_party(orders: DataFrame, lines: DataFrame, as_of: dt.date) -> DataFrame:
    """Quantity of goods per retailer (the buyer) and per supplier, by how far they have come by ``as_of``.

    Goods are paid once their order is closed (F), shipped from their ship date on,
    received when a shipped line is closed (F), and refunded when it came back (R).
    Rows that are equal in every column are copies and count once.
    """
    # a checksum of the whole row tells copies apart, so that unused columns need not be moved
    used = ["l_orderkey", "l_suppkey", "l_quantity", "l_shipdate", "l_linestatus", "l_returnflag"]
    copies_once = lines.select(*used, F.xxhash64(*lines.columns).alias("row")).distinct()
    joined = copies_once.join(orders.select(F.col("o_orderkey").alias("l_orderkey"), "o_custkey", "o_orderstatus").distinct(), "l_orderkey")
    shipped = F.col("l_shipdate") <= F.lit(as_of)
    stages = {"paid": F.col("o_orderstatus") == "F", "shipped": shipped, "received": shipped & (F.col("l_linestatus") == "F"), "refunded": F.col("l_returnflag") == "R"}
    # counted per pair of parties first, so that each line is shuffled once
    quantity = F.col("l_quantity").cast("decimal(20,2)")
    pairs = joined.groupBy("o_custkey", "l_suppkey").agg(F.sum(quantity).alias("ordered"), *(F.sum(F.when(c, quantity).otherwise(0)).alias(n) for n, c in stages.items()))
    parties = F.array(F.struct(F.lit("retailer").alias("party_role"), F.col("o_custkey").alias("party_id")), F.struct(F.lit("supplier").alias("party_role"), F.col("l_suppkey").alias("party_id")))
    names = ["ordered", *stages]
    return pairs.select(F.inline(parties), *names).groupBy("party_role", "party_id").agg(*(F.sum(n).alias(n) for n in names))


def trade_order_summary(spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2001, 6, 30)) -> DataFrame:
    """Ordered, paid, shipped, received and refunded goods per retailer and supplier."""
    t = Tables(spark, data_dir)
    return goods_by_party(t.orders, t.lineitem, as_of)
