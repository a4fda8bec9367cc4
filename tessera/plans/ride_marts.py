"""Passenger and driver marts built on the cleaned order fact.

Every job here starts from ``order_facts`` (the current, test-free orders
with local day and outcome flags) and reduces to entity grain early, so
distinct counts and per-entity orderings never hold a whole hot entity in
one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.numeric import money_sum, ratio
from tessera.functions.text import normalize_reason
from tessera.functions.time import epoch_day, iso_week_label, week_start
from tessera.operators.relational import ALL, earliest_per_key, grouping_sets_metrics
from tessera.operators.sequence import activity_streaks, neighbours
from tessera.plans.rides import order_facts
from tessera.sources.sinks import export_csv
from tessera.sources.tables import Tables

MONTH_START = dt.date(2026, 3, 1)
MONTH_END = dt.date(2026, 3, 31)
MONTH_START_S = 1772323200  # 2026-03-01 00:00 UTC
MONTH_END_S = 1775001600    # 2026-04-01 00:00 UTC


def _lit_date(d: dt.date):
    return F.lit(d).cast("date")


# ---------------------------------------------------------------- passengers

def passenger_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime profile per passenger: first/last order, outcome counts, value, favourite city."""
    f = order_facts(Tables(spark, data_dir))
    per_user = f.groupBy("user_id").agg(
        F.min("local_day").alias("first_order_day"),
        F.max("local_day").alias("last_order_day"),
        F.count(F.lit(1)).alias("orders"),
        F.count_if("is_finished").alias("finished_orders"),
        F.count_if("is_cancelled").alias("cancelled_orders"),
        F.count_if(F.col("cancel_by") == "passenger").alias("passenger_cancels"),
        money_sum(F.when(F.col("is_finished"), F.col("price"))).alias("gmv"),
        F.min(F.when(F.col("is_finished"), F.col("local_day"))).alias("first_finished_day"),
        F.count_distinct("city_id").alias("cities"),
    )
    per_city = f.groupBy("user_id", "city_id").agg(F.count(F.lit(1)).alias("n"))
    fav = earliest_per_key(per_city, ["user_id"], [-F.col("n"), F.col("city_id")]) \
        .select(F.col("user_id").alias("_fav_user"), F.col("city_id").alias("favourite_city"))
    joined = per_user.join(fav, per_user["user_id"].eqNullSafe(fav["_fav_user"]), "left")
    return joined.select(
        "user_id", "first_order_day", "last_order_day", "orders", "finished_orders", "cancelled_orders",
        "passenger_cancels", "gmv", "first_finished_day", "cities", "favourite_city")


def lapse_segments(spark: SparkSession, data_dir: str, as_of: dt.date = MONTH_END) -> DataFrame:
    """Passengers segmented by lapse: never finished, idle 14 days, idle 7 days, active."""
    f = order_facts(Tables(spark, data_dir))
    a = _lit_date(as_of)
    last = f.groupBy("user_id").agg(F.max(F.when(F.col("is_finished"), F.col("local_day"))).alias("last_finished_day"))
    seg = (F.when(F.col("last_finished_day").isNull(), "never_finished")
           .when(F.col("last_finished_day") <= F.date_sub(a, 14), "idle_14d")
           .when(F.col("last_finished_day") <= F.date_sub(a, 7), "idle_7d")
           .otherwise("active"))
    return last.select("user_id", "last_finished_day",
                       F.datediff(a, F.col("last_finished_day")).alias("days_idle"), seg.alias("segment"))


def risk_audience(spark: SparkSession, data_dir: str, whitelist: tuple[int, ...] = (1000000001,)) -> DataFrame:
    """Passengers with finished but unpaid orders, less a whitelist, for collection."""
    f = order_facts(Tables(spark, data_dir)).where(F.col("status") == 4)
    if whitelist:
        f = f.where(~F.col("user_id").isin(*whitelist) | F.col("user_id").isNull())
    return f.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("unpaid_orders"),
        money_sum("price").alias("unpaid_value"),
        F.max("local_day").alias("last_unpaid_day"),
    )


def bad_debt_ranking(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    """Top ``n`` passengers and top ``n`` drivers by value of finished but unpaid orders.

    Each party's ranking is a global top-n (per-partition top-n, then a merge
    of at most n rows per partition), so no task holds all parties.
    """
    f = order_facts(Tables(spark, data_dir)).where(F.col("status") == 4)
    parts = []
    for party, col, cond in (("user", "user_id", None), ("driver", "driver_id", F.col("driver_id") != 0)):
        src = f if cond is None else f.where(cond)
        agg = src.groupBy(F.col(col).alias("party_id")).agg(
            F.count(F.lit(1)).alias("unpaid_orders"), money_sum("price").alias("unpaid_value"))
        order = [F.col("unpaid_value").desc(), F.col("unpaid_orders").desc(), F.col("party_id").asc_nulls_last()]
        top = agg.orderBy(*order).limit(n)
        w = Window.partitionBy(F.lit(party)).orderBy(*order)
        parts.append(top.select(F.lit(party).alias("party"), "party_id", "unpaid_orders", "unpaid_value",
                                F.row_number().over(w).alias("rank_no")))
    return parts[0].unionByName(parts[1])


def export_bad_debt_ranking(spark: SparkSession, data_dir: str, path: str) -> None:
    """Write the unpaid-value ranking as a CSV detail extract."""
    export_csv(bad_debt_ranking(spark, data_dir).orderBy("party", "rank_no"), path)


def passenger_order_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order, the time since the passenger's previous order and until the next."""
    f = order_facts(Tables(spark, data_dir), extra=["create_time"]) \
        .where(F.col("user_id").isNotNull() & (F.col("user_id") != 0)) \
        .select("order_id", "user_id", "create_time")
    # Orders without a create time cannot be placed in sequence: no neighbours, and never a neighbour.
    nb = neighbours(f, "user_id", ["create_time", "order_id"], ["create_time", "order_id"],
                    bucket=F.floor(F.col("create_time") / 3600), sequenced=F.col("create_time").isNotNull())
    return nb.select(
        "order_id", "user_id",
        F.col("prev_order_id"), (F.col("create_time") - F.col("prev_create_time")).alias("secs_since_prev"),
        F.col("next_order_id"), (F.col("next_create_time") - F.col("create_time")).alias("secs_to_next"),
    )


def city_top_cancel_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent normalised cancellation reason per city."""
    f = order_facts(Tables(spark, data_dir), extra=["cancel_reason"]).where(F.col("is_cancelled"))
    r = f.select("city_id", normalize_reason("cancel_reason").alias("reason")).where(F.col("reason").isNotNull())
    counts = r.groupBy("city_id", "reason").agg(F.count(F.lit(1)).alias("n"))
    top = counts.groupBy("city_id").agg(
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("reason"))).alias("_top"),
        F.sum("n").alias("cancelled_with_reason"),
    )
    return top.select("city_id", F.col("_top.reason").alias("top_reason"),
                      (-F.col("_top.neg")).alias("reason_orders"), "cancelled_with_reason")


# ---------------------------------------------------------------- cohorts

def cohort_retention_daily(spark: SparkSession, data_dir: str, max_offset: int = 30) -> DataFrame:
    """New-passenger daily cohorts and their finished-trip retention over 30 days."""
    f = order_facts(Tables(spark, data_dir)).where(F.col("is_finished") & F.col("user_id").isNotNull())
    user_day = f.groupBy("user_id", "local_day").agg(F.count(F.lit(1)).alias("n"), F.sum("price").alias("v"))
    w = Window.partitionBy("user_id")
    ud = user_day.withColumn("cohort_day", F.min("local_day").over(w)) \
        .withColumn("day_offset", F.datediff("local_day", "cohort_day"))
    sizes = ud.where(F.col("day_offset") == 0).groupBy("cohort_day").agg(F.count(F.lit(1)).alias("cohort_users"))
    cells = ud.where(F.col("day_offset").between(0, max_offset)).groupBy("cohort_day", "day_offset").agg(
        F.count(F.lit(1)).alias("retained_users"), F.sum("n").alias("orders"), money_sum("v").alias("gmv"))
    return cells.join(sizes, "cohort_day").select(
        "cohort_day", "day_offset", "cohort_users", "retained_users", "orders", "gmv",
        ratio("retained_users", "cohort_users", 4).alias("retention_rate"))


def cohort_retention_weekly(spark: SparkSession, data_dir: str, max_offset: int = 12) -> DataFrame:
    """New-passenger ISO-week cohorts and their weekly retention over 90 days."""
    f = order_facts(Tables(spark, data_dir)).where(F.col("is_finished") & F.col("user_id").isNotNull())
    user_week = f.groupBy("user_id", week_start("local_day").alias("wk")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("price").alias("v"))
    w = Window.partitionBy("user_id")
    uw = user_week.withColumn("cohort_week", F.min("wk").over(w)) \
        .withColumn("week_offset", (F.datediff("wk", "cohort_week") / 7).cast("int"))
    sizes = uw.where(F.col("week_offset") == 0).groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_users"))
    cells = uw.where(F.col("week_offset").between(0, max_offset)).groupBy("cohort_week", "week_offset").agg(
        F.count(F.lit(1)).alias("retained_users"), F.sum("n").alias("orders"), money_sum("v").alias("gmv"))
    return cells.join(sizes, "cohort_week").select(
        "cohort_week", iso_week_label("cohort_week").alias("iso_week"), "week_offset", "cohort_users",
        "retained_users", "orders", "gmv")


def cohort_active_retention_daily(spark: SparkSession, data_dir: str, max_offset: int = 30) -> DataFrame:
    """Of the passengers active on a day, how many are active again on each of the next 30 days.

    Orders are first counted per passenger and day; each day then looks ahead in its
    passenger's own days, so only returns that exist become rows.
    """
    f = order_facts(Tables(spark, data_dir)).where(F.col("user_id").isNotNull())
    ud = f.groupBy("user_id", F.unix_date("local_day").alias("period")).agg(F.count(F.lit(1)).alias("n"))
    hits = returns(ud, "user_id", "period", ["n"], 1, max_offset)
    cells = hits.groupBy("period", "offset").agg(F.count(F.lit(1)).alias("retained_users"), F.sum("n").alias("orders"))
    sizes = ud.groupBy("period").agg(F.count(F.lit(1)).alias("base_users"))
    return cells.join(sizes, "period").select(
        F.date_from_unix_date("period").alias("base_day"), F.col("offset").alias("day_offset"), "base_users", "retained_users", "orders")


def returns(active: DataFrame, who: str, period: str, values: Sequence[str], first: int, last: int) -> DataFrame:
    """For each active period of someone, their active periods ``first`` to ``last`` later, with ``offset`` and ``values``.

    ``active`` has one row per ``who`` and ``period``, a whole number; all other columns stay those of the earlier period.
    """
    ahead = Window.partitionBy(who).orderBy(period).rangeBetween(first, last)
    later = F.collect_list(F.struct(F.col(period).alias("_period"), *values)).over(ahead)
    rows = active.withColumn("_later", later).drop(*values).withColumn("_later", F.explode("_later"))
    return rows.select(*(c for c in active.columns if c not in values), (F.col("_later._period") - F.col(period)).cast("int").alias("offset"), *(F.col(f"_later.{v}") for v in values))


def cohort_retention_monthly(spark: SparkSession, data_dir: str, max_offset: int = 6) -> DataFrame:
    """Monthly cohorts of new and of active customers: who trades again in the following months, how often and for how much.

    A finished order (status F) counts as a trip.  ``new`` customers belong to the month of their first one,
    ``active`` ones to every month with one.
    """
    o = Tables(spark, data_dir).orders.where("o_orderstatus = 'F' AND o_custkey IS NOT NULL AND o_orderdate IS NOT NULL")
    month = (F.year("o_orderdate") * 12 + F.month("o_orderdate") - 1).alias("month")
    um = o.groupBy(F.col("o_custkey").alias("user_id"), month).agg(F.count(F.lit(1)).alias("trips"), F.coalesce(F.sum(F.col("o_totalprice").cast("double")), F.lit(0.0)).alias("gmv"))
    um = um.withColumn("is_new", F.col("month") == F.min("month").over(Window.partitionBy("user_id")))
    hits = returns(um, "user_id", "month", ["trips", "gmv"], 0, max_offset)
    # both kinds from one pass: new customers' months are a part of the active ones'
    cells = hits.groupBy("month", "offset", "is_new").agg(F.count(F.lit(1)).alias("users"), F.sum("trips").alias("trips"), F.sum("gmv").alias("gmv"))
    by_basis = cells.withColumn("basis", F.explode(F.when(F.col("is_new"), F.array(F.lit("new"), F.lit("active"))).otherwise(F.array(F.lit("active")))))
    out = by_basis.groupBy("basis", "month", "offset").agg(F.sum("users").alias("retained_users"), F.sum("trips").alias("trips"), F.sum("gmv").alias("gmv"))
    size = F.max(F.when(F.col("offset") == 0, F.col("retained_users"))).over(Window.partitionBy("basis", "month"))
    return out.select("basis", F.make_date(F.floor(F.col("month") / 12).cast("int"), (F.col("month") % 12 + 1).cast("int"), F.lit(1)).alias("cohort_month"),
                      F.col("offset").alias("month_offset"), size.alias("cohort_users"), "retained_users", "trips", "gmv")


# ---------------------------------------------------------------- drivers

def _finished_driver_orders(t: Tables, extra=()) -> DataFrame:
    return order_facts(t, extra=list(extra)).where(F.col("is_finished") & (F.col("driver_id") != 0))


def driver_activity_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per driver: days with finished trips and the longest run of consecutive such days."""
    f = _finished_driver_orders(Tables(spark, data_dir))
    return activity_streaks(f.select("driver_id", "local_day"), "driver_id", "local_day")


def driver_daily_rank(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Daily top-10 drivers per city by finished orders, then value (competition rank)."""
    f = _finished_driver_orders(Tables(spark, data_dir))
    per = f.groupBy("local_day", "city_id", "driver_id").agg(
        F.count(F.lit(1)).alias("finished_orders"), money_sum("price").alias("gmv"))
    w = Window.partitionBy("local_day", "city_id").orderBy(F.col("finished_orders").desc(), F.col("gmv").desc())
    return per.withColumn("rank_no", F.rank().over(w)).where(F.col("rank_no") <= k)


def first_orders(t: Tables) -> DataFrame:
    """First finished order of every driver, by arrival time then order id."""
    f = _finished_driver_orders(t, extra=["arrive_time"]).select("driver_id", "arrive_time", "order_id", "city_id",
                                                                  "local_day")
    # Orders without an arrival time sort after every timed order.
    first = earliest_per_key(f, ["driver_id"], [F.col("arrive_time").isNull(), F.col("arrive_time"),
                                                F.col("order_id")])
    return first.select("driver_id", F.col("order_id").alias("first_order_id"),
                        F.col("arrive_time").alias("first_arrive_time"), F.col("city_id").alias("first_city_id"),
                        F.col("local_day").alias("first_local_day"))


def driver_first_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """First finished order of each driver (a table that only gains new drivers)."""
    return first_orders(Tables(spark, data_dir))


def driver_profile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Driver profile: sign-up, first and latest finished trip, lifetime trips and value."""
    t = Tables(spark, data_dir)
    f = order_facts(t, extra=["arrive_time"]).where(F.col("driver_id") != 0)
    fin = F.col("is_finished")
    per = f.groupBy("driver_id").agg(
        F.min(F.when(fin, F.struct(F.col("arrive_time").isNull().alias("_untimed"), "arrive_time", "order_id",
                                   "local_day"))).alias("_first"),
        F.max(F.when(fin, F.col("arrive_time"))).alias("last_trip_time"),
        F.count_if(fin).alias("finished_orders"),
        F.count_if("is_accepted").alias("accepted_orders"),
        money_sum(F.when(fin, F.col("price"))).alias("gmv"),
        F.min(F.when(fin, F.col("arrive_time"))).alias("first_trip_time"),
    )
    d = t.driver_profiles.select(F.col("id").alias("driver_id"), "city_id",
                                 epoch_day("register_time").alias("register_day"))
    out = d.join(per, "driver_id", "left")
    return out.select(
        "driver_id", "city_id", "register_day", "first_trip_time", "last_trip_time",
        F.col("_first.local_day").alias("first_trip_day"),
        F.coalesce("finished_orders", F.lit(0)).alias("finished_orders"),
        F.coalesce("accepted_orders", F.lit(0)).alias("accepted_orders"),
        F.coalesce("gmv", F.lit(0).cast("decimal(20,2)")).alias("gmv"),
        F.datediff(F.col("_first.local_day"), F.col("register_day")).alias("days_to_first_trip"),
    )


def driver_referral_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit inviting drivers with their recruits and the recruits' first finished trips."""
    t = Tables(spark, data_dir)
    recruits = t.driver_profiles.where((F.col("inviter_id") != 0) & (F.col("inviter_id") != F.col("id"))) \
        .select(F.col("id").alias("driver_id"), "inviter_id", "register_time")
    firsts = first_orders(t).select("driver_id", "first_order_id", "first_arrive_time")
    r = recruits.join(firsts, "driver_id", "left")
    return r.groupBy("inviter_id").agg(
        F.count(F.lit(1)).alias("recruits"),
        F.count_if((F.col("register_time") >= MONTH_START_S) & (F.col("register_time") < MONTH_END_S))
        .alias("recruits_in_month"),
        F.count_if(F.col("first_order_id").isNotNull()).alias("activated"),
        F.count_if(F.col("first_arrive_time") - F.col("register_time") <= 7 * 86400).alias("activated_within_7d"),
    )


def driver_signup_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unordered sign-up funnel of drivers registered in the month, by city."""
    t = Tables(spark, data_dir)
    f = order_facts(t).where(F.col("driver_id") != 0)
    flags = f.groupBy("driver_id").agg(F.max(F.col("is_accepted").cast("int")).alias("acc"),
                                       F.max(F.col("is_finished").cast("int")).alias("fin"))
    d = t.driver_profiles.where((F.col("register_time") >= MONTH_START_S) & (F.col("register_time") < MONTH_END_S)) \
        .select(F.col("id").alias("driver_id"), "city_id", "login_time", "is_bind")
    j = d.join(flags, "driver_id", "left")
    return j.groupBy("city_id").agg(
        F.count(F.lit(1)).alias("registered"),
        F.count_if(F.col("login_time") > 0).alias("logged_in"),
        F.count_if(F.col("is_bind") == 1).alias("bound"),
        F.count_if(F.col("acc") == 1).alias("accepted"),
        F.count_if(F.col("fin") == 1).alias("finished"),
    )


def driver_capacity_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily accepting and finishing drivers by city and driver service type, with all totals."""
    t = Tables(spark, data_dir)
    f = order_facts(t).where(F.col("is_accepted") & (F.col("driver_id") != 0))
    per = f.groupBy("local_day", "city_id", "driver_id").agg(
        F.count(F.lit(1)).alias("n"), F.max(F.col("is_finished").cast("int")).alias("fin"))
    prof = t.driver_profiles.select(F.col("id").alias("driver_id"), F.col("serv_type").cast("int").alias("serv_type"))
    j = per.join(prof, "driver_id", "left").withColumn("serv_type", F.coalesce("serv_type", F.lit(-1)))
    metrics = [
        F.count_distinct("driver_id").alias("accepting_drivers"),
        F.count_distinct(F.when(F.col("fin") == 1, F.col("driver_id"))).alias("finishing_drivers"),
        F.sum("n").alias("accepted_orders"),
    ]
    sets = [["local_day", "city_id", "serv_type"], ["local_day", "city_id"], ["local_day", "serv_type"], ["local_day"]]
    cube = grouping_sets_metrics(j, sets, metrics, ALL, label_cols=["city_id", "serv_type"])
    return cube.select("local_day", "city_id", "serv_type", "accepting_drivers", "finishing_drivers",
                       "accepted_orders")


def driver_online_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Online, idle and busy seconds per driver and day from the online-range reports."""
    return online_time(Tables(spark, data_dir).online_ranges)


def online_time(ranges: DataFrame) -> DataFrame:
    r = ranges.dropDuplicates(["driver_id", "dt"])
    on = F.coalesce(F.col("driver_onlinerange"), F.lit(0)).cast("bigint")
    free = F.coalesce(F.col("driver_freerange"), F.lit(0)).cast("bigint")
    return r.select("driver_id", F.to_date("dt").alias("day"), on.alias("online_secs"), free.alias("free_secs"),
                    F.greatest(on - free, F.lit(0).cast("bigint")).alias("busy_secs"))


def driver_trip_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many drivers finished exactly n orders on a day, with their mean online hours."""
    t = Tables(spark, data_dir)
    f = _finished_driver_orders(t)
    per = f.groupBy("driver_id", "local_day").agg(F.count(F.lit(1)).alias("finished_orders"))
    on = online_time(t.online_ranges).select("driver_id", F.col("day").alias("local_day"), "online_secs")
    j = per.join(on, ["driver_id", "local_day"], "left")
    return j.groupBy("local_day", "finished_orders").agg(
        F.count(F.lit(1)).alias("drivers"),
        F.avg(F.coalesce(F.col("online_secs"), F.lit(0)) / 3600.0).alias("avg_online_hours"))


def team_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per driver team: finished orders, active drivers and drivers with five or more trips."""
    t = Tables(spark, data_dir)
    f = _finished_driver_orders(t)
    per = f.groupBy("driver_id").agg(F.count(F.lit(1)).alias("n"), F.sum("price").alias("v"))
    d = t.driver_profiles.where(F.col("team_id").isNotNull()).select(F.col("id").alias("driver_id"), "team_id")
    j = d.join(per, "driver_id", "left")
    return j.groupBy("team_id").agg(
        F.count(F.lit(1)).alias("team_drivers"),
        F.count_if(F.col("n") >= 1).alias("active_drivers"),
        F.count_if(F.col("n") >= 5).alias("drivers_5plus"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("finished_orders"),
        money_sum("v").alias("gmv"),
    )


def supply_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily driver supply by city: online drivers and hours, billed share, trips per driver."""
    t = Tables(spark, data_dir)
    on = online_time(t.online_ranges)
    prof = t.driver_profiles.where(F.col("city_id") != 999001).select(F.col("id").alias("driver_id"), "city_id")
    o = on.join(prof, "driver_id", "inner")
    trips = _finished_driver_orders(t).groupBy("driver_id", F.col("local_day").alias("day")) \
        .agg(F.count(F.lit(1)).alias("trips"))
    j = o.join(trips, ["driver_id", "day"], "left")
    agg = j.groupBy("day", "city_id").agg(
        F.count_if(F.col("online_secs") > 0).alias("online_drivers"),
        (F.sum("online_secs") / 3600.0).alias("online_hours"),
        (F.sum("busy_secs") / 3600.0).alias("busy_hours"),
        F.coalesce(F.sum(F.when(F.col("online_secs") > 0, F.col("trips"))), F.lit(0)).alias("trips"),
    ).where(F.col("online_drivers") > 0)
    return agg.select(
        "day", "city_id", "online_drivers", "online_hours", "busy_hours",
        F.coalesce(F.try_divide("busy_hours", "online_hours"), F.lit(0.0)).alias("billed_share"),
        "trips", (F.col("trips") / F.col("online_drivers")).alias("trips_per_driver"))
