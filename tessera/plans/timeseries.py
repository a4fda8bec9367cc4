"""Ten-minute dashboard, alerting and daily comparisons on the order stream.

The dashboard grid (every bucket x city x product) is generated from the
city dimension and the reporting window, so a bucket with no orders still
reports zeros; alerts compare buckets or days with shifted copies of the
same series through equi-joins on the shifted key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.numeric import change_ratio, ratio
from tessera.functions.time import bucket_seconds, epoch_day
from tessera.operators.relational import ALL, grouping_sets_metrics
from tessera.plans.rides import TEST_CITY, kpi_cube, order_facts
from tessera.sources.sinks import no_nulls_for_serving, replace_day, upsert_by_key, write_single_csv
from tessera.streaming.versioned import committed_versions
from tessera.sources.tables import Tables

MONTH_START_S = 1772323200  # 2026-03-01 00:00 UTC
MONTH_END_S = 1775001600    # 2026-04-01 00:00 UTC
BUCKET = 600
WEEK_S = 7 * 86400
ALL_CITIES = 0
ALL_PRODUCTS = -1
PRODUCTS = (1, 2, 3, 4)


def _milestones(fact: DataFrame, start_s: int, end_s: int) -> DataFrame:
    """One row per order lifecycle step, at the time the step happened."""
    steps = F.array(
        F.struct(F.lit("orders").alias("kind"), F.col("create_time").alias("t")),
        F.struct(F.lit("accepted").alias("kind"), F.col("take_time").alias("t")),
        F.struct(F.lit("picked").alias("kind"), F.col("pickup_time").alias("t")),
        F.struct(F.lit("finished").alias("kind"), F.when(F.col("is_finished"), F.col("arrive_time")).alias("t")),
    )
    m = fact.select("city_id", "serv_type", "user_id", F.inline(steps))
    return m.where((F.col("t") > 0) & (F.col("t") >= start_s) & (F.col("t") < end_s))


def dashboard_grid(cities: DataFrame, start_s: int, end_s: int, width: int = BUCKET) -> DataFrame:
    """Every bucket x city (plus the all-cities row) x product (plus all)."""
    city_ids = cities.where(F.col("city_id") != TEST_CITY).select("city_id") \
        .unionByName(cities.sparkSession.range(1).select(F.lit(ALL_CITIES).cast("bigint").alias("city_id")))
    products = F.array(*[F.lit(p) for p in (*PRODUCTS, ALL_PRODUCTS)])
    cells = city_ids.select("city_id", F.explode(products).alias("serv_type"))
    # The spine is generated per cell; its size is buckets x cells, both bounded by the report window
    # and the fixed city dimension.
    spine = F.sequence(F.lit(start_s).cast("bigint"), F.lit(end_s - width).cast("bigint"), F.lit(width).cast("bigint"))
    return cells.select(F.explode(spine).alias("bucket_s"), "city_id", "serv_type")


def ten_minute_dashboard(fact: DataFrame, cities: DataFrame, start_s: int = MONTH_START_S,
                         end_s: int = MONTH_END_S) -> DataFrame:
    """Lifecycle steps counted in the bucket of their own time, zero-filled over the grid."""
    kind, kinds = F.col("kind"), ["orders", "accepted", "picked", "finished"]
    # only new orders are counted by passenger; the other steps shrink to one row per cell before the subtotals
    m = _milestones(fact, start_s, end_s).groupBy(
        bucket_seconds("t", BUCKET).alias("bucket_s"), "city_id", "serv_type", F.when(kind == "orders", F.col("user_id")).alias("user_id")).agg(
        *(F.count_if(kind == k).alias(k) for k in kinds))
    metrics = [F.count_distinct("user_id").alias("users"), *(F.sum(k).alias(k) for k in kinds)]
    sets = [["bucket_s", "city_id", "serv_type"], ["bucket_s", "city_id"], ["bucket_s", "serv_type"], ["bucket_s"]]
    counted = grouping_sets_metrics(m, sets, metrics, all_value={"city_id": ALL_CITIES, "serv_type": ALL_PRODUCTS},
                                    label_cols=["city_id", "serv_type"])
    grid = dashboard_grid(cities, start_s, end_s)
    j = grid.join(counted, ["bucket_s", "city_id", "serv_type"], "left").fillna(
        0, subset=["orders", "users", "accepted", "picked", "finished"])
    w = (Window.partitionBy("city_id", "serv_type", F.floor(F.col("bucket_s") / 86400))
         .orderBy("bucket_s").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return j.select(
        F.timestamp_seconds("bucket_s").alias("bucket_ts"), "city_id", F.col("serv_type").cast("int"),
        "orders", "users", "accepted", "picked", "finished",
        F.sum("finished").over(w).alias("finished_day_total"))


def orders_10min_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-minute order dashboard per city and product, zero-filled, with a running daily total."""
    t = Tables(spark, data_dir)
    f = order_facts(t, extra=["create_time", "take_time", "pickup_time", "arrive_time"])
    return ten_minute_dashboard(f, t.cities)


def tiered_drops(dashboard: DataFrame, week_s: int = WEEK_S) -> DataFrame:
    """Buckets whose orders fell sharply against the same bucket a week earlier."""
    d = dashboard.where(F.col("serv_type") == ALL_PRODUCTS) \
        .select("city_id", F.unix_seconds("bucket_ts").alias("b"), "orders")
    prev = d.select("city_id", (F.col("b") + week_s).alias("b"), F.col("orders").alias("prev_orders"))
    j = d.join(prev, ["city_id", "b"], "inner")
    base = F.when(F.col("prev_orders") > 0, F.col("prev_orders")).otherwise(F.lit(0)).cast("bigint")
    cur = F.col("orders").cast("bigint")
    out = j.select("city_id", F.timestamp_seconds("b").alias("bucket_ts"), cur.alias("cur"), base.alias("base"))
    b, c = F.col("base"), F.col("cur")
    alert = ((b >= 100) & (b > c) & ((b - c) / b > 0.8)) | ((b > 0) & (b < 100) & (b - c > 40))
    return out.select("city_id", "bucket_ts", "cur", "base", (b - c).alias("drop"), alert.alias("alert"))


def tiered_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relative drop alerts for large baselines and absolute ones for small, against a week ago."""
    return tiered_drops(orders_10min_dashboard(spark, data_dir))


def escalation(alerts: DataFrame, key: str = "city_id", order: str = "bucket_ts", threshold: int = 4) -> DataFrame:
    """Consecutive breaches per series; level 2 from the ``threshold``-th in a row, reset on recovery."""
    w = Window.partitionBy(key).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    runs = alerts.withColumn("_run", F.sum(F.when(F.col("alert"), 0).otherwise(1)).over(w))
    w2 = Window.partitionBy(key, "_run").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    streak = F.when(F.col("alert"), F.count_if(F.col("alert")).over(w2)).otherwise(0).cast("int")
    out = runs.withColumn("streak", streak)
    level = F.when(~F.col("alert"), 0).when(F.col("streak") < threshold, 1).otherwise(2)
    return out.select(key, order, "alert", "streak", level.cast("int").alias("level"))


def escalate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Escalation level of each city's drop alerts: level 2 at the fourth breach in a row."""
    return escalation(tiered_drop_alerts(spark, data_dir).select("city_id", "bucket_ts", "alert"))


def seasonal_band_alerts(series: DataFrame, lag_s: int, low: float, high: float) -> DataFrame:
    """Each (metric, bucket) against a band around its value ``lag_s`` seconds earlier."""
    s = series.select("metric", F.unix_seconds("bucket_ts").alias("b"), "value")
    prev = s.select("metric", (F.col("b") + lag_s).alias("b"), F.col("value").alias("compare_value"))
    j = s.join(prev, ["metric", "b"], "inner")
    lower = (F.col("compare_value") * low).cast("bigint")
    upper = (F.col("compare_value") * high).cast("bigint")
    out = j.select("metric", F.timestamp_seconds("b").alias("bucket_ts"),
                   F.col("value").cast("bigint").alias("last_value"), F.col("compare_value").cast("bigint"),
                   lower.alias("lower"), upper.alias("upper"))
    side = F.when(F.col("last_value") < F.col("lower"), "low").when(F.col("last_value") > F.col("upper"), "high")
    return out.withColumn("side", side).withColumn("alert", F.col("side").isNotNull())


def seasonal_alerts(spark: SparkSession, data_dir: str, lag_days: int = 7, low: float = 0.5,
                    high: float = 1.5) -> DataFrame:
    """All-city order and finished counts per bucket against the same bucket N days earlier."""
    d = orders_10min_dashboard(spark, data_dir).where(
        (F.col("city_id") == ALL_CITIES) & (F.col("serv_type") == ALL_PRODUCTS))
    series = d.select("bucket_ts", F.inline(F.array(
        F.struct(F.lit("orders").alias("metric"), F.col("orders").alias("value")),
        F.struct(F.lit("finished").alias("metric"), F.col("finished").alias("value")))))
    return seasonal_band_alerts(series, lag_days * 86400, low, high)


# ---------------------------------------------------------------- daily comparisons

def _all_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi_cube(order_facts(Tables(spark, data_dir))).where(F.col("serv_type") == ALL)


def same_weekday_baseline(spark: SparkSession, data_dir: str, weeks: int = 4) -> DataFrame:
    """Each city's daily orders against the mean of the same weekday over four weeks (always / 4)."""
    c = _all_products(spark, data_dir).select("city_id", "local_day", "orders", "finished")
    lagged = c.select("city_id", "orders", "finished", "local_day",
                      F.explode(F.sequence(F.lit(1), F.lit(weeks))).alias("k")) \
        .select("city_id", F.date_add("local_day", F.col("k") * 7).alias("local_day"),
                F.col("orders").alias("o"), F.col("finished").alias("fn"))
    base = lagged.groupBy("city_id", "local_day").agg(F.sum("o").alias("so"), F.sum("fn").alias("sf"))
    j = c.join(base, ["city_id", "local_day"], "left")
    baseline = F.coalesce(F.col("so"), F.lit(0)) / float(weeks)
    fb = F.coalesce(F.col("sf"), F.lit(0)) / float(weeks)
    return j.select("local_day", "city_id", "orders", baseline.alias("baseline"),
                    ratio(F.col("orders"), baseline, 4).alias("ratio"), "finished", fb.alias("finished_baseline"))


def period_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-over-day and week-over-week change of orders and gross value per city."""
    c = _all_products(spark, data_dir).select("city_id", "local_day", "orders", "gmv")
    d1 = c.select("city_id", F.date_add("local_day", 1).alias("local_day"),
                  F.col("orders").alias("o1"), F.col("gmv").alias("g1"))
    d7 = c.select("city_id", F.date_add("local_day", 7).alias("local_day"),
                  F.col("orders").alias("o7"), F.col("gmv").alias("g7"))
    j = c.join(d1, ["city_id", "local_day"], "left").join(d7, ["city_id", "local_day"], "left")
    return j.select("local_day", "city_id", "orders", "gmv",
                    change_ratio("orders", "o1").alias("orders_dod"), change_ratio("orders", "o7").alias("orders_wow"),
                    change_ratio("gmv", "g1").alias("gmv_dod"), change_ratio("gmv", "g7").alias("gmv_wow"))


# Drop limits per metric: (metric, kind, limit, valid_from).  The rule used on
# a day is the metric's rule with the latest valid_from on or before it.
METRIC_RULES = [
    ("orders", "relative", 0.3, dt.date(2026, 3, 1)),
    ("orders", "absolute", 500.0, dt.date(2026, 3, 20)),
    ("finished", "relative", 0.4, dt.date(2026, 3, 1)),
    ("gmv", "relative", 0.5, dt.date(2026, 3, 1)),
]


def apply_metric_rules(series: DataFrame, rules: DataFrame) -> DataFrame:
    """Day-over-day drop checks of (local_day, metric, value) against the latest applicable rule."""
    prev = series.select("metric", F.date_add("local_day", 1).alias("local_day"), F.col("value").alias("prev_value"))
    j = series.join(prev, ["metric", "local_day"], "inner")
    r = rules.withColumnRenamed("metric", "rule_metric")
    cand = j.join(r, (F.col("rule_metric") == F.col("metric")) & (F.col("valid_from") <= F.col("local_day")), "left")
    w = Window.partitionBy("metric", "local_day").orderBy(F.col("valid_from").desc_nulls_last())
    chosen = cand.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
    v, p, lim = F.col("value"), F.col("prev_value"), F.col("rule_limit")
    breach = (F.when(F.col("rule_kind") == "relative", (p > 0) & ((p - v) / p > lim))
              .when(F.col("rule_kind") == "absolute", (p - v) > lim))
    return chosen.select("local_day", "metric", "value", "prev_value", "rule_kind", "rule_limit",
                         breach.alias("breach"))


def metric_rules_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each metric's latest drop limit to the daily all-city, all-product totals."""
    c = kpi_cube(order_facts(Tables(spark, data_dir))).where(
        (F.col("city_id") == ALL) & (F.col("serv_type") == ALL))
    series = c.select("local_day", F.inline(F.array(
        F.struct(F.lit("orders").alias("metric"), F.col("orders").cast("double").alias("value")),
        F.struct(F.lit("finished").alias("metric"), F.col("finished").cast("double").alias("value")),
        F.struct(F.lit("gmv").alias("metric"), F.col("gmv").cast("double").alias("value")))))
    rules = spark.createDataFrame(METRIC_RULES, "metric string, rule_kind string, rule_limit double, valid_from date")
    return apply_metric_rules(series, rules)


def missing_city_hours(spark: SparkSession, data_dir: str, first: dt.date = dt.date(2026, 3, 1),
                       last: dt.date = dt.date(2026, 3, 31)) -> DataFrame:
    """Hours in which an open city received no orders at all."""
    t = Tables(spark, data_dir)
    cities = t.cities.where(F.col("city_id") != TEST_CITY).select("city_id", "opened_date")
    days = cities.select("city_id", "opened_date", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day")) \
        .where(F.col("opened_date").isNull() | (F.col("day") >= F.col("opened_date")))
    cells = days.select("city_id", "day", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    f = order_facts(t, extra=["create_time"])
    seen = f.select("city_id", epoch_day("create_time").alias("day"),
                    F.floor(F.pmod(F.col("create_time"), 86400) / 3600).cast("int").alias("hour")).distinct()
    return cells.join(seen, ["city_id", "day", "hour"], "left_anti").select("city_id", "day", "hour")


def demand_heatmap(spark: SparkSession, data_dir: str, lookback_s: int = 120, cell_per_degree: int = 100,
                   start_s: int = MONTH_START_S, end_s: int = MONTH_END_S) -> DataFrame:
    """Hourly heat map: per grid cell, orders created in the last 120 s before each full hour.

    An order at time t lies in the look-back of at most one instant (the next
    full hour, when t is within ``lookback_s`` of it), so each order maps to
    its instant directly instead of being compared with every instant.
    """
    t = Tables(spark, data_dir)
    f = order_facts(t, extra=["create_time", "start_lat", "start_lng"]).where(
        F.col("start_lat").isNotNull() & F.col("start_lng").isNotNull()
        & ~((F.col("start_lat") == 0) & (F.col("start_lng") == 0)))
    nxt = (F.floor(F.col("create_time") / 3600).cast("long") + 1) * 3600
    hit = f.where((nxt - F.col("create_time") <= lookback_s)).withColumn("s", nxt) \
        .where((F.col("s") >= start_s) & (F.col("s") < end_s))
    cells = hit.select("s", "is_cancelled",
                       F.floor(F.col("start_lat") * cell_per_degree).cast("int").alias("cell_lat"),
                       F.floor(F.col("start_lng") * cell_per_degree).cast("int").alias("cell_lng"))
    agg = cells.groupBy("s", "cell_lat", "cell_lng").agg(
        F.count(F.lit(1)).alias("o"), F.count_if("is_cancelled").alias("oc"))
    return agg.select(F.timestamp_seconds("s").alias("snapshot_ts"), "cell_lat", "cell_lng", "o", "oc",
                      (F.col("o") + 5 * F.col("oc")).alias("weight")).where(F.col("weight") > 0)


# ---------------------------------------------------------------- serving copies and reports

SERVING_COLUMNS = ["local_day", "city_id", "serv_type", "orders", "finished", "cancelled", "users", "gmv",
                   "avg_accept_secs", "finish_rate"]


def serving_export_city_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serving copy of the daily operations cube: no NULLs, one row per cube row."""
    return no_nulls_for_serving(kpi_cube(order_facts(Tables(spark, data_dir))).select(*SERVING_COLUMNS))


def publish_serving_day(spark: SparkSession, data_dir: str, path: str, day: dt.date) -> None:
    """Replace one day of the serving table (delete, then insert)."""
    replace_day(serving_export_city_daily(spark, data_dir), path, "local_day", day)


def daily_city_report_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and city: orders, outcomes, value and completion rate, with the city name."""
    t = Tables(spark, data_dir)
    c = kpi_cube(order_facts(t)).where((F.col("serv_type") == ALL) & (F.col("city_id") != ALL))
    names = t.cities.select("city_id", F.trim("city_name").alias("city_name"))
    return c.join(names, "city_id", "left").select(
        "local_day", "city_id", "city_name", "orders", "finished", "cancelled", "gmv", "finish_rate")


def write_daily_city_report(spark: SparkSession, data_dir: str, path: str) -> str:
    """Write the city report as one CSV file with a header, ordered by day then city."""
    return write_single_csv(daily_city_report_csv(spark, data_dir), path, order=["local_day", "city_id"])


DASHBOARD_KEYS = ["bucket_ts", "city_id", "serv_type"]


def precreate_dashboard_day(spark: SparkSession, data_dir: str, path: str, day: dt.date) -> None:
    """Write zero rows for every bucket, city and product of a day, keeping rows already stored."""
    start = int(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc).timestamp())
    grid = dashboard_grid(Tables(spark, data_dir).cities, start, start + 86400).select(
        F.timestamp_seconds("bucket_s").alias("bucket_ts"), "city_id", F.col("serv_type").cast("int"),
        *[F.lit(0).cast("bigint").alias(c) for c in ("orders", "users", "accepted", "picked", "finished",
                                                      "finished_day_total")])
    stored = _stored_dashboard(spark, path)
    if stored is None:
        grid.write.mode("overwrite").parquet(f"{path}/v=0")
        return
    merged = stored.unionByName(grid.join(stored.select(*DASHBOARD_KEYS), DASHBOARD_KEYS, "left_anti"))
    _write_next_version(spark, merged, path)


def upsert_dashboard_window(spark: SparkSession, data_dir: str, path: str, start_s: int, end_s: int) -> None:
    """Recompute the dashboard buckets of [start_s, end_s) and upsert them by key, replacing whole rows.

    Running totals are recomputed for the whole days the window touches, so
    later buckets of those days stay consistent; rerunning a window leaves
    the same table.
    """
    day0 = start_s - start_s % 86400
    day1 = end_s + (-end_s) % 86400
    t = Tables(spark, data_dir)
    f = order_facts(t, extra=["create_time", "take_time", "pickup_time", "arrive_time"])
    fresh = ten_minute_dashboard(f, t.cities, day0, day1)
    stored = _stored_dashboard(spark, path)
    merged = fresh if stored is None else upsert_by_key(stored, fresh, DASHBOARD_KEYS)
    _write_next_version(spark, merged, path)


def read_dashboard(spark: SparkSession, path: str) -> DataFrame:
    return _stored_dashboard(spark, path)


def _stored_dashboard(spark: SparkSession, path: str):
    vs = committed_versions(spark, path, "v")
    return spark.read.parquet(f"{path}/v={vs[-1]}") if vs else None


def _write_next_version(spark: SparkSession, df: DataFrame, path: str) -> None:
    vs = committed_versions(spark, path, "v")
    df.write.mode("overwrite").parquet(f"{path}/v={(vs[-1] + 1) if vs else 0}")
