"""GPS and location jobs: order tracks, milestone positions, frequent places, lost devices,
sales-area assignment, repeat-request marks, heat-map counters and key-value exports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.geo import haversine_m, valid_point
from tessera.functions.numeric import round_scaled
from tessera.functions.text import plain_number, reversed_key
from tessera.functions.time import between_days, epoch_ms_day, utc_hour_of_ms
from tessera.operators.geo import build_trajectory, geofence_join, valid_track_points
from tessera.operators.sequence import neighbours
from tessera.plans.rides import order_facts
from tessera.sources.sinks import kv_export
from tessera.sources.tables import Tables


def order_trajectory(spark: SparkSession, data_dir: str, cap: int = 9999) -> DataFrame:
    """Time-ordered GPS track of each order, capped at 9,999 points."""
    return build_trajectory(valid_track_points(Tables(spark, data_dir).gps_points), "order_id", cap)


def event_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position of each order at acceptance, pickup and arrival, from its GPS points."""
    t = Tables(spark, data_dir)
    f = order_facts(t, extra=["take_time", "pickup_time", "arrive_time"]).where(F.col("take_time") > 0) \
        .select("order_id", "take_time", "pickup_time", "arrive_time")
    pts = valid_track_points(t.gps_points).select("order_id", "times", F.col("latitude").alias("lat"),
                                                  F.col("longitude").alias("lng"))
    j = f.join(pts, "order_id", "left")
    ms = F.col("times")
    take_ok = (F.col("take_time") > 0) & (ms >= F.col("take_time") * 1000)
    pick_ok = (F.col("pickup_time") > 0) & (ms >= F.col("pickup_time") * 1000)
    arr_ok = (F.col("arrive_time") > 0) & (F.col("pickup_time") > 0) & (ms <= F.col("arrive_time") * 1000) \
        & (ms >= F.col("pickup_time") * 1000)
    first = F.struct(ms.alias("t"), F.col("lat"), F.col("lng"))
    last = F.struct(ms.alias("t"), (-F.col("lat")).alias("nlat"), (-F.col("lng")).alias("nlng"))
    agg = j.groupBy("order_id").agg(
        F.min(F.when(take_ok, first)).alias("_tk"),
        F.min(F.when(pick_ok, first)).alias("_pk"),
        F.max(F.when(arr_ok, last)).alias("_ar"),
    )
    return agg.select("order_id", F.col("_tk.lat").alias("take_lat"), F.col("_tk.lng").alias("take_lng"),
                      F.col("_pk.lat").alias("pickup_lat"), F.col("_pk.lng").alias("pickup_lng"),
                      (-F.col("_ar.nlat")).alias("arrive_lat"), (-F.col("_ar.nlng")).alias("arrive_lng"))


def location_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-order location records keyed for a key-value store."""
    t = Tables(spark, data_dir)
    f = order_facts(t, extra=["create_time", "start_lat", "start_lng", "end_lat", "end_lng"])
    tracks = order_trajectory(spark, data_dir).select("order_id", "track")
    j = f.join(tracks, "order_id", "left")

    def start_or_end(lat, lng):
        has = F.col(lat).isNotNull() & F.col(lng).isNotNull() & ~((F.col(lat) == 0) & (F.col(lng) == 0))
        return F.when(has, F.concat(F.col(lat).cast("string"), F.lit(","), F.col(lng).cast("string")))

    loc_list = F.coalesce(
        F.transform("track", lambda p: F.concat(plain_number(p["lat"]), F.lit(","), plain_number(p["lng"]))),
        F.array().cast("array<string>"))
    return j.select(reversed_key("order_id").alias("rowkey"), "order_id", "user_id", "driver_id", "create_time",
                    "status", start_or_end("start_lat", "start_lng").alias("start_loc"),
                    start_or_end("end_lat", "end_lng").alias("end_loc"), loc_list.alias("loc_list"))


def location_kv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location record per order with its reversed, zero-padded row key and GPS track."""
    return location_records(spark, data_dir)


def export_locations(spark: SparkSession, data_dir: str, writer) -> None:
    """Write every location record to a key-value store under its row key (``writer`` gets batches)."""
    kv_export(location_records(spark, data_dir), "rowkey", writer)


def frequent_places(spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2026, 3, 31), days: int = 16,
                    min_hits: int = 5, k: int = 3) -> DataFrame:
    """Top night-time and daytime places per device over 16 days, plus the last place seen."""
    g = Tables(spark, data_dir).gps_points
    start = as_of - dt.timedelta(days=days - 1)
    g = g.where(between_days("times", start, as_of, 1000) & valid_point("latitude", "longitude")).dropDuplicates()
    g = g.select("gps_id", "times", round_scaled("latitude", 4).alias("lat"), round_scaled("longitude", 4).alias("lng"),
                 utc_hour_of_ms("times").alias("h"))
    kind = F.when(F.col("h").isin(2, 3), "night").when(F.col("h").between(8, 20), "day")
    hits = g.withColumn("kind", kind).where(F.col("kind").isNotNull()) \
        .groupBy("gps_id", "kind", "lat", "lng").agg(F.count(F.lit(1)).alias("hits")) \
        .where(F.col("hits") > min_hits)
    w = Window.partitionBy("gps_id", "kind").orderBy(F.col("hits").desc(), "lat", "lng")
    top = hits.withColumn("rank_no", F.row_number().over(w)).where(F.col("rank_no") <= k)
    last = g.groupBy("gps_id").agg(F.max(F.struct("times", (-F.col("lat")).alias("nl"), (-F.col("lng")).alias("ng")))
                                   .alias("_l"))
    last = last.select("gps_id", F.lit("last").alias("kind"), F.lit(1).alias("rank_no"),
                       (-F.col("_l.nl")).alias("lat"), (-F.col("_l.ng")).alias("lng"),
                       F.lit(None).cast("bigint").alias("hits"))
    return top.select("gps_id", "kind", "rank_no", "lat", "lng", "hits").unionByName(last)


def lost_devices(spark: SparkSession, data_dir: str, day: dt.date = dt.date(2026, 3, 31)) -> DataFrame:
    """Devices seen the day before ``day`` but not on it, with their last known position."""
    prev = day - dt.timedelta(days=1)
    g = Tables(spark, data_dir).gps_points.where(between_days("times", prev, day, 1000) & valid_point("latitude", "longitude")) \
        .withColumn("day", epoch_ms_day("times"))
    on_prev = F.col("day") == F.lit(prev)
    agg = g.groupBy("gps_id").agg(
        F.max(F.when(on_prev, F.struct("times", (-F.col("latitude")).alias("nl"), (-F.col("longitude")).alias("ng"),
                                       "driver_id"))).alias("_l"),
        F.count_if(F.col("day") == F.lit(day)).alias("_today"))
    return agg.where(F.col("_l").isNotNull() & (F.col("_today") == 0)).select(
        "gps_id", F.col("_l.times").alias("last_ms"), (-F.col("_l.nl")).alias("lat"), (-F.col("_l.ng")).alias("lng"),
        F.col("_l.driver_id").alias("driver_id"))


def geofence_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sales area whose fence contains an order's pickup point."""
    t = Tables(spark, data_dir)
    f = order_facts(t, extra=["start_lat", "start_lng"]).select(
        "order_id", "local_day", F.col("start_lat").cast("double").alias("lat"),
        F.col("start_lng").cast("double").alias("lng"))
    fences = t.service_areas.select("area_id", "bd_id", F.col("city_id").alias("area_city_id"), "points")
    hits = geofence_join(f, fences, "lat", "lng", "points")
    return hits.select("order_id", "area_id", "bd_id", "area_city_id", "local_day")


def repeat_request_marks(spark: SparkSession, data_dir: str, secs: int = 1800, metres: float = 1000.0) -> DataFrame:
    """Unfinished orders followed soon by the same passenger's order from nearly the same places."""
    t = Tables(spark, data_dir)
    f = order_facts(t, extra=["create_time", "start_lat", "start_lng", "end_lat", "end_lng"]).select(
        "order_id", "user_id", "status", "create_time",
        *[F.col(c).cast("double").alias(c) for c in ("start_lat", "start_lng", "end_lat", "end_lng")])
    nb = neighbours(f, "user_id", ["create_time", "order_id"],
                    ["create_time", "order_id", "start_lat", "start_lng", "end_lat", "end_lng"],
                    bucket=F.floor(F.col("create_time") / 3600), sequenced=F.col("create_time").isNotNull())
    gap = F.col("next_create_time") - F.col("create_time")
    sg = haversine_m("start_lat", "start_lng", "next_start_lat", "next_start_lng")
    eg = haversine_m("end_lat", "end_lng", "next_end_lat", "next_end_lng")
    out = nb.select("order_id", "user_id", "status", F.col("next_order_id"), gap.alias("gap_secs"),
                    sg.alias("start_gap_m"), eg.alias("end_gap_m"))
    invalid = (~F.col("status").isin(4, 5) & F.col("next_order_id").isNotNull() & (F.col("gap_secs") <= secs)
               & (F.col("start_gap_m") <= metres) & (F.col("end_gap_m") <= metres))
    return out.select("order_id", "user_id", "next_order_id", "gap_secs", "start_gap_m", "end_gap_m",
                      (~F.coalesce(invalid, F.lit(False))).alias("is_valid"))
