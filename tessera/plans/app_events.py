"""Passenger app envelopes: flattened client events, actives, booking funnel,
device last-visit table and rule-based user labels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import all_digits, trimmed_or_null
from tessera.functions.time import epoch_ms_day, month_start, week_start
from tessera.plans.rides import order_facts
from tessera.sources.sinks import kv_export, overwrite_partitions
from tessera.sources.tables import Tables

FUNNEL_STEPS = ["home_show", "destination_click", "price_estimate", "request_click", "order_create", "pay_success"]
EVENT_VALUE_SCHEMA = "order_id STRING, city_id STRING"


def flatten_envelopes(envelopes: DataFrame, with_key: bool = False) -> DataFrame:
    """One row per client event of each distinct envelope, with parsed and flagged fields.

    ``with_key`` adds ``event_key``: a hash of the whole envelope plus the
    event's position in it, so a repeated envelope gives the same keys while
    repeated events inside one envelope stay distinct.
    """
    env = envelopes.dropDuplicates()
    if with_key:
        env = env.withColumn("_env", F.sha2(F.to_json(F.struct("ip", "timestamp", "common", "events")), 256))
    else:
        env = env.withColumn("_env", F.lit(None).cast("string"))
    ev = env.select("_env", "ip", "timestamp", "common", F.posexplode("events").alias("_pos", "e"))
    value = F.col("e.event_value")
    parsed = F.from_json(value, EVENT_VALUE_SCHEMA)
    # one strict JSON value: as the only element of an array it leaves no room for text behind it
    alone = F.try_parse_json(F.concat(F.lit("["), value, F.lit("]")))
    valid = F.coalesce(F.size(F.try_variant_get(alone, "$", "array<variant>")) == 1, F.lit(False))
    t = F.col("e.event_time")
    event_ms = F.when(all_digits(t), t.try_cast("bigint"))
    cols = [
        trimmed_or_null(F.col("common.user_id")).alias("user_id"),
        F.col("common.device_id").alias("device_id"),
        F.lower(F.trim(F.col("common.platform"))).alias("platform"),
        F.col("common.app_version").alias("app_version"),
        F.col("common.channel").alias("channel"),
        "ip",
        F.col("timestamp").alias("upload_ms"),
        F.col("e.event_name").alias("event_name"),
        F.col("e.page").alias("page"),
        F.when(event_ms != 0, event_ms).alias("event_ms"),
        value.alias("event_value"),
        F.when(valid, parsed["order_id"].try_cast("bigint")).alias("order_id"),
        F.when(valid, parsed["city_id"].try_cast("bigint")).alias("city_id"),
        (value.isNotNull() & ~valid).alias("is_malformed"),
    ]
    if with_key:
        cols.append(F.concat_ws(":", F.col("_env"), F.col("_pos").cast("string")).alias("event_key"))
    return ev.select(*cols)


#: Where each version of the envelopes keeps what: the schema of its JSON text, its list of events, and its name for each column.
ENVELOPE_VERSIONS = {
    "v0": ("common STRUCT<user_id: STRING, platform: STRING, app_version: STRING, device_id: STRING, channel: STRING>, "
           "events ARRAY<STRUCT<event_time: STRING, event_name: STRING, page: STRING, source: STRING, event_value: STRING>>",
           "events", {c: f"common.{c}" for c in ("user_id", "platform", "app_version", "device_id", "channel")}
           | {c: f"event.{c}" for c in ("event_time", "event_name", "page", "source", "event_value")}),
    "v1": ("uid STRING, p STRING, av STRING, did STRING, ch STRING, es ARRAY<STRUCT<et: STRING, en: STRING, ev: STRING>>",
           "es", {"user_id": "uid", "platform": "p", "app_version": "av", "device_id": "did", "channel": "ch",
                  "event_time": "event.et", "event_name": "event.en", "event_value": "event.ev"}),
}
ENVELOPE_COLUMNS = ["ip", "upload_ms", "user_id", "platform", "app_version", "device_id", "channel",
                    "event_time", "event_name", "page", "source", "event_value"]


def read_envelopes(current: DataFrame, older: dict[str, DataFrame]) -> DataFrame:
    """One row per event from envelopes of several versions, with values as they were sent.

    ``current`` has columns, ``older`` maps a version to its envelopes as JSON text in the column ``value``.
    Columns that a version lacks are null.  Repeated envelopes and events stay; envelopes without
    events, and texts that are no JSON, give no rows.
    """
    def rows(df: DataFrame, version: str, events: str, names: dict[str, str]) -> DataFrame:
        one = df.withColumn("event", F.explode(events))
        return one.select(F.lit(version).alias("version"), *(
            (F.col(names[c]) if c in names else F.lit(None)).cast("bigint" if c == "upload_ms" else "string").alias(c) for c in ENVELOPE_COLUMNS))

    out = rows(current, "current", "events", ENVELOPE_VERSIONS["v0"][2] | {"ip": "ip", "upload_ms": "timestamp"})
    for version, texts in older.items():
        schema, events, names = ENVELOPE_VERSIONS[version]
        out = out.unionByName(rows(texts.select(F.from_json("value", schema).alias("j")).select("j.*"), version, events, names))
    return out


def client_event_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flattened passenger app events with parsed fields and malformed payloads flagged."""
    return flatten_envelopes(Tables(spark, data_dir).app_logs)


def publish_client_events(spark: SparkSession, data_dir: str, path: str, quarantine_path: str) -> None:
    """Write events partitioned by event day; malformed payloads also go to a quarantine table."""
    d = client_event_detail(spark, data_dir).withColumn("event_day", epoch_ms_day("event_ms"))
    overwrite_partitions(d, path, ["event_day"])
    overwrite_partitions(d.where(F.col("is_malformed")), quarantine_path, ["event_day"])


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return client_event_detail(spark, data_dir).where(F.col("event_ms").isNotNull())


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily, weekly and monthly active users and devices with event volume, per platform and overall."""
    # one row per day and pair of user and device, before it counts for three periods and two levels
    e = _events(spark, data_dir).groupBy(epoch_ms_day("event_ms").alias("d"), "platform", "user_id", "device_id").agg(
        F.count(F.lit(1)).alias("events"), F.count_if(F.col("event_name") == "home_show").alias("home_views"))
    periods = F.array(
        F.struct(F.lit("day").alias("grain"), F.col("d").alias("period_start")),
        F.struct(F.lit("week").alias("grain"), week_start("d").alias("period_start")),
        F.struct(F.lit("month").alias("grain"), month_start("d").alias("period_start")),
    )
    g = e.select("user_id", "device_id", "platform", "events", "home_views", F.inline(periods))
    metrics = [
        F.count_distinct("user_id").alias("active_users"),
        F.count_distinct("device_id").alias("active_devices"),
        F.sum("events").alias("events"),
        F.sum("home_views").alias("home_views"),
    ]
    sets = [["grain", "period_start", "platform"], ["grain", "period_start"]]
    grouped = g.groupingSets([[F.col(c) for c in s] for s in sets], "grain", "period_start", "platform") \
        .agg(*metrics, F.grouping("platform").alias("_all"))
    out = grouped.where((F.col("_all") == 1) | F.col("platform").isNotNull())
    return out.select("grain", "period_start",
                      F.when(F.col("_all") == 1, F.lit("all")).otherwise(F.col("platform")).alias("platform"),
                      "active_users", "active_devices", "events", "home_views")


def ordered_funnel(spark: SparkSession, data_dir: str, max_gap_s: int = 900) -> DataFrame:
    """Daily ordered booking funnel with the mean time between consecutive steps.

    Reduced to one row per user-day first (the latest time of each step), so
    the funnel logic is a fixed set of column expressions.
    """
    e = _events(spark, data_dir).where(F.col("user_id").isNotNull())
    ud = e.groupBy("user_id", epoch_ms_day("event_ms").alias("day")).agg(
        *[F.max(F.when(F.col("event_name") == s, F.col("event_ms"))).alias(f"t{k}")
          for k, s in enumerate(FUNNEL_STEPS, start=1)])
    # Step k is reached when steps 1..k are all present in time order; reach is the number reached.
    ok = F.col("t1").isNotNull()
    reached = [ok]
    for k in range(2, len(FUNNEL_STEPS) + 1):
        ok = ok & F.col(f"t{k}").isNotNull() & (F.col(f"t{k}") >= F.col(f"t{k - 1}"))
        reached.append(F.coalesce(ok, F.lit(False)))
    ud = ud.withColumn("reach", sum(r.cast("int") for r in reached))
    aggs = [F.count_if(F.col("reach") >= k).alias(f"u{k}") for k in range(1, len(FUNNEL_STEPS) + 1)]
    for k in range(2, len(FUNNEL_STEPS) + 1):
        gap = (F.col(f"t{k}") - F.col(f"t{k - 1}")) / 1000.0
        aggs.append(F.avg(F.when((F.col("reach") >= k) & (gap < max_gap_s), gap)).alias(f"g{k}"))
    per_day = ud.groupBy("day").agg(*aggs)
    rows = F.array(*[F.struct(F.lit(k).alias("step_no"), F.lit(s).alias("step_name"), F.col(f"u{k}").alias("users"),
                              (F.col(f"g{k}") if k > 1 else F.lit(None).cast("double")).alias("avg_gap_secs"))
                     for k, s in enumerate(FUNNEL_STEPS, start=1)])
    return per_day.select("day", F.inline(rows))


def device_visits(events: DataFrame) -> DataFrame:
    """Per device: first and last event time, event count and the user of the latest event."""
    e = events.where(F.col("device_id").isNotNull() & F.col("event_ms").isNotNull())
    agg = e.groupBy("device_id").agg(
        F.min("event_ms").alias("first_ms"), F.max("event_ms").alias("last_ms"),
        F.count(F.lit(1)).alias("events"),
        F.max(F.struct("event_ms", "user_id")).alias("_l"))
    return agg.select("device_id", "first_ms", "last_ms", "events", F.col("_l.user_id").alias("last_user_id"))


def merge_device_visits(stored: DataFrame, today: DataFrame) -> DataFrame:
    """Merge a day's device rows into the stored last-visit table (same result as one pass)."""
    u = stored.unionByName(today)
    agg = u.groupBy("device_id").agg(
        F.min("first_ms").alias("first_ms"), F.max("last_ms").alias("last_ms"), F.sum("events").alias("events"),
        F.max(F.struct(F.col("last_ms").alias("t"), F.col("last_user_id").alias("u"))).alias("_l"))
    return agg.select("device_id", "first_ms", "last_ms", "events", F.col("_l.u").alias("last_user_id"))


def device_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last-visit table per app device."""
    return device_visits(client_event_detail(spark, data_dir))


def user_label_sets(spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2026, 3, 31)) -> DataFrame:
    """Rule-based label set per passenger."""
    t = Tables(spark, data_dir)
    f = order_facts(t).where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.min("local_day").alias("first_day"), F.count_if("is_cancelled").alias("c"),
        F.count_if("is_finished").alias("fin")).withColumn("has_order", F.lit(True))
    ev = client_event_detail(spark, data_dir).where(all_digits("user_id")) \
        .select(F.col("user_id").try_cast("bigint").alias("user_id")).where(F.col("user_id").isNotNull()) \
        .distinct().withColumn("has_events", F.lit(True))
    u = f.join(ev, "user_id", "full")
    has_order = F.coalesce(F.col("has_order"), F.lit(False))
    labels = F.array(
        F.when(F.col("first_day") >= F.date_sub(F.lit(as_of), 6), F.lit("new")),
        F.when(F.coalesce(F.col("has_events"), F.lit(False)) & ~has_order, F.lit("browsing_no_order")),
        F.when(has_order, F.lit("ordering")),
        F.when(F.col("c") > F.col("fin"), F.lit("cancel_heavy")),
    )
    out = u.select("user_id", F.array_sort(F.array_distinct(F.array_compact(labels))).alias("labels"))
    return out.where(F.size("labels") > 0)


def user_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule-based label set per passenger: new, browsing without ordering, ordering, cancel-heavy."""
    return user_label_sets(spark, data_dir)


def export_user_labels(spark: SparkSession, data_dir: str, writer) -> None:
    """Send each user's label set to a key-value serving store (``writer`` gets batches)."""
    kv_export(user_label_sets(spark, data_dir), "user_id", writer)

