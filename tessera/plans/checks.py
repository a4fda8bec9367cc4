"""Data checks on the raw feeds and the driver dimension merge.

Each check returns a DataFrame of findings; raising or notifying is the
caller's choice (see ``quality_gate`` for a run-level summary).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.numeric import ratio
from tessera.functions.time import epoch_day
from tessera.operators.cdc import merge_snapshot
from tessera.operators.relational import assert_unique
from tessera.plans.rides import order_snapshot
from tessera.session import checkpoint_root
from tessera.sources.files import storage_files
from tessera.sources.sinks import overwrite_partitions
from tessera.sources.tables import Tables

FIRST_DAY = dt.date(2026, 3, 1)
LAST_DAY = dt.date(2026, 3, 31)


def duplicate_change_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change records captured more than once, with copy and partition counts."""
    c = Tables(spark, data_dir).ride_changes
    return c.groupBy("id", "__ts_ms", "__pos").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("dt", "hour").alias("partitions"),
        F.min("dt").alias("first_dt"),
    ).where(F.col("copies") > 1)


def publish_ride_snapshot(spark: SparkSession, data_dir: str, path: str) -> None:
    """Write the order snapshot; the run fails before writing if an id repeats."""
    snap = order_snapshot(Tables(spark, data_dir).ride_changes)
    assert_unique(snap, ["id"], "ride order snapshot")
    snap.write.mode("overwrite").parquet(path)


def partition_counts(spark: SparkSession, tables: dict[str, DataFrame], first: dt.date, last: dt.date) -> DataFrame:
    """Rows per expected hourly partition of each table; 0 for missing partitions."""
    out = None
    for name, df in tables.items():
        counts = df.groupBy("dt", "hour").agg(F.count(F.lit(1)).alias("rows"))
        spine = spark.range(1).select(
            F.explode(F.sequence(F.lit(first), F.lit(last))).alias("d")).select(
            F.date_format("d", "yyyy-MM-dd").alias("dt"),
            F.explode(F.sequence(F.lit(0), F.lit(23))).alias("h")).select(
            "dt", F.lpad(F.col("h").cast("string"), 2, "0").alias("hour"))
        part = spine.join(counts, ["dt", "hour"], "left").select(
            F.lit(name).alias("table_name"), "dt", "hour", F.coalesce("rows", F.lit(0)).alias("rows"))
        out = part if out is None else out.unionByName(part)
    return out.withColumn("empty", F.col("rows") == 0)


def partition_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of every expected hourly partition of the raw feeds, zero for missing ones."""
    t = Tables(spark, data_dir)
    return partition_counts(spark, {"ride_changes": t.ride_changes.select("dt", "hour"),
                                    "gps_points": t.gps_points.select("dt", "hour")}, FIRST_DAY, LAST_DAY)


def volume_checks(daily: DataFrame, names: list[str], first: dt.date, last: dt.date, warn: float = 0.10, fail: float = 0.45,
                  lag_days: int = 7) -> DataFrame:
    """Each (table_name, dt) volume against ``lag_days`` earlier: ok, warn or fail; an empty feed fails every day."""
    spine = daily.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, names))).alias("table_name")).select(
        "table_name", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("d"))
    d = daily.withColumn("d", F.to_date("dt"))
    base = d.select("table_name", F.date_add("d", lag_days).alias("d"), F.col("rows").alias("base_rows"))
    j = spine.join(d.select("table_name", "d", "rows"), ["table_name", "d"], "left") \
        .join(base, ["table_name", "d"], "left")
    rows = F.coalesce("rows", F.lit(0)).cast("bigint")
    base_rows = F.coalesce("base_rows", F.lit(0)).cast("bigint")
    out = j.select("table_name", F.date_format("d", "yyyy-MM-dd").alias("dt"), rows.alias("rows"),
                   base_rows.alias("base_rows"))
    drop = ratio(F.col("base_rows") - F.col("rows"), F.col("base_rows"), 4)
    out = out.withColumn("drop", drop)
    status = (F.when((F.col("rows") == 0) | (F.col("base_rows") == 0) | (F.col("drop") > fail), "fail")
              .when(F.col("drop") > warn, "warn").otherwise("ok"))
    return out.withColumn("status", status)


def volume_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feed's daily volume against seven days earlier: warn over 10% drop, fail over 45% or missing."""
    t = Tables(spark, data_dir)
    daily, names = None, ["ride_changes", "gps_points", "dispatch_logs"]
    for name in names:
        c = getattr(t, name).groupBy("dt").agg(F.count(F.lit(1)).alias("rows")) \
            .withColumn("table_name", F.lit(name))
        daily = c if daily is None else daily.unionByName(c)
    return volume_checks(daily, names, FIRST_DAY + dt.timedelta(days=7), LAST_DAY)


DIMENSION_COLUMNS = ["id", "city_id", "team_id", "register_time", "login_time", "serv_status", "avg_score"]


def merge_driver_day(prev: DataFrame, delta: DataFrame) -> DataFrame:
    """Merge the day's changed driver rows into yesterday's snapshot; the newer (or equal) login wins."""
    return merge_snapshot(prev.select(*DIMENSION_COLUMNS), delta.select(*DIMENSION_COLUMNS), ["id"],
                          [F.col("login_time")], prefer_delta_on_tie=True)


def driver_snapshot_merge(spark: SparkSession, data_dir: str, day: dt.date = LAST_DAY) -> DataFrame:
    """Daily driver dimension: yesterday's snapshot updated by the day's changed drivers.

    Yesterday's snapshot and the day's delta are both rebuilt from the driver
    table: drivers registered before the day, with logins from the day on
    hidden, and drivers that registered or logged in on the day.
    """
    d = Tables(spark, data_dir).driver_profiles
    day_lit = F.lit(day)
    prev = d.where(epoch_day("register_time") < day_lit).withColumn(
        "login_time", F.when(epoch_day("login_time") >= day_lit, F.lit(0).cast("bigint")).otherwise(F.col("login_time")))
    delta = d.where((epoch_day("register_time") == day_lit) | (epoch_day("login_time") == day_lit))
    return merge_driver_day(prev, delta)


def publish_driver_snapshot(spark: SparkSession, data_dir: str, path: str, day: dt.date = LAST_DAY) -> None:
    """Write the day's snapshot partition after checking that id is unique."""
    snap = driver_snapshot_merge(spark, data_dir, day).withColumn("dt", F.lit(day.isoformat()))
    overwrite_partitions(snap, path, ["dt"], unique_keys=["id"])


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run log of every check before the order tables are published, with the count of failed inputs.

    One row per check: the table it guards, how many findings it produced,
    and its status (``fail`` blocks publishing, ``warn`` is logged).  A final
    ``gate`` row carries the number of failed checks.
    """
    t = Tables(spark, data_dir)
    snap = order_snapshot(t.ride_changes, ["id", "status"])
    checkpoint_root(spark)
    volume = volume_check(spark, data_dir).checkpoint()
    rows = [
        ("snapshot_unique_id", "ride_order_snapshot",
         snap.groupBy("id").count().where(F.col("count") > 1).select(F.count(F.lit(1)).alias("n")), "fail"),
        ("duplicate_change_records", "ride_changes",
         duplicate_change_records(spark, data_dir).select(F.count(F.lit(1)).alias("n")), "warn"),
        ("empty_hourly_partitions", "ride_changes,gps_points",
         partition_row_counts(spark, data_dir).where("empty").select(F.count(F.lit(1)).alias("n")), "warn"),
        ("volume_fail", "ride_changes,gps_points,dispatch_logs",
         volume.where(F.col("status") == "fail").select(F.count(F.lit(1)).alias("n")),
         "fail"),
        ("volume_warn", "ride_changes,gps_points,dispatch_logs",
         volume.where(F.col("status") == "warn").select(F.count(F.lit(1)).alias("n")),
         "warn"),
    ]
    log = None
    for name, table, counted, severity in rows:
        r = counted.select(F.lit(name).alias("check_name"), F.lit(table).alias("table_name"),
                           F.col("n").alias("findings"),
                           F.when(F.col("n") > 0, F.lit(severity)).otherwise(F.lit("ok")).alias("status"))
        log = r if log is None else log.unionByName(r)
    log = log.checkpoint()  # each check runs once
    gate = log.agg(F.count_if(F.col("status") == "fail").alias("n")).select(
        F.lit("gate").alias("check_name"), F.lit("*").alias("table_name"), F.col("n").alias("findings"),
        F.when(F.col("n") > 0, "fail").otherwise("ok").alias("status"))
    return log.unionByName(gate)


def storage_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes stored per dataset and day, with readable units.

    Only file paths, sizes and times are read.  The day is the ``dt=``
    partition of a file when it has one, else its modification day (UTC).
    """
    files = storage_files(spark, data_dir.rstrip("/"))
    root = data_dir.rstrip("/").split("://")[-1]
    rel = F.regexp_replace(F.regexp_replace("path", r"^[a-z][a-z0-9+.-]*:", ""), r"^/*" + root.lstrip("/") + "/?", "")
    dataset = F.regexp_replace(F.split(rel, "/")[0], r"\.(parquet|orc|csv|json)$", "")
    part_day = F.regexp_extract("path", r"dt=(\d{4}-\d{2}-\d{2})", 1)
    day = F.when(part_day != "", F.to_date(part_day)).otherwise(epoch_day(F.unix_seconds("modificationTime")))
    agg = files.groupBy(dataset.alias("dataset"), day.alias("day")).agg(
        F.sum("length").alias("bytes"), F.count(F.lit(1)).alias("files"))
    return agg.withColumn("size", readable_bytes("bytes"))


def readable_bytes(c) -> Column:
    """Bytes in readable units: 1536 -> '1.50 KB'."""
    b = F.col(c).cast("double")
    units = [("TB", 1024.0 ** 4), ("GB", 1024.0 ** 3), ("MB", 1024.0 ** 2), ("KB", 1024.0)]
    out = F.concat(F.format_number(b, 0), F.lit(" B"))
    for name, size in reversed(units):
        out = F.when(b >= size, F.concat(F.format_string("%.2f", b / size), F.lit(" " + name))).otherwise(out)
    return out
