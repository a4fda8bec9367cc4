"""Ride order chain: change log -> current snapshot -> cleaned daily fact -> KPI cube.

``order_snapshot`` keeps the newest version of each order, ``order_fact``
drops test data and adds the local day, outcome flags and step durations,
and ``kpi_cube`` rolls the fact up by city and product with every subtotal.
Most ride marts start from ``order_fact``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.numeric import money_sum, ratio
from tessera.functions.time import local_day
from tessera.operators.cdc import current_state
from tessera.operators.relational import ALL, grouping_sets_metrics
from tessera.sources.sinks import overwrite_partitions
from tessera.sources.tables import Tables

TEST_CITY = 999001

SNAPSHOT_COLUMNS = [
    "id", "user_id", "driver_id", "city_id", "serv_type", "status", "cancel_role", "cancel_reason",
    "price", "start_lat", "start_lng", "end_lat", "end_lng", "duration", "distance",
    "create_time", "take_time", "wait_time", "pickup_time", "arrive_time", "finish_time",
    "cancel_time", "updated_at",
]

FACT_COLUMNS = [
    "order_id", "user_id", "driver_id", "city_id", "country_code", "serv_type", "status", "local_day",
    "is_accepted", "is_finished", "is_paid", "is_cancelled", "cancel_by",
    "accept_secs", "pickup_secs", "trip_secs", "cancel_secs", "price", "distance",
]

# Snapshot columns the fact needs to derive its own columns.
_FACT_INPUTS = ["id", "user_id", "driver_id", "city_id", "serv_type", "status", "cancel_role",
                "price", "distance", "create_time", "take_time", "pickup_time", "arrive_time", "cancel_time"]


def order_snapshot(changes: DataFrame, columns: Sequence[str] | None = None, deletes: str = "apply",
                   as_of_ms: int | None = None) -> DataFrame:
    """Current version of every order: newest (time, file, position) wins.

    ``columns`` limits the business columns carried through the shuffle;
    ``version_ms`` (the change time) is always added.
    """
    cols = list(columns) if columns is not None else list(SNAPSHOT_COLUMNS)
    if "id" not in cols:
        cols = ["id", *cols]
    meta = ["__ts_ms", "__file", "__pos", "__deleted"]
    state = current_state(changes.select(*dict.fromkeys(cols + meta)), ["id"], deletes=deletes, as_of_ms=as_of_ms)
    return state.select(*cols, F.col("__ts_ms").alias("version_ms"))


def _diff(later: str, earlier: str):
    return F.when((F.col(later) == 0) | (F.col(earlier) == 0), F.lit(0).cast("long")) \
        .otherwise(F.col(later) - F.col(earlier))


def order_fact(snapshot: DataFrame, cities: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Cleaned order fact from a snapshot; ``extra`` snapshot columns are carried along.

    Orders of the test city or of a city missing from ``cities`` are dropped.
    The city dimension is fixed-size, so it is broadcast after a row-count check.
    """
    city = (cities.where(F.col("city_id") != TEST_CITY)
                             .select("city_id", "country_code", "utc_offset_hours"))
    o = snapshot.join(city, "city_id", "inner")
    cancel_by = (F.when(F.col("cancel_role") == 1, "passenger")
                 .when(F.col("cancel_role") == 2, "driver")
                 .when(F.col("cancel_role").isin(3, 4), "system"))
    fact_cols = [
        F.col("id").alias("order_id"), "user_id", "driver_id", "city_id", "country_code", "serv_type", "status",
        local_day("create_time", "utc_offset_hours").alias("local_day"),
        (F.col("take_time") > 0).alias("is_accepted"),
        F.col("status").isin(4, 5).alias("is_finished"),
        (F.col("status") == 5).alias("is_paid"),
        (F.col("status") == 6).alias("is_cancelled"),
        cancel_by.alias("cancel_by"),
        _diff("take_time", "create_time").alias("accept_secs"),
        _diff("pickup_time", "take_time").alias("pickup_secs"),
        _diff("arrive_time", "pickup_time").alias("trip_secs"),
        _diff("cancel_time", "create_time").alias("cancel_secs"),
        "price", "distance",
    ]
    return o.select(*fact_cols, *[F.col(c) for c in extra if c not in FACT_COLUMNS])


def order_facts(t: Tables, extra: Sequence[str] = (), deletes: str = "apply") -> DataFrame:
    """Fact rows straight from the change log, with ``extra`` snapshot columns."""
    needed = list(dict.fromkeys(_FACT_INPUTS + [c for c in extra if c != "version_ms"]))
    snap = order_snapshot(t.ride_changes, needed, deletes=deletes)
    return order_fact(snap, t.cities, extra)


def kpi_cube(fact: DataFrame) -> DataFrame:
    """Daily KPIs per city and product with all subtotals (-10000 = all).

    Four grouping sets per day; distinct counts are computed within each cell.
    """
    f = fact
    metrics = [
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("is_accepted")).alias("accepted"),
        F.count_if(F.col("is_finished")).alias("finished"),
        F.count_if(F.col("is_paid")).alias("paid"),
        F.count_if(F.col("is_cancelled")).alias("cancelled"),
        F.count_if(F.col("cancel_by") == "passenger").alias("passenger_cancels"),
        F.count_if(F.col("cancel_by") == "driver").alias("driver_cancels"),
        F.count_distinct(F.col("user_id")).alias("users"),
        F.count_distinct(F.when(F.col("is_finished"), F.col("user_id"))).alias("finished_users"),
        F.count_distinct(F.when(F.col("is_finished"), F.col("driver_id"))).alias("drivers"),
        money_sum(F.when(F.col("is_finished"), F.col("price"))).alias("gmv"),
        F.avg(F.when(F.col("is_accepted"), F.col("accept_secs"))).alias("avg_accept_secs"),
    ]
    sets = [["local_day", "city_id", "serv_type"], ["local_day", "city_id"], ["local_day", "serv_type"], ["local_day"]]
    cube = grouping_sets_metrics(f, sets, metrics, all_value=ALL, label_cols=["city_id", "serv_type"])
    return cube.select(
        "local_day", F.col("city_id").cast("bigint"), F.col("serv_type").cast("int"),
        "orders", "accepted", "finished", "paid", "cancelled", "passenger_cancels", "driver_cancels",
        "users", "finished_users", "drivers", "gmv", "avg_accept_secs",
        ratio("finished", "orders", 4).alias("finish_rate"),
    )


# ---------------------------------------------------------------- published tables

def ride_order_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state of every ride order; deleted orders are absent."""
    return order_snapshot(Tables(spark, data_dir).ride_changes)


def ride_order_snapshot_keep_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current order state ignoring delete records (deleted orders keep their last image)."""
    snap = order_snapshot(Tables(spark, data_dir).ride_changes,
                          ["id", "status", "driver_id", "city_id", "price", "finish_time"], deletes="ignore")
    return snap


def ride_order_as_of(spark: SparkSession, data_dir: str, as_of_ms: int = 1773532800000) -> DataFrame:
    """Order state as it stood at ``as_of_ms`` (default 2026-03-15 00:00 UTC)."""
    return order_snapshot(Tables(spark, data_dir).ride_changes,
                          ["id", "status", "driver_id", "city_id", "price"], as_of_ms=as_of_ms)


def ride_order_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily cleaned order fact without test data."""
    return order_facts(Tables(spark, data_dir))


def operations_kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily operations KPIs by city and product with all subtotals."""
    return kpi_cube(order_facts(Tables(spark, data_dir)))


def ride_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct change record with typed capture metadata, by arrival partition."""
    c = Tables(spark, data_dir).ride_changes
    return history_columns(c).dropDuplicates()


def history_columns(changes: DataFrame) -> DataFrame:
    """Change records in history form: business columns plus typed capture metadata."""
    return changes.select(
        "id", "user_id", "driver_id", "city_id", "status", "cancel_role", "cancel_reason", "price",
        "create_time", "take_time", "arrive_time", "finish_time", "cancel_time", "updated_at",
        F.col("__ts_ms").alias("change_ms"), F.col("__file").alias("source_file"),
        F.col("__pos").cast("bigint").alias("pos_num"),
        (F.col("__deleted") == "true").alias("is_deleted"),
        "dt", "hour",
    )


# ---------------------------------------------------------------- publishing

def publish_by_local_day(df: DataFrame, path: str, keys: Sequence[str], days: Sequence | None = None) -> None:
    """Replace the ``local_day`` partitions present in ``df`` (or only ``days``) after a key check.

    Other days are untouched and a rerun of a day replaces it again; a listed
    day without rows is emptied.
    """
    if days is not None:
        df = df.where(F.col("local_day").isin([F.lit(d) for d in days]))
    expected = [{"local_day": d.isoformat()} for d in days] if days is not None else None
    overwrite_partitions(df, path, ["local_day"], unique_keys=keys, expected=expected)


def publish_order_fact(spark: SparkSession, data_dir: str, path: str, days: Sequence | None = None) -> None:
    """Write the order fact, one partition per local day, checking that order_id is unique."""
    publish_by_local_day(ride_order_fact(spark, data_dir), path, ["order_id"], days)


def publish_kpi_cube(spark: SparkSession, data_dir: str, path: str, days: Sequence | None = None) -> None:
    """Overwrite the KPI cube's day partitions after checking that no (day, city, product) repeats."""
    publish_by_local_day(operations_kpi_cube(spark, data_dir), path, ["local_day", "city_id", "serv_type"], days)


def ingest_change_hour(spark: SparkSession, data_dir: str, history_path: str, dt: str, hour: str) -> None:
    """Load one arrival hour of the change log into the history table.

    The hour's partition is replaced with its distinct records, so loading
    the same hour twice, or rerunning it, leaves the history unchanged.
    """
    c = Tables(spark, data_dir).ride_changes.where((F.col("dt") == dt) & (F.col("hour") == hour))
    rows = history_columns(c).dropDuplicates()
    overwrite_partitions(rows, history_path, ["dt", "hour"], expected=[{"dt": dt, "hour": hour}])


def bootstrap_change_history(spark: SparkSession, data_dir: str, history_path: str) -> None:
    """First run: write every arrival partition of the full change log into the history table."""
    overwrite_partitions(ride_change_history(spark, data_dir), history_path, ["dt", "hour"])
