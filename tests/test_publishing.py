import datetime as dt
import glob
import json
import os

from pyspark.sql import functions as F

from tessera.plans import app_events, checks, dispatch, gps, ride_marts, rides, timeseries


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_fact_and_cube_day_partitions_rerun(spark, small_dir, scratch):
    fact_path, cube_path = f"{scratch}/pub_fact", f"{scratch}/pub_cube"
    rides.publish_order_fact(spark, small_dir, fact_path)
    d = dt.date(2026, 3, 10)
    rides.publish_order_fact(spark, small_dir, fact_path, days=[d])
    stored = spark.read.parquet(fact_path)
    want = rides.ride_order_fact(spark, small_dir)
    assert stored.count() == want.count()
    assert stored.where(F.col("local_day") == F.lit(d)).count() == want.where(F.col("local_day") == F.lit(d)).count()
    rides.publish_kpi_cube(spark, small_dir, cube_path)
    rides.publish_kpi_cube(spark, small_dir, cube_path, days=[d])
    cols = rides.operations_kpi_cube(spark, small_dir).columns
    assert _rows(spark.read.parquet(cube_path).select(*cols)) == _rows(rides.operations_kpi_cube(spark, small_dir))
    wide_path = f"{scratch}/pub_wide"
    dispatch.publish_order_wide_fact(spark, small_dir, wide_path, days=[d])
    assert spark.read.parquet(wide_path).select("local_day").distinct().count() == 1


def test_change_history_bootstrap_and_hour_reruns(spark, small_dir, scratch):
    path = f"{scratch}/history"
    rides.ingest_change_hour(spark, small_dir, path, "2026-03-05", "10")
    rides.ingest_change_hour(spark, small_dir, path, "2026-03-05", "11")
    want = rides.ride_change_history(spark, small_dir).where("dt = '2026-03-05' AND hour IN ('10', '11')")
    first = spark.read.schema(want.schema).parquet(path)
    assert _rows(first.select(*want.columns)) == _rows(want)
    path2 = f"{scratch}/history_full"
    rides.bootstrap_change_history(spark, small_dir, path2)
    rides.ingest_change_hour(spark, small_dir, path2, "2026-03-05", "10")
    rides.ingest_change_hour(spark, small_dir, path2, "2026-03-05", "10")
    full = rides.ride_change_history(spark, small_dir)
    assert _rows(spark.read.schema(full.schema).parquet(path2).select(*full.columns)) == _rows(full)


def test_dashboard_precreate_and_upsert_are_idempotent(spark, small_dir, scratch):
    path = f"{scratch}/dash"
    day = dt.date(2026, 3, 12)
    start = int(dt.datetime(2026, 3, 12, tzinfo=dt.timezone.utc).timestamp())
    timeseries.precreate_dashboard_day(spark, small_dir, path, day)
    zeros = timeseries.read_dashboard(spark, path)
    assert zeros.count() == 144 * (spark.read.parquet(f"{small_dir}/cities.parquet").count()) * 5
    assert zeros.where("orders <> 0").count() == 0
    timeseries.upsert_dashboard_window(spark, small_dir, path, start + 36000, start + 43200)
    once = _rows(timeseries.read_dashboard(spark, path))
    timeseries.upsert_dashboard_window(spark, small_dir, path, start + 36000, start + 43200)
    assert _rows(timeseries.read_dashboard(spark, path)) == once
    want = timeseries.orders_10min_dashboard(spark, small_dir).where(F.to_date("bucket_ts") == F.lit(day))
    assert once == _rows(want)


def test_exports(spark, small_dir, scratch):
    csv_dir = f"{scratch}/unpaid_csv"
    ride_marts.export_bad_debt_ranking(spark, small_dir, csv_dir)
    lines = sum(len(open(f).read().splitlines()) - 1 for f in glob.glob(f"{csv_dir}/part-*.csv"))
    assert lines == ride_marts.bad_debt_ranking(spark, small_dir).count()
    ev_path, q_path = f"{scratch}/events", f"{scratch}/quarantine"
    app_events.publish_client_events(spark, small_dir, ev_path, q_path)
    assert spark.read.parquet(ev_path).count() == app_events.client_event_detail(spark, small_dir).count()
    assert spark.read.parquet(q_path).where("NOT is_malformed").count() == 0
    snap_path = f"{scratch}/snapshot"
    checks.publish_ride_snapshot(spark, small_dir, snap_path)
    assert spark.read.parquet(snap_path).count() == rides.ride_order_snapshot(spark, small_dir).count()
    out = f"{scratch}/kv_store"
    os.makedirs(out, exist_ok=True)

    def writer(batch):
        with open(f"{out}/{os.getpid()}-{id(batch)}.jsonl", "a") as fh:
            for key, row in batch:
                fh.write(json.dumps({"key": str(key)}) + "\n")

    app_events.export_user_labels(spark, small_dir, writer)
    gps.export_locations(spark, small_dir, writer)
    keys = [json.loads(x)["key"] for f in glob.glob(f"{out}/*.jsonl") for x in open(f)]
    assert len(keys) == (app_events.user_labels(spark, small_dir).count()
                         + gps.location_kv_export(spark, small_dir).count())
