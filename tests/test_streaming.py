import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tessera.plans import rides, timeseries, wallet
from tessera.sources.tables import read_table
from tessera.streaming import alerts, jobs
from tessera.streaming import streams_sql as q
from tests.compare import assert_same


def _same_rows(a, b):
    ra = sorted(map(tuple, a.collect()), key=repr)
    rb = sorted(map(tuple, b.select(*a.columns).collect()), key=repr)
    return ra == rb


def _split_by(spark, sf_dir, table, col, dest):
    """Write a table as one file per value of ``col`` in ascending order (arrival order)."""
    df = read_table(spark, sf_dir, table)
    values = sorted(r[0] for r in df.select(col).distinct().collect() if r[0] is not None)
    for i, v in enumerate(values):
        df.where(F.col(col) == v).coalesce(1).write.mode("overwrite").parquet(f"{dest}/part_{i:04d}")
    return [f"{dest}/part_{i:04d}" for i in range(len(values))]


def _stage(spark, parts, src):
    """Expose the given part folders' files in a flat source folder for the file stream."""
    os.makedirs(src, exist_ok=True)
    for p in parts:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                target = f"{src}/{os.path.basename(p)}-{f}"
                if not os.path.exists(target):
                    os.link(f"{p}/{f}", target)


@pytest.mark.parametrize("name,fn,sql", [
    ("ride_snapshot_stream", jobs.ride_snapshot_stream, q.RIDE_SNAPSHOT_STREAM_SQL),
    ("event_counts_stream", jobs.event_counts_stream, q.EVENT_COUNTS_STREAM_SQL),
    ("restate_recent_hours", jobs.restate_recent_hours, q.RESTATE_RECENT_HOURS_SQL),
], ids=["ride_snapshot_stream", "event_counts_stream", "restate_recent_hours"])
def test_single_pass_matches_reference_sql(spark, sf_dir, duck, name, fn, sql):
    assert_same(fn(spark, sf_dir), duck, sql)


def test_snapshot_stream_survives_restart_and_equals_batch(spark, sf_dir, scratch):
    base = f"{scratch}/snap_stream"
    parts = _split_by(spark, sf_dir, "ride_changes", "dt", f"{base}/parts")
    src, root, ckpt = f"{base}/src", f"{base}/state", f"{base}/ckpt"
    half = len(parts) // 2
    _stage(spark, parts[:half], src)
    jobs.run_snapshot_stream(spark, src, root, ckpt, max_files=4)
    _stage(spark, parts[half:], src)
    jobs.run_snapshot_stream(spark, src, root, ckpt, max_files=4)
    cols = ["id", "status", "driver_id", "city_id", "price", "finish_time", "cancel_time", "version_ms"]
    got = jobs.current_snapshot(spark, root).select(*cols)
    want = rides.ride_order_snapshot(spark, sf_dir).select(*cols)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_replayed_batch_gives_same_version(spark, sf_dir, scratch):
    root = f"{scratch}/replay"
    batch = read_table(spark, sf_dir, "ride_changes")
    handler = jobs.snapshot_batch(root)
    handler(batch.where("dt < '2026-03-10'"), 0)
    handler(batch.where("dt >= '2026-03-10'"), 1)
    first = sorted(map(tuple, jobs.current_snapshot(spark, root).collect()), key=repr)
    handler(batch.where("dt >= '2026-03-10'"), 1)
    again = sorted(map(tuple, jobs.current_snapshot(spark, root).collect()), key=repr)
    assert first == again


def test_a_batch_leaves_other_parts_as_they_are(spark, sf_dir, scratch):
    root = f"{scratch}/parts"
    changes = read_table(spark, sf_dir, "ride_changes")
    handler = jobs.snapshot_batch(root)
    handler(changes, 0)
    few = changes.where(F.col("id") == changes.first()["id"])
    handler(few.withColumn("__ts_ms", F.col("__ts_ms") + 10**9), 1)
    handler(few.limit(0), 2)
    files = jobs.vs.read_output(spark, root, "id long").inputFiles()
    assert len([f for f in files if "/v=1/" in f]) == 1 and len([f for f in files if "/v=0/" in f]) > 30
    # the one order may have been deleted by its newest change
    assert abs(jobs.current_snapshot(spark, root).count() - rides.ride_order_snapshot(spark, sf_dir).count()) <= 1


def test_records_of_many_batches_are_one_scan(spark, scratch):
    root = f"{scratch}/records"
    for k in range(4):
        jobs.vs.write_records(spark.createDataFrame([(k, "a")], "n long, day string"), root, k, "day")
    got = jobs.vs.read_records(spark, root, "n long, day string", 2, "day", ["a"])
    assert sorted(r["n"] for r in got.collect()) == [0, 1, 2]
    assert got._jdf.queryExecution().optimizedPlan().toString().count("Relation") == 1


def test_event_count_stream_late_uploads_and_restart(spark, sf_dir, scratch):
    base = f"{scratch}/event_stream"
    env = read_table(spark, sf_dir, "app_logs").withColumn("up_day", F.floor(F.col("timestamp") / 86400000))
    days = sorted(r[0] for r in env.select("up_day").distinct().collect())
    parts = []
    for i, d in enumerate(days):
        p = f"{base}/parts/part_{i:04d}"
        env.where(F.col("up_day") == d).drop("up_day").coalesce(1).write.mode("overwrite").parquet(p)
        parts.append(p)
    src, root, ckpt = f"{base}/src", f"{base}/state", f"{base}/ckpt"
    _stage(spark, parts[: len(parts) // 3], src)
    jobs.run_event_count_stream(spark, src, root, ckpt, max_files=3)
    _stage(spark, parts, src)
    jobs.run_event_count_stream(spark, src, root, ckpt, max_files=3)
    got = jobs.vs.read_output(spark, root, jobs.EVENT_COUNTS)
    want = jobs.window_counts(jobs.event_records(read_table(spark, sf_dir, "app_logs")).dropDuplicates(["event_key"]))
    assert _same_rows(got, want)


def test_restate_stream_in_update_order_equals_state_summary(spark, sf_dir, scratch):
    base = f"{scratch}/restate_stream"
    led = read_table(spark, sf_dir, "wallet_ledger").withColumn("d", F.to_date("update_time"))
    days = sorted(r[0] for r in led.select("d").distinct().collect())
    parts = []
    for i, d in enumerate(days):
        p = f"{base}/parts/part_{i:04d}"
        led.where(F.col("d") == d).drop("d").coalesce(1).write.mode("overwrite").parquet(p)
        parts.append(p)
    src, root, ckpt = f"{base}/src", f"{base}/state", f"{base}/ckpt"
    _stage(spark, parts[: len(parts) // 2], src)
    jobs.run_restate_stream(spark, src, root, ckpt, max_files=5)
    _stage(spark, parts, src)
    jobs.run_restate_stream(spark, src, root, ckpt, max_files=5)
    got = jobs.vs.read_output(spark, f"{root}/summary", jobs.HOURLY_SUMMARY)
    want = jobs.hourly_summary(wallet.wallet_transaction_state(spark, sf_dir))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_streak_levels_continue_carried_state():
    s, lv = alerts.streak_levels(pd.Series([True, True, False, True]), carried=3, threshold=4)
    assert list(s) == [4, 5, 0, 1] and list(lv) == [2, 2, 0, 1]


def test_escalation_stream_equals_batch_across_restart(spark, small_dir, scratch):
    base = f"{scratch}/escalate_stream"
    t = timeseries.tiered_drop_alerts(spark, small_dir).select("city_id", "bucket_ts", "alert") \
        .withColumn("d", F.to_date("bucket_ts"))
    days = sorted(r[0] for r in t.select("d").distinct().collect())
    src = f"{base}/src"
    out, ckpt = f"{base}/out", f"{base}/ckpt"
    schema = "city_id bigint, bucket_ts timestamp, alert boolean"

    def run():
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 2).parquet(src)
        q = (alerts.escalate_stream(stream).writeStream.format("parquet").option("path", out)
             .option("checkpointLocation", ckpt).trigger(availableNow=True).start())
        q.awaitTermination()

    parts = []
    for i, d in enumerate(days):
        p = f"{base}/parts/day_{i:03d}"
        t.where(F.col("d") == d).drop("d").coalesce(1).write.mode("overwrite").parquet(p)
        parts.append(p)
    _stage(spark, parts[:4], src)
    run()
    _stage(spark, parts, src)
    run()
    got = spark.read.parquet(out)
    want = timeseries.escalation(t.drop("d"))
    assert _same_rows(got, want)



