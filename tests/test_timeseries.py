import csv
import datetime as dt
import glob

import pytest

from tessera.plans import timeseries as ts
from tessera.plans import timeseries_sql as q
from tests.compare import assert_same

CASES = [
    ("orders_10min_dashboard", ts.orders_10min_dashboard, q.ORDERS_10MIN_DASHBOARD_SQL),
    ("tiered_drop_alerts", ts.tiered_drop_alerts, q.TIERED_DROP_ALERTS_SQL),
    ("escalate_alerts", ts.escalate_alerts, q.ESCALATE_ALERTS_SQL),
    ("seasonal_alerts", ts.seasonal_alerts, q.SEASONAL_ALERTS_SQL),
    ("same_weekday_baseline", ts.same_weekday_baseline, q.SAME_WEEKDAY_BASELINE_SQL),
    ("period_growth", ts.period_growth, q.PERIOD_GROWTH_SQL),
    ("metric_rules_check", ts.metric_rules_check, q.METRIC_RULES_CHECK_SQL),
    ("missing_city_hours", ts.missing_city_hours, q.MISSING_CITY_HOURS_SQL),
    ("demand_heatmap", ts.demand_heatmap, q.DEMAND_HEATMAP_SQL),
    ("serving_export_city_daily", ts.serving_export_city_daily, q.SERVING_EXPORT_CITY_DAILY_SQL),
    ("daily_city_report_csv", ts.daily_city_report_csv, q.DAILY_CITY_REPORT_CSV_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, small_dir, name, fn, sql):
    from tests.conftest import duck_for

    assert_same(fn(spark, small_dir), duck_for(small_dir), sql)


def test_escalation_resets_and_escalates(spark):
    rows = [(1, i, a) for i, a in enumerate([True, True, False, True, True, True, True, True, False, True])]
    df = spark.createDataFrame(rows, "city_id bigint, bucket_ts bigint, alert boolean")
    out = {r.bucket_ts: (r.streak, r.level) for r in ts.escalation(df).collect()}
    assert [out[i] for i in range(10)] == [(1, 1), (2, 1), (0, 0), (1, 1), (2, 1), (3, 1), (4, 2), (5, 2),
                                           (0, 0), (1, 1)]


def test_serving_day_replace_is_idempotent(spark, small_dir, scratch):
    path = f"{scratch}/serving_city_daily"
    day = dt.date(2026, 3, 5)
    ts.publish_serving_day(spark, small_dir, path, day)
    ts.publish_serving_day(spark, small_dir, path, day)
    ts.publish_serving_day(spark, small_dir, path, dt.date(2026, 3, 6))
    got = spark.read.parquet(path)
    want = ts.serving_export_city_daily(spark, small_dir).where("local_day = DATE'2026-03-05'").count()
    assert got.where("local_day = DATE'2026-03-05'").count() == want
    assert got.where("local_day = DATE'2026-03-06'").count() > 0
    nulls = sum(got.where(f"`{c}` IS NULL").count() for c in got.columns)
    assert nulls == 0


def test_city_report_is_one_csv_with_header(spark, small_dir, scratch):
    path = f"{scratch}/city_report"
    ts.write_daily_city_report(spark, small_dir, path)
    files = glob.glob(f"{path}/part-*.csv")
    assert len(files) == 1
    with open(files[0], newline="") as fh:
        rows = list(csv.reader(fh))
    assert rows[0] == ["local_day", "city_id", "city_name", "orders", "finished", "cancelled", "gmv", "finish_rate"]
    body = [(r[0], int(r[1])) for r in rows[1:]]
    assert body == sorted(body)
    assert len(body) == ts.daily_city_report_csv(spark, small_dir).count()
