import datetime as dt

import pytest

from tessera.functions.time import epoch_ms_day
from tessera.plans import app_events, checks
from tessera.plans import app_events_sql as q
from tests.compare import assert_same

CASES = [
    ("client_event_detail", app_events.client_event_detail, q.CLIENT_EVENT_DETAIL_SQL),
    ("active_users", app_events.active_users, q.ACTIVE_USERS_SQL),
    ("ordered_funnel", app_events.ordered_funnel, q.ORDERED_FUNNEL_SQL),
    ("device_last_seen", app_events.device_last_seen, q.DEVICE_LAST_SEEN_SQL),
    ("user_labels", app_events.user_labels, q.USER_LABELS_SQL),
    ("duplicate_change_records", checks.duplicate_change_records, q.DUPLICATE_CHANGE_RECORDS_SQL),
    ("partition_row_counts", checks.partition_row_counts, q.PARTITION_ROW_COUNTS_SQL),
    ("volume_check", checks.volume_check, q.VOLUME_CHECK_SQL),
    ("driver_snapshot_merge", checks.driver_snapshot_merge, q.DRIVER_SNAPSHOT_MERGE_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf_dir, duck, name, fn, sql):
    assert_same(fn(spark, sf_dir), duck, sql)


def test_device_table_merged_day_by_day_equals_one_pass(spark, sf_dir):
    events = app_events.client_event_detail(spark, sf_dir).withColumn("d", epoch_ms_day("event_ms"))
    days = sorted(r.d for r in events.select("d").where("d IS NOT NULL").distinct().collect())
    stored = app_events.device_visits(events.where(events.d == days[0]))
    for d in days[1:]:
        stored = app_events.merge_device_visits(stored, app_events.device_visits(events.where(events.d == d)))
        stored = stored.checkpoint()
    one_pass = app_events.device_last_seen(spark, sf_dir)
    assert stored.exceptAll(one_pass).count() == 0
    assert one_pass.exceptAll(stored).count() == 0


def test_odd_envelopes_are_flattened_and_flagged(spark):
    # Made-up envelopes: padded user id, mixed-case platform, truncated JSON, '0' time, empty and null lists.
    rows = [
        ("1.1.1.1", 5, (" 42 ", "IOS ", "1", "dv-1", "c"),
         [("1700000000000", "home_show", "home", "app", '{"city_id":"3"}'),
          ("0", "order_create", "home", "app", '{"order_id":"9","ci'),
          ("x1", "pay_success", "home", "app", None)]),
        ("1.1.1.1", 5, (" 42 ", "IOS ", "1", "dv-1", "c"),
         [("1700000000000", "home_show", "home", "app", '{"city_id":"3"}'),
          ("0", "order_create", "home", "app", '{"order_id":"9","ci'),
          ("x1", "pay_success", "home", "app", None)]),
        ("2.2.2.2", 6, ("", "android", "1", "dv-2", "c"), []),
        ("3.3.3.3", 7, (None, None, None, None, None), None),
    ]
    from tessera.sources.tables import schema_of

    env = spark.createDataFrame(rows, schema_of("app_logs"))
    out = app_events.flatten_envelopes(env).orderBy("event_name").collect()
    assert len(out) == 3
    home, order, pay = out
    assert (home.user_id, home.platform, home.event_ms, home.city_id, home.is_malformed) == ("42", "ios",
                                                                                             1700000000000, 3, False)
    assert (order.event_ms, order.order_id, order.is_malformed) == (None, None, True)
    assert (pay.event_ms, pay.is_malformed) == (None, False)


def test_driver_snapshot_partition_is_checked_and_replaced(spark, sf_dir, scratch):
    path = f"{scratch}/driver_dim"
    checks.publish_driver_snapshot(spark, sf_dir, path, dt.date(2026, 3, 31))
    checks.publish_driver_snapshot(spark, sf_dir, path, dt.date(2026, 3, 31))
    got = spark.read.parquet(path)
    assert got.count() == got.select("id").distinct().count()
    assert got.count() == checks.driver_snapshot_merge(spark, sf_dir).count()
