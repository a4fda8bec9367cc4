import datetime as dt

import pytest

from tessera.plans import dispatch, payments
from tessera.plans import payments_sql as q
from tests.compare import assert_same

CASES = [
    ("trip_payment_state", payments.trip_payment_state, q.TRIP_PAYMENT_STATE_SQL),
    ("payment_incremental_extract", payments.payment_incremental_extract, q.PAYMENT_INCREMENTAL_EXTRACT_SQL),
    ("negative_balance_streak", payments.negative_balance_streak, q.NEGATIVE_BALANCE_STREAK_SQL),
    ("promotion_usage", payments.promotion_usage, q.PROMOTION_USAGE_SQL),
    ("revenue_monitor", payments.revenue_monitor, q.REVENUE_MONITOR_SQL),
    ("dispatch_funnel", dispatch.dispatch_funnel, q.DISPATCH_FUNNEL_SQL),
    ("order_wide_fact", dispatch.order_wide_fact, q.ORDER_WIDE_FACT_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf_dir, duck, name, fn, sql):
    assert_same(fn(spark, sf_dir), duck, sql)


def test_extract_partition_rerun_is_idempotent(spark, sf_dir, scratch):
    path = f"{scratch}/payment_extract"
    day = dt.date(2026, 3, 10)
    payments.publish_payment_extract(spark, sf_dir, path, day)
    first = spark.read.parquet(path).count()
    payments.publish_payment_extract(spark, sf_dir, path, day)
    payments.publish_payment_extract(spark, sf_dir, path, dt.date(2026, 3, 11))
    again = spark.read.parquet(path)
    assert again.where("dt = '2026-03-10'").count() == first
    assert again.where("dt = '2026-03-11'").count() > 0


def test_paired_distance_uses_shorter_array(spark):
    # Made-up dispatch rows: a truncated payload, an empty list and arrays of different lengths.
    rows = [
        ("dispatch_chose_driver", '{"order_id":"7","city_id":"1","round":"1","driver_ids":[1,2,3],"distances":[50,9]}',
         1, "2026-03-01"),
        ("dispatch_chose_driver", '{"order_id":"7","city_id":"1","round":"1","driver_ids":[4],"distances":[]}',
         2, "2026-03-01"),
        ("dispatch_push_driver", '{"order_id":"7","city_id":"1","round":"1","driver_ids":[],"distances":[]}',
         3, "2026-03-01"),
        ("dispatch_filter_driver", '{"order_id":"7","city_id":"1","rou', 4, "2026-03-01"),
    ]
    logs = spark.createDataFrame(rows, "event_name string, event_values string, server_time bigint, dt string")
    out = dispatch.dispatch_rounds(dispatch.parse_dispatch(logs)).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.chosen_drivers, r.filtered_drivers, r.pushed_drivers, r.min_chosen_m) == (4, 0, 0, 9)


def test_a_longer_dispatch_log_is_grouped_in_more_tasks(spark, monkeypatch):
    # Made-up dispatch rows: every row stands twice in the log.
    monkeypatch.setattr(dispatch, "ROWS_A_TASK", 40)
    payload = '{"order_id":"%d","city_id":"1","round":"1","driver_ids":[%s],"distances":[30,20]}'
    rows = [(f"dispatch_{event}_driver", payload % (order, ids), order, "2026-03-01") for order in range(50)
            for event, ids in (("chose", "1,2,2,null"), ("filter", "1,2"), ("push", "1"))]
    logs = spark.createDataFrame(rows * 2, "event_name string, event_values string, server_time bigint, dt string")
    parsed = dispatch.parse_dispatch(logs)
    rounds = dispatch.dispatch_rounds(parsed)
    assert rounds.rdd.getNumPartitions() == 8
    assert sorted(map(tuple, rounds.collect())) == [(order, 1, 1, 2, 2, 1, 20) for order in range(50)]
    orders = dispatch.dispatch_per_order(parsed).collect()
    assert sorted(tuple(r[c] for c in ("order_id", "rounds", "chosen_drivers", "pushed_drivers", "push_events")) for r in orders) \
        == [(order, 1, 2, 1, 1) for order in range(50)]
