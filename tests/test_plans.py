"""Plan checks: no Python UDFs, no cartesian or nested-loop joins, no single-partition exchange over fact data."""

import pytest

from tests.test_odd_rows import CASES

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "SinglePartition"]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_plan_has_no_forbidden_operators(spark, small_dir, name, fn, sql):
    plan = fn(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert [f for f in FORBIDDEN if f in plan] == []


def test_scans_prune_columns_and_push_filters(spark, small_dir):
    from tessera.plans import payments

    plan = payments.payment_incremental_extract(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [Or(" in plan
    from tessera.plans import gps

    spark.conf.set("spark.sql.maxMetadataStringLength", 1000)
    for job, column in ((gps.lost_devices, "times"), (gps.frequent_places, "times"), (payments.negative_balance_streak, "modify_time")):
        pushed = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString().split("PushedFilters: ")[1].split("ReadSchema")[0]
        assert f"GreaterThanOrEqual({column}," in pushed
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    from tessera.plans import rides

    snap = rides.ride_order_snapshot_keep_deletes(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    read_schema = snap[snap.index("ReadSchema:"):].split("\n")[0]
    assert "cancel_reason" not in read_schema and "start_lat" not in read_schema
