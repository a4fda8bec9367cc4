import pytest

from tessera.plans import rides, rides_sql
from tests.compare import assert_same

CASES = [
    ("ride_order_snapshot", rides.ride_order_snapshot, rides_sql.RIDE_ORDER_SNAPSHOT_SQL),
    ("ride_order_snapshot_keep_deletes", rides.ride_order_snapshot_keep_deletes,
     rides_sql.RIDE_ORDER_SNAPSHOT_KEEP_DELETES_SQL),
    ("ride_order_as_of", rides.ride_order_as_of, rides_sql.RIDE_ORDER_AS_OF_SQL),
    ("ride_change_history", rides.ride_change_history, rides_sql.RIDE_CHANGE_HISTORY_SQL),
    ("ride_order_fact", rides.ride_order_fact, rides_sql.RIDE_ORDER_FACT_SQL),
    ("operations_kpi_cube", rides.operations_kpi_cube, rides_sql.OPERATIONS_KPI_CUBE_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf_dir, duck, name, fn, sql):
    assert_same(fn(spark, sf_dir), duck, sql)
