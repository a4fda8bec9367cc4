"""Every job against its reference SQL on the small folder with NULLs, repeated rows and repeated keys."""

import os

import pytest

from tests import test_app_events, test_gps, test_payments, test_ride_marts, test_rides, test_timeseries, test_wallet
from tests.compare import assert_same
from tests.conftest import data_root, duck_for

CASES = [c for m in (test_rides, test_ride_marts, test_payments, test_timeseries, test_gps, test_wallet,
                     test_app_events) for c in m.CASES]


@pytest.fixture(scope="module")
def odd_dir():
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="module")
def odd_duck(odd_dir):
    con = duck_for(odd_dir)
    yield con
    con.close()


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_odd_rows_match_reference_sql(spark, odd_dir, odd_duck, name, fn, sql):
    assert_same(fn(spark, odd_dir), odd_duck, sql)
