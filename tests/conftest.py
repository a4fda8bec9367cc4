import os
import tempfile

import pytest

from tessera.session import build_session

TABLES = [
    "ride_changes", "trip_payments", "driver_profiles", "online_ranges", "gps_points", "dispatch_logs",
    "app_logs", "wallet_ledger", "wallet_users", "loan_instalments", "cities", "staff_tree", "service_areas", "orders",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def scratch():
    return tempfile.mkdtemp(prefix="tessera-test-", dir="/tmp")


@pytest.fixture(scope="session")
def spark(scratch):
    s = build_session("local[4]", app_name="tessera-tests", shuffle_partitions=8,
                      extra={"spark.sql.warehouse.dir": f"{scratch}/warehouse",
                             "spark.driver.memory": "4g"})
    s.sparkContext.setLogLevel("ERROR")
    if not s.conf.get("spark.checkpoint.dir", None):
        s.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf_dir():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(data_root(), "sf0.001")


def duck_for(folder: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


@pytest.fixture(scope="session")
def duck(sf_dir):
    con = duck_for(sf_dir)
    yield con
    con.close()
