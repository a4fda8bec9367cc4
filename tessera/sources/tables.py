"""Declared schemas of the raw feeds and a loader for a warehouse folder.

Schemas are applied on read, never inferred, so a feed that drifts fails
loudly instead of silently changing types.  Each table is one Parquet dataset
named ``<folder>/<table>.parquet``; a dataset may be a single file or a
directory of part files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RIDE_CHANGES = """
id BIGINT, user_id BIGINT, driver_id BIGINT, city_id BIGINT, serv_type INT,
driver_serv_type INT, status INT, cancel_role TINYINT, cancel_reason STRING,
price DECIMAL(10,2), reward DECIMAL(10,2),
start_lng DECIMAL(10,6), start_lat DECIMAL(10,6), end_lng DECIMAL(10,6), end_lat DECIMAL(10,6),
duration BIGINT, distance BIGINT,
create_time BIGINT, take_time BIGINT, wait_time BIGINT, pickup_time BIGINT,
arrive_time BIGINT, finish_time BIGINT, cancel_time BIGINT, updated_at STRING,
__ts_ms BIGINT, __db STRING, __table STRING, __file STRING, __pos STRING, __row STRING,
__deleted STRING, dt STRING, hour STRING
"""

TRIP_PAYMENTS = """
id BIGINT, driver_id BIGINT, coupon_id BIGINT, create_time BIGINT, modify_time BIGINT,
mode INT, status INT, pay_type INT, price DECIMAL(10,2), amount DECIMAL(10,2),
coupon_amount DECIMAL(10,2), bonus DECIMAL(10,2), balance DECIMAL(10,2),
currency STRING, country STRING
"""

DRIVER_PROFILES = """
id BIGINT, city_id BIGINT, team_id BIGINT, register_time BIGINT, login_time BIGINT,
inviter_id BIGINT, serv_mode INT, serv_status INT, block INT, serv_type TINYINT,
is_bind TINYINT, fault TINYINT, avg_score DECIMAL(10,4)
"""

ONLINE_RANGES = "driver_id BIGINT, driver_onlinerange INT, driver_freerange INT, dt STRING"

GPS_POINTS = """
gps_id STRING, driver_id BIGINT, order_id BIGINT, latitude DOUBLE, longitude DOUBLE,
times BIGINT, dt STRING, hour STRING
"""

DISPATCH_LOGS = "event_name STRING, event_values STRING, server_time BIGINT, dt STRING"

APP_LOGS = """
ip STRING, timestamp BIGINT,
common STRUCT<user_id: STRING, platform: STRING, app_version: STRING, device_id: STRING, channel: STRING>,
events ARRAY<STRUCT<event_time: STRING, event_name: STRING, page: STRING, source: STRING, event_value: STRING>>
"""

WALLET_LEDGER = """
order_no STRING, currency STRING, originator_id STRING, originator_type STRING,
affiliate_id STRING, affiliate_type STRING, sub_service_type STRING, order_status STRING,
amount BIGINT, fee_amount BIGINT, create_time TIMESTAMP, update_time TIMESTAMP
"""

LOAN_INSTALMENTS = """
order_id STRING, user_id BIGINT, loan_time TIMESTAMP, total_period INT, current_period INT,
current_repayment_status INT, repayment_time TIMESTAMP, real_repayment_time TIMESTAMP,
month_total_amount BIGINT
"""

CITIES = """
city_id BIGINT, city_name STRING, country_code STRING, utc_offset_hours INT,
center_lat DOUBLE, center_lng DOUBLE, opened_date DATE
"""

STAFF_TREE = "id BIGINT, leader_id BIGINT, job_id INT, staff_name STRING, city_id BIGINT, hired_date DATE"

SERVICE_AREAS = """
area_id BIGINT, bd_id BIGINT, city_id BIGINT, area_name STRING,
points ARRAY<STRUCT<lat: DOUBLE, lng: DOUBLE>>
"""

SCHEMAS = {
    "ride_changes": RIDE_CHANGES,
    "trip_payments": TRIP_PAYMENTS,
    "driver_profiles": DRIVER_PROFILES,
    "online_ranges": ONLINE_RANGES,
    "gps_points": GPS_POINTS,
    "dispatch_logs": DISPATCH_LOGS,
    "app_logs": APP_LOGS,
    "wallet_ledger": WALLET_LEDGER,
    "loan_instalments": LOAN_INSTALMENTS,
    "cities": CITIES,
    "staff_tree": STAFF_TREE,
    "service_areas": SERVICE_AREAS,
}

# Dimensions whose size does not grow with the business volume; Spark
# broadcasts them by their size in bytes.
FIXED_DIMENSIONS = ("cities", "staff_tree", "service_areas")


def schema_of(name: str) -> str:
    return " ".join(SCHEMAS[name].split())


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of a warehouse folder with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(schema_of(name))
    return reader.parquet(table_path(folder, name))


class Tables:
    """Lazy access to the tables of one warehouse folder: ``Tables(spark, d).ride_changes``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)
