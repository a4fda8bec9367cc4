"""Reference SQL (DuckDB dialect) for the final results of the streaming jobs."""

from tessera.plans.app_events_sql import CLIENT_EVENT_DETAIL_SQL
from tessera.plans.rides_sql import RIDE_ORDER_SNAPSHOT_SQL
from tessera.plans.wallet_sql import WALLET_TRANSACTION_STATE_SQL

# The streamed snapshot equals the batch snapshot on these columns.
RIDE_SNAPSHOT_STREAM_SQL = f"""
SELECT id, status, driver_id, city_id, price, finish_time, cancel_time, version_ms FROM ({RIDE_ORDER_SNAPSHOT_SQL})
"""

# Five-minute counts over every timed event of the distinct envelopes.
EVENT_COUNTS_STREAM_SQL = f"""
SELECT to_timestamp(CAST(floor(event_ms / 300000) AS BIGINT) * 300) window_start, event_name, platform,
       count(*) events, count(DISTINCT user_id) users, count(DISTINCT device_id) devices
FROM ({CLIENT_EVENT_DETAIL_SQL}) WHERE event_ms IS NOT NULL
GROUP BY ALL
"""

# Hourly summary over the latest version of every transaction.
RESTATE_RECENT_HOURS_SQL = f"""
SELECT to_timestamp(CAST(floor(epoch(create_time) / 3600) AS BIGINT) * 3600) AS "hour", service, order_status,
       count(*) txns, CAST(sum(amount) AS BIGINT) amount, count(DISTINCT originator_id) users
FROM ({WALLET_TRANSACTION_STATE_SQL}) GROUP BY ALL
"""
