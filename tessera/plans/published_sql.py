"""Reference SQL (DuckDB) for the published tables."""

from tessera.plans.app_events_sql import CLIENT_EVENT_DETAIL_SQL
from tessera.plans.rides_sql import RIDE_ORDER_FACT_SQL, RIDE_ORDER_SNAPSHOT_SQL
from tessera.plans.wallet_sql import WALLET_TRANSACTION_STATE_SQL

DAILY_RIDE_PUBLISH_SQL = f"""
WITH days AS (SELECT unnest(generate_series(DATE '2026-03-01', DATE '2026-03-31', INTERVAL 1 DAY))::DATE AS day),
hours AS (SELECT dt::DATE AS day, count(DISTINCT hour) AS n FROM ride_changes WHERE hour BETWEEN '00' AND '23' GROUP BY ALL),
facts AS (
  SELECT local_day AS day, count(*) AS n, count(*) FILTER (is_finished) AS finished, sum(price) FILTER (is_finished) AS gmv
  FROM ({RIDE_ORDER_FACT_SQL}) GROUP BY ALL)
SELECT day, coalesce(h.n, 0) AS input_hours, coalesce(f.n, 0) AS fact_rows, coalesce(f.finished, 0) AS finished_orders,
       coalesce(f.gmv, 0) AS gmv, CASE WHEN h.n = 24 AND f.n > 0 THEN 'published' ELSE 'held' END AS status
FROM days LEFT JOIN hours h USING (day) LEFT JOIN facts f USING (day)
"""

MONITOR_BOARD_SQL = f"""
WITH app AS (
  SELECT event_ms // 300000 * 300 AS bucket_start, count(DISTINCT user_id) AS active_users
  FROM ({CLIENT_EVENT_DETAIL_SQL}) WHERE event_ms <> 0 GROUP BY ALL),
rides AS (
  SELECT create_time // 300 * 300 AS bucket_start, count(*) AS new_orders
  FROM ({RIDE_ORDER_SNAPSHOT_SQL}) WHERE create_time <> 0 GROUP BY ALL),
wallet AS (
  SELECT epoch(create_time)::BIGINT // 300 * 300 AS bucket_start, count(*) AS wallet_transactions, sum(amount) AS wallet_amount
  FROM ({WALLET_TRANSACTION_STATE_SQL}) WHERE order_status = 'SUCCESS' AND epoch(create_time) <> 0 GROUP BY ALL)
SELECT * FROM app FULL JOIN rides USING (bucket_start) FULL JOIN wallet USING (bucket_start)
"""
