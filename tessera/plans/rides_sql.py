"""Reference SQL (DuckDB dialect) for the ride order chain.

Each constant states, over the raw tables registered as views under their
own names, what the job of the same name returns.  The test suite runs both
and compares them.  Dates are derived from epoch numbers, as in the jobs.
"""

# Current version of each order; newest (__ts_ms, __file, numeric __pos) wins, deletes drop.
RIDE_ORDER_SNAPSHOT_SQL = """
WITH d AS (SELECT DISTINCT * FROM ride_changes),
r AS (
  SELECT *, row_number() OVER (PARTITION BY id
           ORDER BY __ts_ms DESC, __file DESC, CAST(__pos AS HUGEINT) DESC) AS rn
  FROM d)
SELECT id, user_id, driver_id, city_id, serv_type, status, cancel_role, cancel_reason, price,
       start_lat, start_lng, end_lat, end_lng, duration, distance, create_time, take_time,
       wait_time, pickup_time, arrive_time, finish_time, cancel_time, updated_at,
       __ts_ms AS version_ms
FROM r WHERE rn = 1 AND __deleted <> 'true'
"""

# Same, but delete records are discarded before ranking.
RIDE_ORDER_SNAPSHOT_KEEP_DELETES_SQL = """
WITH d AS (SELECT DISTINCT * FROM ride_changes WHERE __deleted <> 'true'),
r AS (
  SELECT *, row_number() OVER (PARTITION BY id
           ORDER BY __ts_ms DESC, __file DESC, CAST(__pos AS HUGEINT) DESC) AS rn
  FROM d)
SELECT id, status, driver_id, city_id, price, finish_time, __ts_ms AS version_ms
FROM r WHERE rn = 1
"""

# State at 2026-03-15 00:00 UTC from changes made by then.
RIDE_ORDER_AS_OF_SQL = """
WITH d AS (SELECT DISTINCT * FROM ride_changes WHERE __ts_ms <= 1773532800000),
r AS (
  SELECT *, row_number() OVER (PARTITION BY id
           ORDER BY __ts_ms DESC, __file DESC, CAST(__pos AS HUGEINT) DESC) AS rn
  FROM d)
SELECT id, status, driver_id, city_id, price, __ts_ms AS version_ms
FROM r WHERE rn = 1 AND __deleted <> 'true'
"""

# Every distinct change record in history form.
RIDE_CHANGE_HISTORY_SQL = """
SELECT DISTINCT id, user_id, driver_id, city_id, status, cancel_role, cancel_reason, price,
       create_time, take_time, arrive_time, finish_time, cancel_time, updated_at,
       __ts_ms AS change_ms, __file AS source_file, CAST(__pos AS BIGINT) AS pos_num,
       (__deleted = 'true') AS is_deleted, dt, hour
FROM ride_changes
"""

# Snapshot with every column the marts need (internal building block).
_SNAPSHOT_ALL = """
WITH d AS (SELECT DISTINCT * FROM ride_changes),
r AS (
  SELECT *, row_number() OVER (PARTITION BY id
           ORDER BY __ts_ms DESC, __file DESC, CAST(__pos AS HUGEINT) DESC) AS rn
  FROM d)
SELECT * EXCLUDE (rn) FROM r WHERE rn = 1 AND __deleted <> 'true'
"""

# Cleaned fact rows plus the snapshot columns that marts use (internal building block).
FACT_WIDE_SQL = f"""
WITH s AS ({_SNAPSHOT_ALL})
SELECT s.id AS order_id, s.user_id, s.driver_id, s.city_id, c.country_code, s.serv_type, s.status,
       DATE '1970-01-01' + CAST(floor((s.create_time + c.utc_offset_hours * 3600) / 86400) AS INTEGER) AS local_day,
       s.take_time > 0 AS is_accepted, s.status IN (4, 5) AS is_finished, s.status = 5 AS is_paid,
       s.status = 6 AS is_cancelled,
       CASE WHEN s.cancel_role = 1 THEN 'passenger' WHEN s.cancel_role = 2 THEN 'driver'
            WHEN s.cancel_role IN (3, 4) THEN 'system' END AS cancel_by,
       CASE WHEN s.take_time = 0 OR s.create_time = 0 THEN 0 ELSE s.take_time - s.create_time END AS accept_secs,
       CASE WHEN s.pickup_time = 0 OR s.take_time = 0 THEN 0 ELSE s.pickup_time - s.take_time END AS pickup_secs,
       CASE WHEN s.arrive_time = 0 OR s.pickup_time = 0 THEN 0 ELSE s.arrive_time - s.pickup_time END AS trip_secs,
       CASE WHEN s.cancel_time = 0 OR s.create_time = 0 THEN 0 ELSE s.cancel_time - s.create_time END AS cancel_secs,
       s.price, s.distance,
       s.create_time, s.take_time, s.pickup_time, s.arrive_time, s.finish_time, s.cancel_time,
       s.start_lat, s.start_lng, s.end_lat, s.end_lng, s.reward, s.cancel_reason
FROM s JOIN cities c ON s.city_id = c.city_id
WHERE s.city_id <> 999001
"""

RIDE_ORDER_FACT_SQL = f"""
SELECT order_id, user_id, driver_id, city_id, country_code, serv_type, status, local_day,
       is_accepted, is_finished, is_paid, is_cancelled, cancel_by, accept_secs, pickup_secs,
       trip_secs, cancel_secs, price, distance
FROM ({FACT_WIDE_SQL})
"""

# Daily KPIs with all subtotals of city and product (-10000 = all).
OPERATIONS_KPI_CUBE_SQL = f"""
WITH f AS ({FACT_WIDE_SQL})
SELECT local_day,
       CASE WHEN GROUPING(city_id) = 1 THEN -10000 ELSE city_id END AS city_id,
       CASE WHEN GROUPING(serv_type) = 1 THEN -10000 ELSE serv_type END AS serv_type,
       count(*) AS orders,
       count(*) FILTER (WHERE is_accepted) AS accepted,
       count(*) FILTER (WHERE is_finished) AS finished,
       count(*) FILTER (WHERE is_paid) AS paid,
       count(*) FILTER (WHERE is_cancelled) AS cancelled,
       count(*) FILTER (WHERE cancel_by = 'passenger') AS passenger_cancels,
       count(*) FILTER (WHERE cancel_by = 'driver') AS driver_cancels,
       count(DISTINCT user_id) AS users,
       count(DISTINCT CASE WHEN is_finished THEN user_id END) AS finished_users,
       count(DISTINCT CASE WHEN is_finished THEN driver_id END) AS drivers,
       CAST(COALESCE(sum(CASE WHEN is_finished THEN price END), 0) AS DECIMAL(20, 2)) AS gmv,
       avg(CASE WHEN is_accepted THEN accept_secs END) AS avg_accept_secs,
       round(count(*) FILTER (WHERE is_finished) / count(*), 4) AS finish_rate
FROM f
GROUP BY GROUPING SETS ((local_day, city_id, serv_type), (local_day, city_id), (local_day, serv_type), (local_day))
"""
