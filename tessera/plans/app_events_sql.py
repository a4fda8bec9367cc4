"""Reference SQL (DuckDB dialect) for the app-event jobs, data checks and the driver dimension."""

from tessera.plans.rides_sql import FACT_WIDE_SQL

# Flattened client events of distinct envelopes.
CLIENT_EVENT_DETAIL_SQL = """
WITH env AS (SELECT DISTINCT * FROM app_logs),
e AS (SELECT ip, "timestamp", common, unnest(events) ev FROM env WHERE events IS NOT NULL AND len(events) > 0)
SELECT NULLIF(trim(common.user_id), '') user_id, common.device_id device_id, lower(trim(common.platform)) platform,
       common.app_version app_version, common.channel channel, ip, "timestamp" upload_ms,
       ev.event_name event_name, ev.page page,
       CASE WHEN regexp_full_match(ev.event_time, '[0-9]+') AND TRY_CAST(ev.event_time AS BIGINT) <> 0
            THEN TRY_CAST(ev.event_time AS BIGINT) END event_ms,
       ev.event_value event_value,
       CASE WHEN json_valid(ev.event_value) THEN TRY_CAST(json_extract_string(
            CASE WHEN json_valid(ev.event_value) THEN ev.event_value END, '$.order_id') AS BIGINT) END order_id,
       CASE WHEN json_valid(ev.event_value) THEN TRY_CAST(json_extract_string(
            CASE WHEN json_valid(ev.event_value) THEN ev.event_value END, '$.city_id') AS BIGINT) END city_id,
       ev.event_value IS NOT NULL AND NOT json_valid(ev.event_value) is_malformed
FROM e
"""

_EVENTS = f"SELECT * FROM ({CLIENT_EVENT_DETAIL_SQL}) WHERE event_ms IS NOT NULL"
_MS_DAY = "DATE '1970-01-01' + CAST(floor(event_ms / 86400000) AS INTEGER)"

# Daily, weekly and monthly actives per platform and overall.
ACTIVE_USERS_SQL = f"""
WITH e AS (SELECT *, {_MS_DAY} AS d FROM ({_EVENTS})),
g AS (SELECT 'day' grain, d period_start, * FROM e
      UNION ALL SELECT 'week', CAST(d - CAST(isodow(d) - 1 AS INTEGER) AS DATE), * FROM e
      UNION ALL SELECT 'month', CAST(date_trunc('month', d) AS DATE), * FROM e)
SELECT grain, period_start, platform, count(DISTINCT user_id) active_users, count(DISTINCT device_id) active_devices,
       count(*) events, count(*) FILTER (WHERE event_name = 'home_show') home_views
FROM g WHERE platform IS NOT NULL GROUP BY ALL
UNION ALL
SELECT grain, period_start, 'all', count(DISTINCT user_id), count(DISTINCT device_id), count(*),
       count(*) FILTER (WHERE event_name = 'home_show')
FROM g GROUP BY grain, period_start
"""

# Ordered booking funnel per day.
ORDERED_FUNNEL_SQL = f"""
WITH e AS (SELECT * FROM ({_EVENTS}) WHERE user_id IS NOT NULL),
ud AS (SELECT user_id, {_MS_DAY} AS day,
              max(event_ms) FILTER (WHERE event_name = 'home_show') t1,
              max(event_ms) FILTER (WHERE event_name = 'destination_click') t2,
              max(event_ms) FILTER (WHERE event_name = 'price_estimate') t3,
              max(event_ms) FILTER (WHERE event_name = 'request_click') t4,
              max(event_ms) FILTER (WHERE event_name = 'order_create') t5,
              max(event_ms) FILTER (WHERE event_name = 'pay_success') t6
       FROM e GROUP BY ALL),
r AS (SELECT *, CASE WHEN t1 IS NULL THEN 0
                     WHEN t2 IS NULL OR t2 < t1 THEN 1
                     WHEN t3 IS NULL OR t3 < t2 THEN 2
                     WHEN t4 IS NULL OR t4 < t3 THEN 3
                     WHEN t5 IS NULL OR t5 < t4 THEN 4
                     WHEN t6 IS NULL OR t6 < t5 THEN 5 ELSE 6 END reach FROM ud),
steps(step_no, step_name) AS (VALUES (1, 'home_show'), (2, 'destination_click'), (3, 'price_estimate'),
                                     (4, 'request_click'), (5, 'order_create'), (6, 'pay_success')),
x AS (SELECT r.day, s.step_no, s.step_name, r.reach,
             CASE s.step_no WHEN 2 THEN (t2 - t1) / 1000.0 WHEN 3 THEN (t3 - t2) / 1000.0
                            WHEN 4 THEN (t4 - t3) / 1000.0 WHEN 5 THEN (t5 - t4) / 1000.0
                            WHEN 6 THEN (t6 - t5) / 1000.0 END gap
      FROM r CROSS JOIN steps s)
SELECT day, CAST(step_no AS INTEGER) step_no, step_name, count(*) FILTER (WHERE reach >= step_no) users,
       avg(gap) FILTER (WHERE reach >= step_no AND gap < 900) avg_gap_secs
FROM x GROUP BY day, step_no, step_name
"""

# Last-visit table per device.
DEVICE_LAST_SEEN_SQL = f"""
WITH e AS (SELECT * FROM ({CLIENT_EVENT_DETAIL_SQL}) WHERE device_id IS NOT NULL AND event_ms IS NOT NULL),
l AS (SELECT device_id, user_id FROM (
        SELECT device_id, user_id, row_number() OVER (PARTITION BY device_id ORDER BY event_ms DESC,
                                                      user_id DESC NULLS LAST) rn FROM e) WHERE rn = 1)
SELECT device_id, min(event_ms) first_ms, max(event_ms) last_ms, count(*) events, any_value(l.user_id) last_user_id
FROM e JOIN l USING (device_id) GROUP BY device_id
"""

# Rule-based label sets per passenger as of 2026-03-31.
USER_LABELS_SQL = f"""
WITH f AS ({FACT_WIDE_SQL}),
o AS (SELECT user_id, min(local_day) first_day, count(*) FILTER (WHERE is_cancelled) c,
             count(*) FILTER (WHERE is_finished) fin FROM f WHERE user_id IS NOT NULL GROUP BY user_id),
ev AS (SELECT DISTINCT CAST(user_id AS BIGINT) user_id FROM ({CLIENT_EVENT_DETAIL_SQL})
       WHERE regexp_full_match(user_id, '[0-9]+')),
u AS (SELECT COALESCE(o.user_id, ev.user_id) user_id, o.first_day, o.c, o.fin, o.user_id IS NOT NULL has_order,
             ev.user_id IS NOT NULL has_events
      FROM o FULL JOIN ev ON o.user_id = ev.user_id),
l AS (SELECT user_id, list_sort(list_filter([
        CASE WHEN first_day >= DATE '2026-03-25' THEN 'new' END,
        CASE WHEN has_events AND NOT has_order THEN 'browsing_no_order' END,
        CASE WHEN has_order THEN 'ordering' END,
        CASE WHEN c > fin THEN 'cancel_heavy' END], lambda x: x IS NOT NULL)) labels FROM u)
SELECT user_id, labels FROM l WHERE len(labels) > 0
"""

# Change records captured more than once.
DUPLICATE_CHANGE_RECORDS_SQL = """
SELECT id, __ts_ms, __pos, count(*) copies, count(DISTINCT (dt, hour)) partitions, min(dt) first_dt
FROM ride_changes GROUP BY id, __ts_ms, __pos HAVING count(*) > 1
"""

# Rows per expected hourly partition.
PARTITION_ROW_COUNTS_SQL = """
WITH spine AS (SELECT strftime(d.range, '%Y-%m-%d') dt, lpad(CAST(h.range AS VARCHAR), 2, '0') AS "hour"
               FROM range(DATE '2026-03-01', DATE '2026-04-01', INTERVAL 1 DAY) d, range(0, 24) h),
t AS (SELECT 'ride_changes' table_name, dt, hour FROM ride_changes
      UNION ALL SELECT 'gps_points', dt, hour FROM gps_points),
c AS (SELECT table_name, dt, hour, count(*) n FROM t GROUP BY ALL),
names(table_name) AS (VALUES ('ride_changes'), ('gps_points'))
SELECT names.table_name, spine.dt, spine.hour, COALESCE(c.n, 0) rows, COALESCE(c.n, 0) = 0 empty
FROM names CROSS JOIN spine LEFT JOIN c ON c.table_name = names.table_name AND c.dt = spine.dt AND c.hour = spine.hour
"""

# Daily feed volume against seven days earlier.
VOLUME_CHECK_SQL = """
WITH t AS (SELECT 'ride_changes' table_name, dt FROM ride_changes
           UNION ALL SELECT 'gps_points', dt FROM gps_points
           UNION ALL SELECT 'dispatch_logs', dt FROM dispatch_logs),
c AS (SELECT table_name, CAST(dt AS DATE) d, count(*) n FROM t GROUP BY ALL),
spine AS (SELECT DISTINCT c.table_name, CAST(r.range AS DATE) d FROM c,
          range(DATE '2026-03-08', DATE '2026-04-01', INTERVAL 1 DAY) r),
j AS (SELECT s.table_name, s.d, COALESCE(a.n, 0) rows, COALESCE(b.n, 0) base_rows
      FROM spine s LEFT JOIN c a ON a.table_name = s.table_name AND a.d = s.d
      LEFT JOIN c b ON b.table_name = s.table_name AND b.d = s.d - 7),
k AS (SELECT *, CASE WHEN base_rows = 0 THEN NULL ELSE round((base_rows - rows) / base_rows, 4) END AS "drop" FROM j)
SELECT table_name, strftime(d, '%Y-%m-%d') dt, rows, base_rows, "drop",
       CASE WHEN rows = 0 OR base_rows = 0 OR "drop" > 0.45 THEN 'fail' WHEN "drop" > 0.10 THEN 'warn' ELSE 'ok' END status
FROM k
"""

# Driver dimension for 2026-03-31: yesterday's snapshot merged with the day's changed drivers.
DRIVER_SNAPSHOT_MERGE_SQL = """
WITH d AS (SELECT *, DATE '1970-01-01' + CAST(floor(register_time / 86400) AS INTEGER) rd,
                  DATE '1970-01-01' + CAST(floor(login_time / 86400) AS INTEGER) ld FROM driver_profiles),
prev AS (SELECT id, city_id, team_id, register_time,
                CASE WHEN ld >= DATE '2026-03-31' THEN 0 ELSE login_time END login_time, serv_status, avg_score
         FROM d WHERE rd < DATE '2026-03-31'),
delta AS (SELECT id, city_id, team_id, register_time, login_time, serv_status, avg_score
          FROM d WHERE rd = DATE '2026-03-31' OR ld = DATE '2026-03-31')
SELECT * FROM delta
WHERE id NOT IN (SELECT id FROM prev)
   OR login_time >= (SELECT p.login_time FROM prev p WHERE p.id = delta.id)
UNION ALL
SELECT * FROM prev
WHERE id NOT IN (SELECT id FROM delta)
   OR login_time > (SELECT x.login_time FROM delta x WHERE x.id = prev.id)
"""
