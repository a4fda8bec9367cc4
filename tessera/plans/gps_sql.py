"""Reference SQL (DuckDB dialect) for the GPS and location jobs."""

from tessera.plans.rides_sql import FACT_WIDE_SQL

_F = f"f AS ({FACT_WIDE_SQL})"

_VALID_TRACK = """
SELECT DISTINCT * FROM gps_points
WHERE order_id <> 0 AND latitude IS NOT NULL AND longitude IS NOT NULL AND NOT (latitude = 0 AND longitude = 0)
"""

# Time-ordered track per order, first 9,999 points.
ORDER_TRAJECTORY_SQL = f"""
WITH p AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY times, latitude, longitude) rn
           FROM ({_VALID_TRACK}))
SELECT order_id, CAST(count(*) AS INTEGER) points, min(times) first_ms, max(times) last_ms,
       list({{'ts': times, 'lat': latitude, 'lng': longitude}} ORDER BY rn) track
FROM p WHERE rn <= 9999 GROUP BY order_id
"""

# Positions at acceptance, pickup and arrival.
EVENT_LOCATIONS_SQL = f"""
WITH {_F}, p AS ({_VALID_TRACK}),
o AS (SELECT order_id, take_time, pickup_time, arrive_time FROM f WHERE take_time > 0),
tk AS (SELECT order_id, lat, lng FROM (
        SELECT o.order_id, p.latitude lat, p.longitude lng,
               row_number() OVER (PARTITION BY o.order_id ORDER BY p.times, p.latitude, p.longitude) rn
        FROM o JOIN p USING (order_id) WHERE p.times >= o.take_time * 1000) WHERE rn = 1),
pk AS (SELECT order_id, lat, lng FROM (
        SELECT o.order_id, p.latitude lat, p.longitude lng,
               row_number() OVER (PARTITION BY o.order_id ORDER BY p.times, p.latitude, p.longitude) rn
        FROM o JOIN p USING (order_id) WHERE o.pickup_time > 0 AND p.times >= o.pickup_time * 1000) WHERE rn = 1),
ar AS (SELECT order_id, lat, lng FROM (
        SELECT o.order_id, p.latitude lat, p.longitude lng,
               row_number() OVER (PARTITION BY o.order_id ORDER BY p.times DESC, p.latitude, p.longitude) rn
        FROM o JOIN p USING (order_id)
        WHERE o.arrive_time > 0 AND o.pickup_time > 0 AND p.times <= o.arrive_time * 1000
          AND p.times >= o.pickup_time * 1000) WHERE rn = 1)
SELECT o.order_id, tk.lat take_lat, tk.lng take_lng, pk.lat pickup_lat, pk.lng pickup_lng,
       ar.lat arrive_lat, ar.lng arrive_lng
FROM o LEFT JOIN tk USING (order_id) LEFT JOIN pk USING (order_id) LEFT JOIN ar USING (order_id)
"""

# Key-value location records.
LOCATION_KV_EXPORT_SQL = f"""
WITH {_F}, t AS ({ORDER_TRAJECTORY_SQL})
SELECT rpad(reverse(CAST(f.order_id AS VARCHAR)), 16, '0') rowkey, f.order_id, f.user_id, f.driver_id,
       f.create_time, f.status,
       CASE WHEN f.start_lat IS NOT NULL AND f.start_lng IS NOT NULL AND NOT (f.start_lat = 0 AND f.start_lng = 0)
            THEN CAST(f.start_lat AS VARCHAR) || ',' || CAST(f.start_lng AS VARCHAR) END start_loc,
       CASE WHEN f.end_lat IS NOT NULL AND f.end_lng IS NOT NULL AND NOT (f.end_lat = 0 AND f.end_lng = 0)
            THEN CAST(f.end_lat AS VARCHAR) || ',' || CAST(f.end_lng AS VARCHAR) END end_loc,
       COALESCE([CAST(x.lat AS VARCHAR) || ',' || CAST(x.lng AS VARCHAR) FOR x IN t.track], []) loc_list
FROM f LEFT JOIN t USING (order_id)
"""

# Night and daytime frequent places and the last place per device.
FREQUENT_PLACES_SQL = """
WITH g AS (SELECT DISTINCT * FROM gps_points
           WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT (latitude = 0 AND longitude = 0)),
w AS (SELECT gps_id, times, round(latitude, 4) lat, round(longitude, 4) lng,
             CAST(floor(times / 3600000) % 24 AS INTEGER) h
      FROM g WHERE DATE '1970-01-01' + CAST(floor(times / 86400000) AS INTEGER)
                   BETWEEN DATE '2026-03-16' AND DATE '2026-03-31'),
k AS (SELECT *, CASE WHEN h IN (2, 3) THEN 'night' WHEN h BETWEEN 8 AND 20 THEN 'day' END kind FROM w),
hc AS (SELECT gps_id, kind, lat, lng, count(*) hits FROM k WHERE kind IS NOT NULL GROUP BY ALL HAVING count(*) > 5),
top AS (SELECT gps_id, kind, CAST(row_number() OVER (PARTITION BY gps_id, kind ORDER BY hits DESC, lat, lng) AS INTEGER)
               rank_no, lat, lng, hits FROM hc),
last AS (SELECT gps_id, 'last' kind, 1 rank_no, lat, lng, CAST(NULL AS BIGINT) hits FROM (
          SELECT *, row_number() OVER (PARTITION BY gps_id ORDER BY times DESC, lat, lng) rn FROM w) WHERE rn = 1)
SELECT * FROM top WHERE rank_no <= 3
UNION ALL SELECT * FROM last
"""

# Devices seen on 2026-03-30 but not on 2026-03-31.
LOST_DEVICES_SQL = """
WITH g AS (SELECT *, DATE '1970-01-01' + CAST(floor(times / 86400000) AS INTEGER) AS day FROM gps_points
           WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT (latitude = 0 AND longitude = 0)),
y AS (SELECT gps_id, times last_ms, latitude lat, longitude lng, driver_id,
             row_number() OVER (PARTITION BY gps_id ORDER BY times DESC, latitude, longitude, driver_id DESC) rn
      FROM g WHERE day = DATE '2026-03-30')
SELECT gps_id, last_ms, lat, lng, driver_id FROM y
WHERE rn = 1 AND gps_id NOT IN (SELECT gps_id FROM g WHERE day = DATE '2026-03-31')
"""

# Every (order, area) pair whose fence contains the pickup point (brute force over all edges).
GEOFENCE_ASSIGNMENT_SQL = f"""
WITH {_F},
p AS (SELECT order_id, local_day, CAST(start_lat AS DOUBLE) py, CAST(start_lng AS DOUBLE) px FROM f
      WHERE start_lat IS NOT NULL AND start_lng IS NOT NULL AND NOT (start_lat = 0 AND start_lng = 0)),
a AS (SELECT area_id, bd_id, city_id, points, len(points) n FROM service_areas
      WHERE points IS NOT NULL AND len(points) >= 3),
e AS (SELECT area_id, bd_id, city_id, points[i].lat ay, points[i].lng ax,
             points[(i % n) + 1].lat by_, points[(i % n) + 1].lng bx
      FROM (SELECT *, unnest(range(1, n + 1)) i FROM a)),
c AS (SELECT p.order_id, p.local_day, e.area_id, e.bd_id, e.city_id,
             sum(CASE WHEN (e.ay > p.py) <> (e.by_ > p.py)
                       AND p.px < e.ax + (p.py - e.ay) * (e.bx - e.ax) / (e.by_ - e.ay) THEN 1 ELSE 0 END) crossings
      FROM p CROSS JOIN e GROUP BY ALL)
SELECT order_id, area_id, bd_id, city_id area_city_id, local_day FROM c WHERE crossings % 2 = 1
"""

# Invalid repeat requests: unfinished order, next order within 1,800 s and 1,000 m at both ends.
REPEAT_REQUEST_MARKS_SQL = f"""
WITH {_F},
o AS (SELECT order_id, user_id, status, create_time,
             CAST(start_lat AS DOUBLE) slat, CAST(start_lng AS DOUBLE) slng,
             CAST(end_lat AS DOUBLE) elat, CAST(end_lng AS DOUBLE) elng FROM f),
n AS (SELECT *, lead(order_id) OVER w n_id, lead(create_time) OVER w n_ct, lead(slat) OVER w n_slat,
             lead(slng) OVER w n_slng, lead(elat) OVER w n_elat, lead(elng) OVER w n_elng
      FROM o WHERE user_id IS NOT NULL AND create_time IS NOT NULL
      WINDOW w AS (PARTITION BY user_id ORDER BY create_time, order_id)
      UNION ALL
      SELECT *, NULL, NULL, NULL, NULL, NULL, NULL FROM o WHERE user_id IS NULL OR create_time IS NULL),
d AS (SELECT order_id, user_id, status, n_id next_order_id, n_ct - create_time gap_secs,
             2 * 6378137.0 * asin(sqrt(CASE WHEN a_s > 1 THEN 1.0 ELSE a_s END)) start_gap_m,
             2 * 6378137.0 * asin(sqrt(CASE WHEN a_e > 1 THEN 1.0 ELSE a_e END)) end_gap_m
      FROM (SELECT *, pow(sin(radians(n_slat - slat) / 2), 2)
                      + cos(radians(slat)) * cos(radians(n_slat)) * pow(sin(radians(n_slng - slng) / 2), 2) a_s,
                      pow(sin(radians(n_elat - elat) / 2), 2)
                      + cos(radians(elat)) * cos(radians(n_elat)) * pow(sin(radians(n_elng - elng) / 2), 2) a_e
            FROM n)
      )
SELECT order_id, user_id, next_order_id, gap_secs, start_gap_m, end_gap_m,
       NOT COALESCE(status NOT IN (4, 5) AND next_order_id IS NOT NULL AND gap_secs <= 1800
                    AND start_gap_m <= 1000 AND end_gap_m <= 1000, false) is_valid
FROM d
"""
