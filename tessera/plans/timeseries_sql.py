"""Reference SQL (DuckDB dialect) for the dashboard, alerts, daily comparisons and checks."""

from tessera.plans.rides_sql import FACT_WIDE_SQL, OPERATIONS_KPI_CUBE_SQL

_F = f"f AS ({FACT_WIDE_SQL})"

# Ten-minute dashboard: each lifecycle step in its own bucket, zero-filled grid, running daily total.
ORDERS_10MIN_DASHBOARD_SQL = f"""
WITH {_F},
m AS (SELECT city_id, serv_type, user_id, 'orders' kind, create_time t FROM f
      UNION ALL SELECT city_id, serv_type, user_id, 'accepted', take_time FROM f
      UNION ALL SELECT city_id, serv_type, user_id, 'picked', pickup_time FROM f
      UNION ALL SELECT city_id, serv_type, user_id, 'finished', arrive_time FROM f WHERE is_finished),
mb AS (SELECT *, CAST(floor(t / 600) * 600 AS BIGINT) b FROM m WHERE t > 0 AND t >= 1772323200 AND t < 1775001600),
c AS (SELECT b, CASE WHEN GROUPING(city_id) = 1 THEN 0 ELSE city_id END city_id,
             CASE WHEN GROUPING(serv_type) = 1 THEN -1 ELSE serv_type END serv_type,
             count(*) FILTER (WHERE kind = 'orders') orders,
             count(DISTINCT user_id) FILTER (WHERE kind = 'orders') users,
             count(*) FILTER (WHERE kind = 'accepted') accepted,
             count(*) FILTER (WHERE kind = 'picked') picked,
             count(*) FILTER (WHERE kind = 'finished') finished
      FROM mb GROUP BY GROUPING SETS ((b, city_id, serv_type), (b, city_id), (b, serv_type), (b))),
g AS (SELECT bk.range b, ci.city_id, s.serv_type
      FROM range(1772323200, 1775001600, 600) bk
      CROSS JOIN (SELECT city_id FROM cities WHERE city_id <> 999001 UNION ALL SELECT 0) ci
      CROSS JOIN (VALUES (1), (2), (3), (4), (-1)) s(serv_type)),
j AS (SELECT g.b, g.city_id, g.serv_type, COALESCE(c.orders, 0) orders, COALESCE(c.users, 0) users,
             COALESCE(c.accepted, 0) accepted, COALESCE(c.picked, 0) picked, COALESCE(c.finished, 0) finished
      FROM g LEFT JOIN c ON g.b = c.b AND g.city_id = c.city_id AND g.serv_type = c.serv_type)
SELECT to_timestamp(b) bucket_ts, city_id, serv_type, orders, users, accepted, picked, finished,
       sum(finished) OVER (PARTITION BY city_id, serv_type, b // 86400 ORDER BY b
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) finished_day_total
FROM j
"""

_ALL_SERIES = f"""
SELECT city_id, CAST(epoch(bucket_ts) AS BIGINT) b, orders, finished
FROM ({ORDERS_10MIN_DASHBOARD_SQL}) WHERE serv_type = -1
"""

# Drop alerts against the same bucket a week earlier.
TIERED_DROP_ALERTS_SQL = f"""
WITH s AS ({_ALL_SERIES}),
j AS (SELECT a.city_id, a.b, a.orders cur, CASE WHEN p.orders > 0 THEN p.orders ELSE 0 END base
      FROM s a JOIN s p ON a.city_id = p.city_id AND p.b = a.b - 604800)
SELECT city_id, to_timestamp(b) bucket_ts, cur, base, base - cur AS "drop",
       (base >= 100 AND base > cur AND (base - cur) / base > 0.8) OR (base > 0 AND base < 100 AND base - cur > 40) alert
FROM j
"""

# Consecutive breaches per city, escalated from the fourth.
ESCALATE_ALERTS_SQL = f"""
WITH t AS ({TIERED_DROP_ALERTS_SQL}),
r AS (SELECT city_id, bucket_ts, alert,
             sum(CASE WHEN alert THEN 0 ELSE 1 END) OVER (PARTITION BY city_id ORDER BY bucket_ts
                                                          ROWS UNBOUNDED PRECEDING) run FROM t),
k AS (SELECT *, CASE WHEN alert THEN row_number() OVER (PARTITION BY city_id, run ORDER BY bucket_ts)
                     - CASE WHEN run = 0 THEN 0 ELSE 1 END ELSE 0 END streak FROM r)
SELECT city_id, bucket_ts, alert, CAST(streak AS INTEGER) streak,
       CAST(CASE WHEN NOT alert THEN 0 WHEN streak < 4 THEN 1 ELSE 2 END AS INTEGER) level
FROM k
"""

# All-city buckets against the same bucket 7 days earlier, band 0.5x..1.5x.
SEASONAL_ALERTS_SQL = f"""
WITH d AS ({_ALL_SERIES}),
s AS (SELECT 'orders' metric, b, orders v FROM d WHERE city_id = 0
      UNION ALL SELECT 'finished', b, finished FROM d WHERE city_id = 0),
j AS (SELECT a.metric, a.b, a.v last_value, p.v compare_value,
             CAST(trunc(p.v * 0.5) AS BIGINT) lower, CAST(trunc(p.v * 1.5) AS BIGINT) upper
      FROM s a JOIN s p ON a.metric = p.metric AND p.b = a.b - 604800)
SELECT metric, to_timestamp(b) bucket_ts, last_value, compare_value, lower, upper,
       CASE WHEN last_value < lower THEN 'low' WHEN last_value > upper THEN 'high' END side,
       (last_value < lower OR last_value > upper) alert
FROM j
"""

_ALL_PRODUCTS = f"SELECT * FROM ({OPERATIONS_KPI_CUBE_SQL}) WHERE serv_type = -10000"

# Daily orders against the same weekday over the four previous weeks.
SAME_WEEKDAY_BASELINE_SQL = f"""
WITH c AS ({_ALL_PRODUCTS}),
j AS (SELECT a.local_day, a.city_id, a.orders, a.finished,
             (COALESCE(w1.orders, 0) + COALESCE(w2.orders, 0) + COALESCE(w3.orders, 0) + COALESCE(w4.orders, 0)) / 4.0
               baseline,
             (COALESCE(w1.finished, 0) + COALESCE(w2.finished, 0) + COALESCE(w3.finished, 0)
               + COALESCE(w4.finished, 0)) / 4.0 finished_baseline
      FROM c a
      LEFT JOIN c w1 ON w1.city_id = a.city_id AND w1.local_day = a.local_day - 7
      LEFT JOIN c w2 ON w2.city_id = a.city_id AND w2.local_day = a.local_day - 14
      LEFT JOIN c w3 ON w3.city_id = a.city_id AND w3.local_day = a.local_day - 21
      LEFT JOIN c w4 ON w4.city_id = a.city_id AND w4.local_day = a.local_day - 28)
SELECT local_day, city_id, orders, baseline, CASE WHEN baseline = 0 THEN NULL ELSE round(orders / baseline, 4) END ratio,
       finished, finished_baseline
FROM j
"""

# Day-over-day and week-over-week change per city.
PERIOD_GROWTH_SQL = f"""
WITH c AS ({_ALL_PRODUCTS})
SELECT a.local_day, a.city_id, a.orders, a.gmv,
       CASE WHEN d.orders <> 0 THEN round(a.orders / d.orders - 1, 4) END orders_dod,
       CASE WHEN w.orders <> 0 THEN round(a.orders / w.orders - 1, 4) END orders_wow,
       CASE WHEN d.gmv <> 0 THEN round(CAST(a.gmv AS DOUBLE) / CAST(d.gmv AS DOUBLE) - 1, 4) END gmv_dod,
       CASE WHEN w.gmv <> 0 THEN round(CAST(a.gmv AS DOUBLE) / CAST(w.gmv AS DOUBLE) - 1, 4) END gmv_wow
FROM c a
LEFT JOIN c d ON d.city_id = a.city_id AND d.local_day = a.local_day - 1
LEFT JOIN c w ON w.city_id = a.city_id AND w.local_day = a.local_day - 7
"""

# Latest applicable drop rule per metric and day on the all-city totals.
METRIC_RULES_CHECK_SQL = f"""
WITH c AS (SELECT * FROM ({OPERATIONS_KPI_CUBE_SQL}) WHERE city_id = -10000 AND serv_type = -10000),
s AS (SELECT local_day, 'orders' metric, CAST(orders AS DOUBLE) value FROM c
      UNION ALL SELECT local_day, 'finished', CAST(finished AS DOUBLE) FROM c
      UNION ALL SELECT local_day, 'gmv', CAST(gmv AS DOUBLE) FROM c),
rules(metric, rule_kind, rule_limit, valid_from) AS (VALUES
      ('orders', 'relative', 0.3, DATE '2026-03-01'), ('orders', 'absolute', 500.0, DATE '2026-03-20'),
      ('finished', 'relative', 0.4, DATE '2026-03-01'), ('gmv', 'relative', 0.5, DATE '2026-03-01')),
j AS (SELECT a.local_day, a.metric, a.value, p.value prev_value
      FROM s a JOIN s p ON a.metric = p.metric AND p.local_day = a.local_day - 1),
r AS (SELECT j.*, rules.rule_kind, CAST(rules.rule_limit AS DOUBLE) rule_limit,
             row_number() OVER (PARTITION BY j.metric, j.local_day ORDER BY rules.valid_from DESC) rn
      FROM j LEFT JOIN rules ON rules.metric = j.metric AND rules.valid_from <= j.local_day)
SELECT local_day, metric, value, prev_value, rule_kind, rule_limit,
       CASE WHEN rule_kind = 'relative' THEN prev_value > 0 AND (prev_value - value) / prev_value > rule_limit
            WHEN rule_kind = 'absolute' THEN prev_value - value > rule_limit END breach
FROM r WHERE rn = 1
"""

# Hours of March 2026 in which an open city had no order.
MISSING_CITY_HOURS_SQL = f"""
WITH {_F},
cells AS (SELECT c.city_id, CAST(d.range AS DATE) AS day, CAST(h.range AS INTEGER) AS hour
          FROM cities c, range(DATE '2026-03-01', DATE '2026-04-01', INTERVAL 1 DAY) d, range(0, 24) h
          WHERE c.city_id <> 999001 AND (c.opened_date IS NULL OR CAST(d.range AS DATE) >= c.opened_date)),
seen AS (SELECT DISTINCT city_id, DATE '1970-01-01' + CAST(floor(create_time / 86400) AS INTEGER) AS day,
                CAST(floor((create_time % 86400) / 3600) AS INTEGER) AS hour FROM f)
SELECT city_id, day, hour FROM cells
WHERE NOT EXISTS (SELECT 1 FROM seen WHERE seen.city_id = cells.city_id AND seen.day = cells.day
                  AND seen.hour = cells.hour)
"""

# Hourly heat map cells (brute-force range join of orders and instants).
DEMAND_HEATMAP_SQL = f"""
WITH {_F},
inst AS (SELECT range s FROM range(1772323200, 1775001600, 3600)),
hit AS (SELECT i.s, f.* FROM f JOIN inst i ON f.create_time >= i.s - 120 AND f.create_time < i.s
        WHERE f.start_lat IS NOT NULL AND f.start_lng IS NOT NULL AND NOT (f.start_lat = 0 AND f.start_lng = 0))
SELECT to_timestamp(s) snapshot_ts, CAST(floor(start_lat * 100) AS INTEGER) cell_lat,
       CAST(floor(start_lng * 100) AS INTEGER) cell_lng, count(*) o, count(*) FILTER (WHERE is_cancelled) oc,
       count(*) + 5 * count(*) FILTER (WHERE is_cancelled) weight
FROM hit GROUP BY ALL
"""

# Serving copy of the daily cube without NULLs.
SERVING_EXPORT_CITY_DAILY_SQL = f"""
SELECT local_day, COALESCE(city_id, 0) city_id, COALESCE(serv_type, 0) serv_type, orders, finished, cancelled, users,
       gmv, COALESCE(avg_accept_secs, 0) avg_accept_secs, COALESCE(finish_rate, 0) finish_rate
FROM ({OPERATIONS_KPI_CUBE_SQL})
"""

# Daily city report rows.
DAILY_CITY_REPORT_CSV_SQL = f"""
SELECT c.local_day, c.city_id, trim(ci.city_name) city_name, c.orders, c.finished, c.cancelled, c.gmv, c.finish_rate
FROM ({OPERATIONS_KPI_CUBE_SQL}) c LEFT JOIN cities ci ON c.city_id = ci.city_id
WHERE c.serv_type = -10000 AND c.city_id <> -10000
"""
