"""Reference SQL (DuckDB dialect) for payments, revenue and dispatch jobs."""

from tessera.plans.rides_sql import FACT_WIDE_SQL

_F = f"f AS ({FACT_WIDE_SQL})"

_STATE = """
SELECT id, driver_id, status, mode, COALESCE(coupon_id, 0) coupon_id, price, amount, coupon_amount, bonus,
       upper(regexp_replace(currency, '^\\s+|\\s+$', '', 'g')) currency, country, modify_time
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY modify_time DESC) rn FROM trip_payments)
WHERE rn = 1
"""

# Latest state of each trip payment.
TRIP_PAYMENT_STATE_SQL = _STATE

# Payment rows created or modified on 2026-03-10.
PAYMENT_INCREMENTAL_EXTRACT_SQL = """
SELECT DISTINCT * FROM trip_payments
WHERE (create_time >= 1773100800 AND create_time < 1773187200)
   OR (modify_time >= 1773100800 AND modify_time < 1773187200)
"""

# Consecutive latest negative-balance days per driver over 2026-03-16..31.
NEGATIVE_BALANCE_STREAK_SQL = """
WITH p AS (SELECT DISTINCT driver_id, DATE '1970-01-01' + CAST(floor(modify_time / 86400) AS INTEGER) AS day,
                  modify_time, balance
           FROM trip_payments WHERE driver_id <> 0 AND balance IS NOT NULL),
d AS (SELECT driver_id, day, balance FROM (
        SELECT *, row_number() OVER (PARTITION BY driver_id, day ORDER BY modify_time DESC, balance ASC) rn FROM p)
      WHERE rn = 1 AND day BETWEEN DATE '2026-03-16' AND DATE '2026-03-31'),
lb AS (SELECT driver_id, max(day) FILTER (WHERE balance >= 0) last_ok FROM d GROUP BY ALL),
l AS (SELECT driver_id, day latest_day, balance latest_balance FROM (
        SELECT *, row_number() OVER (PARTITION BY driver_id ORDER BY day DESC) rn FROM d) WHERE rn = 1)
SELECT l.driver_id, l.latest_day, l.latest_balance,
       CAST((SELECT count(*) FROM d WHERE d.driver_id = l.driver_id AND (lb.last_ok IS NULL OR d.day > lb.last_ok))
            AS INTEGER) streak
FROM l JOIN lb USING (driver_id)
"""

# Daily coupon and bonus usage per city on paid trips.
PROMOTION_USAGE_SQL = f"""
WITH {_F}, s AS ({_STATE})
SELECT local_day, city_id, count(*) paid_orders, count(*) FILTER (WHERE coupon_id <> 0) coupon_orders,
       count(DISTINCT user_id) FILTER (WHERE coupon_id <> 0) coupon_users,
       CAST(COALESCE(sum(coupon_amount), 0) AS DECIMAL(20,2)) coupon_amount,
       CAST(COALESCE(sum(bonus), 0) AS DECIMAL(20,2)) bonus,
       round((count(*) FILTER (WHERE coupon_id <> 0)) / count(*), 4) coupon_share
FROM f JOIN s ON f.order_id = s.id WHERE s.status = 1
GROUP BY local_day, city_id
"""

# Daily revenue per city.
REVENUE_MONITOR_SQL = f"""
WITH {_F}, s AS ({_STATE})
SELECT local_day, city_id, count(*) finished_orders,
       CAST(COALESCE(sum(f.price), 0) AS DECIMAL(20,2)) gmv,
       CAST(COALESCE(sum(s.amount) FILTER (WHERE s.status = 1), 0) AS DECIMAL(20,2)) paid_amount,
       CAST(COALESCE(sum(s.coupon_amount) FILTER (WHERE s.status = 1), 0) AS DECIMAL(20,2)) coupon_amount,
       CAST(COALESCE(sum(s.bonus) FILTER (WHERE s.status = 1), 0) AS DECIMAL(20,2)) bonus,
       count(*) FILTER (WHERE s.status = 2) failed_payments,
       count(*) FILTER (WHERE s.status IS NULL OR s.status <> 1) unpaid_orders,
       CAST(COALESCE(sum(reward), 0) AS DECIMAL(20,2)) rewards
FROM f LEFT JOIN s ON f.order_id = s.id WHERE f.is_finished
GROUP BY local_day, city_id
"""

_PARSED = """
SELECT event_name, event_values,
       TRY_CAST(json_extract_string(v, '$.order_id') AS BIGINT) order_id,
       TRY_CAST(json_extract_string(v, '$.city_id') AS BIGINT) city_id,
       TRY_CAST(json_extract_string(v, '$.round') AS INTEGER) round,
       CAST(json_extract(v, '$.driver_ids') AS BIGINT[]) driver_ids,
       CAST(json_extract(v, '$.distances') AS BIGINT[]) distances
FROM (SELECT DISTINCT *, CASE WHEN json_valid(event_values) THEN event_values END v FROM dispatch_logs)
WHERE v IS NOT NULL
"""

# Per order and round: chosen, filtered and pushed drivers, nearest chosen distance.
DISPATCH_FUNNEL_SQL = f"""
WITH p AS ({_PARSED}),
r AS (SELECT *, CASE WHEN event_name = 'dispatch_chose_driver'
                      AND least(len(driver_ids), len(distances)) > 0
                     THEN list_min(distances[1:least(len(driver_ids), len(distances))]) END row_min
      FROM p WHERE order_id IS NOT NULL AND round IS NOT NULL),
x AS (SELECT order_id, round, city_id, event_name, row_min, unnest(CASE WHEN len(driver_ids) > 0 THEN driver_ids
                                                                     ELSE [NULL] END) drv FROM r)
SELECT order_id, round, max(city_id) city_id,
       count(DISTINCT drv) FILTER (WHERE event_name = 'dispatch_chose_driver') chosen_drivers,
       count(DISTINCT drv) FILTER (WHERE event_name = 'dispatch_filter_driver') filtered_drivers,
       count(DISTINCT drv) FILTER (WHERE event_name = 'dispatch_push_driver') pushed_drivers,
       min(row_min) min_chosen_m
FROM x GROUP BY order_id, round
"""

# Wide order fact with dispatch totals and paid amount.
ORDER_WIDE_FACT_SQL = f"""
WITH {_F}, s AS ({_STATE}), p AS ({_PARSED}),
x AS (SELECT order_id, round, event_name, unnest(CASE WHEN len(driver_ids) > 0 THEN driver_ids ELSE [NULL] END) drv
      FROM p WHERE order_id IS NOT NULL),
d AS (SELECT order_id, count(DISTINCT round) rounds,
             count(DISTINCT drv) FILTER (WHERE event_name = 'dispatch_chose_driver') chosen_drivers,
             count(DISTINCT drv) FILTER (WHERE event_name = 'dispatch_push_driver') pushed_drivers
      FROM x GROUP BY ALL),
pe AS (SELECT order_id, count(*) push_events FROM p WHERE order_id IS NOT NULL
       AND event_name = 'dispatch_push_driver' GROUP BY ALL)
SELECT f.order_id, f.local_day, f.city_id, f.serv_type, f.status, f.driver_id,
       COALESCE(d.rounds, 0) rounds, COALESCE(d.chosen_drivers, 0) chosen_drivers,
       COALESCE(d.pushed_drivers, 0) pushed_drivers, COALESCE(pe.push_events, 0) push_events,
       COALESCE(d.pushed_drivers, 0) > 0 was_pushed,
       CASE WHEN s.status = 1 THEN s.amount END paid_amount
FROM f LEFT JOIN d USING (order_id) LEFT JOIN pe USING (order_id) LEFT JOIN s ON f.order_id = s.id
"""
