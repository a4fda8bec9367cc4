"""Reference SQL (DuckDB dialect) for the passenger and driver marts."""

from tessera.plans.rides_sql import FACT_WIDE_SQL

_F = f"f AS ({FACT_WIDE_SQL})"

# Lifetime profile per passenger.
PASSENGER_PROFILE_SQL = f"""
WITH {_F},
pc AS (SELECT user_id, city_id, count(*) n FROM f GROUP BY ALL),
fav AS (SELECT user_id, city_id AS favourite_city FROM (
          SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, city_id ASC NULLS FIRST) rn FROM pc)
        WHERE rn = 1)
SELECT u.*, fav.favourite_city FROM (
  SELECT user_id, min(local_day) first_order_day, max(local_day) last_order_day, count(*) orders,
         count(*) FILTER (WHERE is_finished) finished_orders, count(*) FILTER (WHERE is_cancelled) cancelled_orders,
         count(*) FILTER (WHERE cancel_by = 'passenger') passenger_cancels,
         CAST(COALESCE(sum(price) FILTER (WHERE is_finished), 0) AS DECIMAL(20,2)) gmv,
         min(local_day) FILTER (WHERE is_finished) first_finished_day,
         count(DISTINCT city_id) cities
  FROM f GROUP BY user_id) u
LEFT JOIN fav ON u.user_id IS NOT DISTINCT FROM fav.user_id
"""

# Lapse segments as of 2026-03-31.
LAPSE_SEGMENTS_SQL = f"""
WITH {_F},
u AS (SELECT user_id, max(local_day) FILTER (WHERE is_finished) last_finished_day FROM f GROUP BY user_id)
SELECT user_id, last_finished_day, CAST(DATE '2026-03-31' - last_finished_day AS INTEGER) days_idle,
       CASE WHEN last_finished_day IS NULL THEN 'never_finished'
            WHEN last_finished_day <= DATE '2026-03-31' - 14 THEN 'idle_14d'
            WHEN last_finished_day <= DATE '2026-03-31' - 7 THEN 'idle_7d'
            ELSE 'active' END segment
FROM u
"""

# Passengers with finished unpaid orders, whitelist removed.
RISK_AUDIENCE_SQL = f"""
WITH {_F}
SELECT user_id, count(*) unpaid_orders, CAST(COALESCE(sum(price), 0) AS DECIMAL(20,2)) unpaid_value,
       max(local_day) last_unpaid_day
FROM f WHERE status = 4 AND (user_id IS NULL OR user_id NOT IN (1000000001))
GROUP BY user_id
"""

# Top 50 passengers and drivers by unpaid value.
BAD_DEBT_RANKING_SQL = f"""
WITH {_F},
p AS (
  SELECT 'user' party, user_id party_id, count(*) unpaid_orders,
         CAST(COALESCE(sum(price), 0) AS DECIMAL(20,2)) unpaid_value
  FROM f WHERE status = 4 GROUP BY user_id
  UNION ALL
  SELECT 'driver', driver_id, count(*), CAST(COALESCE(sum(price), 0) AS DECIMAL(20,2))
  FROM f WHERE status = 4 AND driver_id <> 0 GROUP BY driver_id),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY party
                 ORDER BY unpaid_value DESC, unpaid_orders DESC, party_id ASC NULLS LAST) AS INTEGER) rank_no FROM p)
SELECT * FROM r WHERE rank_no <= 50
"""

# Previous and next order of each passenger.
PASSENGER_ORDER_GAPS_SQL = f"""
WITH {_F},
o AS (SELECT order_id, user_id, create_time FROM f WHERE user_id IS NOT NULL AND user_id <> 0)
SELECT order_id, user_id,
       lag(order_id) OVER w prev_order_id, create_time - lag(create_time) OVER w secs_since_prev,
       lead(order_id) OVER w next_order_id, lead(create_time) OVER w - create_time secs_to_next
FROM o WHERE create_time IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY create_time, order_id)
UNION ALL
SELECT order_id, user_id, NULL, NULL, NULL, NULL FROM o WHERE create_time IS NULL
"""

# Most frequent normalised cancellation reason per city.
CITY_TOP_CANCEL_REASON_SQL = f"""
WITH {_F},
r AS (SELECT city_id, NULLIF(lower(trim(regexp_replace(cancel_reason, '\\s+', ' ', 'g'))), '') reason
      FROM f WHERE is_cancelled),
c AS (SELECT city_id, reason, count(*) n FROM r WHERE reason IS NOT NULL GROUP BY ALL),
k AS (SELECT *, row_number() OVER (PARTITION BY city_id ORDER BY n DESC, reason ASC) rn,
             sum(n) OVER (PARTITION BY city_id) tot FROM c)
SELECT city_id, reason top_reason, n reason_orders, CAST(tot AS BIGINT) cancelled_with_reason FROM k WHERE rn = 1
"""

# Daily new-passenger cohorts, finished-trip retention over 30 days.
COHORT_RETENTION_DAILY_SQL = f"""
WITH {_F},
ud AS (SELECT user_id, local_day, count(*) n, sum(price) v FROM f WHERE is_finished AND user_id IS NOT NULL
       GROUP BY ALL),
c AS (SELECT user_id, min(local_day) cohort_day FROM ud GROUP BY user_id),
sz AS (SELECT cohort_day, count(*) cohort_users FROM c GROUP BY ALL),
x AS (SELECT c.cohort_day, CAST(ud.local_day - c.cohort_day AS INTEGER) day_offset, ud.n, ud.v
      FROM ud JOIN c ON ud.user_id IS NOT DISTINCT FROM c.user_id)
SELECT x.cohort_day, day_offset, cohort_users, count(*) retained_users, CAST(sum(n) AS BIGINT) orders,
       CAST(COALESCE(sum(v), 0) AS DECIMAL(20,2)) gmv, round(count(*) / cohort_users, 4) retention_rate
FROM x JOIN sz USING (cohort_day) WHERE day_offset BETWEEN 0 AND 30
GROUP BY x.cohort_day, day_offset, cohort_users
"""

# ISO-week cohorts, weekly retention over 12 weeks.
COHORT_RETENTION_WEEKLY_SQL = f"""
WITH {_F},
uw AS (SELECT user_id, CAST(local_day - CAST(isodow(local_day) - 1 AS INTEGER) AS DATE) wk, count(*) n, sum(price) v
       FROM f WHERE is_finished AND user_id IS NOT NULL GROUP BY ALL),
c AS (SELECT user_id, min(wk) cohort_week FROM uw GROUP BY user_id),
sz AS (SELECT cohort_week, count(*) cohort_users FROM c GROUP BY ALL),
x AS (SELECT c.cohort_week, CAST((uw.wk - c.cohort_week) / 7 AS INTEGER) week_offset, uw.n, uw.v
      FROM uw JOIN c ON uw.user_id IS NOT DISTINCT FROM c.user_id)
SELECT x.cohort_week, strftime(x.cohort_week, '%G-W%V') iso_week, week_offset, cohort_users, count(*) retained_users,
       CAST(sum(n) AS BIGINT) orders, CAST(COALESCE(sum(v), 0) AS DECIMAL(20,2)) gmv
FROM x JOIN sz USING (cohort_week) WHERE week_offset BETWEEN 0 AND 12
GROUP BY x.cohort_week, week_offset, cohort_users
"""

# Active-passenger cohorts: activity again on each of the next 30 days.
COHORT_ACTIVE_RETENTION_DAILY_SQL = f"""
WITH {_F},
ud AS (SELECT user_id, local_day, count(*) n FROM f WHERE user_id IS NOT NULL GROUP BY ALL),
sz AS (SELECT local_day base_day, count(*) base_users FROM ud GROUP BY ALL),
x AS (SELECT a.local_day base_day, CAST(b.local_day - a.local_day AS INTEGER) day_offset, b.n
      FROM ud a JOIN ud b ON a.user_id IS NOT DISTINCT FROM b.user_id
       AND b.local_day > a.local_day AND b.local_day <= a.local_day + 30)
SELECT x.base_day, day_offset, base_users, count(*) retained_users, CAST(sum(n) AS BIGINT) orders
FROM x JOIN sz USING (base_day) GROUP BY x.base_day, day_offset, base_users
"""

# Driver activity streaks.
DRIVER_ACTIVITY_STREAKS_SQL = f"""
WITH {_F},
d AS (SELECT DISTINCT driver_id, local_day FROM f WHERE is_finished AND driver_id <> 0),
g AS (SELECT *, local_day - CAST(row_number() OVER (PARTITION BY driver_id ORDER BY local_day) AS INTEGER) grp FROM d),
runs AS (SELECT driver_id, grp, count(*) len, max(local_day) e FROM g GROUP BY ALL),
b AS (SELECT *, row_number() OVER (PARTITION BY driver_id ORDER BY len DESC, e DESC) rn FROM runs)
SELECT b.driver_id, t.active_days, b.len longest_streak, b.e streak_end, t.last_active_day
FROM b JOIN (SELECT driver_id, CAST(sum(len) AS BIGINT) active_days, max(e) last_active_day FROM runs GROUP BY ALL) t
  USING (driver_id) WHERE rn = 1
"""

# Daily top-10 drivers per city.
DRIVER_DAILY_RANK_SQL = f"""
WITH {_F},
p AS (SELECT local_day, city_id, driver_id, count(*) finished_orders,
             CAST(COALESCE(sum(price), 0) AS DECIMAL(20,2)) gmv
      FROM f WHERE is_finished AND driver_id <> 0 GROUP BY ALL),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY local_day, city_id ORDER BY finished_orders DESC, gmv DESC) AS INTEGER)
             rank_no FROM p)
SELECT * FROM r WHERE rank_no <= 10
"""

_FIRST_ORDERS = f"""
WITH {_F},
o AS (SELECT driver_id, order_id, arrive_time, city_id, local_day,
             row_number() OVER (PARTITION BY driver_id ORDER BY arrive_time, order_id) rn
      FROM f WHERE is_finished AND driver_id <> 0)
SELECT driver_id, order_id first_order_id, arrive_time first_arrive_time, city_id first_city_id,
       local_day first_local_day FROM o WHERE rn = 1
"""

# First finished order of each driver.
DRIVER_FIRST_ORDER_SQL = _FIRST_ORDERS

# Driver profile summary.
DRIVER_PROFILE_SUMMARY_SQL = f"""
WITH {_F},
fo AS (SELECT driver_id, local_day first_trip_day FROM (
        SELECT driver_id, local_day, row_number() OVER (PARTITION BY driver_id ORDER BY arrive_time, order_id) rn
        FROM f WHERE is_finished AND driver_id <> 0) WHERE rn = 1),
a AS (SELECT driver_id, min(arrive_time) FILTER (WHERE is_finished) first_trip_time,
             max(arrive_time) FILTER (WHERE is_finished) last_trip_time,
             count(*) FILTER (WHERE is_finished) finished_orders, count(*) FILTER (WHERE is_accepted) accepted_orders,
             sum(price) FILTER (WHERE is_finished) gmv
      FROM f WHERE driver_id <> 0 GROUP BY driver_id),
d AS (SELECT id driver_id, city_id, DATE '1970-01-01' + CAST(floor(register_time / 86400) AS INTEGER) register_day
      FROM driver_profiles)
SELECT d.driver_id, d.city_id, d.register_day, a.first_trip_time, a.last_trip_time, fo.first_trip_day,
       COALESCE(a.finished_orders, 0) finished_orders, COALESCE(a.accepted_orders, 0) accepted_orders,
       CAST(COALESCE(a.gmv, 0) AS DECIMAL(20,2)) gmv,
       CAST(fo.first_trip_day - d.register_day AS INTEGER) days_to_first_trip
FROM d LEFT JOIN a USING (driver_id) LEFT JOIN fo USING (driver_id)
"""

# Referral credit per inviting driver.
DRIVER_REFERRAL_ATTRIBUTION_SQL = f"""
WITH fo AS ({_FIRST_ORDERS}),
r AS (SELECT id driver_id, inviter_id, register_time FROM driver_profiles WHERE inviter_id <> 0 AND inviter_id <> id)
SELECT inviter_id, count(*) recruits,
       count(*) FILTER (WHERE register_time >= 1772323200 AND register_time < 1775001600) recruits_in_month,
       count(fo.first_order_id) activated,
       count(*) FILTER (WHERE fo.first_arrive_time - register_time <= 604800) activated_within_7d
FROM r LEFT JOIN fo USING (driver_id) GROUP BY inviter_id
"""

# Driver sign-up funnel for drivers registered in March 2026.
DRIVER_SIGNUP_FUNNEL_SQL = f"""
WITH {_F},
fl AS (SELECT driver_id, bool_or(is_accepted) acc, bool_or(is_finished) fin FROM f WHERE driver_id <> 0 GROUP BY ALL),
d AS (SELECT id driver_id, city_id, login_time, is_bind FROM driver_profiles
      WHERE register_time >= 1772323200 AND register_time < 1775001600)
SELECT city_id, count(*) registered, count(*) FILTER (WHERE login_time > 0) logged_in,
       count(*) FILTER (WHERE is_bind = 1) bound, count(*) FILTER (WHERE acc) accepted,
       count(*) FILTER (WHERE fin) finished
FROM d LEFT JOIN fl USING (driver_id) GROUP BY city_id
"""

# Daily active drivers per city and driver service type with all totals.
DRIVER_CAPACITY_CUBE_SQL = f"""
WITH {_F},
j AS (SELECT f.local_day, f.city_id, f.driver_id, f.is_finished, COALESCE(CAST(p.serv_type AS INTEGER), -1) serv_type
      FROM f LEFT JOIN driver_profiles p ON f.driver_id = p.id
      WHERE f.is_accepted AND f.driver_id <> 0)
SELECT local_day, CASE WHEN GROUPING(city_id) = 1 THEN -10000 ELSE city_id END city_id,
       CASE WHEN GROUPING(serv_type) = 1 THEN -10000 ELSE serv_type END serv_type,
       count(DISTINCT driver_id) accepting_drivers,
       count(DISTINCT driver_id) FILTER (WHERE is_finished) finishing_drivers,
       count(*) accepted_orders
FROM j GROUP BY GROUPING SETS ((local_day, city_id, serv_type), (local_day, city_id), (local_day, serv_type), (local_day))
"""

_ONLINE = """
SELECT DISTINCT ON (driver_id, dt) driver_id, CAST(dt AS DATE) AS day,
       CAST(COALESCE(driver_onlinerange, 0) AS BIGINT) online_secs,
       CAST(COALESCE(driver_freerange, 0) AS BIGINT) free_secs,
       CAST(greatest(COALESCE(driver_onlinerange, 0) - COALESCE(driver_freerange, 0), 0) AS BIGINT) busy_secs
FROM online_ranges
"""

# Online, idle and busy seconds per driver and day.
DRIVER_ONLINE_TIME_SQL = _ONLINE

# Distribution of drivers by finished orders per day.
DRIVER_TRIP_DISTRIBUTION_SQL = f"""
WITH {_F}, o AS ({_ONLINE}),
p AS (SELECT driver_id, local_day, count(*) finished_orders FROM f WHERE is_finished AND driver_id <> 0 GROUP BY ALL)
SELECT p.local_day, finished_orders, count(*) drivers, avg(COALESCE(o.online_secs, 0) / 3600.0) avg_online_hours
FROM p LEFT JOIN o ON p.driver_id = o.driver_id AND p.local_day = o.day
GROUP BY p.local_day, finished_orders
"""

# Team performance over the whole month.
TEAM_PERFORMANCE_SQL = f"""
WITH {_F},
p AS (SELECT driver_id, count(*) n, sum(price) v FROM f WHERE is_finished AND driver_id <> 0 GROUP BY ALL),
d AS (SELECT id driver_id, team_id FROM driver_profiles WHERE team_id IS NOT NULL)
SELECT team_id, count(*) team_drivers, count(*) FILTER (WHERE n >= 1) active_drivers,
       count(*) FILTER (WHERE n >= 5) drivers_5plus, CAST(COALESCE(sum(n), 0) AS BIGINT) finished_orders,
       CAST(COALESCE(sum(v), 0) AS DECIMAL(20,2)) gmv
FROM d LEFT JOIN p USING (driver_id) GROUP BY team_id
"""

# Daily driver supply by driver city.
SUPPLY_UTILISATION_SQL = f"""
WITH {_F}, o AS ({_ONLINE}),
t AS (SELECT driver_id, local_day AS day, count(*) trips FROM f WHERE is_finished AND driver_id <> 0 GROUP BY ALL),
j AS (SELECT o.*, p.city_id, t.trips FROM o JOIN driver_profiles p ON o.driver_id = p.id
      LEFT JOIN t ON o.driver_id = t.driver_id AND o.day = t.day WHERE p.city_id <> 999001),
a AS (SELECT day, city_id, count(*) FILTER (WHERE online_secs > 0) online_drivers,
             sum(online_secs) / 3600.0 online_hours, sum(busy_secs) / 3600.0 busy_hours,
             CAST(COALESCE(sum(trips) FILTER (WHERE online_secs > 0), 0) AS BIGINT) trips
      FROM j GROUP BY ALL)
SELECT day, city_id, online_drivers, online_hours, busy_hours,
       CASE WHEN online_hours = 0 THEN 0.0 ELSE busy_hours / online_hours END billed_share,
       trips, trips / online_drivers trips_per_driver
FROM a WHERE online_drivers > 0
"""

COHORT_RETENTION_MONTHLY_SQL = """
WITH um AS (
  SELECT o_custkey AS u, date_trunc('month', o_orderdate)::DATE AS m, count(*) AS n, coalesce(sum(o_totalprice::DOUBLE), 0) AS v
  FROM orders WHERE o_orderstatus = 'F' AND o_custkey IS NOT NULL AND o_orderdate IS NOT NULL GROUP BY ALL),
cohorts AS (SELECT 'active' AS basis, u, m FROM um UNION ALL SELECT 'new', u, min(m) FROM um GROUP BY u),
sizes AS (SELECT basis, m, count(*) AS cohort_users FROM cohorts GROUP BY ALL)
SELECT c.basis, c.m AS cohort_month, date_diff('month', c.m, um.m) AS month_offset, any_value(s.cohort_users) AS cohort_users,
       count(*) AS retained_users, sum(um.n) AS trips, sum(um.v) AS gmv
FROM cohorts c JOIN um ON um.u = c.u AND date_diff('month', c.m, um.m) BETWEEN 0 AND 6
JOIN sizes s ON s.basis = c.basis AND s.m = c.m
GROUP BY ALL
"""
