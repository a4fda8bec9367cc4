"""Reference SQL (DuckDB dialect) for the wallet ledger, staff hierarchy and loan jobs."""

_DAY = "DATE '1970-01-01' + CAST(floor(epoch({c}) / 86400) AS INTEGER)"

_STATE = f"""
SELECT order_no, upper(regexp_replace(currency, '^\\s+|\\s+$', '', 'g')) currency, originator_id, originator_type,
       affiliate_id, affiliate_type, upper(trim(regexp_replace(sub_service_type, '\\s+', ' ', 'g'))) service,
       order_status, amount, fee_amount, create_time, update_time,
       {_DAY.format(c="create_time")} AS day
FROM (SELECT *, row_number() OVER (PARTITION BY order_no ORDER BY update_time DESC) rn FROM wallet_ledger)
WHERE rn = 1
"""

# Latest state per transaction.
WALLET_TRANSACTION_STATE_SQL = f"SELECT * EXCLUDE (day) FROM ({_STATE})"

# Daily summary by service, originator type and status.
WALLET_TRANSACTION_SUMMARY_SQL = f"""
SELECT day, service, originator_type, order_status, count(*) txns, count(DISTINCT originator_id) originators,
       CAST(sum(amount) AS BIGINT) amount, CAST(COALESCE(sum(fee_amount), 0) AS BIGINT) fee
FROM ({_STATE}) GROUP BY ALL
"""

# Party legs of successful transactions.
PARTY_LEGS_SQL = f"""
WITH s AS (SELECT * FROM ({_STATE}) WHERE order_status = 'SUCCESS')
SELECT order_no, 'originator' AS role, originator_id party_id, originator_type party_type, -amount signed_amount,
       day, service FROM s
UNION ALL
SELECT order_no, 'affiliate', affiliate_id, affiliate_type, amount, day, service FROM s
WHERE affiliate_id IS NOT NULL AND trim(affiliate_id) <> ''
"""

# Commission share per transaction.
COMMISSION_SHARE_SQL = f"""
WITH s AS ({_STATE}),
r(service, rate) AS (VALUES ('AIRTIME', 0.025), ('BETTING', 0.015), ('TV', 0.010), ('ELECTRICITY', 0.008)),
j AS (SELECT s.*, CAST(r.rate AS DECIMAL(6,4)) rate, CAST(s.amount / 100 AS DECIMAL(20,2)) amount_major
      FROM s LEFT JOIN r USING (service))
SELECT order_no, day, service, order_status, amount_major, rate,
       CAST(CASE WHEN order_status = 'SUCCESS' AND rate IS NOT NULL THEN round(amount_major * rate, 2) ELSE 0 END
            AS DECIMAL(20,2)) share
FROM j
"""

# Successful transactions per business day running 19:00 to 19:00 UTC.
CUTOFF_DAY_METRICS_SQL = """
WITH s AS (SELECT * FROM (
             SELECT *, row_number() OVER (PARTITION BY order_no ORDER BY update_time DESC) rn
             FROM wallet_ledger WHERE order_status = 'SUCCESS') WHERE rn = 1)
SELECT DATE '1970-01-01' + CAST(floor((epoch(create_time) + 18000) / 86400) AS INTEGER) business_day,
       upper(trim(regexp_replace(sub_service_type, '\\s+', ' ', 'g'))) service, count(*) txns,
       CAST(sum(amount) AS BIGINT) amount
FROM s GROUP BY ALL
"""

_USER_OK = f"SELECT * FROM ({_STATE}) WHERE order_status = 'SUCCESS' AND originator_type = 'USER'"

# First successful transaction per user.
FIRST_TRANSACTION_USERS_SQL = f"""
SELECT originator_id user_id, create_time first_time, day first_day, order_no first_order_no, service first_service
FROM (SELECT *, row_number() OVER (PARTITION BY originator_id ORDER BY create_time, order_no) rn FROM ({_USER_OK}))
WHERE rn = 1
"""

# New users per first day and their repeat purchases.
REPURCHASE_WINDOWS_SQL = f"""
WITH ud AS (SELECT originator_id, day, count(*) n FROM ({_USER_OK}) GROUP BY ALL),
f AS (SELECT originator_id, min(day) first_day FROM ud GROUP BY ALL),
x AS (SELECT f.originator_id, f.first_day, CAST(ud.day - f.first_day AS INTEGER) off, ud.n
      FROM ud JOIN f USING (originator_id)),
u AS (SELECT originator_id, first_day, bool_or(off = 0 AND n >= 2) d0, bool_or(off = 1) d1,
             bool_or(off BETWEEN 1 AND 7) d7, bool_or(off BETWEEN 1 AND 15) d15, bool_or(off BETWEEN 1 AND 30) d30
      FROM x GROUP BY ALL)
SELECT first_day, count(*) new_users, count(*) FILTER (WHERE d0) buy_again_d0, count(*) FILTER (WHERE d1) buy_d1,
       count(*) FILTER (WHERE d7) buy_d1_7, count(*) FILTER (WHERE d15) buy_d1_15, count(*) FILTER (WHERE d30) buy_d1_30
FROM u GROUP BY first_day
"""

# Per-user period metrics as of 2026-03-31.
WALLET_PERIOD_METRICS_SQL = f"""
WITH s AS (SELECT originator_id, day, amount FROM ({_USER_OK})
           WHERE day BETWEEN DATE '2026-03-01' AND DATE '2026-03-31')
SELECT originator_id user_id,
  CAST(COALESCE(sum(amount) FILTER (WHERE day = DATE '2026-03-31'), 0) AS BIGINT) amt_day,
  count(*) FILTER (WHERE day = DATE '2026-03-31') cnt_day,
  CAST(COALESCE(sum(amount) FILTER (WHERE day >= DATE '2026-03-30'), 0) AS BIGINT) amt_wtd,
  count(*) FILTER (WHERE day >= DATE '2026-03-30') cnt_wtd,
  CAST(COALESCE(sum(amount), 0) AS BIGINT) amt_mtd, count(*) cnt_mtd,
  CAST(COALESCE(sum(amount) FILTER (WHERE day >= DATE '2026-03-25'), 0) AS BIGINT) amt_d7,
  count(*) FILTER (WHERE day >= DATE '2026-03-25') cnt_d7,
  CAST(COALESCE(sum(amount) FILTER (WHERE day >= DATE '2026-03-02'), 0) AS BIGINT) amt_d30,
  count(*) FILTER (WHERE day >= DATE '2026-03-02') cnt_d30
FROM s GROUP BY originator_id
"""

# Per-user daily pivot of successful amounts by service.
LEDGER_SERVICE_PIVOT_SQL = f"""
SELECT originator_id user_id, day,
  CAST(COALESCE(sum(amount) FILTER (WHERE service = 'AIRTIME'), 0) AS BIGINT) airtime,
  CAST(COALESCE(sum(amount) FILTER (WHERE service = 'BETTING'), 0) AS BIGINT) betting,
  CAST(COALESCE(sum(amount) FILTER (WHERE service = 'TV'), 0) AS BIGINT) tv,
  CAST(COALESCE(sum(amount) FILTER (WHERE service = 'ELECTRICITY'), 0) AS BIGINT) electricity,
  CAST(COALESCE(sum(amount) FILTER (WHERE service = 'TRANSFER'), 0) AS BIGINT) transfer,
  CAST(COALESCE(sum(amount) FILTER (WHERE service = 'CASH IN'), 0) AS BIGINT) cash_in,
  CAST(COALESCE(sum(amount) FILTER (WHERE service = 'CASH OUT'), 0) AS BIGINT) cash_out,
  CAST(COALESCE(sum(amount) FILTER (WHERE service = 'POS'), 0) AS BIGINT) pos,
  CAST(sum(amount) AS BIGINT) total
FROM ({_USER_OK}) GROUP BY ALL
"""

# Daily wallet report in long form.
LEDGER_METRICS_LONG_SQL = f"""
WITH w AS (SELECT day, service, count(*) txns, count(*) FILTER (WHERE order_status = 'SUCCESS') success_txns,
                  sum(amount) amount, COALESCE(sum(amount) FILTER (WHERE order_status = 'SUCCESS'), 0) success_amount,
                  COALESCE(sum(fee_amount), 0) fee, count(DISTINCT originator_id) originators
           FROM ({_STATE}) GROUP BY ALL)
SELECT day, service, metric, CAST(value AS BIGINT) value FROM (
  UNPIVOT (SELECT day, service, CAST(txns AS BIGINT) txns, CAST(success_txns AS BIGINT) success_txns,
                  CAST(amount AS BIGINT) amount, CAST(success_amount AS BIGINT) success_amount,
                  CAST(fee AS BIGINT) fee, CAST(originators AS BIGINT) originators FROM w)
  ON txns, success_txns, amount, success_amount, fee, originators INTO NAME metric VALUE value)
"""

_WALK = """
WITH RECURSIVE walk(staff_id, cur_id, step, visited) AS (
  SELECT id, id, 0, [id] FROM staff_tree
  UNION ALL
  SELECT w.staff_id, s.leader_id, w.step + 1, list_append(w.visited, s.leader_id)
  FROM walk w JOIN staff_tree s ON s.id = w.cur_id JOIN staff_tree l ON l.id = s.leader_id
  WHERE s.leader_id <> 0 AND NOT list_contains(w.visited, s.leader_id)),
wj AS (SELECT w.staff_id, w.cur_id, w.step, t.job_id FROM walk w JOIN staff_tree t ON t.id = w.cur_id),
lv AS (SELECT staff_id,
              arg_min(cur_id, step) FILTER (WHERE job_id = 1) level_1_id,
              arg_min(cur_id, step) FILTER (WHERE job_id = 2) level_2_id,
              arg_min(cur_id, step) FILTER (WHERE job_id = 3) level_3_id,
              arg_min(cur_id, step) FILTER (WHERE job_id = 4) level_4_id,
              arg_min(cur_id, step) FILTER (WHERE job_id = 5) level_5_id,
              arg_min(cur_id, step) FILTER (WHERE job_id = 6) level_6_id,
              CAST(count(DISTINCT cur_id) AS INTEGER) depth
       FROM wj GROUP BY staff_id)
"""

# Flattened staff tree.
STAFF_HIERARCHY_SQL = f"""
{_WALK}
SELECT t.id staff_id, trim(t.staff_name) staff_name, t.job_id, t.city_id, lv.level_1_id, lv.level_2_id,
       lv.level_3_id, lv.level_4_id, lv.level_5_id, lv.level_6_id, lv.depth
FROM staff_tree t JOIN lv ON lv.staff_id = t.id
"""

# Agent totals rolled up to every distinct staff member on the agent's walk.
HIERARCHY_ROLLUP_SQL = f"""
{_WALK},
s AS (SELECT TRY_CAST(originator_id AS BIGINT) agent_id, day, amount FROM ({_STATE})
      WHERE order_status = 'SUCCESS' AND originator_type = 'AGENT' AND day <= DATE '2026-03-31'),
cr AS (SELECT DISTINCT staff_id agent_id, x staff_id FROM (
         SELECT staff_id, unnest([level_1_id, level_2_id, level_3_id, level_4_id, level_5_id, level_6_id]) x FROM lv)
       WHERE x IS NOT NULL)
SELECT cr.staff_id, t.job_id,
  count(*) FILTER (WHERE day = DATE '2026-03-31') day_txns,
  CAST(COALESCE(sum(amount) FILTER (WHERE day = DATE '2026-03-31'), 0) AS BIGINT) day_amount,
  count(*) FILTER (WHERE day >= DATE '2026-03-01') mtd_txns,
  CAST(COALESCE(sum(amount) FILTER (WHERE day >= DATE '2026-03-01'), 0) AS BIGINT) mtd_amount,
  count(*) life_txns, CAST(sum(amount) AS BIGINT) life_amount
FROM s JOIN cr USING (agent_id) LEFT JOIN staff_tree t ON t.id = cr.staff_id
GROUP BY cr.staff_id, t.job_id
"""

_PLANS = """
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id, current_period ORDER BY user_id) rn
               FROM loan_instalments) WHERE rn = 1
"""

# Status of each instalment due by 2026-03-31.
INSTALLMENT_STATUS_SQL = f"""
WITH p AS (SELECT *, {_DAY.format(c="repayment_time")} AS due_day, {_DAY.format(c="real_repayment_time")} AS paid_day,
                  {_DAY.format(c="loan_time")} AS loan_day FROM ({_PLANS})),
k AS (SELECT *, CASE WHEN current_repayment_status = 3 AND real_repayment_time IS NOT NULL AND paid_day <= due_day
                     THEN 'CLEARED'
                     WHEN current_repayment_status = 3 AND real_repayment_time IS NOT NULL THEN 'OVERDUE_CLEARED'
                     ELSE 'OVERDUE' END plan_status
      FROM p WHERE due_day <= DATE '2026-03-31')
SELECT order_id, current_period period_no, user_id, loan_day, due_day,
       CAST(month_total_amount / 100 AS DECIMAL(20,2)) due_amount, plan_status,
       CAST(CASE plan_status WHEN 'CLEARED' THEN 0 WHEN 'OVERDUE_CLEARED' THEN paid_day - due_day
                 ELSE DATE '2026-03-31' - due_day END AS INTEGER) overdue_days
FROM k
"""

# Loan vintages by loan day.
DELINQUENCY_VINTAGE_SQL = f"""
WITH p AS (SELECT order_id, current_period, current_repayment_status <> 3 AS open,
                  {_DAY.format(c="loan_time")} AS loan_day,
                  DATE '2026-03-31' - ({_DAY.format(c="repayment_time")}) AS age FROM ({_PLANS}))
SELECT loan_day,
  count(DISTINCT order_id) FILTER (WHERE age >= 0) matured_loans,
  count(DISTINCT order_id) FILTER (WHERE age >= 0 AND open AND age > 0) overdue_0,
  count(DISTINCT order_id) FILTER (WHERE age >= 0 AND open AND age > 3) overdue_3,
  count(DISTINCT order_id) FILTER (WHERE age >= 0 AND open AND age > 5) overdue_5,
  count(DISTINCT order_id) FILTER (WHERE age >= 0 AND open AND age > 7) overdue_7,
  count(DISTINCT order_id) FILTER (WHERE age >= 0 AND open AND age > 15) overdue_15,
  count(DISTINCT order_id) FILTER (WHERE age >= 0 AND open AND age > 30) overdue_30,
  count(DISTINCT order_id) FILTER (WHERE age >= 0 AND current_period = 1) first_matured,
  count(DISTINCT order_id) FILTER (WHERE age >= 0 AND current_period = 1 AND open AND age > 0) first_overdue_0,
  count(DISTINCT order_id) FILTER (WHERE age >= 0 AND current_period = 1 AND open AND age > 3) first_overdue_3,
  count(DISTINCT order_id) FILTER (WHERE age >= 0 AND current_period = 1 AND open AND age > 5) first_overdue_5,
  count(DISTINCT order_id) FILTER (WHERE age >= 0 AND current_period = 1 AND open AND age > 7) first_overdue_7,
  count(DISTINCT order_id) FILTER (WHERE age >= 0 AND current_period = 1 AND open AND age > 15) first_overdue_15,
  count(DISTINCT order_id) FILTER (WHERE age >= 0 AND current_period = 1 AND open AND age > 30) first_overdue_30
FROM p GROUP BY loan_day HAVING count(DISTINCT order_id) FILTER (WHERE age >= 0) > 0
"""

WALLET_TRANSACTION_ROLES_SQL = f"""
WITH state AS ({WALLET_TRANSACTION_STATE_SQL}),
versions AS (SELECT DISTINCT user_id::VARCHAR AS who, role, update_time FROM wallet_users),
choices AS (
  SELECT s.order_no, v.role, v.update_time, v.update_time::DATE <= s.create_time::DATE AS by_then
  FROM state s JOIN versions v ON v.who = s.originator_id),
valid AS (
  SELECT order_no, role, update_time FROM choices
  QUALIFY row_number() OVER (PARTITION BY order_no ORDER BY by_then DESC,
    CASE WHEN by_then THEN -epoch_us(update_time) ELSE epoch_us(update_time) END) = 1)
SELECT s.order_no, s.originator_id, s.order_status, s.amount, s.create_time, v.role AS originator_role, v.update_time AS role_since
FROM state s LEFT JOIN valid v USING (order_no)
"""
