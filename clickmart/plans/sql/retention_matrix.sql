-- Cohort retention: active buyers, cohort size and retention percent per cohort month and month number.
WITH accepted AS (
  SELECT order_id, NULLIF(user_id, '') AS user_id, order_status,
         COALESCE(created_at, paid_at, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS created_at,
         paid_at, delivered_at, returned_at, gross_amount, discount_amount,
         COALESCE(net_amount, CAST(gross_amount - discount_amount AS DECIMAL(18,2))) AS net_amount,
         shipping_cost, currency, source_channel, promo_code,
         COALESCE(loaded_at, TIMESTAMPTZ '2026-09-01 00:00:00+00') AS loaded_at
  FROM raw_orders
  WHERE length(currency) = 3
),
latest AS (
  SELECT * FROM accepted
  QUALIFY row_number() OVER (
    PARTITION BY order_status, CAST(created_at AT TIME ZONE 'UTC' AS DATE), order_id
    ORDER BY loaded_at DESC NULLS LAST, user_id DESC NULLS LAST, created_at DESC NULLS LAST,
             paid_at DESC NULLS LAST, delivered_at DESC NULLS LAST, returned_at DESC NULLS LAST,
             gross_amount DESC NULLS LAST, discount_amount DESC NULLS LAST, net_amount DESC NULLS LAST,
             shipping_cost DESC NULLS LAST, currency DESC NULLS LAST, source_channel DESC NULLS LAST,
             promo_code DESC NULLS LAST) = 1
),
qualifying AS (
  SELECT user_id, date_trunc('month', CAST(paid_at AT TIME ZONE 'UTC' AS DATE)) AS pay_date, gross_amount
  FROM latest
  WHERE order_status IN ('paid', 'delivered') AND user_id IS NOT NULL AND paid_at IS NOT NULL
),
cohorts AS (SELECT user_id, min(pay_date) AS first_pay FROM qualifying GROUP BY user_id),
activity AS (
  SELECT DISTINCT q.user_id, c.first_pay,
         CAST((year(q.pay_date) * 12 + month(q.pay_date)) - (year(c.first_pay) * 12 + month(c.first_pay)) AS INTEGER) AS month_number
  FROM qualifying q JOIN cohorts c USING (user_id)
),
matrix AS (
  SELECT CAST(first_pay AS DATE) AS cohort_month, month_number, CAST(count(*) AS BIGINT) AS active_users
  FROM activity WHERE month_number BETWEEN 0 AND 12
  GROUP BY first_pay, month_number
),
sized AS (
  SELECT m.*, s.active_users AS cohort_size
  FROM matrix m JOIN matrix s ON s.cohort_month = m.cohort_month AND s.month_number = 0
)
SELECT cohort_month, month_number, active_users, cohort_size, CAST(round_even(CAST(CAST(100 * active_users AS HUGEINT) * 1000000000000 // NULLIF(cohort_size, 0) AS DECIMAL(38,0)) * CAST(0.000000000001 AS DECIMAL(38,12)), 2) AS DOUBLE) AS retention_pct
FROM sized
