-- Revenue of each cohort by months since its first payment, and lifetime value per member.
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
delivered AS (
  SELECT * FROM latest WHERE order_status = 'delivered' AND paid_at IS NOT NULL AND user_id IS NOT NULL
),
cohorts AS (
  SELECT user_id, CAST(date_trunc('month', min(paid_at AT TIME ZONE 'UTC')) AS DATE) AS cohort_month
  FROM latest WHERE order_status IN ('paid', 'delivered') AND user_id IS NOT NULL AND paid_at IS NOT NULL GROUP BY user_id
),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month),
monthly AS (
  SELECT cohort_month, CAST(date_diff('month', cohort_month, CAST(paid_at AT TIME ZONE 'UTC' AS DATE)) AS INTEGER) AS month_number,
         CAST(sum(gross_amount) AS DECIMAL(38,2)) AS gmv
  FROM delivered JOIN cohorts USING (user_id) GROUP BY ALL
),
running AS (
  SELECT *, CAST(sum(gmv) OVER (PARTITION BY cohort_month ORDER BY month_number) AS DECIMAL(38,2)) AS cumulative_gmv
  FROM monthly WHERE month_number BETWEEN 0 AND 12
)
SELECT cohort_month, month_number, cohort_size, gmv, cumulative_gmv, CAST(cumulative_gmv AS DOUBLE) / cohort_size AS ltv
FROM running JOIN sizes USING (cohort_month)
