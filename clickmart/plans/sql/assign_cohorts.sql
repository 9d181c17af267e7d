-- Each buyer's cohort: the first day of the month of the earliest qualifying payment.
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
)
SELECT user_id, CAST(min(pay_date) AS DATE) AS first_pay FROM qualifying GROUP BY user_id
