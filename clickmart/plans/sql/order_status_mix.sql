-- Orders per created month (UTC) by current status, with each status's percent of the month.
WITH current_orders AS (
WITH accepted AS (
  SELECT order_id, NULLIF(user_id, '') AS user_id, order_status,
         COALESCE(created_at, paid_at, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS created_at,
         paid_at, delivered_at, returned_at, gross_amount, discount_amount,
         COALESCE(net_amount, CAST(gross_amount - discount_amount AS DECIMAL(18,2))) AS net_amount,
         shipping_cost, currency, source_channel, promo_code,
         COALESCE(loaded_at, TIMESTAMPTZ '2026-09-01 00:00:00+00') AS loaded_at
  FROM raw_orders
  WHERE length(currency) = 3
)
SELECT * FROM accepted
QUALIFY row_number() OVER (
  PARTITION BY order_id
  ORDER BY loaded_at DESC NULLS LAST, user_id DESC NULLS LAST, order_status DESC NULLS LAST,
           created_at DESC NULLS LAST, paid_at DESC NULLS LAST, delivered_at DESC NULLS LAST,
           returned_at DESC NULLS LAST, gross_amount DESC NULLS LAST, discount_amount DESC NULLS LAST,
           net_amount DESC NULLS LAST, shipping_cost DESC NULLS LAST, currency DESC NULLS LAST,
           source_channel DESC NULLS LAST, promo_code DESC NULLS LAST) = 1
),
per_status AS (
  SELECT CAST(date_trunc('month', CAST(created_at AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS created_month,
         order_status, CAST(count(*) AS BIGINT) AS orders
  FROM current_orders GROUP BY 1, 2
)
SELECT created_month, order_status, orders,
       CAST(round_even(CAST(CAST(100 * orders AS HUGEINT) * 1000000000000 // NULLIF(sum(orders) OVER (PARTITION BY created_month), 0) AS DECIMAL(38,0)) * CAST(0.000000000001 AS DECIMAL(38,12)), 2) AS DOUBLE) AS share_pct
FROM per_status
