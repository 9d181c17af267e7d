-- Delivered orders later returned, per month and channel of the order's earliest delivery.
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
deliveries AS (
  SELECT order_id, delivered_at, source_channel FROM latest
  WHERE order_status = 'delivered' AND delivered_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY delivered_at, source_channel) = 1
),
counts AS (
  SELECT CAST(date_trunc('month', delivered_at AT TIME ZONE 'UTC') AS DATE) AS delivery_month, source_channel AS channel,
         count(*) AS delivered_orders,
         count(*) FILTER (WHERE order_id IN (SELECT order_id FROM latest WHERE order_status = 'returned')) AS returned_orders
  FROM deliveries GROUP BY ALL
)
SELECT *, returned_orders / delivered_orders AS return_rate FROM counts
