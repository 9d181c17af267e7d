-- The channel type and budget that held when each order was created.
WITH accepted_orders AS (
  SELECT order_id, NULLIF(user_id, '') AS user_id, order_status,
         COALESCE(created_at, paid_at, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS created_at,
         paid_at, delivered_at, returned_at, gross_amount, discount_amount,
         COALESCE(net_amount, CAST(gross_amount - discount_amount AS DECIMAL(18,2))) AS net_amount,
         shipping_cost, currency, source_channel, promo_code,
         COALESCE(loaded_at, TIMESTAMPTZ '2026-09-01 00:00:00+00') AS loaded_at
  FROM raw_orders
  WHERE length(currency) = 3
),
orders AS (
SELECT * FROM accepted_orders
QUALIFY row_number() OVER (
  PARTITION BY order_id
  ORDER BY loaded_at DESC NULLS LAST, user_id DESC NULLS LAST, order_status DESC NULLS LAST,
           created_at DESC NULLS LAST, paid_at DESC NULLS LAST, delivered_at DESC NULLS LAST,
           returned_at DESC NULLS LAST, gross_amount DESC NULLS LAST, discount_amount DESC NULLS LAST,
           net_amount DESC NULLS LAST, shipping_cost DESC NULLS LAST, currency DESC NULLS LAST,
           source_channel DESC NULLS LAST, promo_code DESC NULLS LAST) = 1
)
SELECT order_id, source_channel, created_at,
       COALESCE(u.channel_type, d.channel_type, '') AS channel_type,
       CASE WHEN u.update_id IS NOT NULL THEN COALESCE(u.monthly_budget_rub, 0)
            ELSE COALESCE(d.monthly_budget_rub, 0) END AS monthly_budget_rub
FROM orders LEFT JOIN channel_updates u ON u.channel_name = source_channel AND u.updated_at <= created_at
LEFT JOIN dim_channels d ON d.channel_name = source_channel
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY u.update_id DESC NULLS LAST) = 1
