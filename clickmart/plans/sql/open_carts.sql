-- Users with products put in the cart after their last purchase, seen in the app or as an order.
WITH accepted AS (
  SELECT event_id, session_id, user_id, event_type, event_timestamp,
         COALESCE(page_url, '') AS page_url, COALESCE(page_type, '') AS page_type,
         device_type, os, browser, ip, utm_source, utm_medium, utm_campaign,
         COALESCE(properties, '') AS properties, product_id, category_id,
         COALESCE(loaded_at, TIMESTAMPTZ '2026-09-01 00:00:00+00') AS loaded_at
  FROM raw_app_events
  WHERE event_type IS NOT NULL AND event_timestamp IS NOT NULL
),
latest AS (
  SELECT * FROM accepted
  QUALIFY row_number() OVER (
    PARTITION BY event_type, CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE), event_id
    ORDER BY loaded_at DESC NULLS LAST, session_id DESC NULLS LAST, user_id DESC NULLS LAST,
             event_timestamp DESC NULLS LAST, page_url DESC NULLS LAST, page_type DESC NULLS LAST,
             device_type DESC NULLS LAST, os DESC NULLS LAST, browser DESC NULLS LAST, ip DESC NULLS LAST,
             utm_source DESC NULLS LAST, utm_medium DESC NULLS LAST, utm_campaign DESC NULLS LAST,
             properties DESC NULLS LAST, product_id DESC NULLS LAST, category_id DESC NULLS LAST) = 1
),
accepted_orders AS (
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
),
open_events AS (
  SELECT c.user_id, c.product_id, c.event_timestamp
  FROM latest c
  WHERE c.event_type = 'add_to_cart' AND c.user_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM latest p
                    WHERE p.event_type = 'purchase' AND p.user_id = c.user_id AND p.event_timestamp >= c.event_timestamp)
    AND NOT EXISTS (SELECT 1 FROM orders o
                    WHERE o.user_id = CAST(c.user_id AS VARCHAR) AND o.created_at >= c.event_timestamp)
)
SELECT user_id, COALESCE(list_sort(list(DISTINCT product_id) FILTER (WHERE product_id IS NOT NULL)), []) AS products,
       max(event_timestamp) AS last_added_at
FROM open_events GROUP BY user_id
