-- The channel of the buyer's last tagged session before payment, beside the one each order names.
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
sessions AS (
  SELECT session_id, max(user_id) AS user_id, min(event_timestamp) AS session_start, max(event_timestamp) AS session_end,
         CAST(min(event_timestamp) AT TIME ZONE 'UTC' AS DATE) AS session_date,
         CAST(epoch(max(event_timestamp)) - epoch(min(event_timestamp)) AS BIGINT) AS duration_seconds,
         CAST(count(*) FILTER (WHERE event_type = 'page_view') AS BIGINT) AS page_views,
         CAST(count(*) AS BIGINT) AS events_count,
         CAST(count(*) FILTER (WHERE event_type = 'product_view') AS BIGINT) AS products_viewed,
         CAST(count(*) FILTER (WHERE event_type = 'add_to_cart') AS BIGINT) AS add_to_cart_count,
         count(*) = 1 AS is_bounce,
         COALESCE(bool_or(event_type = 'purchase'), false) AS has_purchase,
         COALESCE(first(utm_source ORDER BY event_timestamp, event_id, utm_source) FILTER (WHERE utm_source IS NOT NULL), '') AS utm_source,
         COALESCE(first(utm_medium ORDER BY event_timestamp, event_id, utm_medium) FILTER (WHERE utm_medium IS NOT NULL), '') AS utm_medium,
         COALESCE(first(device_type ORDER BY event_timestamp, event_id, device_type) FILTER (WHERE device_type IS NOT NULL), '') AS device_type,
         COALESCE(first(page_type ORDER BY event_timestamp, event_id, page_type) FILTER (WHERE page_type IS NOT NULL), '') AS entry_page_type,
         max(loaded_at) AS processed_at
  FROM latest GROUP BY session_id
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
touches AS (
  SELECT DISTINCT CAST(latest.user_id AS VARCHAR) AS user_id, session_id, session_start, sessions.utm_source
  FROM sessions JOIN latest USING (session_id) WHERE latest.user_id IS NOT NULL AND sessions.utm_source <> ''
)
SELECT order_id, source_channel, session_id AS touch_session_id, utm_source AS attributed_channel
FROM orders LEFT JOIN touches ON orders.user_id = touches.user_id AND session_start <= paid_at
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY session_start DESC NULLS LAST, session_id DESC) = 1
