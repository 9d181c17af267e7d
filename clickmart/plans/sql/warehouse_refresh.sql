-- Row counts of every table a full warehouse rebuild writes.
SELECT
  (SELECT CAST(count(*) AS BIGINT) FROM (
-- Accepted bronze events: rows with an event type and an event time, defaults filled.
SELECT event_id, session_id, user_id, event_type, event_timestamp,
       COALESCE(page_url, '') AS page_url, COALESCE(page_type, '') AS page_type,
       device_type, os, browser, ip, utm_source, utm_medium, utm_campaign,
       COALESCE(properties, '') AS properties, product_id, category_id,
       COALESCE(loaded_at, TIMESTAMPTZ '2026-09-01 00:00:00+00') AS loaded_at,
       CAST(year(event_timestamp AT TIME ZONE 'UTC') * 100 + month(event_timestamp AT TIME ZONE 'UTC') AS INTEGER) AS yyyymm
FROM raw_app_events
WHERE event_type IS NOT NULL AND event_timestamp IS NOT NULL
  )) AS events_loaded,
  (SELECT CAST(count(*) AS BIGINT) FROM (
-- Raw events without an event time or an event type, unchanged, with the reason.
SELECT *,
       CASE WHEN event_timestamp IS NULL THEN 'missing event_timestamp' ELSE 'missing event_type' END AS reason
FROM raw_app_events
WHERE event_type IS NULL OR event_timestamp IS NULL
  )) AS events_quarantined,
  (SELECT CAST(count(*) AS BIGINT) FROM (
-- Accepted bronze orders: three-character currency, omitted fields filled.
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
SELECT *, CAST(year(created_at AT TIME ZONE 'UTC') * 100 + month(created_at AT TIME ZONE 'UTC') AS INTEGER) AS yyyymm
FROM accepted
  )) AS orders_loaded,
  (SELECT CAST(count(*) AS BIGINT) FROM (
-- Raw orders whose currency is not exactly three characters, unchanged.
SELECT *, 'bad currency' AS reason
FROM raw_orders
WHERE length(currency) <> 3
  )) AS orders_quarantined,
  (SELECT CAST(count(*) AS BIGINT) FROM (
-- The channel dimension after updates: the highest update per name wins, untouched channels stay.
WITH channel_winners AS (
  SELECT * FROM channel_updates
  QUALIFY row_number() OVER (PARTITION BY channel_name ORDER BY update_id DESC) = 1
),
channels AS (
  SELECT channel_name, channel_type, monthly_budget_rub, is_active FROM dim_channels
  WHERE channel_name NOT IN (SELECT channel_name FROM channel_winners)
  UNION ALL
  SELECT channel_name, channel_type, CAST(COALESCE(monthly_budget_rub, 0) AS DECIMAL(18,2)), is_active FROM channel_winners
)
SELECT * FROM channels
  )) AS channels,
  (SELECT CAST(count(*) AS BIGINT) FROM (
-- Session facts: one row per session over deduplicated events.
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
)
SELECT * FROM sessions
  )) AS sessions,
  (SELECT CAST(count(*) AS BIGINT) FROM (
-- Daily revenue mart states per channel over deduplicated delivered, paid orders.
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
  SELECT CAST(paid_at AT TIME ZONE 'UTC' AS DATE) AS revenue_date, source_channel AS channel, *
  FROM latest WHERE order_status = 'delivered' AND paid_at IS NOT NULL
),
mart AS (
  SELECT revenue_date, channel, CAST(count(*) AS BIGINT) AS orders_count,
         CAST(sum(gross_amount) AS DECIMAL(38,2)) AS gmv, CAST(sum(net_amount) AS DECIMAL(38,2)) AS nmv,
         COALESCE(list_sort(list(DISTINCT user_id) FILTER (WHERE user_id IS NOT NULL)), CAST([] AS VARCHAR[])) AS buyers
  FROM delivered GROUP BY revenue_date, channel
)
SELECT * FROM mart
  )) AS mart_rows
