-- Sessions as each load batch (rows sharing one loaded_at) alone produces them, repeats counted.
WITH accepted AS (
  SELECT event_id, session_id, user_id, event_type, event_timestamp,
         COALESCE(page_url, '') AS page_url, COALESCE(page_type, '') AS page_type,
         device_type, os, browser, ip, utm_source, utm_medium, utm_campaign,
         COALESCE(properties, '') AS properties, product_id, category_id,
         COALESCE(loaded_at, TIMESTAMPTZ '2026-09-01 00:00:00+00') AS loaded_at
  FROM raw_app_events
  WHERE event_type IS NOT NULL AND event_timestamp IS NOT NULL
),
fragments AS (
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
  FROM accepted GROUP BY session_id, loaded_at
)
SELECT * FROM fragments
