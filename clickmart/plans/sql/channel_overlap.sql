-- Exact numbers of users that each two channels reach, and that both reach.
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
reached AS (
  SELECT DISTINCT sessions.utm_source AS channel, latest.user_id
  FROM sessions JOIN latest USING (session_id) WHERE sessions.utm_source <> '' AND latest.user_id IS NOT NULL
),
sizes AS (SELECT channel, count(*) AS n FROM reached GROUP BY channel),
shared AS (
  SELECT a.channel AS channel_a, b.channel AS channel_b, count(*) AS n
  FROM reached a JOIN reached b ON a.user_id = b.user_id AND a.channel < b.channel GROUP BY a.channel, b.channel
)
SELECT a.channel AS channel_a, b.channel AS channel_b, a.n AS users_a, b.n AS users_b, COALESCE(shared.n, 0) AS shared_users,
       COALESCE(shared.n, 0) / (a.n + b.n - COALESCE(shared.n, 0)) AS overlap
FROM sizes a JOIN sizes b ON a.channel < b.channel
LEFT JOIN shared ON channel_a = a.channel AND channel_b = b.channel
