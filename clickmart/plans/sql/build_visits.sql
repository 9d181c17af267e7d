-- Visits that end after 30 idle minutes; anonymous events belong to the only user of their session, if it has one.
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
owners AS (
  SELECT session_id, min(user_id) AS only_user FROM latest GROUP BY session_id HAVING count(DISTINCT user_id) = 1
),
seen AS (
  SELECT COALESCE('user:' || COALESCE(user_id, only_user), 'session:' || session_id) AS visitor_id,
         session_id, event_id, event_type, event_timestamp
  FROM latest LEFT JOIN owners USING (session_id)
),
starts AS (
  SELECT *, COALESCE(event_timestamp - lag(event_timestamp) OVER w > INTERVAL 30 MINUTE, true) AS is_start
  FROM seen WINDOW w AS (PARTITION BY visitor_id ORDER BY event_timestamp, event_id, session_id, event_type)
),
numbered AS (
  SELECT *, CAST(sum(CAST(is_start AS INTEGER)) OVER (
    PARTITION BY visitor_id ORDER BY event_timestamp, event_id, session_id, event_type ROWS UNBOUNDED PRECEDING) AS INTEGER) AS visit_number
  FROM starts
)
SELECT visitor_id, visit_number, min(event_timestamp) AS visit_start, max(event_timestamp) AS visit_end,
       count(*) AS events_count, count(DISTINCT session_id) AS sessions_count, bool_or(event_type = 'purchase') AS has_purchase
FROM numbered GROUP BY visitor_id, visit_number
