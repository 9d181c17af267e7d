-- Session count from rows loaded before 2026-08-31 00:00 UTC, from all rows, and the difference.
WITH accepted AS (
  SELECT event_id, session_id, user_id, event_type, event_timestamp,
         COALESCE(page_url, '') AS page_url, COALESCE(page_type, '') AS page_type,
         device_type, os, browser, ip, utm_source, utm_medium, utm_campaign,
         COALESCE(properties, '') AS properties, product_id, category_id,
         COALESCE(loaded_at, TIMESTAMPTZ '2026-09-01 00:00:00+00') AS loaded_at
  FROM raw_app_events
  WHERE event_type IS NOT NULL AND event_timestamp IS NOT NULL
),
before AS (
  SELECT session_id FROM accepted WHERE loaded_at < TIMESTAMPTZ '2026-08-31 00:00:00+00'
  QUALIFY row_number() OVER (
    PARTITION BY event_type, CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE), event_id
    ORDER BY loaded_at DESC, session_id DESC) = 1
),
after AS (
  SELECT session_id FROM accepted
  QUALIFY row_number() OVER (
    PARTITION BY event_type, CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE), event_id
    ORDER BY loaded_at DESC, session_id DESC) = 1
),
counts AS (
  SELECT (SELECT count(DISTINCT session_id) FROM before) AS b, (SELECT count(DISTINCT session_id) FROM after) AS a
)
SELECT CAST(b AS BIGINT) AS sessions_before, CAST(a AS BIGINT) AS sessions_after, CAST(a - b AS BIGINT) AS delta
FROM counts
