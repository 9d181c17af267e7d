-- Load delay in crossed hour boundaries per UTC event date, from 2026-08-25 on.
WITH accepted AS (
  SELECT event_id, session_id, user_id, event_type, event_timestamp,
         COALESCE(page_url, '') AS page_url, COALESCE(page_type, '') AS page_type,
         device_type, os, browser, ip, utm_source, utm_medium, utm_campaign,
         COALESCE(properties, '') AS properties, product_id, category_id,
         COALESCE(loaded_at, TIMESTAMPTZ '2026-09-01 00:00:00+00') AS loaded_at
  FROM raw_app_events
  WHERE event_type IS NOT NULL AND event_timestamp IS NOT NULL
),
delays AS (
  SELECT CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE) AS day,
         CAST(floor(epoch(loaded_at) / 3600) - floor(epoch(event_timestamp) / 3600) AS BIGINT) AS diff
  FROM accepted WHERE event_timestamp >= TIMESTAMPTZ '2026-08-25 00:00:00+00'
)
SELECT day, CAST(round_even(CAST(CAST(sum(diff) AS HUGEINT) * 1000000000000 // NULLIF(count(*), 0) AS DECIMAL(38,0)) * CAST(0.000000000001 AS DECIMAL(38,12)), 2) AS DOUBLE) AS avg_diff_hours,
       min(diff) AS min_diff_hours, max(diff) AS max_diff_hours
FROM delays GROUP BY day
