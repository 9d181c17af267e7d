-- Percent of events of 2026-08-31 (UTC) with a NULL user, utm source or product.
WITH accepted AS (
  SELECT event_id, session_id, user_id, event_type, event_timestamp,
         COALESCE(page_url, '') AS page_url, COALESCE(page_type, '') AS page_type,
         device_type, os, browser, ip, utm_source, utm_medium, utm_campaign,
         COALESCE(properties, '') AS properties, product_id, category_id,
         COALESCE(loaded_at, TIMESTAMPTZ '2026-09-01 00:00:00+00') AS loaded_at
  FROM raw_app_events
  WHERE event_type IS NOT NULL AND event_timestamp IS NOT NULL
),
yesterday AS (
  SELECT * FROM accepted
  WHERE event_timestamp >= TIMESTAMPTZ '2026-08-31 00:00:00+00' AND event_timestamp < TIMESTAMPTZ '2026-09-01 00:00:00+00'
)
SELECT CAST(round_even(CAST(CAST(100 * count(*) FILTER (WHERE user_id IS NULL) AS HUGEINT) * 1000000000000 // NULLIF(count(*), 0) AS DECIMAL(38,0)) * CAST(0.000000000001 AS DECIMAL(38,12)), 2) AS DOUBLE) AS check_users,
       CAST(round_even(CAST(CAST(100 * count(*) FILTER (WHERE utm_source IS NULL) AS HUGEINT) * 1000000000000 // NULLIF(count(*), 0) AS DECIMAL(38,0)) * CAST(0.000000000001 AS DECIMAL(38,12)), 2) AS DOUBLE) AS check_utm_sources,
       CAST(round_even(CAST(CAST(100 * count(*) FILTER (WHERE product_id IS NULL) AS HUGEINT) * 1000000000000 // NULLIF(count(*), 0) AS DECIMAL(38,0)) * CAST(0.000000000001 AS DECIMAL(38,12)), 2) AS DOUBLE) AS check_products
FROM yesterday
