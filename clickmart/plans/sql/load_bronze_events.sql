-- Accepted bronze events: rows with an event type and an event time, defaults filled.
SELECT event_id, session_id, user_id, event_type, event_timestamp,
       COALESCE(page_url, '') AS page_url, COALESCE(page_type, '') AS page_type,
       device_type, os, browser, ip, utm_source, utm_medium, utm_campaign,
       COALESCE(properties, '') AS properties, product_id, category_id,
       COALESCE(loaded_at, TIMESTAMPTZ '2026-09-01 00:00:00+00') AS loaded_at,
       CAST(year(event_timestamp AT TIME ZONE 'UTC') * 100 + month(event_timestamp AT TIME ZONE 'UTC') AS INTEGER) AS yyyymm
FROM raw_app_events
WHERE event_type IS NOT NULL AND event_timestamp IS NOT NULL
