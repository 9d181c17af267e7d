-- Days whose rounded deviation from the trailing mean exceeds 0.3 in absolute value, largest first.
WITH accepted AS (
  SELECT event_id, session_id, user_id, event_type, event_timestamp,
         COALESCE(page_url, '') AS page_url, COALESCE(page_type, '') AS page_type,
         device_type, os, browser, ip, utm_source, utm_medium, utm_campaign,
         COALESCE(properties, '') AS properties, product_id, category_id,
         COALESCE(loaded_at, TIMESTAMPTZ '2026-09-01 00:00:00+00') AS loaded_at
  FROM raw_app_events
  WHERE event_type IS NOT NULL AND event_timestamp IS NOT NULL
),
daily AS (
  SELECT CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE) AS day, CAST(count(*) AS BIGINT) AS count_events
  FROM accepted WHERE event_timestamp >= TIMESTAMPTZ '2026-08-18 00:00:00+00'
  GROUP BY 1
),
framed AS (
  SELECT *, sum(count_events) OVER w AS s, count(*) OVER w AS k
  FROM daily WINDOW w AS (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
),
trend AS (
  SELECT day, count_events, CAST(round_even(CAST(CAST(s AS HUGEINT) * 1000000000000 // NULLIF(k, 0) AS DECIMAL(38,0)) * CAST(0.000000000001 AS DECIMAL(38,12)), 0) AS DOUBLE) AS ma7,
         CAST(round_even(CAST(CAST(k * count_events - s AS HUGEINT) * 1000000000000 // NULLIF(s, 0) AS DECIMAL(38,0)) * CAST(0.000000000001 AS DECIMAL(38,12)), 2) AS DOUBLE) AS deviation
  FROM framed
)
SELECT * FROM trend WHERE abs(deviation) > 0.3 ORDER BY abs(deviation) DESC, day
