-- Events of each of the last 14 days against the same weekdays of up to eight weeks before.
WITH accepted AS (
  SELECT event_id, session_id, user_id, event_type, event_timestamp,
         COALESCE(page_url, '') AS page_url, COALESCE(page_type, '') AS page_type,
         device_type, os, browser, ip, utm_source, utm_medium, utm_campaign,
         COALESCE(properties, '') AS properties, product_id, category_id,
         COALESCE(loaded_at, TIMESTAMPTZ '2026-09-01 00:00:00+00') AS loaded_at
  FROM raw_app_events
  WHERE event_type IS NOT NULL AND event_timestamp IS NOT NULL
),
counts AS (
  SELECT CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE) AS date, count(*) AS n FROM accepted GROUP BY 1
),
days AS (SELECT DATE '2026-09-01' - CAST(i AS INTEGER) AS day FROM range(1, 15) t(i)),
baseline AS (
  SELECT day, COALESCE(n, 0) AS n FROM days CROSS JOIN range(1, 9) t(k)
  LEFT JOIN counts ON date = day - CAST(7 * k AS INTEGER)
  WHERE day - CAST(7 * k AS INTEGER) >= (SELECT min(date) FROM counts)
),
middle AS (SELECT day, median(n) AS expected FROM baseline GROUP BY day),
spreads AS (SELECT day, expected, median(abs(n - expected)) AS spread FROM baseline JOIN middle USING (day) GROUP BY day, expected)
SELECT day, COALESCE(n, 0) AS count_events, expected, spread,
       COALESCE(abs(COALESCE(n, 0) - expected) * 10 > expected * 3 AND abs(COALESCE(n, 0) - expected) > 3 * spread, false) AS is_alarm
FROM days LEFT JOIN counts ON date = day LEFT JOIN spreads USING (day)
