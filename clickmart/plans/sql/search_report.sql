-- Searches per term: how many found nothing, how many a product view followed before the session's next search.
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
searches AS (
  SELECT session_id, event_timestamp, event_id, event_type, properties,
         trim(regexp_replace(lower(properties ->> '$.q'), '[\s\p{Z}]+', ' ', 'g')) AS term
  FROM latest
  WHERE event_type = 'search' AND json_valid(properties) AND json_type(CASE WHEN json_valid(properties) THEN properties END, '$.q') = 'VARCHAR'
),
bounded AS (
  SELECT *, lead((event_timestamp, event_id, event_type)) OVER (PARTITION BY session_id ORDER BY event_timestamp, event_id, event_type) AS next
  FROM searches WHERE term <> ''
)
SELECT term, count(*) AS searches, count(DISTINCT session_id) AS sessions,
       count(*) FILTER (WHERE json_type(properties, '$.results') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                          AND CAST(properties ->> '$.results' AS DOUBLE) = 0) AS empty_searches,
       count(*) FILTER (WHERE EXISTS (
         SELECT 1 FROM latest v
         WHERE v.session_id = s.session_id AND v.event_type = 'product_view'
           AND (v.event_timestamp, v.event_id, v.event_type) > (s.event_timestamp, s.event_id, s.event_type)
           AND (s.next IS NULL OR (v.event_timestamp, v.event_id, v.event_type) < s.next))) AS clicked_searches
FROM bounded s GROUP BY term
