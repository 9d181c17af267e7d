-- Active users of each week by whether they are new, stayed or came back, and those lost since the week before.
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
active AS (
  SELECT DISTINCT user_id, CAST(date_trunc('week', event_timestamp AT TIME ZONE 'UTC') AS DATE) AS week_start
  FROM latest WHERE user_id IS NOT NULL
),
weeks AS (
  SELECT CAST(unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY)) AS DATE) AS week_start FROM active
),
firsts AS (SELECT user_id, min(week_start) AS first_week FROM active GROUP BY user_id),
here AS (
  SELECT week_start, count(*) AS active_users, count(*) FILTER (WHERE first_week = week_start) AS new_users,
         count(*) FILTER (WHERE before.user_id IS NOT NULL) AS retained_users
  FROM active JOIN firsts USING (user_id)
  LEFT JOIN (SELECT user_id, week_start + 7 AS next_week FROM active) before
    ON before.user_id = active.user_id AND before.next_week = active.week_start
  GROUP BY week_start
)
SELECT weeks.week_start, COALESCE(now.active_users, 0) AS active_users, COALESCE(now.new_users, 0) AS new_users,
       COALESCE(now.retained_users, 0) AS retained_users,
       COALESCE(now.active_users - now.new_users - now.retained_users, 0) AS returned_users,
       COALESCE(before.active_users, 0) - COALESCE(now.retained_users, 0) AS lost_users
FROM weeks LEFT JOIN here now ON now.week_start = weeks.week_start LEFT JOIN here before ON before.week_start = weeks.week_start - 7
