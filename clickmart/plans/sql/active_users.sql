-- Distinct logged-in users of each day, of the seven days up to it, and of its calendar month.
WITH user_days AS (
  SELECT DISTINCT CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE) AS day, user_id
  FROM raw_app_events
  WHERE event_type IS NOT NULL AND event_timestamp IS NOT NULL AND user_id IS NOT NULL
),
calendar AS (
  SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS dt FROM user_days
)
SELECT dt,
       (SELECT count(*) FROM user_days WHERE day = dt) AS day_users,
       (SELECT count(DISTINCT user_id) FROM user_days WHERE day > dt - 7 AND day <= dt) AS week_users,
       (SELECT count(DISTINCT user_id) FROM user_days WHERE date_trunc('month', day) = date_trunc('month', dt)) AS month_users
FROM calendar
WHERE EXISTS (SELECT 1 FROM user_days WHERE day > dt - 7 AND day <= dt)
