-- Rows of each stored table before and after customers 42, 500 and 1000 are erased, and rows that lost a buyer.
WITH erased_sessions AS (
  SELECT DISTINCT session_id FROM raw_app_events WHERE CAST(user_id AS VARCHAR) IN ('42', '500', '1000')
),
events AS (
  SELECT *, event_type IS NOT NULL AND event_timestamp IS NOT NULL AS usable,
         COALESCE(loaded_at, TIMESTAMPTZ '2026-09-01 00:00:00+00') AS loaded,
         COALESCE(CAST(user_id AS VARCHAR) IN ('42', '500', '1000'), session_id IN (SELECT session_id FROM erased_sessions)) AS goes
  FROM raw_app_events
),
versions AS (
  -- The newest delivery of each event decides its session, once among all rows and once among those that stay.
  SELECT stays, session_id,
         row_number() OVER (
           PARTITION BY stays, event_type, CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE), event_id
           ORDER BY loaded DESC, session_id DESC) AS place
  FROM events CROSS JOIN (VALUES (false), (true)) AS run(stays)
  WHERE usable AND NOT (stays AND goes)
),
sessions AS (
  SELECT count(DISTINCT session_id) FILTER (WHERE NOT stays) AS before,
         count(DISTINCT session_id) FILTER (WHERE stays) AS after
  FROM versions WHERE place = 1
),
orders AS (
  SELECT *, length(currency) = 3 AS usable, COALESCE(user_id IN ('42', '500', '1000'), false) AS loses,
         COALESCE(created_at, paid_at, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS created,
         COALESCE(loaded_at, TIMESTAMPTZ '2026-09-01 00:00:00+00') AS loaded
  FROM raw_orders
),
latest_orders AS (
  SELECT * FROM orders WHERE usable
  QUALIFY row_number() OVER (
    PARTITION BY order_status, CAST(created AT TIME ZONE 'UTC' AS DATE), order_id
    ORDER BY loaded DESC, NULLIF(user_id, '') DESC NULLS LAST, created DESC, paid_at DESC NULLS LAST,
             delivered_at DESC NULLS LAST, returned_at DESC NULLS LAST, gross_amount DESC, discount_amount DESC,
             COALESCE(net_amount, gross_amount - discount_amount) DESC, shipping_cost DESC, currency DESC, source_channel DESC) = 1
),
revenue AS (
  SELECT bool_or(loses) AS loses FROM latest_orders
  WHERE order_status = 'delivered' AND paid_at IS NOT NULL
  GROUP BY CAST(paid_at AT TIME ZONE 'UTC' AS DATE), source_channel
)
SELECT 'events' AS table_name, count(*) AS rows_before, count(*) FILTER (WHERE NOT goes) AS rows_after,
       CAST(0 AS BIGINT) AS rows_anonymised
FROM events WHERE usable
UNION ALL SELECT 'events_quarantine', count(*), count(*) FILTER (WHERE NOT goes), 0 FROM events WHERE NOT usable
UNION ALL SELECT 'orders', count(*), count(*), count(*) FILTER (WHERE loses) FROM orders WHERE usable
UNION ALL SELECT 'orders_quarantine', count(*), count(*), count(*) FILTER (WHERE loses) FROM orders WHERE NOT usable
UNION ALL SELECT 'sessions', before, after, 0 FROM sessions
UNION ALL SELECT 'revenue', count(*), count(*), count(*) FILTER (WHERE loses) FROM revenue
