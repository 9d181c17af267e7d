-- Revenue per UTC month and channel against the channel's monthly budget.
WITH accepted AS (
  SELECT order_id, NULLIF(user_id, '') AS user_id, order_status,
         COALESCE(created_at, paid_at, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS created_at,
         paid_at, delivered_at, returned_at, gross_amount, discount_amount,
         COALESCE(net_amount, CAST(gross_amount - discount_amount AS DECIMAL(18,2))) AS net_amount,
         shipping_cost, currency, source_channel, promo_code,
         COALESCE(loaded_at, TIMESTAMPTZ '2026-09-01 00:00:00+00') AS loaded_at
  FROM raw_orders
  WHERE length(currency) = 3
),
latest AS (
  SELECT * FROM accepted
  QUALIFY row_number() OVER (
    PARTITION BY order_status, CAST(created_at AT TIME ZONE 'UTC' AS DATE), order_id
    ORDER BY loaded_at DESC NULLS LAST, user_id DESC NULLS LAST, created_at DESC NULLS LAST,
             paid_at DESC NULLS LAST, delivered_at DESC NULLS LAST, returned_at DESC NULLS LAST,
             gross_amount DESC NULLS LAST, discount_amount DESC NULLS LAST, net_amount DESC NULLS LAST,
             shipping_cost DESC NULLS LAST, currency DESC NULLS LAST, source_channel DESC NULLS LAST,
             promo_code DESC NULLS LAST) = 1
),
delivered AS (
  SELECT CAST(paid_at AT TIME ZONE 'UTC' AS DATE) AS revenue_date, source_channel AS channel, *
  FROM latest WHERE order_status = 'delivered' AND paid_at IS NOT NULL
),
mart AS (
  SELECT revenue_date, channel, CAST(count(*) AS BIGINT) AS orders_count,
         CAST(sum(gross_amount) AS DECIMAL(38,2)) AS gmv, CAST(sum(net_amount) AS DECIMAL(38,2)) AS nmv,
         COALESCE(list_sort(list(DISTINCT user_id) FILTER (WHERE user_id IS NOT NULL)), CAST([] AS VARCHAR[])) AS buyers
  FROM delivered GROUP BY revenue_date, channel
),
channel_winners AS (
  SELECT * FROM channel_updates
  QUALIFY row_number() OVER (PARTITION BY channel_name ORDER BY update_id DESC) = 1
),
channels AS (
  SELECT channel_name, channel_type, monthly_budget_rub, is_active FROM dim_channels
  WHERE channel_name NOT IN (SELECT channel_name FROM channel_winners)
  UNION ALL
  SELECT channel_name, channel_type, CAST(COALESCE(monthly_budget_rub, 0) AS DECIMAL(18,2)), is_active FROM channel_winners
),
monthly AS (
  SELECT CAST(date_trunc('month', revenue_date) AS DATE) AS revenue_month, channel,
         CAST(sum(orders_count) AS BIGINT) AS orders_count, CAST(sum(gmv) AS DECIMAL(38,2)) AS gmv
  FROM mart GROUP BY 1, 2
),
enriched AS (
  SELECT m.*, COALESCE(c.monthly_budget_rub, CAST(0 AS DECIMAL(18,2))) AS monthly_budget_rub
  FROM monthly m LEFT JOIN channels c ON c.channel_name = m.channel
)
SELECT revenue_month, channel, orders_count, gmv, monthly_budget_rub,
       CAST(round_even(CAST(CAST(gmv * 100 AS HUGEINT) * 1000000000000 // NULLIF(CAST(monthly_budget_rub * 100 AS HUGEINT), 0) AS DECIMAL(38,0)) * CAST(0.000000000001 AS DECIMAL(38,12)), 2) AS DOUBLE) AS gmv_per_budget_rub
FROM enriched
