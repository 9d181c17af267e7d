-- The published channel dictionary: name to type and monthly budget.
WITH channel_winners AS (
  SELECT * FROM channel_updates
  QUALIFY row_number() OVER (PARTITION BY channel_name ORDER BY update_id DESC) = 1
),
channels AS (
  SELECT channel_name, channel_type, monthly_budget_rub, is_active FROM dim_channels
  WHERE channel_name NOT IN (SELECT channel_name FROM channel_winners)
  UNION ALL
  SELECT channel_name, channel_type, CAST(COALESCE(monthly_budget_rub, 0) AS DECIMAL(18,2)), is_active FROM channel_winners
)
SELECT channel_name, channel_type, monthly_budget_rub FROM channels
