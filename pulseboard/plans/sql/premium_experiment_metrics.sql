-- Members, payers, conversions, revenue, ARPU and ARPPU per test group of the price experiment.
WITH p AS (SELECT DISTINCT * FROM dating_payments),
pu AS (
  SELECT user_id, sum(revenue) AS revenue,
    bool_or(product_type IN ('premium_no_trial', 'trial_premium')) AS premium FROM p GROUP BY user_id
), u AS (
  SELECT m.test_group, coalesce(pu.revenue, 0) AS revenue, pu.user_id IS NOT NULL AS payer, coalesce(pu.premium, false) AS premium
  FROM dating_members m LEFT JOIN pu ON pu.user_id = m.user_id
)
SELECT test_group, CAST(count(*) AS BIGINT) AS members, CAST(count(*) FILTER (WHERE payer) AS BIGINT) AS payers,
  CAST(count(*) FILTER (WHERE premium) AS BIGINT) AS premium_payers,
  count(*) FILTER (WHERE payer) / count(*) AS conversion, count(*) FILTER (WHERE premium) / count(*) AS premium_conversion,
  CAST(sum(revenue) AS BIGINT) AS revenue, sum(revenue) / count(*) AS arpu,
  sum(revenue) / nullif(count(*) FILTER (WHERE payer), 0) AS arppu
FROM u GROUP BY test_group
