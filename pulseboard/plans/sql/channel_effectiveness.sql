-- Acquisition channels of users installed in [2025-01-01, 2026-06-01) ranked by conversion to a buying order.
WITH u AS (
  SELECT user_id, coalesce(lower(trim(channel)), 'unknown') AS channel FROM app_users
  WHERE registered_at >= TIMESTAMPTZ '2025-01-01 00:00:00+00' AND registered_at < TIMESTAMPTZ '2026-06-01 00:00:00+00'
), l AS (SELECT DISTINCT * FROM order_lines),
v AS (SELECT order_id, sum(price) AS value FROM l GROUP BY order_id),
bo AS (
  SELECT o.user_id, sum(coalesce(v.value, 0)) AS revenue FROM shop_orders o LEFT JOIN v USING (order_id)
  WHERE lower(trim(o.status)) NOT IN ('canceled', 'unavailable') GROUP BY o.user_id
), per AS (
  SELECT channel, count(*) AS users, count(bo.user_id) AS buyers, coalesce(sum(bo.revenue), 0) AS revenue
  FROM u LEFT JOIN bo USING (user_id) GROUP BY channel
), c AS (
  SELECT lower(trim(channel)) AS channel, sum(cost) AS cost FROM channel_costs
  WHERE month >= DATE '2025-01-01' AND month < DATE '2026-06-01' GROUP BY 1
), j AS (
  SELECT per.*, c.cost, buyers / users AS conversion FROM per LEFT JOIN c USING (channel)
)
SELECT channel, CAST(users AS BIGINT) AS users, CAST(buyers AS BIGINT) AS buyers, conversion,
  CAST(revenue AS DECIMAL(18,2)) AS revenue, CAST(revenue AS DOUBLE) / users AS revenue_per_user,
  CAST(cost AS DECIMAL(18,2)) AS cost, CAST(cost AS DOUBLE) / users AS cost_per_user,
  CAST(revenue - cost AS DOUBLE) / nullif(CAST(cost AS DOUBLE), 0) AS roi,
  CAST(row_number() OVER (ORDER BY conversion DESC, channel) AS INTEGER) AS rank
FROM j
