-- Monthly buying orders, buyers, revenue, average order value and repeat buyers.
WITH l AS (SELECT DISTINCT * FROM order_lines),
v AS (SELECT order_id, sum(price) AS value FROM l GROUP BY order_id),
o AS (
  SELECT CAST(date_trunc('month', timezone('UTC', purchased_at)) AS DATE) AS month, user_id, coalesce(v.value, 0) AS value
  FROM shop_orders s LEFT JOIN v USING (order_id) WHERE lower(trim(status)) NOT IN ('canceled', 'unavailable')
), pu AS (SELECT month, user_id, count(*) AS n FROM o GROUP BY 1, 2)
SELECT o.month, CAST(count(*) AS BIGINT) AS orders, CAST(count(DISTINCT o.user_id) AS BIGINT) AS buyers,
  CAST(sum(value) AS DECIMAL(18,2)) AS revenue, CAST(sum(value) AS DOUBLE) / count(*) AS aov,
  CAST((SELECT count(*) FROM pu WHERE pu.month = o.month AND n >= 2) AS BIGINT) AS repeat_buyers
FROM o GROUP BY o.month
