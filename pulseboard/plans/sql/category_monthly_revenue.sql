-- Monthly revenue, freight, orders and buyers per product category.
WITH l AS (SELECT DISTINCT * FROM order_lines),
bl AS (
  SELECT l.*, o.user_id, CAST(date_trunc('month', timezone('UTC', o.purchased_at)) AS DATE) AS month,
    coalesce(p.category, 'unknown') AS category FROM l
  JOIN shop_orders o ON o.order_id = l.order_id AND lower(trim(o.status)) NOT IN ('canceled', 'unavailable')
  LEFT JOIN shop_products p ON p.product_id = l.product_id
), per AS (
  SELECT month, category, sum(price) AS revenue, sum(freight) AS freight, count(DISTINCT order_id) AS orders,
    count(DISTINCT user_id) AS buyers FROM bl GROUP BY 1, 2
)
SELECT month, category, CAST(revenue AS DECIMAL(18,2)) AS revenue, CAST(freight AS DECIMAL(18,2)) AS freight,
  CAST(orders AS BIGINT) AS orders, CAST(buyers AS BIGINT) AS buyers,
  CAST(revenue AS DOUBLE) / nullif(sum(revenue) OVER (PARTITION BY month), 0) AS share
FROM per
