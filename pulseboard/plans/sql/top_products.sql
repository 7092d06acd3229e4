-- The ten products with the highest revenue in each category.
WITH l AS (SELECT DISTINCT * FROM order_lines),
bl AS (
  SELECT l.*, coalesce(p.category, 'unknown') AS category FROM l
  JOIN shop_orders o ON o.order_id = l.order_id AND lower(trim(o.status)) NOT IN ('canceled', 'unavailable')
  LEFT JOIN shop_products p ON p.product_id = l.product_id
), per AS (
  SELECT category, product_id, sum(price) AS revenue, count(*) AS units, count(DISTINCT order_id) AS orders
  FROM bl GROUP BY 1, 2
), r AS (SELECT *, row_number() OVER (PARTITION BY category ORDER BY revenue DESC, product_id) AS rank FROM per)
SELECT category, CAST(rank AS INTEGER) AS rank, product_id, CAST(revenue AS DECIMAL(18,2)) AS revenue,
  CAST(units AS BIGINT) AS units, CAST(orders AS BIGINT) AS orders
FROM r WHERE rank <= 10
