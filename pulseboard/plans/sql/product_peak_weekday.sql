-- For each product, the ISO weekday with the most purchased lines (ties to the smaller day).
WITH l AS (SELECT DISTINCT * FROM order_lines),
p AS (
  SELECT l.product_id, isodow(timezone('UTC', o.purchased_at)) AS weekday, count(*) AS purchases
  FROM l JOIN shop_orders o ON o.order_id = l.order_id GROUP BY 1, 2
), r AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY purchases DESC, weekday) AS rn FROM p)
SELECT product_id, CAST(weekday AS INTEGER) AS weekday, CAST(purchases AS BIGINT) AS purchases FROM r WHERE rn = 1
