-- One clean row per order with status, purchase month and totals over unique lines.
WITH l AS (SELECT DISTINCT * FROM order_lines),
v AS (SELECT order_id, count(*) AS lines, sum(price) AS items_value, sum(freight) AS freight_value FROM l GROUP BY order_id)
SELECT o.order_id, o.user_id, lower(trim(o.status)) AS status, o.purchased_at, o.approved_at, o.shipped_at,
  o.delivered_at, o.estimated_delivery_at, CAST(date_trunc('month', timezone('UTC', o.purchased_at)) AS DATE) AS purchase_month,
  CAST(coalesce(v.lines, 0) AS INTEGER) AS lines, CAST(coalesce(v.items_value, 0) AS DECIMAL(18,2)) AS items_value,
  CAST(coalesce(v.freight_value, 0) AS DECIMAL(18,2)) AS freight_value
FROM shop_orders o LEFT JOIN v ON v.order_id = o.order_id
