-- Undelivered orders per purchase month and status with each status's monthly average.
WITH m AS (SELECT count(DISTINCT date_trunc('month', timezone('UTC', purchased_at))) AS months FROM shop_orders),
u AS (
  SELECT CAST(date_trunc('month', timezone('UTC', purchased_at)) AS DATE) AS month, lower(trim(status)) AS status,
    count(*) AS orders
  FROM shop_orders WHERE delivered_at IS NULL GROUP BY 1, 2
)
SELECT month, status, CAST(orders AS BIGINT) AS orders, sum(orders) OVER (PARTITION BY status) / (SELECT months FROM m) AS avg_per_month
FROM u
