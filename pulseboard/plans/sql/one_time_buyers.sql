-- Buyers with exactly one completed order and their share.
WITH pu AS (
  SELECT user_id, count(*) AS n FROM shop_orders
  WHERE approved_at IS NOT NULL AND lower(trim(status)) NOT IN ('canceled', 'unavailable') GROUP BY user_id
)
SELECT CAST(count(*) AS BIGINT) AS buyers, CAST(count(*) FILTER (WHERE n = 1) AS BIGINT) AS one_time_buyers,
  count(*) FILTER (WHERE n = 1) / nullif(count(*), 0) AS share
FROM pu
