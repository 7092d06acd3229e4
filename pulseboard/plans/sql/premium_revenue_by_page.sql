-- Payments, payers and revenue per test group, product type and starting screen.
WITH p AS (SELECT DISTINCT * FROM dating_payments),
j AS (SELECT m.test_group, p.* FROM p JOIN dating_members m ON m.user_id = p.user_id),
per AS (
  SELECT test_group, product_type, from_page, count(*) AS payments, count(DISTINCT user_id) AS payers, sum(revenue) AS revenue
  FROM j GROUP BY 1, 2, 3
)
SELECT test_group, product_type, from_page, CAST(payments AS BIGINT) AS payments, CAST(payers AS BIGINT) AS payers,
  CAST(revenue AS BIGINT) AS revenue, revenue / nullif(sum(revenue) OVER (PARTITION BY test_group), 0) AS revenue_share
FROM per
