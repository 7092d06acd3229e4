-- Monthly active users, installs, buyers, first-time buyers and buying orders.
WITH fe AS (SELECT DISTINCT event_id, ts, user_id FROM feed_actions WHERE lower(trim(action)) IN ('view', 'like')),
act AS (
  SELECT CAST(date_trunc('month', timezone('UTC', ts)) AS DATE) AS month, user_id FROM fe
  UNION SELECT CAST(date_trunc('month', timezone('UTC', ts)) AS DATE), user_id FROM message_actions
), a AS (SELECT month, count(DISTINCT user_id) AS mau FROM act GROUP BY month),
i AS (SELECT CAST(date_trunc('month', timezone('UTC', registered_at)) AS DATE) AS month, count(*) AS installs FROM app_users GROUP BY 1),
bo AS (
  SELECT user_id, CAST(date_trunc('month', timezone('UTC', purchased_at)) AS DATE) AS month FROM shop_orders
  WHERE lower(trim(status)) NOT IN ('canceled', 'unavailable')
), b AS (SELECT month, count(DISTINCT user_id) AS buyers, count(*) AS orders FROM bo GROUP BY month),
f AS (SELECT month, count(*) AS first_buyers FROM (SELECT user_id, min(month) AS month FROM bo GROUP BY user_id) GROUP BY month),
allm AS (SELECT month FROM a UNION SELECT month FROM i UNION SELECT month FROM b UNION SELECT month FROM f),
lim AS (SELECT min(month) AS lo, max(month) AS hi FROM allm),
months AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month FROM lim)
SELECT m.month, CAST(coalesce(mau, 0) AS BIGINT) AS mau, CAST(coalesce(installs, 0) AS BIGINT) AS installs,
  CAST(coalesce(buyers, 0) AS BIGINT) AS buyers, CAST(coalesce(first_buyers, 0) AS BIGINT) AS first_buyers,
  CAST(coalesce(orders, 0) AS BIGINT) AS orders
FROM months m LEFT JOIN a USING (month) LEFT JOIN i USING (month) LEFT JOIN b USING (month) LEFT JOIN f USING (month)
