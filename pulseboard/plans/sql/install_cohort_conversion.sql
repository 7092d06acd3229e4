-- Per monthly install cohort, users buying within 30 days of install (as of 2026-06-01).
WITH u AS (
  SELECT user_id, registered_at, CAST(date_trunc('month', timezone('UTC', registered_at)) AS DATE) AS cohort
  FROM app_users WHERE registered_at < TIMESTAMPTZ '2026-06-01 00:00:00+00'
), o AS (
  SELECT user_id, purchased_at FROM shop_orders
  WHERE lower(trim(status)) NOT IN ('canceled', 'unavailable') AND purchased_at < TIMESTAMPTZ '2026-06-01 00:00:00+00'
), c AS (
  SELECT u.*, EXISTS (SELECT 1 FROM o WHERE o.user_id = u.user_id AND o.purchased_at >= u.registered_at
    AND o.purchased_at < u.registered_at + INTERVAL 30 DAY) AS conv FROM u
)
SELECT cohort, CAST(count(*) AS BIGINT) AS users, CAST(count(*) FILTER (WHERE conv) AS BIGINT) AS converted,
  count(*) FILTER (WHERE conv) / count(*) AS conversion,
  CAST(cohort + INTERVAL 1 MONTH + INTERVAL 30 DAY AS TIMESTAMP) > TIMESTAMP '2026-06-01 00:00:00' AS open
FROM c GROUP BY cohort
