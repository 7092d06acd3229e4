-- Change in feed views against seven days earlier per user attribute value.
WITH v AS (
  SELECT DISTINCT event_id, user_id, CAST(timezone('UTC', ts) AS DATE) AS day FROM feed_actions
  WHERE lower(trim(action)) = 'view'
), p AS (
  SELECT v.day, unnest(['os', 'gender', 'country', 'channel']) AS dimension,
    coalesce(unnest([lower(trim(u.os)), lower(trim(u.gender)), lower(trim(u.country)), lower(trim(u.channel))]), 'unknown')
      AS dimension_value
  FROM v LEFT JOIN app_users u USING (user_id)
), d AS (SELECT day, dimension, dimension_value, count(*) AS views FROM p GROUP BY ALL),
j AS (
  SELECT coalesce(a.day, b.day + 7) AS day, coalesce(a.dimension, b.dimension) AS dimension,
    coalesce(a.dimension_value, b.dimension_value) AS dimension_value,
    coalesce(a.views, 0) AS views, coalesce(b.views, 0) AS views_7d
  FROM d a FULL JOIN d b ON a.day = b.day + 7 AND a.dimension = b.dimension AND a.dimension_value = b.dimension_value
), c AS (
  SELECT *, views - views_7d AS change FROM j
  WHERE day BETWEEN (SELECT min(day) + 7 FROM v) AND (SELECT max(day) FROM v)
)
SELECT day, dimension, dimension_value, views, views_7d, change,
  change / nullif(CAST(sum(change) OVER (PARTITION BY day, dimension) AS BIGINT), 0) AS share_of_change,
  CAST(row_number() OVER (PARTITION BY day, dimension ORDER BY abs(change) DESC, dimension_value) AS INTEGER) AS rank
FROM c
