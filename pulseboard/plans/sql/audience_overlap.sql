-- Daily audience split into feed-only, messenger-only (senders) and both.
WITH f AS (
  SELECT DISTINCT CAST(timezone('UTC', ts) AS DATE) AS day, user_id FROM feed_actions
  WHERE lower(trim(action)) IN ('view', 'like')
), m AS (
  SELECT DISTINCT CAST(timezone('UTC', ts) AS DATE) AS day, user_id FROM message_actions
), j AS (
  SELECT coalesce(f.day, m.day) AS day, f.user_id AS fu, m.user_id AS mu
  FROM f FULL OUTER JOIN m ON f.day = m.day AND f.user_id = m.user_id
)
SELECT day,
  CAST(count(*) FILTER (WHERE mu IS NULL) AS BIGINT) AS feed_only,
  CAST(count(*) FILTER (WHERE fu IS NULL) AS BIGINT) AS messenger_only,
  CAST(count(*) FILTER (WHERE fu IS NOT NULL AND mu IS NOT NULL) AS BIGINT) AS both,
  CAST(count(*) AS BIGINT) AS total
FROM j GROUP BY day
