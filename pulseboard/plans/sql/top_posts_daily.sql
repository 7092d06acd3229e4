-- The ten most viewed posts of each day.
WITH fe AS (
  SELECT DISTINCT event_id, ts, user_id, post_id, lower(trim(action)) AS action FROM feed_actions
  WHERE lower(trim(action)) IN ('view', 'like')
), p AS (
  SELECT CAST(timezone('UTC', ts) AS DATE) AS day, post_id,
    count(*) FILTER (WHERE action = 'view') AS views, count(*) FILTER (WHERE action = 'like') AS likes,
    count(DISTINCT CASE WHEN action = 'view' THEN user_id END) AS viewers
  FROM fe GROUP BY 1, 2
), r AS (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY views DESC, post_id) AS rank FROM p WHERE views > 0
)
SELECT day, CAST(rank AS INTEGER) AS rank, post_id, CAST(views AS BIGINT) AS views, CAST(likes AS BIGINT) AS likes,
  CAST(viewers AS BIGINT) AS viewers, likes / nullif(views, 0) AS ctr
FROM r WHERE rank <= 10
