-- 15-minute buckets where a feed or messenger metric leaves the interquartile band of the 24 preceding buckets.
WITH series AS (
  WITH b AS (
    SELECT unnest(generate_series(TIMESTAMP '2025-06-01 00:00:00', TIMESTAMP '2026-05-31 23:45:00', INTERVAL 15 MINUTE)) AS bucket_start
  ), fe AS (
    SELECT DISTINCT event_id, timezone('UTC', ts) AS t, user_id, lower(trim(action)) AS action FROM feed_actions
    WHERE lower(trim(action)) IN ('view', 'like')
  ), f AS (
    SELECT time_bucket(INTERVAL 15 MINUTE, t) AS bucket_start, count(DISTINCT user_id) AS feed_users,
      count(*) FILTER (WHERE action = 'view') AS views, count(*) FILTER (WHERE action = 'like') AS likes
    FROM fe GROUP BY 1
  ), m AS (
    SELECT time_bucket(INTERVAL 15 MINUTE, timezone('UTC', ts)) AS bucket_start, count(*) AS messages, count(DISTINCT user_id) AS senders
    FROM (SELECT DISTINCT msg_id, ts, user_id FROM message_actions) GROUP BY 1
  ), w AS (
    SELECT b.bucket_start, CAST(coalesce(feed_users, 0) AS DOUBLE) AS feed_users, CAST(coalesce(views, 0) AS DOUBLE) AS views,
      CAST(coalesce(likes, 0) AS DOUBLE) AS likes, CAST(coalesce(messages, 0) AS DOUBLE) AS messages,
      CAST(coalesce(senders, 0) AS DOUBLE) AS senders
    FROM b LEFT JOIN f USING (bucket_start) LEFT JOIN m USING (bucket_start)
  )
  SELECT bucket_start, 'feed_users' AS metric, feed_users AS value FROM w
  UNION ALL SELECT bucket_start, 'views', views FROM w
  UNION ALL SELECT bucket_start, 'likes', likes FROM w
  UNION ALL SELECT bucket_start, 'ctr', likes / nullif(views, 0) FROM w
  UNION ALL SELECT bucket_start, 'messages', messages FROM w
  UNION ALL SELECT bucket_start, 'senders', senders FROM w
), q AS (
  SELECT *, count(value) OVER w AS n, quantile_cont(value, 0.25) OVER w AS q1, quantile_cont(value, 0.75) OVER w AS q3
  FROM series WINDOW w AS (PARTITION BY metric ORDER BY bucket_start ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)
), b AS (
  SELECT bucket_start, metric, value, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q
  WHERE n = 24 AND value IS NOT NULL
)
SELECT bucket_start, metric, value, lower, upper, CASE WHEN value > upper THEN 'up' ELSE 'down' END AS direction
FROM b WHERE value < lower OR value > upper
