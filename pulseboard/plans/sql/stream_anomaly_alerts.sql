-- Alerts on 15-minute feed buckets from the first to the last bucket holding an event.
WITH fe AS (
  SELECT DISTINCT event_id, timezone('UTC', ts) AS t, user_id, lower(trim(action)) AS action FROM feed_actions
  WHERE lower(trim(action)) IN ('view', 'like')
), f AS (
  SELECT time_bucket(INTERVAL 15 MINUTE, t) AS bucket_start, count(DISTINCT user_id) AS feed_users,
    count(*) FILTER (WHERE action = 'view') AS views, count(*) FILTER (WHERE action = 'like') AS likes FROM fe GROUP BY 1
), lim AS (SELECT min(bucket_start) AS lo, max(bucket_start) AS hi FROM f),
b AS (SELECT unnest(generate_series(lo, hi, INTERVAL 15 MINUTE)) AS bucket_start FROM lim),
w AS (
  SELECT b.bucket_start, CAST(coalesce(feed_users, 0) AS DOUBLE) AS feed_users, CAST(coalesce(views, 0) AS DOUBLE) AS views,
    CAST(coalesce(likes, 0) AS DOUBLE) AS likes FROM b LEFT JOIN f USING (bucket_start)
), series AS (
  SELECT bucket_start, 'feed_users' AS metric, feed_users AS value FROM w
  UNION ALL SELECT bucket_start, 'views', views FROM w
  UNION ALL SELECT bucket_start, 'likes', likes FROM w
  UNION ALL SELECT bucket_start, 'ctr', likes / nullif(views, 0) FROM w
), q AS (
  SELECT *, count(value) OVER x AS n, quantile_cont(value, 0.25) OVER x AS q1, quantile_cont(value, 0.75) OVER x AS q3
  FROM series WINDOW x AS (PARTITION BY metric ORDER BY bucket_start ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)
), s AS (
  SELECT bucket_start, metric, value, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q
  WHERE n = 24 AND value IS NOT NULL
)
SELECT bucket_start, metric, value, lower, upper, CASE WHEN value > upper THEN 'up' ELSE 'down' END AS direction
FROM s WHERE value < lower OR value > upper
