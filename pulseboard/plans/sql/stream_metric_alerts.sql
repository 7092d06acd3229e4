-- 15-minute buckets of both logs outside 0.5 to 1.5 times the median of the seven previous days.
WITH f AS (
  SELECT time_bucket(INTERVAL 15 MINUTE, t) AS b, count(DISTINCT user_id) AS feed_users,
    count(*) FILTER (WHERE action = 'view') AS views, count(*) FILTER (WHERE action = 'like') AS likes
  FROM (SELECT DISTINCT event_id, timezone('UTC', ts) AS t, user_id, lower(trim(action)) AS action FROM feed_actions)
  WHERE action IN ('view', 'like') GROUP BY 1
), m AS (
  SELECT time_bucket(INTERVAL 15 MINUTE, t) AS b, count(*) AS messages, count(DISTINCT user_id) AS senders
  FROM (SELECT DISTINCT msg_id, timezone('UTC', ts) AS t, user_id FROM message_actions) GROUP BY 1
), ends AS (SELECT min(b) AS lo, max(b) AS hi FROM (SELECT b FROM f UNION ALL SELECT b FROM m)),
s AS (SELECT unnest(generate_series(lo, hi, INTERVAL 15 MINUTE)) AS b FROM ends),
w AS (
  SELECT b, coalesce(feed_users, 0) AS feed_users, coalesce(views, 0) AS views, coalesce(likes, 0) AS likes,
    coalesce(messages, 0) AS messages, coalesce(senders, 0) AS senders
  FROM s LEFT JOIN f USING (b) LEFT JOIN m USING (b)
), l AS (
  SELECT b, unnest(['feed_users', 'views', 'likes', 'messages', 'senders', 'ctr']) AS metric,
    unnest([feed_users, views, likes, messages, senders, likes / nullif(views, 0)])::DOUBLE AS value FROM w
), earlier AS (SELECT b + to_days(CAST(unnest([1, 2, 3, 4, 5, 6, 7]) AS INTEGER)) AS b, metric, value AS past FROM l),
q AS (
  SELECT b, metric, any_value(value) AS value, quantile_cont(past, 0.5) AS med FROM l JOIN earlier USING (b, metric)
  WHERE value IS NOT NULL GROUP BY ALL HAVING count(past) = 7
)
SELECT b AS bucket_start, metric, value, 0.5 * med AS lower, 1.5 * med AS upper,
  CASE WHEN value > 1.5 * med THEN 'up' ELSE 'down' END AS direction
FROM q WHERE value < 0.5 * med OR value > 1.5 * med
