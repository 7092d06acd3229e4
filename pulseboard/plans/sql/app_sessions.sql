WITH activity AS (
    SELECT DISTINCT event_id AS id, user_id, ts, lower(trim(action)) AS action, post_id
    FROM feed_actions WHERE lower(trim(action)) IN ('view', 'like')
    UNION ALL
    SELECT DISTINCT msg_id, user_id, ts, 'message', NULL FROM message_actions),
starts AS (
    SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) > INTERVAL 30 MINUTE, true)::int AS starts FROM activity),
numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS session FROM starts)
SELECT user_id, min(ts) AS started_at, max(ts) AS ended_at, (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 AS seconds,
       count(*) FILTER (action = 'view') AS views, count(*) FILTER (action = 'like') AS likes,
       count(*) FILTER (action = 'message') AS messages, count(DISTINCT post_id) AS posts
FROM numbered GROUP BY user_id, session
