-- One row per user and day with feed and messenger counts and profile attributes.
WITH fe AS (
  SELECT DISTINCT event_id, ts, user_id, lower(trim(action)) AS action FROM feed_actions
  WHERE lower(trim(action)) IN ('view', 'like')
), f AS (
  SELECT user_id, CAST(timezone('UTC', ts) AS DATE) AS day, count(*) FILTER (WHERE action = 'view') AS views,
    count(*) FILTER (WHERE action = 'like') AS likes, 0 AS messages_sent FROM fe GROUP BY 1, 2
), m AS (
  SELECT user_id, CAST(timezone('UTC', ts) AS DATE) AS day, 0 AS views, 0 AS likes, count(*) AS messages_sent
  FROM (SELECT DISTINCT msg_id, ts, user_id FROM message_actions) GROUP BY 1, 2
), ud AS (
  SELECT user_id, day, sum(views) AS views, sum(likes) AS likes, sum(messages_sent) AS messages_sent
  FROM (SELECT * FROM f UNION ALL SELECT * FROM m) GROUP BY 1, 2
)
SELECT ud.user_id, day, CAST(views AS BIGINT) AS views, CAST(likes AS BIGINT) AS likes,
  CAST(messages_sent AS BIGINT) AS messages_sent, u.gender, u.age, lower(trim(u.os)) AS os,
  lower(trim(u.channel)) AS channel
FROM ud LEFT JOIN app_users u ON u.user_id = ud.user_id
