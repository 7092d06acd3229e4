-- Daily new users per channel and how many used the feed on their install day.
WITH nu AS (
  SELECT user_id, registered_at, CAST(timezone('UTC', registered_at) AS DATE) AS day,
    coalesce(lower(trim(channel)), 'unknown') AS channel FROM app_users
), fe AS (
  SELECT DISTINCT event_id, ts, user_id FROM feed_actions WHERE lower(trim(action)) IN ('view', 'like')
)
SELECT day, channel, CAST(count(*) AS BIGINT) AS new_users,
  CAST(count(*) FILTER (WHERE EXISTS (SELECT 1 FROM fe WHERE fe.user_id = nu.user_id
    AND CAST(timezone('UTC', fe.ts) AS DATE) = nu.day AND fe.ts >= nu.registered_at)) AS BIGINT) AS active_first_day,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM fe WHERE fe.user_id = nu.user_id
    AND CAST(timezone('UTC', fe.ts) AS DATE) = nu.day AND fe.ts >= nu.registered_at)) / count(*) AS share
FROM nu GROUP BY day, channel
