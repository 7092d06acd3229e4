-- Daily quality report of the raw feed log.
WITH r AS (SELECT CAST(timezone('UTC', ts) AS DATE) AS day, * FROM feed_actions),
tot AS (
  SELECT day, count(*) AS rows, count(DISTINCT event_id) AS events,
    count(*) FILTER (WHERE action NOT IN ('view', 'like') AND lower(trim(action)) IN ('view', 'like')) AS nonstandard_action,
    count(*) FILTER (WHERE action IS NULL OR lower(trim(action)) NOT IN ('view', 'like')) AS invalid_action,
    count(*) FILTER (WHERE os IS NULL) AS null_os,
    count(*) FILTER (WHERE user_id NOT IN (SELECT user_id FROM app_users WHERE user_id IS NOT NULL)) AS unknown_user_rows
  FROM r GROUP BY day
), top AS (
  SELECT day, max(n) AS top_rows FROM (SELECT day, user_id, count(*) AS n FROM r GROUP BY day, user_id) GROUP BY day
)
SELECT t.day, CAST(rows AS BIGINT) AS rows, CAST(events AS BIGINT) AS events, CAST(rows - events AS BIGINT) AS retried_rows,
  CAST(nonstandard_action AS BIGINT) AS nonstandard_action, CAST(invalid_action AS BIGINT) AS invalid_action,
  CAST(null_os AS BIGINT) AS null_os, CAST(unknown_user_rows AS BIGINT) AS unknown_user_rows,
  top_rows / rows AS top_user_share
FROM tot t JOIN top USING (day)
