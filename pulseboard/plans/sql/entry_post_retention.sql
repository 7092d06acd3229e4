WITH events AS (SELECT DISTINCT event_id, user_id, ts, post_id, lower(trim(action)) AS action FROM feed_actions WHERE lower(trim(action)) IN ('view', 'like')),
entries AS (
    SELECT user_id, post_id, ts FROM events WHERE action = 'view'
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts, event_id) = 1),
users AS (
    SELECT e.user_id, e.post_id, e.ts <= (SELECT max(ts) FROM events) - INTERVAL 192 HOUR AS observed,
           bool_or(v.ts >= e.ts + INTERVAL 24 HOUR AND v.ts < e.ts + INTERVAL 192 HOUR) AS back
    FROM entries e JOIN events v USING (user_id) GROUP BY ALL)
SELECT post_id, count(*) AS new_readers, count(*) FILTER (observed) AS observed, count(*) FILTER (observed AND back) AS returned,
       count(*) FILTER (observed AND back) / nullif(count(*) FILTER (observed), 0) AS return_rate
FROM users GROUP BY post_id
