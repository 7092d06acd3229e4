WITH lines AS (SELECT DISTINCT order_id, line_no, price FROM order_lines),
worth AS (SELECT order_id, sum(price) AS value FROM lines GROUP BY order_id),
activity AS (
    SELECT 'orders' AS log, user_id, purchased_at AS ts, coalesce(value, 0) AS value
    FROM shop_orders LEFT JOIN worth USING (order_id)
    WHERE approved_at IS NOT NULL AND lower(trim(status)) NOT IN ('canceled', 'unavailable')
    UNION ALL
    SELECT 'feed', user_id, ts, 1 FROM (SELECT DISTINCT event_id, user_id, ts FROM feed_actions WHERE lower(trim(action)) IN ('view', 'like'))
    UNION ALL
    SELECT 'messages', user_id, ts, 1 FROM (SELECT DISTINCT msg_id, user_id, ts FROM message_actions)),
periods AS (SELECT log, user_id, date_trunc('week', ts)::date AS period, value FROM activity),
firsts AS (SELECT log, user_id, min(period) AS cohort FROM periods GROUP BY ALL),
sizes AS (SELECT log, cohort, count(*) AS cohort_size FROM firsts GROUP BY ALL),
lasts AS (SELECT log, max(period) AS last FROM periods GROUP BY log),
cells AS (
    SELECT log, cohort, (period - cohort) // 7 AS age, count(DISTINCT user_id) AS active_users, sum(value) AS value
    FROM periods JOIN firsts USING (log, user_id) GROUP BY ALL),
spine AS (SELECT log, cohort, cohort_size, unnest(range((last - cohort) // 7 + 1)) AS age FROM sizes JOIN lasts USING (log))
SELECT log, cohort, age::int AS age, cohort_size, coalesce(active_users, 0) AS active_users,
       coalesce(active_users, 0) / cohort_size AS retention, coalesce(value, 0)::decimal(18, 2) AS value,
       (sum(coalesce(value, 0)) OVER (PARTITION BY log, cohort ORDER BY age))::double / cohort_size AS value_per_user
FROM spine LEFT JOIN cells USING (log, cohort, age)
