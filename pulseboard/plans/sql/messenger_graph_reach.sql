-- Distinct receivers per sender and day, and messages to accounts that are not in app_users.
WITH m AS (
  SELECT DISTINCT msg_id, CAST(timezone('UTC', ts) AS DATE) AS day, user_id, receiver_id FROM message_actions
), reach AS (SELECT day, user_id, count(DISTINCT receiver_id) AS reach FROM m GROUP BY ALL),
r AS (SELECT day, count(*) AS senders, avg(reach) AS reach_per_sender, max(reach) AS max_reach FROM reach GROUP BY day),
t AS (
  SELECT day, count(*) AS messages, count(*) FILTER (WHERE receiver_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM app_users u WHERE u.user_id = receiver_id)) AS unknown_messages
  FROM m GROUP BY day
)
SELECT day, messages, senders, reach_per_sender, max_reach, unknown_messages, unknown_messages / messages AS unknown_share
FROM t JOIN r USING (day)
