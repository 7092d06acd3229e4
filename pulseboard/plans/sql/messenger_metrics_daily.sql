-- Daily messages, senders, receivers and messages per sender.
WITH m AS (SELECT DISTINCT msg_id, ts, user_id, receiver_id FROM message_actions)
SELECT CAST(timezone('UTC', ts) AS DATE) AS day, CAST(count(*) AS BIGINT) AS messages,
  CAST(count(DISTINCT user_id) AS BIGINT) AS senders, CAST(count(DISTINCT receiver_id) AS BIGINT) AS receivers,
  count(*) / nullif(count(DISTINCT user_id), 0) AS messages_per_sender
FROM m GROUP BY 1
