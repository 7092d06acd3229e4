-- 15-minute messenger metrics over the whole log: the state a drained stream must reach.
SELECT time_bucket(INTERVAL 15 MINUTE, timezone('UTC', ts)) AS bucket_start, CAST(count(*) AS BIGINT) AS messages,
  CAST(count(DISTINCT user_id) AS BIGINT) AS senders, CAST(count(DISTINCT receiver_id) AS BIGINT) AS receivers
FROM (SELECT DISTINCT msg_id, ts, user_id, receiver_id FROM message_actions) GROUP BY 1
