-- Clean messages: valid rows, one per msg_id, with day.
SELECT DISTINCT msg_id, ts, CAST(timezone('UTC', ts) AS DATE) AS day, user_id, receiver_id, os
FROM message_actions
WHERE msg_id IS NOT NULL AND ts IS NOT NULL AND user_id IS NOT NULL AND receiver_id IS NOT NULL
