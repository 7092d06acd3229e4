-- Clean feed events: valid rows, one per event_id, with day and normalised action.
SELECT DISTINCT event_id, ts, CAST(timezone('UTC', ts) AS DATE) AS day, user_id, post_id,
  lower(trim(action)) AS action, trim(os) AS os
FROM feed_actions
WHERE event_id IS NOT NULL AND ts IS NOT NULL AND user_id IS NOT NULL AND post_id IS NOT NULL
  AND lower(trim(action)) IN ('view', 'like')
