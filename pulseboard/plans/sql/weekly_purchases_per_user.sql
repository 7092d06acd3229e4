-- Completed orders per buyer and month and the average per week of that month.
SELECT user_id, CAST(date_trunc('month', timezone('UTC', purchased_at)) AS DATE) AS month, CAST(count(*) AS BIGINT) AS orders,
  count(*) / ((date_diff('day', date_trunc('month', timezone('UTC', purchased_at)),
     date_trunc('month', timezone('UTC', purchased_at)) + INTERVAL 1 MONTH)) / 7.0) AS weekly_rate
FROM shop_orders WHERE approved_at IS NOT NULL AND lower(trim(status)) NOT IN ('canceled', 'unavailable')
GROUP BY 1, 2, date_trunc('month', timezone('UTC', purchased_at))
