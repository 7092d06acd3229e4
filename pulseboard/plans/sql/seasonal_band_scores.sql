-- Hourly feed views against 0.5x to 1.5x the median of the same hour on the 7 previous days.
WITH h AS (
  SELECT unnest(generate_series(TIMESTAMP '2025-06-01 00:00:00', TIMESTAMP '2026-05-31 23:00:00', INTERVAL 1 HOUR)) AS hour_start
), v AS (
  SELECT date_trunc('hour', timezone('UTC', ts)) AS hour_start, count(*) AS n
  FROM (SELECT DISTINCT event_id, ts FROM feed_actions WHERE lower(trim(action)) = 'view') GROUP BY 1
), s AS (SELECT h.hour_start, CAST(coalesce(v.n, 0) AS BIGINT) AS value FROM h LEFT JOIN v USING (hour_start)),
q AS (
  SELECT *, count(value) OVER w AS n, quantile_cont(value, 0.5) OVER w AS med
  FROM s WINDOW w AS (PARTITION BY hour(hour_start) ORDER BY hour_start ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
), b AS (SELECT hour_start, value, CASE WHEN n = 7 THEN med END AS baseline FROM q)
SELECT hour_start, value, baseline, 0.5 * baseline AS lower, 1.5 * baseline AS upper,
  CASE WHEN baseline IS NOT NULL THEN value < 0.5 * baseline OR value > 1.5 * baseline END AS is_anomaly FROM b
