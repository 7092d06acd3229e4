-- Hourly feed views against the interquartile band of the 24 preceding hours.
WITH h AS (
  SELECT unnest(generate_series(TIMESTAMP '2025-06-01 00:00:00', TIMESTAMP '2026-05-31 23:00:00', INTERVAL 1 HOUR)) AS hour_start
), v AS (
  SELECT date_trunc('hour', timezone('UTC', ts)) AS hour_start, count(*) AS n
  FROM (SELECT DISTINCT event_id, ts FROM feed_actions WHERE lower(trim(action)) = 'view') GROUP BY 1
), s AS (SELECT h.hour_start, CAST(coalesce(v.n, 0) AS BIGINT) AS value FROM h LEFT JOIN v USING (hour_start)),
q AS (
  SELECT *, count(value) OVER w AS n, quantile_cont(value, 0.25) OVER w AS q1, quantile_cont(value, 0.75) OVER w AS q3
  FROM s WINDOW w AS (ORDER BY hour_start ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)
), b AS (
  SELECT hour_start, value, CASE WHEN n = 24 THEN q1 - 1.5 * (q3 - q1) END AS lower,
    CASE WHEN n = 24 THEN q3 + 1.5 * (q3 - q1) END AS upper FROM q
)
SELECT hour_start, value, lower, upper, CASE WHEN lower IS NOT NULL THEN value < lower OR value > upper END AS is_anomaly FROM b
