-- Runs of anomalous hours of feed views (interquartile band of 24 hours) in one direction.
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
), d AS (
  SELECT *, CASE WHEN value > upper THEN 'up' WHEN value < lower THEN 'down' END AS direction FROM b
), p AS (SELECT *, lag(direction) OVER (ORDER BY hour_start) AS prev FROM d),
g AS (
  SELECT *, sum(CASE WHEN direction IS NOT NULL AND (prev IS NULL OR prev <> direction) THEN 1 ELSE 0 END)
    OVER (ORDER BY hour_start ROWS UNBOUNDED PRECEDING) AS ep
  FROM p
)
SELECT min(hour_start) AS episode_start, max(hour_start) + INTERVAL 1 HOUR AS episode_end, direction,
  CAST(count(*) AS INTEGER) AS hours,
  max(CASE WHEN direction = 'up' THEN value - upper ELSE lower - value END) AS peak_distance
FROM g WHERE direction IS NOT NULL GROUP BY ep, direction
