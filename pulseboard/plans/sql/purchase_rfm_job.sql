-- RFM scores and segments of buyers with completed orders before 2026-06-01.
WITH l AS (SELECT DISTINCT * FROM order_lines),
v AS (SELECT order_id, sum(price) AS value FROM l GROUP BY order_id),
co AS (
  SELECT s.user_id, s.purchased_at, coalesce(v.value, 0) AS value FROM shop_orders s LEFT JOIN v USING (order_id)
  WHERE approved_at IS NOT NULL AND lower(trim(status)) NOT IN ('canceled', 'unavailable')
    AND purchased_at < TIMESTAMPTZ '2026-06-01 00:00:00+00'
), b AS (
  SELECT user_id,
    CAST(floor((epoch_us(TIMESTAMPTZ '2026-06-01 00:00:00+00') - epoch_us(max(purchased_at))) / 86400000000.0) AS INTEGER) AS recency_days,
    count(*) AS frequency, CAST(sum(value) AS DECIMAL(18,2)) AS monetary
  FROM co GROUP BY user_id
), q AS (
  SELECT quantile_cont(recency_days, [0.2, 0.4, 0.6, 0.8]) AS rc, quantile_cont(frequency, [0.2, 0.4, 0.6, 0.8]) AS fc,
    quantile_cont(CAST(monetary AS DOUBLE), [0.2, 0.4, 0.6, 0.8]) AS mc FROM b
), s AS (
  SELECT b.*,
    6 - (1 + len(list_filter(rc, lambda c: c < recency_days))) AS r,
    1 + len(list_filter(fc, lambda c: c < frequency)) AS f,
    1 + len(list_filter(mc, lambda c: c < CAST(monetary AS DOUBLE))) AS m
  FROM b, q
)
SELECT user_id, recency_days, CAST(frequency AS BIGINT) AS frequency, monetary, CAST(r AS INTEGER) AS r,
  CAST(f AS INTEGER) AS f, CAST(m AS INTEGER) AS m,
  CASE WHEN r >= 4 AND f >= 4 AND m >= 4 THEN 'champions' WHEN r >= 3 AND f >= 3 THEN 'loyal'
       WHEN r >= 4 THEN 'promising' WHEN r <= 2 AND (f >= 3 OR m >= 3) THEN 'at_risk'
       WHEN r <= 2 THEN 'lost' ELSE 'needs_attention' END AS segment
FROM s
