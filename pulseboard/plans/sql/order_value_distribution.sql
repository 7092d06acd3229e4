-- Equal-width 20-bin histogram of completed order values.
WITH l AS (SELECT DISTINCT * FROM order_lines),
v AS (SELECT order_id, sum(price) AS value FROM l GROUP BY order_id),
o AS (
  SELECT CAST(coalesce(v.value, 0) AS DOUBLE) AS x FROM shop_orders s LEFT JOIN v USING (order_id)
  WHERE approved_at IS NOT NULL AND lower(trim(status)) NOT IN ('canceled', 'unavailable')
), b AS (SELECT min(x) AS lo, max(x) AS hi FROM o),
bins AS (SELECT unnest(range(1, 21)) AS bin),
c AS (
  SELECT CASE WHEN hi = lo THEN 1 ELSE least(CAST(floor((x - lo) / ((hi - lo) / 20)) AS BIGINT) + 1, 20) END AS bin,
    count(*) AS n FROM o, b GROUP BY 1
)
SELECT CAST(bins.bin AS INTEGER) AS bin, lo + (bins.bin - 1) * ((hi - lo) / 20) AS lower, lo + bins.bin * ((hi - lo) / 20) AS upper,
  CAST(coalesce(c.n, 0) AS BIGINT) AS orders
FROM bins CROSS JOIN b LEFT JOIN c ON c.bin = bins.bin
