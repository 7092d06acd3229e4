-- Long design table of complete listings: price, numeric values and indicators against the first level.
WITH r AS (
  SELECT listing_id, price, engine_size, curb_weight, horsepower, car_width, highway_mpg,
    lower(trim(make)) AS make, lower(trim(fuel_type)) AS fuel_type, lower(trim(aspiration)) AS aspiration,
    lower(trim(body_style)) AS body_style, lower(trim(drive_wheel)) AS drive_wheel, lower(trim(engine_location)) AS engine_location
  FROM car_listings
  WHERE price IS NOT NULL AND engine_size IS NOT NULL AND curb_weight IS NOT NULL AND horsepower IS NOT NULL
    AND car_width IS NOT NULL AND highway_mpg IS NOT NULL AND make IS NOT NULL AND fuel_type IS NOT NULL
    AND aspiration IS NOT NULL AND body_style IS NOT NULL AND drive_wheel IS NOT NULL AND engine_location IS NOT NULL
), cats AS (
  SELECT listing_id, 'make' AS col, make AS level FROM r UNION ALL SELECT listing_id, 'fuel_type', fuel_type FROM r
  UNION ALL SELECT listing_id, 'aspiration', aspiration FROM r UNION ALL SELECT listing_id, 'body_style', body_style FROM r
  UNION ALL SELECT listing_id, 'drive_wheel', drive_wheel FROM r UNION ALL SELECT listing_id, 'engine_location', engine_location FROM r
), lv AS (
  SELECT col, level FROM (SELECT DISTINCT col, level FROM cats)
  QUALIFY row_number() OVER (PARTITION BY col ORDER BY level) > 1
)
SELECT listing_id, 'price' AS feature, CAST(price AS DOUBLE) AS value FROM r
UNION ALL SELECT listing_id, 'engine_size', engine_size FROM r
UNION ALL SELECT listing_id, 'curb_weight', curb_weight FROM r
UNION ALL SELECT listing_id, 'horsepower', horsepower FROM r
UNION ALL SELECT listing_id, 'car_width', car_width FROM r
UNION ALL SELECT listing_id, 'highway_mpg', highway_mpg FROM r
UNION ALL
SELECT c.listing_id, lv.col || '=' || lv.level, CASE WHEN c2.level = lv.level THEN 1.0 ELSE 0.0 END
FROM (SELECT DISTINCT listing_id FROM r) c CROSS JOIN lv
JOIN cats c2 ON c2.listing_id = c.listing_id AND c2.col = lv.col
