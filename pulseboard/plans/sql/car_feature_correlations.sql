-- Pearson correlation and pairwise-complete count for every pair of numeric car characteristics.
SELECT 'price' AS a, 'wheelbase' AS b, CAST(count(*) FILTER (WHERE price IS NOT NULL AND wheelbase IS NOT NULL) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE price IS NOT NULL AND wheelbase IS NOT NULL) >= 2
    AND stddev_samp(price) FILTER (WHERE wheelbase IS NOT NULL) > 0 AND stddev_samp(wheelbase) FILTER (WHERE price IS NOT NULL) > 0
    THEN corr(price, wheelbase) END AS r FROM car_listings
UNION ALL
SELECT 'price' AS a, 'car_length' AS b, CAST(count(*) FILTER (WHERE price IS NOT NULL AND car_length IS NOT NULL) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE price IS NOT NULL AND car_length IS NOT NULL) >= 2
    AND stddev_samp(price) FILTER (WHERE car_length IS NOT NULL) > 0 AND stddev_samp(car_length) FILTER (WHERE price IS NOT NULL) > 0
    THEN corr(price, car_length) END AS r FROM car_listings
UNION ALL
SELECT 'price' AS a, 'car_width' AS b, CAST(count(*) FILTER (WHERE price IS NOT NULL AND car_width IS NOT NULL) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE price IS NOT NULL AND car_width IS NOT NULL) >= 2
    AND stddev_samp(price) FILTER (WHERE car_width IS NOT NULL) > 0 AND stddev_samp(car_width) FILTER (WHERE price IS NOT NULL) > 0
    THEN corr(price, car_width) END AS r FROM car_listings
UNION ALL
SELECT 'price' AS a, 'car_height' AS b, CAST(count(*) FILTER (WHERE price IS NOT NULL AND car_height IS NOT NULL) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE price IS NOT NULL AND car_height IS NOT NULL) >= 2
    AND stddev_samp(price) FILTER (WHERE car_height IS NOT NULL) > 0 AND stddev_samp(car_height) FILTER (WHERE price IS NOT NULL) > 0
    THEN corr(price, car_height) END AS r FROM car_listings
UNION ALL
SELECT 'price' AS a, 'curb_weight' AS b, CAST(count(*) FILTER (WHERE price IS NOT NULL AND curb_weight IS NOT NULL) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE price IS NOT NULL AND curb_weight IS NOT NULL) >= 2
    AND stddev_samp(price) FILTER (WHERE curb_weight IS NOT NULL) > 0 AND stddev_samp(curb_weight) FILTER (WHERE price IS NOT NULL) > 0
    THEN corr(price, curb_weight) END AS r FROM car_listings
UNION ALL
SELECT 'price' AS a, 'engine_size' AS b, CAST(count(*) FILTER (WHERE price IS NOT NULL AND engine_size IS NOT NULL) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE price IS NOT NULL AND engine_size IS NOT NULL) >= 2
    AND stddev_samp(price) FILTER (WHERE engine_size IS NOT NULL) > 0 AND stddev_samp(engine_size) FILTER (WHERE price IS NOT NULL) > 0
    THEN corr(price, engine_size) END AS r FROM car_listings
UNION ALL
SELECT 'price' AS a, 'horsepower' AS b, CAST(count(*) FILTER (WHERE price IS NOT NULL AND horsepower IS NOT NULL) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE price IS NOT NULL AND horsepower IS NOT NULL) >= 2
    AND stddev_samp(price) FILTER (WHERE horsepower IS NOT NULL) > 0 AND stddev_samp(horsepower) FILTER (WHERE price IS NOT NULL) > 0
    THEN corr(price, horsepower) END AS r FROM car_listings
UNION ALL
SELECT 'price' AS a, 'peak_rpm' AS b, CAST(count(*) FILTER (WHERE price IS NOT NULL AND peak_rpm IS NOT NULL) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE price IS NOT NULL AND peak_rpm IS NOT NULL) >= 2
    AND stddev_samp(price) FILTER (WHERE peak_rpm IS NOT NULL) > 0 AND stddev_samp(peak_rpm) FILTER (WHERE price IS NOT NULL) > 0
    THEN corr(price, peak_rpm) END AS r FROM car_listings
UNION ALL
SELECT 'price' AS a, 'city_mpg' AS b, CAST(count(*) FILTER (WHERE price IS NOT NULL AND city_mpg IS NOT NULL) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE price IS NOT NULL AND city_mpg IS NOT NULL) >= 2
    AND stddev_samp(price) FILTER (WHERE city_mpg IS NOT NULL) > 0 AND stddev_samp(city_mpg) FILTER (WHERE price IS NOT NULL) > 0
    THEN corr(price, city_mpg) END AS r FROM car_listings
UNION ALL
SELECT 'price' AS a, 'highway_mpg' AS b, CAST(count(*) FILTER (WHERE price IS NOT NULL AND highway_mpg IS NOT NULL) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE price IS NOT NULL AND highway_mpg IS NOT NULL) >= 2
    AND stddev_samp(price) FILTER (WHERE highway_mpg IS NOT NULL) > 0 AND stddev_samp(highway_mpg) FILTER (WHERE price IS NOT NULL) > 0
    THEN corr(price, highway_mpg) END AS r FROM car_listings
UNION ALL
SELECT 'wheelbase' AS a, 'car_length' AS b, CAST(count(*) FILTER (WHERE wheelbase IS NOT NULL AND car_length IS NOT NULL) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE wheelbase IS NOT NULL AND car_length IS NOT NULL) >= 2
    AND stddev_samp(wheelbase) FILTER (WHERE car_length IS NOT NULL) > 0 AND stddev_samp(car_length) FILTER (WHERE wheelbase IS NOT NULL) > 0
    THEN corr(wheelbase, car_length) END AS r FROM car_listings
UNION ALL
SELECT 'wheelbase' AS a, 'car_width' AS b, CAST(count(*) FILTER (WHERE wheelbase IS NOT NULL AND car_width IS NOT NULL) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE wheelbase IS NOT NULL AND car_width IS NOT NULL) >= 2
    AND stddev_samp(wheelbase) FILTER (WHERE car_width IS NOT NULL) > 0 AND stddev_samp(car_width) FILTER (WHERE wheelbase IS NOT NULL) > 0
    THEN corr(wheelbase, car_width) END AS r FROM car_listings
UNION ALL
SELECT 'wheelbase' AS a, 'car_height' AS b, CAST(count(*) FILTER (WHERE wheelbase IS NOT NULL AND car_height IS NOT NULL) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE wheelbase IS NOT NULL AND car_height IS NOT NULL) >= 2
    AND stddev_samp(wheelbase) FILTER (WHERE car_height IS NOT NULL) > 0 AND stddev_samp(car_height) FILTER (WHERE wheelbase IS NOT NULL) > 0
    THEN corr(wheelbase, car_height) END AS r FROM car_listings
UNION ALL
SELECT 'wheelbase' AS a, 'curb_weight' AS b, CAST(count(*) FILTER (WHERE wheelbase IS NOT NULL AND curb_weight IS NOT NULL) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE wheelbase IS NOT NULL AND curb_weight IS NOT NULL) >= 2
    AND stddev_samp(wheelbase) FILTER (WHERE curb_weight IS NOT NULL) > 0 AND stddev_samp(curb_weight) FILTER (WHERE wheelbase IS NOT NULL) > 0
    THEN corr(wheelbase, curb_weight) END AS r FROM car_listings
UNION ALL
SELECT 'wheelbase' AS a, 'engine_size' AS b, CAST(count(*) FILTER (WHERE wheelbase IS NOT NULL AND engine_size IS NOT NULL) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE wheelbase IS NOT NULL AND engine_size IS NOT NULL) >= 2
    AND stddev_samp(wheelbase) FILTER (WHERE engine_size IS NOT NULL) > 0 AND stddev_samp(engine_size) FILTER (WHERE wheelbase IS NOT NULL) > 0
    THEN corr(wheelbase, engine_size) END AS r FROM car_listings
UNION ALL
SELECT 'wheelbase' AS a, 'horsepower' AS b, CAST(count(*) FILTER (WHERE wheelbase IS NOT NULL AND horsepower IS NOT NULL) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE wheelbase IS NOT NULL AND horsepower IS NOT NULL) >= 2
    AND stddev_samp(wheelbase) FILTER (WHERE horsepower IS NOT NULL) > 0 AND stddev_samp(horsepower) FILTER (WHERE wheelbase IS NOT NULL) > 0
    THEN corr(wheelbase, horsepower) END AS r FROM car_listings
UNION ALL
SELECT 'wheelbase' AS a, 'peak_rpm' AS b, CAST(count(*) FILTER (WHERE wheelbase IS NOT NULL AND peak_rpm IS NOT NULL) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE wheelbase IS NOT NULL AND peak_rpm IS NOT NULL) >= 2
    AND stddev_samp(wheelbase) FILTER (WHERE peak_rpm IS NOT NULL) > 0 AND stddev_samp(peak_rpm) FILTER (WHERE wheelbase IS NOT NULL) > 0
    THEN corr(wheelbase, peak_rpm) END AS r FROM car_listings
UNION ALL
SELECT 'wheelbase' AS a, 'city_mpg' AS b, CAST(count(*) FILTER (WHERE wheelbase IS NOT NULL AND city_mpg IS NOT NULL) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE wheelbase IS NOT NULL AND city_mpg IS NOT NULL) >= 2
    AND stddev_samp(wheelbase) FILTER (WHERE city_mpg IS NOT NULL) > 0 AND stddev_samp(city_mpg) FILTER (WHERE wheelbase IS NOT NULL) > 0
    THEN corr(wheelbase, city_mpg) END AS r FROM car_listings
UNION ALL
SELECT 'wheelbase' AS a, 'highway_mpg' AS b, CAST(count(*) FILTER (WHERE wheelbase IS NOT NULL AND highway_mpg IS NOT NULL) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE wheelbase IS NOT NULL AND highway_mpg IS NOT NULL) >= 2
    AND stddev_samp(wheelbase) FILTER (WHERE highway_mpg IS NOT NULL) > 0 AND stddev_samp(highway_mpg) FILTER (WHERE wheelbase IS NOT NULL) > 0
    THEN corr(wheelbase, highway_mpg) END AS r FROM car_listings
UNION ALL
SELECT 'car_length' AS a, 'car_width' AS b, CAST(count(*) FILTER (WHERE car_length IS NOT NULL AND car_width IS NOT NULL) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE car_length IS NOT NULL AND car_width IS NOT NULL) >= 2
    AND stddev_samp(car_length) FILTER (WHERE car_width IS NOT NULL) > 0 AND stddev_samp(car_width) FILTER (WHERE car_length IS NOT NULL) > 0
    THEN corr(car_length, car_width) END AS r FROM car_listings
UNION ALL
SELECT 'car_length' AS a, 'car_height' AS b, CAST(count(*) FILTER (WHERE car_length IS NOT NULL AND car_height IS NOT NULL) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE car_length IS NOT NULL AND car_height IS NOT NULL) >= 2
    AND stddev_samp(car_length) FILTER (WHERE car_height IS NOT NULL) > 0 AND stddev_samp(car_height) FILTER (WHERE car_length IS NOT NULL) > 0
    THEN corr(car_length, car_height) END AS r FROM car_listings
UNION ALL
SELECT 'car_length' AS a, 'curb_weight' AS b, CAST(count(*) FILTER (WHERE car_length IS NOT NULL AND curb_weight IS NOT NULL) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE car_length IS NOT NULL AND curb_weight IS NOT NULL) >= 2
    AND stddev_samp(car_length) FILTER (WHERE curb_weight IS NOT NULL) > 0 AND stddev_samp(curb_weight) FILTER (WHERE car_length IS NOT NULL) > 0
    THEN corr(car_length, curb_weight) END AS r FROM car_listings
UNION ALL
SELECT 'car_length' AS a, 'engine_size' AS b, CAST(count(*) FILTER (WHERE car_length IS NOT NULL AND engine_size IS NOT NULL) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE car_length IS NOT NULL AND engine_size IS NOT NULL) >= 2
    AND stddev_samp(car_length) FILTER (WHERE engine_size IS NOT NULL) > 0 AND stddev_samp(engine_size) FILTER (WHERE car_length IS NOT NULL) > 0
    THEN corr(car_length, engine_size) END AS r FROM car_listings
UNION ALL
SELECT 'car_length' AS a, 'horsepower' AS b, CAST(count(*) FILTER (WHERE car_length IS NOT NULL AND horsepower IS NOT NULL) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE car_length IS NOT NULL AND horsepower IS NOT NULL) >= 2
    AND stddev_samp(car_length) FILTER (WHERE horsepower IS NOT NULL) > 0 AND stddev_samp(horsepower) FILTER (WHERE car_length IS NOT NULL) > 0
    THEN corr(car_length, horsepower) END AS r FROM car_listings
UNION ALL
SELECT 'car_length' AS a, 'peak_rpm' AS b, CAST(count(*) FILTER (WHERE car_length IS NOT NULL AND peak_rpm IS NOT NULL) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE car_length IS NOT NULL AND peak_rpm IS NOT NULL) >= 2
    AND stddev_samp(car_length) FILTER (WHERE peak_rpm IS NOT NULL) > 0 AND stddev_samp(peak_rpm) FILTER (WHERE car_length IS NOT NULL) > 0
    THEN corr(car_length, peak_rpm) END AS r FROM car_listings
UNION ALL
SELECT 'car_length' AS a, 'city_mpg' AS b, CAST(count(*) FILTER (WHERE car_length IS NOT NULL AND city_mpg IS NOT NULL) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE car_length IS NOT NULL AND city_mpg IS NOT NULL) >= 2
    AND stddev_samp(car_length) FILTER (WHERE city_mpg IS NOT NULL) > 0 AND stddev_samp(city_mpg) FILTER (WHERE car_length IS NOT NULL) > 0
    THEN corr(car_length, city_mpg) END AS r FROM car_listings
UNION ALL
SELECT 'car_length' AS a, 'highway_mpg' AS b, CAST(count(*) FILTER (WHERE car_length IS NOT NULL AND highway_mpg IS NOT NULL) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE car_length IS NOT NULL AND highway_mpg IS NOT NULL) >= 2
    AND stddev_samp(car_length) FILTER (WHERE highway_mpg IS NOT NULL) > 0 AND stddev_samp(highway_mpg) FILTER (WHERE car_length IS NOT NULL) > 0
    THEN corr(car_length, highway_mpg) END AS r FROM car_listings
UNION ALL
SELECT 'car_width' AS a, 'car_height' AS b, CAST(count(*) FILTER (WHERE car_width IS NOT NULL AND car_height IS NOT NULL) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE car_width IS NOT NULL AND car_height IS NOT NULL) >= 2
    AND stddev_samp(car_width) FILTER (WHERE car_height IS NOT NULL) > 0 AND stddev_samp(car_height) FILTER (WHERE car_width IS NOT NULL) > 0
    THEN corr(car_width, car_height) END AS r FROM car_listings
UNION ALL
SELECT 'car_width' AS a, 'curb_weight' AS b, CAST(count(*) FILTER (WHERE car_width IS NOT NULL AND curb_weight IS NOT NULL) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE car_width IS NOT NULL AND curb_weight IS NOT NULL) >= 2
    AND stddev_samp(car_width) FILTER (WHERE curb_weight IS NOT NULL) > 0 AND stddev_samp(curb_weight) FILTER (WHERE car_width IS NOT NULL) > 0
    THEN corr(car_width, curb_weight) END AS r FROM car_listings
UNION ALL
SELECT 'car_width' AS a, 'engine_size' AS b, CAST(count(*) FILTER (WHERE car_width IS NOT NULL AND engine_size IS NOT NULL) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE car_width IS NOT NULL AND engine_size IS NOT NULL) >= 2
    AND stddev_samp(car_width) FILTER (WHERE engine_size IS NOT NULL) > 0 AND stddev_samp(engine_size) FILTER (WHERE car_width IS NOT NULL) > 0
    THEN corr(car_width, engine_size) END AS r FROM car_listings
UNION ALL
SELECT 'car_width' AS a, 'horsepower' AS b, CAST(count(*) FILTER (WHERE car_width IS NOT NULL AND horsepower IS NOT NULL) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE car_width IS NOT NULL AND horsepower IS NOT NULL) >= 2
    AND stddev_samp(car_width) FILTER (WHERE horsepower IS NOT NULL) > 0 AND stddev_samp(horsepower) FILTER (WHERE car_width IS NOT NULL) > 0
    THEN corr(car_width, horsepower) END AS r FROM car_listings
UNION ALL
SELECT 'car_width' AS a, 'peak_rpm' AS b, CAST(count(*) FILTER (WHERE car_width IS NOT NULL AND peak_rpm IS NOT NULL) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE car_width IS NOT NULL AND peak_rpm IS NOT NULL) >= 2
    AND stddev_samp(car_width) FILTER (WHERE peak_rpm IS NOT NULL) > 0 AND stddev_samp(peak_rpm) FILTER (WHERE car_width IS NOT NULL) > 0
    THEN corr(car_width, peak_rpm) END AS r FROM car_listings
UNION ALL
SELECT 'car_width' AS a, 'city_mpg' AS b, CAST(count(*) FILTER (WHERE car_width IS NOT NULL AND city_mpg IS NOT NULL) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE car_width IS NOT NULL AND city_mpg IS NOT NULL) >= 2
    AND stddev_samp(car_width) FILTER (WHERE city_mpg IS NOT NULL) > 0 AND stddev_samp(city_mpg) FILTER (WHERE car_width IS NOT NULL) > 0
    THEN corr(car_width, city_mpg) END AS r FROM car_listings
UNION ALL
SELECT 'car_width' AS a, 'highway_mpg' AS b, CAST(count(*) FILTER (WHERE car_width IS NOT NULL AND highway_mpg IS NOT NULL) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE car_width IS NOT NULL AND highway_mpg IS NOT NULL) >= 2
    AND stddev_samp(car_width) FILTER (WHERE highway_mpg IS NOT NULL) > 0 AND stddev_samp(highway_mpg) FILTER (WHERE car_width IS NOT NULL) > 0
    THEN corr(car_width, highway_mpg) END AS r FROM car_listings
UNION ALL
SELECT 'car_height' AS a, 'curb_weight' AS b, CAST(count(*) FILTER (WHERE car_height IS NOT NULL AND curb_weight IS NOT NULL) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE car_height IS NOT NULL AND curb_weight IS NOT NULL) >= 2
    AND stddev_samp(car_height) FILTER (WHERE curb_weight IS NOT NULL) > 0 AND stddev_samp(curb_weight) FILTER (WHERE car_height IS NOT NULL) > 0
    THEN corr(car_height, curb_weight) END AS r FROM car_listings
UNION ALL
SELECT 'car_height' AS a, 'engine_size' AS b, CAST(count(*) FILTER (WHERE car_height IS NOT NULL AND engine_size IS NOT NULL) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE car_height IS NOT NULL AND engine_size IS NOT NULL) >= 2
    AND stddev_samp(car_height) FILTER (WHERE engine_size IS NOT NULL) > 0 AND stddev_samp(engine_size) FILTER (WHERE car_height IS NOT NULL) > 0
    THEN corr(car_height, engine_size) END AS r FROM car_listings
UNION ALL
SELECT 'car_height' AS a, 'horsepower' AS b, CAST(count(*) FILTER (WHERE car_height IS NOT NULL AND horsepower IS NOT NULL) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE car_height IS NOT NULL AND horsepower IS NOT NULL) >= 2
    AND stddev_samp(car_height) FILTER (WHERE horsepower IS NOT NULL) > 0 AND stddev_samp(horsepower) FILTER (WHERE car_height IS NOT NULL) > 0
    THEN corr(car_height, horsepower) END AS r FROM car_listings
UNION ALL
SELECT 'car_height' AS a, 'peak_rpm' AS b, CAST(count(*) FILTER (WHERE car_height IS NOT NULL AND peak_rpm IS NOT NULL) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE car_height IS NOT NULL AND peak_rpm IS NOT NULL) >= 2
    AND stddev_samp(car_height) FILTER (WHERE peak_rpm IS NOT NULL) > 0 AND stddev_samp(peak_rpm) FILTER (WHERE car_height IS NOT NULL) > 0
    THEN corr(car_height, peak_rpm) END AS r FROM car_listings
UNION ALL
SELECT 'car_height' AS a, 'city_mpg' AS b, CAST(count(*) FILTER (WHERE car_height IS NOT NULL AND city_mpg IS NOT NULL) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE car_height IS NOT NULL AND city_mpg IS NOT NULL) >= 2
    AND stddev_samp(car_height) FILTER (WHERE city_mpg IS NOT NULL) > 0 AND stddev_samp(city_mpg) FILTER (WHERE car_height IS NOT NULL) > 0
    THEN corr(car_height, city_mpg) END AS r FROM car_listings
UNION ALL
SELECT 'car_height' AS a, 'highway_mpg' AS b, CAST(count(*) FILTER (WHERE car_height IS NOT NULL AND highway_mpg IS NOT NULL) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE car_height IS NOT NULL AND highway_mpg IS NOT NULL) >= 2
    AND stddev_samp(car_height) FILTER (WHERE highway_mpg IS NOT NULL) > 0 AND stddev_samp(highway_mpg) FILTER (WHERE car_height IS NOT NULL) > 0
    THEN corr(car_height, highway_mpg) END AS r FROM car_listings
UNION ALL
SELECT 'curb_weight' AS a, 'engine_size' AS b, CAST(count(*) FILTER (WHERE curb_weight IS NOT NULL AND engine_size IS NOT NULL) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE curb_weight IS NOT NULL AND engine_size IS NOT NULL) >= 2
    AND stddev_samp(curb_weight) FILTER (WHERE engine_size IS NOT NULL) > 0 AND stddev_samp(engine_size) FILTER (WHERE curb_weight IS NOT NULL) > 0
    THEN corr(curb_weight, engine_size) END AS r FROM car_listings
UNION ALL
SELECT 'curb_weight' AS a, 'horsepower' AS b, CAST(count(*) FILTER (WHERE curb_weight IS NOT NULL AND horsepower IS NOT NULL) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE curb_weight IS NOT NULL AND horsepower IS NOT NULL) >= 2
    AND stddev_samp(curb_weight) FILTER (WHERE horsepower IS NOT NULL) > 0 AND stddev_samp(horsepower) FILTER (WHERE curb_weight IS NOT NULL) > 0
    THEN corr(curb_weight, horsepower) END AS r FROM car_listings
UNION ALL
SELECT 'curb_weight' AS a, 'peak_rpm' AS b, CAST(count(*) FILTER (WHERE curb_weight IS NOT NULL AND peak_rpm IS NOT NULL) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE curb_weight IS NOT NULL AND peak_rpm IS NOT NULL) >= 2
    AND stddev_samp(curb_weight) FILTER (WHERE peak_rpm IS NOT NULL) > 0 AND stddev_samp(peak_rpm) FILTER (WHERE curb_weight IS NOT NULL) > 0
    THEN corr(curb_weight, peak_rpm) END AS r FROM car_listings
UNION ALL
SELECT 'curb_weight' AS a, 'city_mpg' AS b, CAST(count(*) FILTER (WHERE curb_weight IS NOT NULL AND city_mpg IS NOT NULL) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE curb_weight IS NOT NULL AND city_mpg IS NOT NULL) >= 2
    AND stddev_samp(curb_weight) FILTER (WHERE city_mpg IS NOT NULL) > 0 AND stddev_samp(city_mpg) FILTER (WHERE curb_weight IS NOT NULL) > 0
    THEN corr(curb_weight, city_mpg) END AS r FROM car_listings
UNION ALL
SELECT 'curb_weight' AS a, 'highway_mpg' AS b, CAST(count(*) FILTER (WHERE curb_weight IS NOT NULL AND highway_mpg IS NOT NULL) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE curb_weight IS NOT NULL AND highway_mpg IS NOT NULL) >= 2
    AND stddev_samp(curb_weight) FILTER (WHERE highway_mpg IS NOT NULL) > 0 AND stddev_samp(highway_mpg) FILTER (WHERE curb_weight IS NOT NULL) > 0
    THEN corr(curb_weight, highway_mpg) END AS r FROM car_listings
UNION ALL
SELECT 'engine_size' AS a, 'horsepower' AS b, CAST(count(*) FILTER (WHERE engine_size IS NOT NULL AND horsepower IS NOT NULL) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE engine_size IS NOT NULL AND horsepower IS NOT NULL) >= 2
    AND stddev_samp(engine_size) FILTER (WHERE horsepower IS NOT NULL) > 0 AND stddev_samp(horsepower) FILTER (WHERE engine_size IS NOT NULL) > 0
    THEN corr(engine_size, horsepower) END AS r FROM car_listings
UNION ALL
SELECT 'engine_size' AS a, 'peak_rpm' AS b, CAST(count(*) FILTER (WHERE engine_size IS NOT NULL AND peak_rpm IS NOT NULL) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE engine_size IS NOT NULL AND peak_rpm IS NOT NULL) >= 2
    AND stddev_samp(engine_size) FILTER (WHERE peak_rpm IS NOT NULL) > 0 AND stddev_samp(peak_rpm) FILTER (WHERE engine_size IS NOT NULL) > 0
    THEN corr(engine_size, peak_rpm) END AS r FROM car_listings
UNION ALL
SELECT 'engine_size' AS a, 'city_mpg' AS b, CAST(count(*) FILTER (WHERE engine_size IS NOT NULL AND city_mpg IS NOT NULL) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE engine_size IS NOT NULL AND city_mpg IS NOT NULL) >= 2
    AND stddev_samp(engine_size) FILTER (WHERE city_mpg IS NOT NULL) > 0 AND stddev_samp(city_mpg) FILTER (WHERE engine_size IS NOT NULL) > 0
    THEN corr(engine_size, city_mpg) END AS r FROM car_listings
UNION ALL
SELECT 'engine_size' AS a, 'highway_mpg' AS b, CAST(count(*) FILTER (WHERE engine_size IS NOT NULL AND highway_mpg IS NOT NULL) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE engine_size IS NOT NULL AND highway_mpg IS NOT NULL) >= 2
    AND stddev_samp(engine_size) FILTER (WHERE highway_mpg IS NOT NULL) > 0 AND stddev_samp(highway_mpg) FILTER (WHERE engine_size IS NOT NULL) > 0
    THEN corr(engine_size, highway_mpg) END AS r FROM car_listings
UNION ALL
SELECT 'horsepower' AS a, 'peak_rpm' AS b, CAST(count(*) FILTER (WHERE horsepower IS NOT NULL AND peak_rpm IS NOT NULL) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE horsepower IS NOT NULL AND peak_rpm IS NOT NULL) >= 2
    AND stddev_samp(horsepower) FILTER (WHERE peak_rpm IS NOT NULL) > 0 AND stddev_samp(peak_rpm) FILTER (WHERE horsepower IS NOT NULL) > 0
    THEN corr(horsepower, peak_rpm) END AS r FROM car_listings
UNION ALL
SELECT 'horsepower' AS a, 'city_mpg' AS b, CAST(count(*) FILTER (WHERE horsepower IS NOT NULL AND city_mpg IS NOT NULL) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE horsepower IS NOT NULL AND city_mpg IS NOT NULL) >= 2
    AND stddev_samp(horsepower) FILTER (WHERE city_mpg IS NOT NULL) > 0 AND stddev_samp(city_mpg) FILTER (WHERE horsepower IS NOT NULL) > 0
    THEN corr(horsepower, city_mpg) END AS r FROM car_listings
UNION ALL
SELECT 'horsepower' AS a, 'highway_mpg' AS b, CAST(count(*) FILTER (WHERE horsepower IS NOT NULL AND highway_mpg IS NOT NULL) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE horsepower IS NOT NULL AND highway_mpg IS NOT NULL) >= 2
    AND stddev_samp(horsepower) FILTER (WHERE highway_mpg IS NOT NULL) > 0 AND stddev_samp(highway_mpg) FILTER (WHERE horsepower IS NOT NULL) > 0
    THEN corr(horsepower, highway_mpg) END AS r FROM car_listings
UNION ALL
SELECT 'peak_rpm' AS a, 'city_mpg' AS b, CAST(count(*) FILTER (WHERE peak_rpm IS NOT NULL AND city_mpg IS NOT NULL) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE peak_rpm IS NOT NULL AND city_mpg IS NOT NULL) >= 2
    AND stddev_samp(peak_rpm) FILTER (WHERE city_mpg IS NOT NULL) > 0 AND stddev_samp(city_mpg) FILTER (WHERE peak_rpm IS NOT NULL) > 0
    THEN corr(peak_rpm, city_mpg) END AS r FROM car_listings
UNION ALL
SELECT 'peak_rpm' AS a, 'highway_mpg' AS b, CAST(count(*) FILTER (WHERE peak_rpm IS NOT NULL AND highway_mpg IS NOT NULL) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE peak_rpm IS NOT NULL AND highway_mpg IS NOT NULL) >= 2
    AND stddev_samp(peak_rpm) FILTER (WHERE highway_mpg IS NOT NULL) > 0 AND stddev_samp(highway_mpg) FILTER (WHERE peak_rpm IS NOT NULL) > 0
    THEN corr(peak_rpm, highway_mpg) END AS r FROM car_listings
UNION ALL
SELECT 'city_mpg' AS a, 'highway_mpg' AS b, CAST(count(*) FILTER (WHERE city_mpg IS NOT NULL AND highway_mpg IS NOT NULL) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE city_mpg IS NOT NULL AND highway_mpg IS NOT NULL) >= 2
    AND stddev_samp(city_mpg) FILTER (WHERE highway_mpg IS NOT NULL) > 0 AND stddev_samp(highway_mpg) FILTER (WHERE city_mpg IS NOT NULL) > 0
    THEN corr(city_mpg, highway_mpg) END AS r FROM car_listings
