-- Price profile per normalised car make, ranked by median price.
WITH c AS (SELECT lower(trim(make)) AS make, price FROM car_listings),
per AS (
  SELECT make, count(*) AS listings, count(price) AS priced, avg(price) AS mean_price,
    quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.5) AS median, quantile_cont(price, 0.75) AS q3
  FROM c GROUP BY make
)
SELECT make, CAST(listings AS BIGINT) AS listings, CAST(priced AS BIGINT) AS priced, mean_price, q1, median, q3,
  CAST(row_number() OVER (ORDER BY median DESC NULLS LAST, make) AS INTEGER) AS rank
FROM per
