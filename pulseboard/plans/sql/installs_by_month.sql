-- App installs per month and channel plus 'all'.
WITH u AS (
  SELECT CAST(date_trunc('month', timezone('UTC', registered_at)) AS DATE) AS month,
    coalesce(lower(trim(channel)), 'unknown') AS channel FROM app_users
)
SELECT month, channel, CAST(count(*) AS BIGINT) AS installs FROM u GROUP BY 1, 2
UNION ALL
SELECT month, 'all', CAST(count(*) AS BIGINT) FROM u GROUP BY 1
