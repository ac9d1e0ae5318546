WITH h AS (
  SELECT date_trunc('hour', inserted_at) AS hour, count(*) AS inserted_count
  FROM market_events
  WHERE inserted_at >= (SELECT max(inserted_at) FROM market_events) - INTERVAL 24 HOUR
  GROUP BY 1
)
SELECT CAST(coalesce(sum(inserted_count), 0) AS BIGINT) AS total_inserted,
       avg(inserted_count) AS mean_per_hour,
       arg_max(inserted_count, hour) AS last_count
FROM h
