WITH s AS (
  SELECT CASE WHEN end_date IS NULL THEN 'unknown'
              WHEN end_date > (SELECT max(inserted_at) FROM market_events) THEN 'active'
              ELSE 'ended' END AS status,
         count(*) AS event_count
  FROM market_events
  GROUP BY 1
)
SELECT status, event_count, CAST(event_count AS DOUBLE) * 100 / CAST((SELECT sum(event_count) FROM s) AS DOUBLE) AS share_pct
FROM s
ORDER BY status
