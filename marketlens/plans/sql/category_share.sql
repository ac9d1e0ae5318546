WITH top AS (
  SELECT category, count(*) AS event_count
  FROM market_events
  WHERE category IS NOT NULL
  GROUP BY category
  ORDER BY event_count DESC, category
  LIMIT 8
)
SELECT category, event_count,
       CAST(event_count AS DOUBLE) * 100 / CAST((SELECT sum(event_count) FROM top) AS DOUBLE) AS share_pct
FROM top
ORDER BY event_count DESC, category
