SELECT category, count(*) AS event_count
FROM market_events
WHERE category IS NOT NULL
GROUP BY category
ORDER BY event_count DESC, category
LIMIT 10
