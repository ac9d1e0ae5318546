SELECT date_trunc('day', inserted_at) AS day, count(*) AS inserted_count
FROM market_events
WHERE inserted_at >= (SELECT max(inserted_at) FROM market_events) - INTERVAL 7 DAY
GROUP BY 1
ORDER BY 1
