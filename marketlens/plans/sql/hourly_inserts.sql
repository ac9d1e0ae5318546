SELECT date_trunc('hour', inserted_at) AS hour, count(*) AS inserted_count
FROM market_events
WHERE inserted_at >= (SELECT max(inserted_at) FROM market_events) - INTERVAL 24 HOUR
GROUP BY 1
ORDER BY 1
