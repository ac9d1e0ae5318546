SELECT id, title, category, end_date, volume
FROM market_events
WHERE end_date BETWEEN (SELECT max(inserted_at) FROM market_events) AND (SELECT max(inserted_at) FROM market_events) + INTERVAL 24 HOUR
ORDER BY end_date, id
