SELECT id, title, category, volume_num, end_date
FROM market_events
ORDER BY volume_num DESC NULLS FIRST, id
LIMIT 10
