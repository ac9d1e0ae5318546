SELECT id, title, category, series_slug, volume_num, end_date, inserted_at
FROM market_events
ORDER BY volume_num DESC NULLS LAST, id
LIMIT 20
