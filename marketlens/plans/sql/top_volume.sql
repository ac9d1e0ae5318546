SELECT id, doc_id, title, category, series_slug, volume, volume_num, end_date, inserted_at
FROM market_events
ORDER BY volume_num DESC NULLS FIRST, id
LIMIT 100
