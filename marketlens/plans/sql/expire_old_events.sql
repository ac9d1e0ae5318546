SELECT id, doc_id, title, category, end_date, inserted_at, updated_at
FROM market_events
WHERE end_date IS NULL OR end_date >= (SELECT max(inserted_at) FROM market_events) - INTERVAL 30 DAY
