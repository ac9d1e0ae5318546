SELECT id, doc_id, title, category, series_slug, end_date, volume, outcomes, outcome_prices
FROM market_events
WHERE end_date > (SELECT max(inserted_at) FROM market_events)
ORDER BY end_date, id
