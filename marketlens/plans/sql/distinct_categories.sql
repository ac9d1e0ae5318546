SELECT DISTINCT category FROM market_events WHERE category IS NOT NULL ORDER BY category
