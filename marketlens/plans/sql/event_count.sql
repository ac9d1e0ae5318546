SELECT count(*) AS row_count FROM market_events
