SELECT coalesce(max(document_count), 0) AS raw_count
FROM collection_stats
WHERE collection_name = 'raw_events' AND "timestamp" >= (SELECT max("timestamp") FROM collection_stats) - INTERVAL 1 HOUR
