SELECT collection_name,
       max("timestamp") AS last_update,
       CAST(epoch_us((SELECT max("timestamp") FROM collection_stats)) - epoch_us(max("timestamp")) AS DOUBLE) / 6e7 AS minutes_since_last_update,
       count(*) AS total_entries_today
FROM collection_stats
WHERE "timestamp" >= date_trunc('day', (SELECT max("timestamp") FROM collection_stats))
GROUP BY collection_name
ORDER BY collection_name NULLS LAST
