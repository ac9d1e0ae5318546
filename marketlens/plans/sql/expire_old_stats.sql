SELECT * FROM collection_stats WHERE "timestamp" >= (SELECT max("timestamp") FROM collection_stats) - INTERVAL 30 DAY
