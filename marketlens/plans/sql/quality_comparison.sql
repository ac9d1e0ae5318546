SELECT 'cleaned' AS data_source,
       count(*) AS total_records,
       count(DISTINCT category) AS unique_categories,
       count(*) FILTER (WHERE image <> '') AS with_images,
       count(*) FILTER (WHERE icon <> '') AS with_icons,
       count(*) FILTER (WHERE series_slug <> '') AS with_series,
       CASE WHEN count(*) > 0
            THEN CAST((count(*) FILTER (WHERE image <> '' AND icon <> '') * 20000 + count(*)) // (2 * count(*)) AS DOUBLE) / 100
       END AS quality_pct
FROM market_events
UNION ALL
SELECT 'raw', max(document_count), NULL, NULL, NULL, NULL, NULL
FROM collection_stats
WHERE collection_name = 'raw_events' AND "timestamp" >= (SELECT max("timestamp") FROM collection_stats) - INTERVAL 1 HOUR
