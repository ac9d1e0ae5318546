SELECT CASE WHEN end_date IS NULL THEN 'unknown'
            WHEN end_date > (SELECT max(inserted_at) FROM market_events) THEN 'active'
            ELSE 'ended' END AS status,
       count(*) AS event_count
FROM market_events
GROUP BY 1
ORDER BY 1
