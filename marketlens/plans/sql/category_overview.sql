SELECT category,
       count(*) AS total,
       CAST(sum(volume_num) AS DOUBLE) / count(volume_num) AS avg_volume
FROM market_events
GROUP BY category
ORDER BY total DESC, category NULLS LAST
