SELECT category,
       count(*) AS total_events,
       CAST(sum(volume_num) AS DOUBLE) / count(volume_num) AS avg_volume,
       CAST(sum(volume_num) AS DOUBLE) AS total_volume,
       min(end_date) AS earliest_end_date,
       max(end_date) AS latest_end_date
FROM market_events
WHERE category IS NOT NULL
GROUP BY category
ORDER BY total_events DESC, category
