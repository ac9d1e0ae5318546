SELECT collection,
       date_trunc('day', "timestamp") AS day,
       count(*) AS batches,
       sum("count") AS documents,
       CAST(sum(duration_ms) AS DOUBLE) / count(*) AS avg_duration_ms,
       max(duration_ms) AS max_duration_ms
FROM batch_inserts
GROUP BY 1, 2
ORDER BY 1, 2
