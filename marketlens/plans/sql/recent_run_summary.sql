WITH runs AS (
WITH s AS (
  SELECT run_id, run_type, logged_at, metadata,
         row_number() OVER (PARTITION BY run_id
                            ORDER BY logged_at, run_type NULLS FIRST, metadata NULLS FIRST) AS k
  FROM run_events WHERE record_type = 'start'
), e AS (
  SELECT run_id, logged_at, status, records_processed, error_message,
         row_number() OVER (PARTITION BY run_id
                            ORDER BY logged_at DESC, status DESC NULLS LAST,
                                     records_processed DESC NULLS LAST, error_message DESC NULLS LAST) AS k
  FROM run_events WHERE record_type = 'end'
)
SELECT s.run_id,
       s.run_type,
       s.logged_at AS start_time,
       e.logged_at AS end_time,
       CASE WHEN e.run_id IS NULL THEN 'running' ELSE e.status END AS status,
       CASE WHEN e.run_id IS NULL THEN 0 ELSE e.records_processed END AS records_processed,
       e.error_message,
       s.metadata,
       (epoch_us(e.logged_at) - epoch_us(s.logged_at)) / 1e6 AS duration_seconds
FROM s LEFT JOIN e ON s.run_id = e.run_id AND e.k = 1
WHERE s.k = 1
)
SELECT run_type, status,
       count(*) AS run_count,
       sum(records_processed) AS total_records,
       CASE WHEN count(end_time) > 0 THEN
         CAST(sum(epoch_us(end_time) - epoch_us(start_time)) AS DOUBLE) / count(end_time) / 1e3
       END AS avg_duration_ms
FROM runs
WHERE start_time >= (SELECT max(logged_at) FROM run_events) - INTERVAL 24 HOUR
GROUP BY run_type, status
ORDER BY run_type, status
