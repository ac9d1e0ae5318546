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
), matched AS (
  SELECT e.id, r.run_id, r.start_time, r.end_time, r.status,
         row_number() OVER (PARTITION BY e.id ORDER BY r.start_time DESC, r.run_id DESC) AS k
  FROM error_logs e JOIN runs r ON r.run_type = e.source AND r.start_time <= e.timestamp
)
SELECT e.id, e.timestamp, e.source, e.error_type, m.run_id, m.start_time AS run_start, m.status AS run_status,
       CASE WHEN m.run_id IS NOT NULL THEN m.end_time IS NULL OR e.timestamp <= m.end_time END AS during_run
FROM error_logs e LEFT JOIN matched m ON m.id = e.id AND m.k = 1
