WITH runs AS (
  SELECT s.run_id, min(s.logged_at) AS start_time,
         (SELECT arg_max(e.status, (e.logged_at, e.status)) FROM run_events e
          WHERE e.record_type = 'end' AND e.run_id = s.run_id) AS status
  FROM run_events s WHERE s.record_type = 'start' GROUP BY s.run_id
), parts AS (
  SELECT date_trunc('hour', msg_ts) AS hour, 1 AS produced, 0 AS consumed, 0 AS written, 0 AS started, 0 AS failed, 0 AS errors
  FROM feed_messages
  UNION ALL SELECT date_trunc('hour', "timestamp"), 0, coalesce(messages_count, 0), 0, 0, 0, 0 FROM topic_metrics
  UNION ALL SELECT date_trunc('hour', "timestamp"), 0, 0, coalesce("count", 0), 0, 0, 0 FROM batch_inserts
  UNION ALL SELECT date_trunc('hour', start_time), 0, 0, 0, 1, CASE WHEN status = 'failed' THEN 1 ELSE 0 END, 0 FROM runs
  UNION ALL SELECT date_trunc('hour', "timestamp"), 0, 0, 0, 0, 0, 1 FROM error_logs
)
SELECT CAST(hour AS TIMESTAMP) AS hour, CAST(sum(produced) AS BIGINT) AS produced, CAST(sum(consumed) AS BIGINT) AS consumed,
       CAST(sum(written) AS BIGINT) AS documents_written, CAST(sum(started) AS BIGINT) AS runs_started,
       CAST(sum(failed) AS BIGINT) AS runs_failed, CAST(sum(errors) AS BIGINT) AS errors
FROM parts GROUP BY 1 ORDER BY 1
