SELECT * FROM error_logs ORDER BY "timestamp" DESC, id DESC LIMIT 10
