SELECT * FROM topic_metrics ORDER BY "timestamp" DESC, id DESC LIMIT 10
