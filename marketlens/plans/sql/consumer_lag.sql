WITH g AS (
  SELECT topic, "partition", consumer_group, max("offset") AS reached_offset, max(timestamp) AS last_report
  FROM topic_metrics
  WHERE "partition" IS NOT NULL AND "offset" IS NOT NULL
  GROUP BY ALL
)
SELECT g.topic, g."partition", g.consumer_group, g.reached_offset, g.last_report,
       count(m.msg_ts) AS lag, min(m.msg_ts) AS unread_since
FROM g LEFT JOIN feed_messages m
  ON m.topic = g.topic AND m."partition" = g."partition" AND m."offset" > g.reached_offset
GROUP BY ALL
