SELECT topic, "partition", count(*) AS messages_count, min("offset") AS min_offset, max("offset") AS max_offset
FROM feed_messages
GROUP BY topic, "partition"
ORDER BY topic, "partition"
