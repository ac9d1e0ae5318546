SELECT id, "timestamp", collection_name, document_count,
       CASE WHEN json_valid(metadata) THEN json_extract_string(metadata, '$.size_bytes') END AS size_bytes
FROM collection_stats
ORDER BY "timestamp" DESC, id DESC
LIMIT 10
