SELECT collection_name,
       count(*) AS nb_entries,
       max(document_count) AS max_documents,
       min("timestamp") AS first_entry,
       max("timestamp") AS last_entry
FROM collection_stats
GROUP BY collection_name
ORDER BY collection_name NULLS LAST
