SELECT id, doc_id, title, category, series_slug,
       CAST(round(volume_num, 2) AS DECIMAL(20,2)) AS volume_num,
       CASE WHEN end_date IS NULL THEN 'unknown'
            WHEN end_date > (SELECT max(inserted_at) FROM market_events) THEN 'active'
            ELSE 'ended' END AS status,
       end_date,
       coalesce(image <> '', false) AS has_image,
       coalesce(icon <> '', false) AS has_icon,
       inserted_at
FROM market_events
ORDER BY round(volume_num, 2) DESC NULLS LAST, id
LIMIT 30
