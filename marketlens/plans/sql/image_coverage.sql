SELECT category,
       count(*) AS total,
       count(*) FILTER (WHERE image <> '') AS with_images,
       CAST((count(*) FILTER (WHERE image <> '') * 20000 + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS image_percentage
FROM market_events
GROUP BY category
ORDER BY total DESC, category NULLS LAST
