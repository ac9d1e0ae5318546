WITH g AS (
  SELECT category,
         count(*) AS total_events,
         count(*) FILTER (WHERE image <> '') AS with_images,
         count(*) FILTER (WHERE icon <> '') AS with_icons,
         count(*) FILTER (WHERE series_slug <> '') AS with_series,
         count(*) FILTER (WHERE image <> '' AND icon <> '' AND series_slug <> '') AS complete,
         sum(volume_num) AS s,
         count(volume_num) AS vn
  FROM market_events
  WHERE category IS NOT NULL
  GROUP BY category
)
SELECT category, total_events, with_images, with_icons, with_series,
       CAST((complete * 20000 + total_events) // (2 * total_events) AS DOUBLE) / 100 AS completeness_pct,
       CASE WHEN vn > 0 THEN
         CAST(sign(s) * ((CAST(abs(s) * 10000 AS HUGEINT) * 2 + 100 * vn) // (200 * vn)) AS DOUBLE) / 100
       END AS avg_volume,
       CAST(round(s, 2) AS DOUBLE) AS total_volume
FROM g
ORDER BY total_events DESC, category
LIMIT 15
