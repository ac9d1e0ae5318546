WITH q AS (
  SELECT CASE WHEN count(*) > 0
              THEN CAST((count(*) FILTER (WHERE image <> '' AND icon <> '') * 20000 + count(*)) // (2 * count(*)) AS DOUBLE) / 100
         END AS quality_pct
  FROM market_events
)
SELECT quality_pct,
       CASE WHEN quality_pct < 70 THEN 'red' WHEN quality_pct < 90 THEN 'yellow'
            WHEN quality_pct >= 90 THEN 'green' END AS band,
       quality_pct < 90 AS alert
FROM q
