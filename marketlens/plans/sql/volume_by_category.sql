WITH g AS (
  SELECT category, count(*) AS n, sum(volume_num) AS s
  FROM market_events
  WHERE category IS NOT NULL AND volume_num IS NOT NULL
  GROUP BY category
)
SELECT category,
       n AS total_events,
       CAST(sign(s) * ((CAST(abs(s) * 10000 AS HUGEINT) * 2 + 100 * n) // (200 * n)) AS DOUBLE) / 100 AS avg_volume,
       CAST(round(s, 2) AS DOUBLE) AS total_volume
FROM g
ORDER BY total_volume DESC, category
LIMIT 10
