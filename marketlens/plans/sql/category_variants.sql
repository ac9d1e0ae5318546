SELECT lower(trim(category)) AS folded,
       count(DISTINCT category) AS n_spellings,
       list_sort(list(DISTINCT category)) AS spellings,
       count(*) AS total_events
FROM market_events
WHERE category IS NOT NULL
GROUP BY 1
HAVING count(DISTINCT category) > 1
ORDER BY total_events DESC, folded
