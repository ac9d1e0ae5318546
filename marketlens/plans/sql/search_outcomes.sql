SELECT id, title, outcomes
FROM market_events
WHERE outcomes IS NOT NULL AND contains(lower(outcomes), 'yes')
ORDER BY id
LIMIT 10
