SELECT bowler, dismissal_kind, count(*) AS wickets
FROM deliveries
WHERE is_wicket = 1 AND dismissal_kind IS NOT NULL
GROUP BY ALL
