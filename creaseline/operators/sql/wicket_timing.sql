SELECT bowler, over_number, count(*) AS wickets
FROM deliveries
WHERE is_wicket = 1
    AND coalesce(dismissal_kind, '') NOT IN ('run out', 'retired hurt', 'retired out', 'obstructing the field')
GROUP BY ALL
