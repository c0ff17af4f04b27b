SELECT season, bowler, count(*) FILTER (
    is_wicket = 1
    AND coalesce(dismissal_kind, '') NOT IN ('run out', 'retired hurt', 'retired out', 'obstructing the field')
) AS wickets
FROM deliveries
GROUP BY season, bowler
QUALIFY row_number() OVER (PARTITION BY season ORDER BY wickets DESC, bowler NULLS LAST) = 1
