FROM (
    SELECT season, 'runs' AS board, batsman AS player, sum(batsman_runs)::BIGINT AS total FROM deliveries GROUP BY ALL
    UNION ALL
    SELECT season, 'wickets', bowler, count(*) FILTER (
        is_wicket = 1
        AND coalesce(dismissal_kind, '') NOT IN ('run out', 'retired hurt', 'retired out', 'obstructing the field')
    )
    FROM deliveries
    GROUP BY ALL
)
QUALIFY row_number() OVER (PARTITION BY season, board ORDER BY total DESC, player NULLS LAST) = 1
