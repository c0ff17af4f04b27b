WITH by_team AS (
    SELECT batsman, batting_team, sum(batsman_runs) AS runs FROM deliveries GROUP BY ALL
), boards AS (
    SELECT 'runs' AS board, batsman AS player, sum(runs)::BIGINT AS total,
        first(batting_team ORDER BY runs DESC, batting_team NULLS LAST) AS team
    FROM by_team
    GROUP BY batsman
    UNION ALL
    SELECT 'wickets', bowler, count(*) FILTER (
        is_wicket = 1
        AND coalesce(dismissal_kind, '') NOT IN ('run out', 'retired hurt', 'retired out', 'obstructing the field')
    ), NULL
    FROM deliveries
    GROUP BY bowler
)
SELECT board, (row_number() OVER (PARTITION BY board ORDER BY total DESC, player NULLS LAST))::INT AS place,
    player, total, team
FROM boards
QUALIFY place <= 15
