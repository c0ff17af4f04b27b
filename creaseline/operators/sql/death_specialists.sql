SELECT bowler, cost / (balls / 6) AS death_economy, wickets, all_wickets, 100 * dots / balls AS dot_ball_pct,
    balls / 6 AS overs
FROM (
    SELECT bowler, count(*) FILTER (wide_runs = 0 AND noball_runs = 0) AS balls,
        count(*) FILTER (total_runs = 0) AS dots, sum(total_runs - bye_runs - legbye_runs - penalty_runs) AS cost,
        count(*) FILTER (is_wicket = 1) AS all_wickets,
        count(*) FILTER (
            is_wicket = 1
            AND coalesce(dismissal_kind, '') NOT IN ('run out', 'retired hurt', 'retired out', 'obstructing the field')
        ) AS wickets
    FROM deliveries
    WHERE over_number BETWEEN 16 AND 20
    GROUP BY bowler
)
WHERE balls >= 120
