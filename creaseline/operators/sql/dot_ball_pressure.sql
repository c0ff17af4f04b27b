SELECT bowler, 100 * dots / balls AS dot_ball_pct, 6 * cost / balls AS economy,
    economy * (1 - dot_ball_pct / 100) AS economy_pressure_index, wickets, balls
FROM (
    SELECT bowler, count(*) FILTER (wide_runs = 0 AND noball_runs = 0) AS balls,
        count(*) FILTER (total_runs = 0) AS dots, sum(total_runs - bye_runs - legbye_runs - penalty_runs) AS cost,
        count(*) FILTER (
            is_wicket = 1
            AND coalesce(dismissal_kind, '') NOT IN ('run out', 'retired hurt', 'retired out', 'obstructing the field')
        ) AS wickets
    FROM deliveries
    GROUP BY bowler
)
WHERE balls >= 200
