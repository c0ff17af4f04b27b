SELECT bowler, hand, 6 * cost / balls AS economy, wickets, balls
FROM (
    SELECT bowler, batsman_hand AS hand, count(*) FILTER (wide_runs = 0 AND noball_runs = 0) AS balls,
        sum(total_runs - bye_runs - legbye_runs - penalty_runs) AS cost,
        count(*) FILTER (
            is_wicket = 1
            AND coalesce(dismissal_kind, '') NOT IN ('run out', 'retired hurt', 'retired out', 'obstructing the field')
        ) AS wickets
    FROM deliveries
    GROUP BY bowler, batsman_hand
)
WHERE hand IS NOT NULL AND balls >= 100
