WITH bowled AS (
    SELECT bowler, total_runs - bye_runs - legbye_runs - penalty_runs AS cost,
        wide_runs = 0 AND noball_runs = 0 AS legal,
        is_wicket = 1
            AND coalesce(dismissal_kind, '') NOT IN ('run out', 'retired hurt', 'retired out', 'obstructing the field')
            AS credited,
        over_number BETWEEN 1 AND 6 AS early, over_number BETWEEN 16 AND 20 AS late
    FROM deliveries
)
SELECT bowler,
    6 * sum(cost) FILTER (early) / count(*) FILTER (early AND legal) AS powerplay_economy,
    6 * sum(cost) FILTER (late) / count(*) FILTER (late AND legal) AS death_economy,
    count(*) FILTER (early AND credited) AS powerplay_wickets, count(*) FILTER (late AND credited) AS death_wickets,
    count(*) FILTER (early AND legal) / 6 AS powerplay_overs, count(*) FILTER (late AND legal) / 6 AS death_overs
FROM bowled
GROUP BY bowler
HAVING least(powerplay_overs, death_overs) >= 20
