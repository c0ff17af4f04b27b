WITH bowled AS (
    SELECT bowler, total_runs - bye_runs - legbye_runs - penalty_runs AS cost,
        wide_runs = 0 AND noball_runs = 0 AS legal,
        over_number BETWEEN 1 AND 6 AS early, over_number BETWEEN 7 AND 15 AS mid, over_number BETWEEN 16 AND 20 AS late
    FROM deliveries
)
SELECT bowler,
    6 * sum(cost) FILTER (early) / nullif(count(*) FILTER (early AND legal), 0) AS powerplay_economy,
    6 * sum(cost) FILTER (mid) / nullif(count(*) FILTER (mid AND legal), 0) AS middle_economy,
    6 * sum(cost) FILTER (late) / nullif(count(*) FILTER (late AND legal), 0) AS death_economy,
    count(*) FILTER (legal) AS balls
FROM bowled
GROUP BY bowler
HAVING balls >= 200
