WITH work AS (
    SELECT 'strike_rate' AS metric, batsman AS player, over_number AS n, 100 * batsman_runs AS amount,
        wide_runs = 0 AS counts
    FROM deliveries
    UNION ALL
    SELECT 'economy', bowler, over_number, 6 * (total_runs - bye_runs - legbye_runs - penalty_runs),
        wide_runs = 0 AND noball_runs = 0
    FROM deliveries
)
SELECT metric, player, count(*) FILTER (counts) AS balls,
    coalesce(sum(amount) FILTER (n BETWEEN 1 AND 6) / nullif(count(*) FILTER (counts AND n BETWEEN 1 AND 6), 0), 0)
        AS powerplay,
    coalesce(sum(amount) FILTER (n BETWEEN 7 AND 15) / nullif(count(*) FILTER (counts AND n BETWEEN 7 AND 15), 0), 0)
        AS middle,
    coalesce(sum(amount) FILTER (n BETWEEN 16 AND 20) / nullif(count(*) FILTER (counts AND n BETWEEN 16 AND 20), 0), 0)
        AS death
FROM work
WHERE player IS NOT NULL
GROUP BY metric, player
QUALIFY row_number() OVER (PARTITION BY metric ORDER BY balls DESC, player) <= 20
