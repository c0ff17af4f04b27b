WITH spells AS (
    SELECT bowler, count(*) FILTER (wide_runs = 0 AND noball_runs = 0) AS legal,
        6 * sum(total_runs - bye_runs - legbye_runs - penalty_runs) / legal AS economy,
        count(*) FILTER (is_wicket = 1) AS wickets, 100 * count(*) FILTER (total_runs = 0) / legal AS dot_ball_pct
    FROM deliveries
    WHERE bowler IS NOT NULL AND over_number BETWEEN 16 AND 20
    GROUP BY bowler
)
SELECT * EXCLUDE (legal), row_number() OVER (ORDER BY economy, wickets DESC, bowler) <= 10 AS labelled
FROM spells
WHERE legal >= 120
