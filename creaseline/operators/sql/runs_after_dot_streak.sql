WITH breakouts AS (
    SELECT batsman, batsman_runs + lead(batsman_runs, 1, 0) OVER knock + lead(batsman_runs, 2, 0) OVER knock AS runs
    FROM deliveries
    WHERE wide_runs = 0 AND noball_runs = 0
    WINDOW knock AS (PARTITION BY match_id, inning, batsman ORDER BY over_number, ball, batsman_runs)
    QUALIFY batsman_runs > 0 AND lag(batsman_runs, 1) OVER knock = 0 AND lag(batsman_runs, 2) OVER knock = 0
)
SELECT batsman, count(*) AS sequences, avg(runs) AS avg_runs_next_3_balls
FROM breakouts
GROUP BY batsman
HAVING count(*) >= 10
