SELECT bowler, count(*) FILTER (wide_runs > 0) AS wide_balls, count(*) FILTER (noball_runs > 0) AS noballs,
    count(*) AS total_balls, 100 * (wide_balls + noballs) / total_balls AS discipline_score,
    bowler IS NOT NULL AND total_balls >= 500 AS established
FROM deliveries
GROUP BY bowler
HAVING total_balls >= 200
