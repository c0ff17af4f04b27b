SELECT batsman,
    100 * sum(batsman_runs) FILTER (over_number BETWEEN 1 AND 6)
        / nullif(count(*) FILTER (wide_runs = 0 AND over_number BETWEEN 1 AND 6), 0) AS powerplay_sr,
    100 * sum(batsman_runs) FILTER (over_number BETWEEN 7 AND 15)
        / nullif(count(*) FILTER (wide_runs = 0 AND over_number BETWEEN 7 AND 15), 0) AS middle_sr,
    100 * sum(batsman_runs) FILTER (over_number BETWEEN 16 AND 20)
        / nullif(count(*) FILTER (wide_runs = 0 AND over_number BETWEEN 16 AND 20), 0) AS death_sr,
    count(*) FILTER (wide_runs = 0) AS total_balls
FROM deliveries
GROUP BY batsman
HAVING total_balls >= 200
