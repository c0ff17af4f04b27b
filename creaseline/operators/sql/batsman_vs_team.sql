SELECT batsman, bowling_team AS opposition,
    sum(batsman_runs) / count(DISTINCT (match_id, inning)) AS avg_runs,
    100 * sum(batsman_runs) / nullif(count(*) FILTER (wide_runs = 0), 0) AS strike_rate,
    count(DISTINCT (match_id, inning)) AS innings
FROM deliveries
GROUP BY batsman, bowling_team
HAVING innings >= 3
