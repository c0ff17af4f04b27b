SELECT batsman, count(DISTINCT (match_id, inning)) AS innings, sum(batsman_runs) / innings AS avg_runs,
    100 * sum(batsman_runs) / nullif(count(*) FILTER (legal), 0) AS strike_rate,
    100 * count(*) FILTER (legal AND batsman_runs = 0) / nullif(count(*) FILTER (legal), 0) AS dot_ball_pct,
    100 * sum(if(batsman_runs IN (4, 6), batsman_runs, 0)) / nullif(sum(batsman_runs), 0) AS boundary_pct
FROM (SELECT *, wide_runs = 0 AND noball_runs = 0 AS legal FROM deliveries)
WHERE batsman IS NOT NULL
GROUP BY batsman
HAVING innings >= 50
