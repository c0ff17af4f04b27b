SELECT batsman, count(*) FILTER (batsman_runs = 4) AS fours, count(*) FILTER (batsman_runs = 6) AS sixes,
    100 * (4 * fours + 6 * sixes) / nullif(sum(batsman_runs), 0) AS boundary_percentage,
    (fours + sixes) / count(DISTINCT (match_id, inning)) AS avg_boundaries_per_innings,
    sum(batsman_runs)::BIGINT AS total_runs
FROM deliveries
WHERE batsman IS NOT NULL
GROUP BY batsman
