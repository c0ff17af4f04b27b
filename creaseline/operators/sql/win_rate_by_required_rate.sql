WITH chases AS (
    SELECT match_id, sum(total_runs) FILTER (inning = 1) + 1 AS target,
        max(batting_team) FILTER (inning = 2) = any_value(winner) AS won
    FROM deliveries JOIN cricket_matches USING (match_id)
    GROUP BY match_id
    HAVING target IS NOT NULL
), progress AS (
    SELECT match_id, over_number, sum(sum(total_runs)) OVER (PARTITION BY match_id ORDER BY over_number) AS score
    FROM deliveries
    WHERE inning = 2
    GROUP BY match_id, over_number
), asked AS (
    SELECT over_number, won, (target - score) / nullif(20 - over_number, 0) AS rate
    FROM progress JOIN chases USING (match_id)
)
SELECT CASE
        WHEN rate IS NULL OR rate >= 14 THEN '14+' WHEN rate >= 12 THEN '12-14' WHEN rate >= 10 THEN '10-12'
        WHEN rate >= 8 THEN '8-10' WHEN rate >= 6 THEN '6-8' ELSE '<6'
    END AS rr_bucket,
    count(*) AS overs_observed, 100 * count(*) FILTER (won) / count(*) AS win_rate,
    100 * count(*) FILTER (won AND over_number <> 20) / nullif(count(*) FILTER (over_number <> 20), 0)
        AS win_rate_without_over_20
FROM asked
GROUP BY 1
