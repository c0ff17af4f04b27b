WITH targets AS (
    SELECT match_id, sum(total_runs) + 1 AS target FROM deliveries WHERE inning = 1 GROUP BY match_id
), progress AS (
    SELECT match_id, over_number, batting_team, sum(total_runs) AS runs, count(*) FILTER (is_wicket = 1) AS lost,
        sum(sum(total_runs)) OVER (PARTITION BY match_id ORDER BY over_number, batting_team) AS score
    FROM deliveries
    WHERE inning = 2 AND batting_team IS NOT NULL
    GROUP BY match_id, over_number, batting_team
), finishes AS (
    SELECT match_id, batting_team, sum(lost) AS wickets,
        avg(runs) FILTER (over_number <> 20 AND (target - score) / (20 - over_number) > 10) AS pace
    FROM progress JOIN targets USING (match_id)
    WHERE over_number >= 16
    GROUP BY match_id, batting_team
    HAVING pace IS NOT NULL
)
SELECT batting_team, count(*) AS clutch_matches, avg(pace) AS avg_runs_per_over, avg(wickets) AS avg_wickets_lost,
    count(*) FILTER (batting_team = winner) / count(*) AS win_rate
FROM finishes LEFT JOIN cricket_matches USING (match_id)
GROUP BY batting_team
