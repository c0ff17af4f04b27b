SELECT season, outcome, avg(runs) AS avg_powerplay_runs, min(runs) AS min_powerplay_runs,
    max(runs) AS max_powerplay_runs, stddev_pop(runs) AS stddev_powerplay_runs, count(*) AS innings
FROM (
    SELECT season, sum(total_runs)::BIGINT AS runs, if(batting_team = max(match_winner), 'win', 'loss') AS outcome
    FROM deliveries
    WHERE over_number BETWEEN 1 AND 6
    GROUP BY match_id, inning, season, batting_team
)
GROUP BY ALL
