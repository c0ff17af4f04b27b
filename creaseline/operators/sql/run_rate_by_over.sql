SELECT over_number, outcome, avg(runs) AS avg_runs_per_over, count(*) AS overs
FROM (
    SELECT over_number, sum(total_runs) AS runs, if(batting_team = max(match_winner), 'win', 'loss') AS outcome
    FROM deliveries
    GROUP BY match_id, season, over_number, batting_team
)
GROUP BY ALL
