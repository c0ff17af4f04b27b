SELECT over_number, if(batting_team = winner, 'win', 'loss') AS outcome,
    sum(total_runs) / count(DISTINCT (match_id, batting_team)) AS avg_runs_per_over,
    count(DISTINCT (match_id, batting_team)) AS overs
FROM deliveries LEFT JOIN cricket_matches USING (match_id)
WHERE batting_team IS NOT NULL
GROUP BY ALL
