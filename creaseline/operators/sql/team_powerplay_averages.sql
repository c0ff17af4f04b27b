SELECT batting_team AS team, count(DISTINCT (match_id, inning)) AS innings,
    sum(total_runs) / innings AS powerplay_score, count(*) FILTER (is_wicket = 1) / innings AS pp_wickets_lost
FROM deliveries
WHERE over_number BETWEEN 1 AND 6 AND batting_team IS NOT NULL
GROUP BY batting_team
