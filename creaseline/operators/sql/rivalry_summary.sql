WITH meetings AS (
    SELECT *, least(team1, team2) AS team_a, greatest(team1, team2) AS team_b FROM cricket_matches WHERE team1 <> team2
), posted AS (
    SELECT match_id, batting_team, sum(total_runs) AS score FROM deliveries WHERE inning = 1 GROUP BY ALL
)
SELECT team_a, team_b, count(*) AS matches, count(*) FILTER (winner = team_a) AS wins_a,
    count(*) FILTER (winner = team_b) AS wins_b, count(*) FILTER (winner NOT IN (team_a, team_b)) AS no_result,
    avg(a.score) AS avg_first_innings_a, avg(b.score) AS avg_first_innings_b,
    avg(if(winner = team_a, 100, 0)) FILTER (toss_winner = team_a) AS toss_win_rate_a,
    avg(if(winner = team_b, 100, 0)) FILTER (toss_winner = team_b) AS toss_win_rate_b,
    max(result_margin) FILTER (winner = team_a) AS biggest_margin_a,
    max(result_margin) FILTER (winner = team_b) AS biggest_margin_b
FROM meetings m
LEFT JOIN posted a ON a.match_id = m.match_id AND a.batting_team = team_a
LEFT JOIN posted b ON b.match_id = m.match_id AND b.batting_team = team_b
GROUP BY team_a, team_b
