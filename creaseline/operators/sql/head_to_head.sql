SELECT team_a, team_b, count(*) AS matches, count(*) FILTER (winner = team_a) AS team_a_wins,
    100 * team_a_wins / matches AS team_a_win_pct
FROM (SELECT unnest([team1, team2]) AS team_a, unnest([team2, team1]) AS team_b, winner FROM cricket_matches)
WHERE team_a <> team_b
GROUP BY team_a, team_b
