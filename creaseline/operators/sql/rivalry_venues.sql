SELECT least(team1, team2) AS team_a, greatest(team1, team2) AS team_b, venue, winner, count(*) AS wins
FROM cricket_matches
WHERE team1 <> team2 AND venue IS NOT NULL
GROUP BY ALL
