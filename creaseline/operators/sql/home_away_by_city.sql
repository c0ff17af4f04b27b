SELECT s.team, if(h.team IS NULL, 'away', 'home') AS home_away, count(DISTINCT match_id) AS matches,
    count(*) FILTER (s.team = winner) AS wins, 100 * wins / matches AS win_rate
FROM (SELECT unnest([team1, team2]) AS team, match_id, city, winner FROM cricket_matches) s
LEFT JOIN team_home_cities h ON h.team = s.team AND h.city = s.city
WHERE s.team IS NOT NULL
GROUP BY 1, 2
