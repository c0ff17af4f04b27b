SELECT match_id, venue, team1, team2, winner,
    EXISTS (FROM team_home_cities h WHERE h.team = m.team1 AND h.city = m.city) AS team1_home,
    EXISTS (FROM team_home_cities h WHERE h.team = m.team2 AND h.city = m.city) AS team2_home,
    coalesce(balls, 0) AS delivery_rows, coalesce(total, 0)::BIGINT AS runs
FROM cricket_matches m
FULL JOIN (SELECT match_id, count(*) AS balls, sum(total_runs) AS total FROM deliveries GROUP BY ALL) USING (match_id)
