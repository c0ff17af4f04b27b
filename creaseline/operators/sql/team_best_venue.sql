SELECT team, venue, count(*) AS matches, count(*) FILTER (team = winner) AS wins, 100 * wins / matches AS win_rate
FROM (SELECT unnest(list_distinct([team1, team2])) AS team, venue, winner FROM cricket_matches)
WHERE venue IS NOT NULL
GROUP BY team, venue
HAVING matches >= 5
QUALIFY row_number() OVER (PARTITION BY team ORDER BY win_rate DESC, venue) = 1
