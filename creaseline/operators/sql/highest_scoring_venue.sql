WITH sides AS (
    SELECT match_id, inning, batting_team AS team, sum(total_runs) AS score FROM deliveries GROUP BY ALL
)
SELECT venue, count(*) AS matches, avg(setting.score) AS avg_first_innings_score
FROM cricket_matches m
LEFT JOIN sides setting ON setting.match_id = m.match_id AND setting.inning = 1
LEFT JOIN sides winning ON winning.match_id = m.match_id AND winning.team = winner
LEFT JOIN sides chasing ON chasing.match_id = m.match_id AND chasing.inning = 2
WHERE venue IS NOT NULL
GROUP BY venue
HAVING matches >= 10 AND avg_first_innings_score IS NOT NULL
ORDER BY avg_first_innings_score DESC, venue
LIMIT 1
