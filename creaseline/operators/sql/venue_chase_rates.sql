WITH sides AS (
    SELECT match_id, inning, batting_team AS team, sum(total_runs) AS score FROM deliveries GROUP BY ALL
)
SELECT venue, count(*) AS matches, avg(setting.score) AS avg_first_innings_score,
    100 * count(*) FILTER (chasing.team = winner) / count(*) AS chasing_success_rate
FROM cricket_matches m
LEFT JOIN sides setting ON setting.match_id = m.match_id AND setting.inning = 1
LEFT JOIN sides chasing ON chasing.match_id = m.match_id AND chasing.inning = 2
GROUP BY venue
HAVING matches >= 10
