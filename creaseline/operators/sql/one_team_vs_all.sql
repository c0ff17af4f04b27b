WITH entries AS (
    SELECT unnest([team1, team2]) AS team, unnest([team2, team1]) AS opponent, winner FROM cricket_matches
), teams AS (
    SELECT team, count(*) AS played FROM entries WHERE team IS NOT NULL GROUP BY team
), cells AS (
    SELECT (SELECT team FROM teams ORDER BY played DESC, team LIMIT 1) AS team, teams.team AS opponent FROM teams
)
SELECT team, opponent, count(winner) AS matches, 100 * count(*) FILTER (winner = team) / count(*) AS win_pct
FROM cells LEFT JOIN (FROM entries WHERE team <> opponent) USING (team, opponent)
GROUP BY team, opponent
