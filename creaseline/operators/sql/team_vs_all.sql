WITH entries AS (
    SELECT unnest([team1, team2]) AS team, unnest([team2, team1]) AS opponent, winner FROM cricket_matches
), teams AS (
    SELECT DISTINCT team FROM entries WHERE team IS NOT NULL
), cells AS (
    SELECT team, unnest((SELECT list(team) FROM teams)) AS opponent FROM teams
)
SELECT team, opponent, count(winner) AS matches, 100 * count(*) FILTER (winner = team) / count(*) AS win_pct
FROM cells LEFT JOIN (FROM entries WHERE team <> opponent) USING (team, opponent)
GROUP BY team, opponent
