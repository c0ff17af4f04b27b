WITH RECURSIVE games AS (
    SELECT unnest([team1, team2]) AS team, unnest([team2, team1]) AS opponent, winner
    FROM cricket_matches
    WHERE team1 <> team2 AND winner IN (team1, team2)
), ratings AS (
    SELECT 0 AS step, team, count(*) AS matches, count(*) FILTER (team = winner) AS wins, 1::DOUBLE AS strength
    FROM games
    GROUP BY team
    UNION ALL
    SELECT own.step + 1, own.team, own.matches, own.wins,
        (own.wins + 1) / (2 / (own.strength + 1) + sum(1 / (own.strength + other.strength)))
    FROM games JOIN ratings own ON own.team = games.team JOIN ratings other ON other.team = games.opponent
    WHERE own.step < 20
    GROUP BY own.step, own.team, own.matches, own.wins, own.strength
)
SELECT team, matches, wins, strength
FROM ratings
WHERE step = 20
