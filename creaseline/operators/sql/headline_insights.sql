WITH powerplays AS (
    SELECT sum(total_runs) AS runs, batting_team IS NOT DISTINCT FROM max(match_winner) AS won
    FROM deliveries
    WHERE over_number BETWEEN 1 AND 6
    GROUP BY match_id, inning, batting_team
), lopsided AS (
    SELECT team, opponent, 100 * count(*) FILTER (winner = team) / count(*) AS pct, count(*) AS meetings
    FROM (SELECT unnest([team1, team2]) AS team, unnest([team2, team1]) AS opponent, winner FROM cricket_matches)
    WHERE team <> opponent
    GROUP BY team, opponent
    HAVING meetings >= 10
    ORDER BY pct DESC, meetings DESC, team, opponent
    LIMIT 1
)
SELECT
    (
        SELECT avg(if(lower(toss_decision) = 'field', 100, 0))
        FROM cricket_matches
        WHERE regexp_extract(season, '^[0-9]{4}') > '2016'
    ) AS field_first_pct,
    (SELECT avg(runs) FILTER (won) - avg(runs) FILTER (NOT won) FROM powerplays) AS powerplay_gap,
    max(team) AS lopsided_team, max(opponent) AS lopsided_opponent, max(pct) AS lopsided_win_pct,
    max(meetings) AS lopsided_matches
FROM lopsided
