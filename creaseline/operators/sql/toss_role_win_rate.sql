WITH tossed AS (
    SELECT *, CASE lower(toss_decision)
        WHEN 'bat' THEN toss_winner WHEN 'field' THEN if(toss_winner = team1, team2, team1)
    END AS opener
    FROM cricket_matches
), entries AS (
    SELECT unnest([opener, if(opener = team1, team2, team1)]) AS team, unnest(['bat_first', 'chase']) AS batting_role,
        if(neutral_venue = 1, 'neutral', 'home') AS venue_type, winner
    FROM tossed
)
SELECT team, venue_type, batting_role, count(*) AS matches, count(*) FILTER (team = winner) AS wins,
    100 * wins / matches AS win_rate
FROM entries
GROUP BY team, venue_type, batting_role
