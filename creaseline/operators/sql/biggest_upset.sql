WITH record AS (
    SELECT team, season, 100 * count(*) FILTER (team = winner) / count(*) AS pct
    FROM (SELECT unnest([team1, team2]) AS team, season, winner FROM cricket_matches)
    GROUP BY ALL
)
SELECT match_id, m.season, team1, team2, winner, victor.pct AS winner_win_pct, beaten.pct AS loser_win_pct,
    beaten.pct - victor.pct AS gap, venue, toss_winner, toss_decision,
    CASE lower(toss_decision)
        WHEN 'bat' THEN toss_winner WHEN 'field' THEN if(toss_winner = team1, team2, team1)
    END AS batting_first,
    result_margin
FROM cricket_matches m
JOIN record victor ON victor.season = m.season AND victor.team = if(winner = team1, team1, team2)
JOIN record beaten ON beaten.season = m.season AND beaten.team = if(winner = team1, team2, team1)
WHERE winner <> 'No Result' AND victor.pct < beaten.pct
ORDER BY gap DESC, match_id
LIMIT 1
