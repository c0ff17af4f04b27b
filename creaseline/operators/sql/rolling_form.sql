SELECT team, season, match_id, (row_number() OVER campaign)::INT AS match_number,
    avg(if(team = winner, 100, 0)) OVER (campaign ROWS 4 PRECEDING) AS rolling_win_pct
FROM (SELECT unnest(list_distinct([team1, team2])) AS team, * FROM cricket_matches)
WHERE season IS NOT NULL
WINDOW campaign AS (PARTITION BY team, season ORDER BY match_date NULLS LAST, match_id)
