WITH latest AS (
    SELECT *, (SELECT map(list(alias_name), list(team)) FROM team_aliases) AS standard,
        [trim(regexp_replace(n, '[\s\v\x{85}\pZ]+', ' ', 'g')) FOR n IN [team1, team2, toss_winner, winner]] AS typed
    FROM raw_matches
    QUALIFY line_id = max(line_id) OVER (PARTITION BY id)
), named AS (
    SELECT id, season_year, venue, toss_decision, [coalesce(standard[lower(n)], n) FOR n IN typed] AS teams FROM latest
)
SELECT line_id, id AS match_id, season_year AS season, venue, teams[1] AS team1, teams[2] AS team2,
    teams[3] AS toss_winner, toss_decision, coalesce(teams[4], 'No Result') AS match_winner
FROM raw_deliveries LEFT JOIN named USING (id)
WHERE id IS NOT NULL
