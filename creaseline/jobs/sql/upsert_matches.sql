WITH latest AS (
    SELECT *, (SELECT map(list(alias_name), list(team)) FROM team_aliases) AS standard,
        [trim(regexp_replace(n, '[\s\v\x{85}\pZ]+', ' ', 'g')) FOR n IN [team1, team2, winner]] AS typed
    FROM raw_matches
    WHERE id IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY id)
), named AS (
    SELECT *, [coalesce(standard[lower(n)], n) FOR n IN typed] AS teams FROM latest
)
SELECT id AS match_id, if(id IN (SELECT match_id FROM cricket_matches), 'updated', 'inserted') AS merge_action,
    season_year AS season, try_cast(regexp_extract(start_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS match_date,
    teams[1] AS team1, teams[2] AS team2, coalesce(teams[3], 'No Result') AS winner, venue
FROM named
UNION ALL
SELECT match_id, 'kept', season, match_date, team1, team2, winner, venue
FROM cricket_matches
WHERE match_id NOT IN (SELECT id FROM latest)
