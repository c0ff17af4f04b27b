WITH latest AS (
    SELECT *, (SELECT map(list(alias_name), list(team)) FROM team_aliases) AS standard,
        [trim(regexp_replace(n, '[\s\v\x{85}\pZ]+', ' ', 'g')) FOR n IN [team1, team2, toss_winner, winner]] AS typed
    FROM raw_matches
    WHERE id IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY id)
), named AS (
    SELECT *, [coalesce(standard[lower(n)], n) FOR n IN typed] AS teams FROM latest
)
SELECT id AS match_id, season_year AS season,
    try_cast(regexp_extract(start_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS match_date,
    teams[1] AS team1, teams[2] AS team2, venue, city, teams[3] AS toss_winner, toss_decision,
    coalesce(teams[4], 'No Result') AS winner, result_type,
    try_cast(regexp_extract(result_margin, '^ *(-?\d{1,9})(\.0)? *$', 1) AS INT) AS result_margin,
    player_of_match, umpire1, umpire2, 0 AS neutral_venue, match_type
FROM named
