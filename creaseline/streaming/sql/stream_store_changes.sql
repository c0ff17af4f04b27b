WITH corrected AS (
    SELECT id AS match_id, season_year FROM raw_matches WHERE id IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY id)
), lines AS (
    SELECT *, [trim(regexp_replace(n, '[\s\v\x{85}\pZ]+', ' ', 'g')) FOR n IN [striker, bowler]] AS typed,
        [
            if(n = lower(n), array_to_string([upper(w[1]) || w[2:] FOR w IN regexp_extract_all(n, '\pL+|\PL')], ''), n)
            FOR n IN typed
        ] AS players
    FROM raw_deliveries
    WHERE id IS NOT NULL
), balls AS (
    SELECT match_id, season, batsman, bowler, batsman_runs, is_wicket, dismissal_kind
    FROM deliveries
    WHERE match_id NOT IN (SELECT id FROM lines)
    UNION ALL
    SELECT id, season, players[1], players[2],
        coalesce(try_cast(regexp_extract(runs_off_bat, '^ *(-?\d{1,9})(\.0)? *$', 1) AS INT), 0),
        if(wicket_player_dismissed IS NULL, 0, 1), wicket_type
    FROM lines LEFT JOIN cricket_matches ON id = match_id
), merged AS (
    SELECT balls.* REPLACE (if(corrected.match_id IS NULL, season, season_year) AS season)
    FROM balls LEFT JOIN corrected ON balls.match_id = corrected.match_id
)
SELECT *, row_number() OVER (PARTITION BY season, board ORDER BY total DESC, player NULLS LAST) = 1 AS is_leader
FROM (
    SELECT season, 'runs' AS board, batsman AS player, count(*) AS delivery_rows, sum(batsman_runs)::BIGINT AS total
    FROM merged
    GROUP BY ALL
    UNION ALL
    SELECT season, 'wickets', bowler, count(*), count(*) FILTER (
        is_wicket = 1
        AND coalesce(dismissal_kind, '') NOT IN ('run out', 'retired hurt', 'retired out', 'obstructing the field')
    )
    FROM merged
    GROUP BY ALL
)
