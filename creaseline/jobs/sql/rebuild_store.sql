WITH latest AS (
    SELECT *, try_cast(regexp_extract(start_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS match_date
    FROM raw_matches
    WHERE id IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY id)
), team_names AS (
    SELECT trim(regexp_replace(unnest([team1, team2, winner, toss_winner]), '[\s\v\x{85}\pZ]+', ' ', 'g')) AS n
    FROM (SELECT * REPLACE (coalesce(winner, 'No Result') AS winner) FROM latest)
), player_names AS (
    SELECT DISTINCT trim(regexp_replace(
        unnest([striker, non_striker, bowler, wicket_player_dismissed, fielder]), '[\s\v\x{85}\pZ]+', ' ', 'g'
    )) AS n
    FROM raw_deliveries
    WHERE id IS NOT NULL
)
SELECT count(*) AS match_rows, (SELECT count(id) FROM raw_deliveries) AS delivery_rows,
    (SELECT count(*) - count(id) FROM raw_deliveries) + (SELECT count(*) FROM raw_matches) - count(*) AS skipped_lines,
    min(match_date) AS first_date, max(match_date) AS last_date,
    (SELECT count(DISTINCT coalesce(team, n)) FROM team_names LEFT JOIN team_aliases ON alias_name = lower(n)) AS teams,
    (
        SELECT count(DISTINCT if(
            n = lower(n), array_to_string([upper(w[1]) || w[2:] FOR w IN regexp_extract_all(n, '\pL+|\PL')], ''), n
        ))
        FROM player_names
    ) AS players
FROM latest
