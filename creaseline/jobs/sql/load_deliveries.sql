WITH lines AS (
    SELECT *,
        [
            coalesce(try_cast(regexp_extract(n, '^ *(-?\d{1,9})(\.0)? *$', 1) AS INT), 0)
            FOR n IN [inning, over_number, ball_number, runs_off_bat, total_runs]
        ] AS numbers,
        [
            trim(regexp_replace(n, '[\s\v\x{85}\pZ]+', ' ', 'g'))
            FOR n IN [striker, non_striker, bowler, wicket_player_dismissed, fielder, batting_team, bowling_team]
        ] AS typed,
        [
            if(n = lower(n), array_to_string([upper(w[1]) || w[2:] FOR w IN regexp_extract_all(n, '\pL+|\PL')], ''), n)
            FOR n IN typed
        ] AS players
    FROM raw_deliveries
    WHERE id IS NOT NULL
)
SELECT line_id, id AS match_id, numbers[1] AS inning,
    numbers[2] + if(min(numbers[2]) OVER () = 0, 1, 0) AS over_number,
    numbers[3] + if(min(numbers[3]) OVER () = 0, 1, 0) AS ball,
    coalesce(batting.team, typed[6]) AS batting_team, coalesce(bowling.team, typed[7]) AS bowling_team,
    players[1] AS batsman, players[2] AS non_striker, players[3] AS bowler,
    numbers[4] AS batsman_runs, numbers[5] - numbers[4] AS extra_runs, numbers[5] AS total_runs,
    0 AS wide_runs, 0 AS noball_runs, 0 AS bye_runs, 0 AS legbye_runs, 0 AS penalty_runs, extras_type AS extra_type,
    if(players[4] IS NULL, 0, 1) AS is_wicket, wicket_type AS dismissal_kind, players[4] AS player_dismissed,
    players[5] AS fielder
FROM lines
LEFT JOIN team_aliases batting ON batting.alias_name = lower(typed[6])
LEFT JOIN team_aliases bowling ON bowling.alias_name = lower(typed[7])
