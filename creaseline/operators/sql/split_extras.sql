WITH lines AS (
    SELECT line_id, id AS match_id, lower(trim(extras_type, ' ')) AS kind,
        coalesce(try_cast(regexp_extract(total_runs, '^ *(-?\d{1,9})(\.0)? *$', 1) AS INT), 0)
            - coalesce(try_cast(regexp_extract(runs_off_bat, '^ *(-?\d{1,9})(\.0)? *$', 1) AS INT), 0) AS extra_runs
    FROM raw_deliveries
)
SELECT line_id, match_id, extra_runs, if(kind = 'wides', extra_runs, 0) AS wide_runs,
    if(kind = 'noballs', extra_runs, 0) AS noball_runs, if(kind = 'byes', extra_runs, 0) AS bye_runs,
    if(kind = 'legbyes', extra_runs, 0) AS legbye_runs, if(kind = 'penalty', extra_runs, 0) AS penalty_runs,
    if(kind IN ('wides', 'noballs', 'byes', 'legbyes', 'penalty'), 0, extra_runs) AS unassigned_runs,
    wide_runs = 0 AND noball_runs = 0 AS legal_ball
FROM lines
