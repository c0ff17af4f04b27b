WITH ball_checks AS (
    SELECT inning < 1 OR over_number < 1 OR over_number > 20 AS impossible_over,
        (batsman || non_striker || bowler) IS NULL AS unnamed_player,
        total_runs::BIGINT - batsman_runs <> extra_runs AS total_does_not_add_up,
        extra_runs::BIGINT - wide_runs - noball_runs - bye_runs - legbye_runs <> penalty_runs AS extras_do_not_add_up,
        if(is_wicket = 1, player_dismissed IS NULL, player_dismissed IS NOT NULL) AS wicket_flag_disagrees,
        m.match_id IS NULL AS unknown_match,
        m.match_id IS NOT NULL AND (
            d.season IS DISTINCT FROM m.season OR d.venue IS DISTINCT FROM m.venue OR match_winner <> winner
        ) AS stale_match_details,
        row_number() OVER (PARTITION BY d.match_id, inning, over_number, ball) > 1 AS repeated_ball
    FROM deliveries d LEFT JOIN cricket_matches m ON m.match_id = d.match_id
), match_checks AS (
    SELECT coalesce(team1 = team2, true) AS not_two_teams,
        coalesce(winner <> team1 AND winner <> team2 AND winner <> 'No Result', false) AS winner_did_not_play,
        coalesce(toss_winner <> team1 AND toss_winner <> team2, false) AS toss_winner_did_not_play,
        match_id NOT IN (SELECT match_id FROM deliveries) AS no_balls_stored
    FROM cricket_matches
), counted AS (
    FROM (
        UNPIVOT (
            SELECT 'deliveries' AS table_name, count(*) AS table_rows, count(nullif(COLUMNS(*), false))
            FROM ball_checks
        )
        ON COLUMNS(* EXCLUDE (table_name, table_rows)) INTO NAME fault VALUE faulty_rows
    )
    UNION ALL
    FROM (
        UNPIVOT (
            SELECT 'cricket_matches' AS table_name, count(*) AS table_rows, count(nullif(COLUMNS(*), false))
            FROM match_checks
        )
        ON COLUMNS(* EXCLUDE (table_name, table_rows)) INTO NAME fault VALUE faulty_rows
    )
)
SELECT table_name, fault, faulty_rows, table_rows, 100 * faulty_rows / nullif(table_rows, 0) AS faulty_pct
FROM counted
