SELECT match_id, inning, over_number, ball, event_id, bowled_at::TIMESTAMP AS bowled_at, batting_team, batsman, bowler,
    batsman_runs, total_runs, wide_runs, noball_runs, is_wicket, dismissal_kind, player_dismissed
FROM ball_feed
QUALIFY row_number() OVER (PARTITION BY match_id, inning, over_number, ball ORDER BY event_id DESC) = 1 AND NOT voided
