WITH standing AS (
    FROM ball_feed
    QUALIFY row_number() OVER (PARTITION BY match_id, inning, over_number, ball ORDER BY event_id DESC) = 1
        AND NOT voided
)
SELECT match_id, inning, coalesce(sum(total_runs), 0)::BIGINT AS runs, count(*) FILTER (is_wicket = 1) AS wickets,
    count(*) FILTER (coalesce(wide_runs, 0) = 0 AND coalesce(noball_runs, 0) = 0) AS legal_balls,
    6 * runs / nullif(legal_balls, 0) AS run_rate,
    coalesce(sum(total_runs) FILTER (over_number BETWEEN 1 AND 6), 0)::BIGINT AS powerplay_score,
    count(*) FILTER (is_wicket = 1 AND over_number BETWEEN 1 AND 6) AS pp_wickets_lost,
    max(bowled_at)::TIMESTAMP AS last_ball_at
FROM standing
GROUP BY match_id, inning
