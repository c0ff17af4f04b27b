WITH standing AS (
    SELECT match_id, inning, over_number, coalesce(total_runs, 0) AS runs
    FROM ball_feed
    QUALIFY row_number() OVER (PARTITION BY match_id, inning, over_number, ball ORDER BY event_id DESC) = 1
        AND NOT voided
), targets AS (
    SELECT match_id, (sum(runs) + 1)::BIGINT AS target FROM standing WHERE inning = 1 GROUP BY match_id
), progress AS (
    SELECT match_id, over_number,
        (sum(sum(runs)) OVER (PARTITION BY match_id ORDER BY over_number))::BIGINT AS runs_scored
    FROM standing
    WHERE inning = 2
    GROUP BY match_id, over_number
)
SELECT match_id, over_number, target, runs_scored,
    (target - runs_scored) / nullif(20 - over_number, 0) AS required_run_rate
FROM progress LEFT JOIN targets USING (match_id)
