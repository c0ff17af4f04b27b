WITH legal AS (
    SELECT *, is_wicket IS NOT DISTINCT FROM 1
        AND coalesce(lower(dismissal_kind), '')
            NOT IN ('run out', 'retired hurt', 'retired out', 'obstructing the field') AS credited
    FROM deliveries
    WHERE wide_runs = 0 AND noball_runs = 0 AND bowler IS NOT NULL
), counted AS (
    SELECT *,
        row_number() OVER (PARTITION BY match_id, inning, bowler ORDER BY over_number, ball, total_runs, credited) AS n
    FROM legal
), streaks AS (
    SELECT *, n - 1 - coalesce(max(n) FILTER (total_runs <> 0) OVER earlier, 0) AS streak
    FROM counted
    WINDOW earlier AS (
        PARTITION BY match_id, inning, bowler ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT bowler, avg(streak) FILTER (credited) AS avg_dots_before_wicket, count(*) FILTER (credited) AS wickets,
    100 * count(*) FILTER (total_runs = 0) / count(*) AS dot_ball_pct, count(*) AS balls
FROM streaks
GROUP BY bowler
HAVING balls >= 200 AND wickets >= 30
