WITH legal AS (
    SELECT *,
        is_wicket IS NOT DISTINCT FROM 1
            AND coalesce(dismissal_kind, '') NOT IN ('run out', 'retired hurt', 'retired out', 'obstructing the field')
            AS credited,
        count(*) FILTER (total_runs <> 0) OVER (PARTITION BY match_id, inning, bowler ORDER BY over_number, ball) AS run
    FROM deliveries
    WHERE wide_runs = 0 AND noball_runs = 0
), sized AS (
    SELECT *, if(total_runs = 0, count(*) OVER (PARTITION BY match_id, inning, bowler, run), 0) AS size FROM legal
), taken AS (
    SELECT bowler,
        lag(size, 1, 0) OVER (PARTITION BY match_id, inning, bowler ORDER BY over_number, ball, total_runs, credited)
            AS build_up
    FROM sized
    QUALIFY credited
)
SELECT bowler, avg(build_up) AS avg_dots_before_wicket, count(*) AS wickets
FROM taken
GROUP BY bowler
HAVING wickets >= 30
