WITH bowled AS (
    SELECT *, is_wicket = 1 AND coalesce(lower(dismissal_kind), '')
        NOT IN ('run out', 'retired hurt', 'retired out', 'obstructing the field') AS credited
    FROM deliveries
), batsmen AS (
    SELECT batsman FROM bowled WHERE batsman IS NOT NULL GROUP BY 1 ORDER BY sum(batsman_runs) DESC, 1 LIMIT 15
), bowlers AS (
    SELECT bowler FROM bowled WHERE bowler IS NOT NULL AND credited GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 15
)
SELECT batsman, bowler, count(*) FILTER (wide_runs = 0 AND noball_runs = 0) AS balls,
    sum(batsman_runs)::BIGINT AS runs, count(*) FILTER (credited AND player_dismissed = batsman) AS dismissals,
    6 * runs / nullif(balls, 0) AS economy
FROM bowled
WHERE batsman IN (FROM batsmen) AND bowler IN (FROM bowlers)
GROUP BY batsman, bowler
